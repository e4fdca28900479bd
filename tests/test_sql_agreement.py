"""Every query with an expected-result SQL statement returns the same rows as
DuckDB running that SQL over the same tables."""

import pytest

from lodestar.plans import clustering, degree, graph, lines
from tests.conftest import tables_dir
from tests.oracle import assert_same_rows, duck

CASES = [
    (clustering.point_rejects_query, clustering.POINT_REJECTS_SQL),
    (clustering.point_distances, clustering.POINT_DISTANCES_SQL),
    (clustering.assign_to_start_centroids, clustering.ASSIGN_NEAREST_SQL),
    (clustering.cluster_sizes, clustering.CLUSTER_SIZES_SQL),
    (clustering.kmeans_step, clustering.KMEANS_STEP_SQL),
    (clustering.batch_partials, clustering.CLUSTER_PARTIALS_SQL),
    (clustering.kmeans_five_steps, clustering.KMEANS_FIVE_STEPS_SQL),
    (clustering.kmeans_cost_per_step, clustering.KMEANS_COST_PER_STEP_SQL),
    (clustering.kmeans_reassignments_per_step, clustering.KMEANS_REASSIGNMENTS_PER_STEP_SQL),
    (clustering.nearest_centroid_predict, clustering.NEAREST_CENTROID_PREDICT_SQL),
    (lines.read_points, lines.READ_POINTS_SQL),
    (lines.point_line_rejects, lines.POINT_LINE_REJECTS_SQL),
    (lines.read_adjacency, lines.READ_ADJACENCY_SQL),
    (lines.adjacency_line_rejects, lines.ADJACENCY_LINE_REJECTS_SQL),
    (degree.read_edges, degree.READ_EDGES_SQL),
    (degree.edge_line_faults, degree.EDGE_LINE_FAULTS_SQL),
    (graph.adjacency_to_edges, graph.ADJACENCY_TO_EDGES_SQL),
    (graph.merge_adjacency_heads, graph.MERGE_ADJACENCY_HEADS_SQL),
    (graph.dangling_targets, graph.DANGLING_TARGETS_SQL),
    (graph.vertices_from_edges, graph.VERTICES_FROM_EDGES_SQL),
    (graph.first_seeds, graph.FIRST_SEEDS_SQL),
    (graph.init_labels, graph.INIT_LABELS_SQL),
    (graph.partition_bfs_vertices, graph.PARTITION_BFS_VERTICES_SQL),
    (graph.partition_bfs_sizes, graph.PARTITION_BFS_SIZES_SQL),
    (graph.bfs_depth_histogram, graph.BFS_DEPTH_HISTOGRAM_SQL),
    (graph.partition_sticky_vertices, graph.PARTITION_STICKY_VERTICES_SQL),
    (graph.partition_sticky_sizes, graph.PARTITION_STICKY_SIZES_SQL),
    (graph.partition_max_label_vertices, graph.PARTITION_MAX_LABEL_VERTICES_SQL),
    (graph.partition_max_label_on_edges, graph.PARTITION_MAX_LABEL_ON_EDGES_SQL),
    (graph.partition_sizes_compare, graph.PARTITION_SIZES_COMPARE_SQL),
    (graph.partition_edge_cut, graph.PARTITION_EDGE_CUT_SQL),
    (graph.partition_bfs_unbounded, graph.PARTITION_BFS_UNBOUNDED_SQL),
    (graph.partition_bfs_job_on_tables, graph.PARTITION_BFS_JOB_SQL),
    (graph.partition_sticky_job_on_tables, graph.PARTITION_STICKY_JOB_SQL),
    (degree.in_degree, degree.IN_DEGREE_SQL),
    (degree.in_degree_known_source, degree.IN_DEGREE_KNOWN_SOURCE_SQL),
    (degree.in_degree_rank, degree.IN_DEGREE_RANK_SQL),
    (degree.top_in_degree, degree.TOP_IN_DEGREE_SQL),
    (degree.in_degree_distribution, degree.IN_DEGREE_DISTRIBUTION_SQL),
    (degree.out_degree, degree.OUT_DEGREE_SQL),
    (degree.out_links_daily, degree.OUT_LINKS_DAILY_SQL),
    (degree.in_degree_distinct_sources, degree.IN_DEGREE_DISTINCT_SOURCES_SQL),
    (degree.in_degree_sorted_within_partitions, degree.IN_DEGREE_SQL),
    (degree.distinct_edges, degree.DISTINCT_EDGES_SQL),
    (degree.edge_quality_summary, degree.EDGE_QUALITY_SUMMARY_SQL),
    (degree.in_degree_ranking_job_on_tables, degree.IN_DEGREE_RANKING_JOB_SQL),
    (degree.in_degree_table_job_on_tables, degree.IN_DEGREE_TABLE_JOB_SQL),
]

ORDERED = {
    (graph.partition_max_label_job_on_tables, graph.PARTITION_MAX_LABEL_JOB_SQL),
    (graph.partition_max_label_sizes, graph.PARTITION_MAX_LABEL_SIZES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    path = tables_dir(folder)
    assert_same_rows(query(spark, path), duck(path), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", sorted(ORDERED, key=lambda c: c[0].__name__),
                         ids=sorted(f.__name__ for f, _ in ORDERED))
def test_ordered_query_matches_sql(spark, folder, query, sql):
    path = tables_dir(folder)
    assert_same_rows(query(spark, path), duck(path), sql, ordered=True)
