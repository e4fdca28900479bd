"""Small hand-built tables whose answers are known, covering ties, empty
clusters, unreached and target-only pages, and malformed lines."""

import datetime
import os

import pytest

from lodestar.plans import clustering, degree, graph
from lodestar.sources import lines as line_readers

# All rows below are made up for these tests.
POINTS = [(0.0, 0.0), (2.0, 3.0), (3.0, 0.0), (5.0, 2.0), (10.0, 4.0)]
CENTROIDS = [(0, 0.0, 0.0), (1, 4.0, 0.0), (2, 100.0, 100.0)]
ADJACENCY = [(1, [3, 4]), (2, [3, 1]), (3, [5]), (4, [5, 5]), (5, [6]), (6, [7]), (7, [8]), (8, [9]),
             (9, [10]), (10, [11]), (11, [12]), (20, [21]), (21, [20]), (30, []), (31, [])]
EDGE_LINES = ["1,2", "1,2", "3,2", ",2", "x,4", "5,", "4,4", "6,7,99", "8"]


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    t0 = datetime.datetime(2026, 3, 1)
    spark.createDataFrame([(i, 0, x, y, t0) for i, (x, y) in enumerate(POINTS)],
                          "point_id bigint, batch_id bigint, x double, y double, recorded_at timestamp") \
        .write.parquet(os.path.join(folder, "points.parquet"))
    spark.createDataFrame(CENTROIDS, "cid bigint, x double, y double") \
        .write.parquet(os.path.join(folder, "start_centroids.parquet"))
    spark.createDataFrame(ADJACENCY, "vertex_id bigint, neighbors array<bigint>") \
        .write.parquet(os.path.join(folder, "adjacency.parquet"))
    spark.createDataFrame([(1, 1), (2, 2)], "vertex_id bigint, seed_rank int") \
        .write.parquet(os.path.join(folder, "seed_vertices.parquet"))
    spark.createDataFrame([("e.csv", i + 1, line) for i, line in enumerate(EDGE_LINES)],
                          "file_name string, line_no bigint, line string") \
        .write.parquet(os.path.join(folder, "edge_lines.parquet"))
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_tie_goes_to_first_centroid_and_empty_centroid_disappears(spark, small_tables):
    assert _rows(clustering.batch_partials(spark, small_tables)) == [(0, 0, 2.0, 3.0, 2), (0, 1, 18.0, 6.0, 3)]
    assert _rows(clustering.kmeans_step(spark, small_tables)) == [(0, 1.0, 1.5), (1, 6.0, 2.0)]
    assert _rows(clustering.cluster_sizes(spark, small_tables)) == [(0, 2), (1, 3), (2, 0)]


def test_later_steps_move_a_point(spark, small_tables):
    got = _rows(clustering.kmeans_five_steps(spark, small_tables))
    assert got == [(0, pytest.approx(5 / 3), 1.0), (1, 7.5, 3.0)]


def test_cost_never_rises(spark, small_tables):
    costs = [r["cost"] for r in clustering.kmeans_cost_per_step(spark, small_tables).orderBy("step").collect()]
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))


def test_partial_sums_give_the_plain_step(spark, small_tables, tmp_path):
    points = os.path.join(small_tables, "points.parquet")
    cents = os.path.join(small_tables, "start_centroids.parquet")
    partial = clustering.kmeans_step_partial_job(spark, points, cents, str(tmp_path / "out"))
    assert _rows(partial) == _rows(clustering.kmeans_step(spark, small_tables))
    lines = sorted(r.value for r in spark.read.text(str(tmp_path / "out" / "centroids")).collect())
    assert lines == ["1.0,1.5", "6.0,2.0"]


def test_nearest_seed_partition(spark, small_tables):
    assert _rows(graph.partition_bfs_sizes(spark, small_tables)) == [(1, 10), (2, 1)]
    vertices = {r["vertex_id"]: (r["label"], r["depth"]) for r in graph.partition_bfs_vertices(spark, small_tables).collect()}
    assert vertices[1] == (1, 0) and vertices[2] == (2, 0) and vertices[3] == (1, 1)
    assert vertices[11] == (1, 8) and 12 not in vertices and vertices[30] == (None, None)


def test_first_label_sticks_partition(spark, small_tables):
    assert _rows(graph.partition_sticky_sizes(spark, small_tables)) == [(-1, 6), (1, 8), (2, 1)]


def test_largest_label_partition(spark, small_tables):
    got = [tuple(r) for r in graph.partition_max_label_sizes(spark, small_tables).collect()]
    assert got == [(-1, 5), (1, 2), (2, 7)]


def test_unbounded_partition_reaches_the_end_of_the_chain(spark, small_tables):
    assert _rows(graph.partition_bfs_unbounded(spark, small_tables)) == [(1, 11, 9), (2, 1, 0)]


def test_edge_line_counts(spark, small_tables, tmp_path):
    lines_path = os.path.join(small_tables, "edge_lines.parquet")
    known = degree.in_degree_ranking_job(spark, lines_path, str(tmp_path / "ranking"))
    assert [tuple(r) for r in known.collect()] == [(2, 3), (None, 2), (4, 1), (7, 1)]
    stored = [r.value for r in spark.read.text(str(tmp_path / "ranking")).collect()]
    assert stored == ["2,3", ",2", "4,1", "7,1"]
    every = degree.in_degree_table_job(spark, lines_path, "small_edges", str(tmp_path / "table"))
    assert _rows(every.fillna(-99, ["id"])) == [(-99, 2), (2, 4), (4, 2), (7, 1)]
    again = degree.in_degree_table_job(spark, lines_path, "small_edges", str(tmp_path / "table2"))
    assert _rows(again.fillna(-99, ["id"])) == _rows(every.fillna(-99, ["id"]))


def test_point_line_rules(spark):
    # Made-up raw lines covering the accepted and rejected forms.
    good = ["1,2", " 1.5 ,\t2e3", "+.5,-7.", "1,2,junk", "1,2,,", "3,4\r"]
    bad = ["", "1", "1;2", "n/a,1", "NaN,1", "Infinity,2", "1e400,1", "﻿1,2", ",1,2", "1,,2", "0x1,2", "1d,2"]
    lines = spark.createDataFrame([("f", i, s) for i, s in enumerate(good + bad)],
                                  "file_name string, line_no bigint, line string")
    ok = {r["line_no"] for r in line_readers.read_points(lines).collect()}
    rejected = {r["line_no"] for r in line_readers.point_line_rejects(lines).collect()}
    assert ok == set(range(len(good)))
    assert rejected == set(range(len(good), len(good) + len(bad)))


def test_adjacency_line_rules(spark):
    # Made-up raw lines covering the accepted and rejected forms.
    good = ["7", "7,8,9", "7, 8 ,9,,", "-3,4", "7,8\r"]
    bad = ["", "7,,8", "7,x8", "7,8, ", "7,99999999999999999999", "7;8"]
    lines = spark.createDataFrame([("f", i, s) for i, s in enumerate(good + bad)],
                                  "file_name string, line_no bigint, line string")
    parsed = {r["line_no"]: (r["vertex_id"], list(r["neighbors"]))
              for r in line_readers.read_adjacency(lines).collect()}
    assert parsed == {0: (7, []), 1: (7, [8, 9]), 2: (7, [8, 9]), 3: (-3, [4]), 4: (7, [8])}
    assert {r["line_no"] for r in line_readers.adjacency_line_rejects(lines).collect()} == set(range(5, 11))


def test_spreading_resumes_from_stored_rounds(spark, small_tables, tmp_path):
    from lodestar.operators import graph as g
    adjacency = spark.read.parquet(os.path.join(small_tables, "adjacency.parquet"))
    links = g.adjacency_to_edges(adjacency)
    seeds = spark.createDataFrame([(1,), (2,)], "vertex_id bigint")
    state = str(tmp_path / "state")
    g.spread_labels(links, seeds, 3, state_dir=state)
    rounds_run = []
    resumed = g.spread_labels(links, seeds, 8, state_dir=state, on_round=lambda r, n: rounds_run.append(r))
    fresh = g.spread_labels(links, seeds, 8, state_dir=str(tmp_path / "fresh"))
    assert rounds_run[0] == 4
    assert _rows(resumed) == _rows(fresh)


def test_report_line_formats(spark, small_tables, tmp_path):
    adjacency_lines = ["1,3,4", "2,3,1", "3,5", "4,5,5", "5,6", "6,7", "7,8", "8,9", "9,10", "10,11", "11,12",
                       "20,21", "21,20", "30", "31", "bad,line"]
    lines_path = str(tmp_path / "adjacency_lines.parquet")
    spark.createDataFrame([("a.txt", i + 1, s) for i, s in enumerate(adjacency_lines)],
                          "file_name string, line_no bigint, line string").write.parquet(lines_path)
    seeds_path = os.path.join(small_tables, "seed_vertices.parquet")

    def text(folder):
        return [r.value for r in spark.read.text(folder).collect()]

    graph.partition_bfs_job(spark, lines_path, seeds_path, str(tmp_path / "bfs"))
    assert sorted(text(str(tmp_path / "bfs" / "sizes"))) == ["1\t10", "2\t1"]
    assert [r["line_no"] for r in line_readers.quarantined_lines(spark, str(tmp_path / "bfs")).collect()] == [16]
    graph.partition_sticky_job(spark, lines_path, seeds_path, str(tmp_path / "sticky"))
    assert sorted(text(str(tmp_path / "sticky" / "sizes"))) == ["(-1,6)", "(1,8)", "(2,1)"]
    graph.partition_max_label_job(spark, lines_path, seeds_path, str(tmp_path / "max"))
    assert text(str(tmp_path / "max" / "sizes")) == ["-1 5", "1 2", "2 7"]
    points = os.path.join(small_tables, "points.parquet")
    cents = os.path.join(small_tables, "start_centroids.parquet")
    clustering.kmeans_five_steps_job(spark, points, cents, str(tmp_path / "five"))
    assert text(str(tmp_path / "five" / "centroids")) == [f"({5 / 3},1.0)", "(7.5,3.0)"]


def test_sticky_job_rejects_reserved_seed(spark, tmp_path):
    seeds = str(tmp_path / "seeds.parquet")
    spark.createDataFrame([(-1, 1)], "vertex_id bigint, seed_rank int").write.parquet(seeds)
    lines = str(tmp_path / "lines.parquet")
    spark.createDataFrame([("a", 1, "1,2")], "file_name string, line_no bigint, line string").write.parquet(lines)
    with pytest.raises(ValueError):
        graph.partition_sticky_job(spark, lines, seeds, str(tmp_path / "out"))


def test_jobs_read_plain_text(spark, small_tables, tmp_path):
    folder = tmp_path / "points_text"
    folder.mkdir()
    # Made-up point lines, as a plain text file.
    (folder / "points.txt").write_text("".join(f"{x},{y}\n" for x, y in POINTS) + "bad\n")
    cents = os.path.join(small_tables, "start_centroids.parquet")
    got = clustering.kmeans_step_job(spark, str(folder), cents, str(tmp_path / "out"))
    assert _rows(got) == [(0, 1.0, 1.5), (1, 6.0, 2.0)]
    rejects = line_readers.quarantined_lines(spark, str(tmp_path / "out")).collect()
    assert [(r["line_no"], r["line"]) for r in rejects] == [(6, "bad")]


def test_offer_and_frontier_operators(spark):
    from lodestar.operators import graph as g
    # Made-up state and links.
    state = spark.createDataFrame([(1, 1, 0), (2, 2, 0), (3, 1, 1), (4, None, None)],
                                  "vertex_id bigint, label bigint, depth int")
    assert sorted(r["vertex_id"] for r in g.assigned_vertices(state).collect()) == [1, 2, 3]
    assert [r["vertex_id"] for r in g.assigned_vertices(state, depth=1).collect()] == [3]
    links = spark.createDataFrame([(1, 5), (2, 5), (2, 6), (3, 6)], "src bigint, dst bigint")
    senders = g.assigned_vertices(state, depth=0).select("vertex_id", "label")
    assert _rows(g.offer_labels(senders, links, "min")) == [(5, 1), (6, 2)]
    assert _rows(g.offer_labels(senders, links, "max", broadcast=True)) == [(5, 2), (6, 2)]
    labelled = state.where("label IS NOT NULL")
    assert _rows(g.keep_unassigned(g.offer_labels(senders, links), labelled)) == [(5, 1), (6, 2)]
