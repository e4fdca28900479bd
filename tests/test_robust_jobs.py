"""Inputs that stop or mislead a job if it trusts them."""

import pytest
from pyspark.sql import functions as F

from lodestar.operators.clustering import collect_centroids
from lodestar.operators.components import connected_components
from lodestar.operators.graph import spread_labels
from lodestar.plans import clustering, graph
from lodestar.sources.lines import read_adjacency


@pytest.mark.parametrize("line", ["7,8,\r", "7,8,\n", "7,8\n,9"])
def test_a_comma_before_a_line_break_is_an_empty_field(spark, line):
    lines = spark.createDataFrame([("f", 1, line)], "file_name string, line_no long, line string")
    assert read_adjacency(lines).count() == (1 if line == "7,8\n,9" else 0)


def test_more_than_ten_thousand_centroids(spark):
    many = spark.range(10_001).select(F.col("id").alias("cid"), F.col("id").cast("double").alias("x"), F.lit(0.0).alias("y"))
    assert len(collect_centroids(many)) == 10_001


def test_kmeans_without_valid_points_has_no_centroids(spark, tmp_path):
    spark.createDataFrame([(1, 1, None, 2.0)], "point_id long, batch_id long, x double, y double").write.parquet(str(tmp_path / "points.parquet"))
    spark.createDataFrame([(0, 1.0, 1.0)], "cid long, x double, y double").write.parquet(str(tmp_path / "start_centroids.parquet"))
    assert clustering.kmeans_five_steps(spark, str(tmp_path)).count() == 0
    assert clustering.kmeans_until_converged(spark, str(tmp_path)).count() == 0
    assert [r["clusters"] for r in clustering.kmeans_cost_per_step(spark, str(tmp_path)).orderBy("step").collect()] == [1, 0, 0, 0, 0, 0]
    assert {r["moved"] for r in clustering.kmeans_reassignments_per_step(spark, str(tmp_path)).collect()} == {0}


def test_stored_rounds_serve_their_own_run_only(spark, tmp_path):
    links = spark.createDataFrame([(i, i + 1) for i in range(6)], "src long, dst long")
    seeds = spark.createDataFrame([(0,)], "vertex_id long")
    state = str(tmp_path / "state")
    assert spread_labels(links, seeds, 5, state_dir=state).count() == 6
    assert spread_labels(links, seeds, 2, state_dir=state).count() == 3
    assert spread_labels(links, seeds, 6, state_dir=state).count() == 7
    with pytest.raises(ValueError):
        spread_labels(links, spark.createDataFrame([(1,)], "vertex_id long"), 5, state_dir=state)
    with pytest.raises(ValueError):
        spread_labels(links.limit(3), seeds, 5, state_dir=state)


def test_components_of_a_chain_a_star_and_a_loop(spark):
    pairs = [(i, i + 1) for i in range(10, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (30, 10)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 31)} | {i: 100 for i in range(100, 140)}


def test_page_components_count_pages_without_links(spark, tmp_path):
    rows = [(1, [2, 2, 1]), (3, [2]), (9, []), (9, [])]
    spark.createDataFrame(rows, "vertex_id long, neighbors array<long>").write.parquet(str(tmp_path / "adjacency.parquet"))
    assert sorted(map(tuple, graph.page_components(spark, str(tmp_path)).collect())) == [(1, 1), (2, 1), (3, 1), (9, 9)]


def test_first_heads_by_place_become_seeds(spark, tmp_path):
    lines = [("b", 1, "1,5"), ("a", 2, "4,1"), ("a", 1, "8,9"), ("a", 3, "x")]
    path = str(tmp_path / "lines.parquet")
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(path)
    got = graph.partition_first_seeds_job(spark, path, str(tmp_path / "out"), seeds=2).collect()
    assert sorted(map(tuple, got)) == [(4, 3), (8, 2)]
