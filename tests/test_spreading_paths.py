"""Label spreading gives the same labels whichever join path a round takes:
broadcast frontier, shuffle join, or shuffle join with hub sources split
off and met by broadcast."""

import pytest
from pyspark.sql import functions as F

from lodestar.operators import graph as g
from lodestar.operators.joins import hot_keys
from lodestar.sources.tables import load_table
from tests.conftest import tables_dir


@pytest.mark.parametrize("rule", ["min", "max"])
def test_join_paths_agree(spark, tmp_path, rule):
    adjacency = load_table(spark, tables_dir("sf0.01"), "adjacency")
    links = g.adjacency_to_edges(adjacency).where(F.col("dst").isNotNull())
    seeds = load_table(spark, tables_dir("sf0.01"), "seed_vertices").select("vertex_id")
    runs = {
        "broadcast": dict(),
        "shuffle": dict(broadcast_rows=0, hub_threshold=10 ** 9),
        "hub split": dict(broadcast_rows=0, hub_threshold=3),
    }
    results = {}
    for name, options in runs.items():
        out = g.spread_labels(links, seeds, 8, rule=rule, state_dir=str(tmp_path / name.replace(" ", "_")), **options)
        results[name] = sorted(tuple(r) for r in out.collect())
    assert results["broadcast"] == results["shuffle"] == results["hub split"]
    assert hot_keys(links, "src", threshold=3)


def test_a_long_chain_reads_few_folders(spark, tmp_path):
    pages = g.LabelledPages(spark, most=4)
    for i in range(30):
        folder = str(tmp_path / str(i))
        spark.range(i, i + 1).withColumnRenamed("id", "vertex_id").coalesce(1).write.parquet(folder)
        pages.add(folder)
        assert len(pages.folders) <= 4
    assert [r[0] for r in pages.without(spark.range(28, 32).withColumnRenamed("id", "vertex_id")).orderBy("vertex_id").collect()] == [30, 31]
    pages.release()


def test_a_chain_longer_than_a_set(spark):
    links = spark.range(25).selectExpr("id AS src", "id + 1 AS dst").unionAll(spark.createDataFrame([(25, 0)], "src long, dst long"))
    labels = g.spread_labels(links, spark.createDataFrame([(0,)], "vertex_id long"), None)
    assert sorted(map(tuple, labels.collect())) == [(i, 0, i) for i in range(26)]
