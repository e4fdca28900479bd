"""The stored partitions: their rows, what a read of one of them touches, and files."""

import contextlib
import io

import pytest

from lodestar.operators.partition_store import read_partitions, split_neighbors, write_partitions
from lodestar.plans import graph
from tests.conftest import tables_dir
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_partitions_match_sql(spark, folder):
    path = tables_dir(folder)
    assert_same_rows(graph.partition_store_job(spark, path), duck(path), graph.PARTITION_STORE_SQL)


def test_one_partition_is_read_alone(spark, tmp_path):
    # Made-up pages: 1 to 3 belong together, 4 is alone, 9 has no label.
    adjacency = spark.createDataFrame([(1, [3, 2, None, 4, 3]), (1, [3, 2, None, 4, 3]), (4, [9, 1]), (9, [8, 1]), (2, [])],
                                      "vertex_id bigint, neighbors array<bigint>")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 4)], "vertex_id bigint, label bigint")
    path = str(tmp_path / "store")
    write_partitions(split_neighbors(adjacency, labels, hot_threshold=1), path)
    one = read_partitions(spark, path).where("label = 1")
    assert sorted(map(tuple, one.collect())) == [(1, 1, [3, 2, 3], [4]), (1, 1, [3, 2, 3], [4]), (1, 2, [], [])]
    assert [tuple(r) for r in read_partitions(spark, path).where("label IS NULL").collect()] == [(None, 9, [8], [1])]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        one.explain()
    assert "PartitionFilters: [isnotnull(label" in plan.getvalue()
    assert {f.split("/")[-2] for f in one.inputFiles()} >= {"label=1"}


def test_a_large_partition_has_several_files(spark, tmp_path):
    rows = spark.range(0, 200_000, 1, 8).selectExpr("if(id % 10 = 0, 2L, 1L) AS label", "id AS vertex_id",
                                                    "array(id, hash(id)) AS inner_neighbors", "array(hash(-id)) AS outer_neighbors")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k")
    try:
        write_partitions(rows, str(tmp_path / "store"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "store" / "label=1").glob("*.parquet"))) > 2
