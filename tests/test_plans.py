"""Physical plans have the intended shape: pruned and pushed-down scans,
partial aggregation before each shuffle, and spreading results that read
stored rounds instead of replaying them."""

import contextlib
import datetime
import io
import re

from lodestar.operators.degree import edge_quality_summary
from lodestar.plans import clustering, degree, graph
from tests.conftest import tables_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_kmeans_step_shuffles_only_partial_sums(spark):
    plan = _plan(clustering.kmeans_step(spark, tables_dir("sf0.01")))
    assert plan.count("Exchange") == 1
    assert "partial_avg" in plan
    assert "PushedFilters: [IsNotNull(x), IsNotNull(y)]" in plan
    assert "ReadSchema: struct<x:double,y:double>" in plan


def test_in_degree_combines_before_the_shuffle(spark):
    plan = _plan(degree.in_degree(spark, tables_dir("sf0.01")))
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert "ReadSchema: struct<dst:bigint>" in plan


def test_edge_quality_keeps_no_sums_per_link(spark):
    day = datetime.datetime(2026, 3, 1)
    rows = [(1, 2, day), (1, 2, day), (1, 2, None), (3, 3, day), (None, 2, day), (None, 2, day), (4, None, None)]
    summary = edge_quality_summary(spark.createDataFrame(rows, "src bigint, dst bigint, seen_at timestamp"))
    keyed = re.findall(r"Aggregate\(keys=\[[^\]]+\], functions=\[(.*?)\]\)", _plan(summary))
    assert keyed and not any(keyed)
    assert [tuple(r) for r in summary.collect()] == [(7, 2, 1, 2, 1, 2, 2)]


def test_spreading_result_reads_stored_rounds(spark):
    plan = _plan(graph.partition_bfs_sizes(spark, tables_dir("sf0.01")))
    assert "Join" not in plan
    assert plan.count("Exchange") == 1
