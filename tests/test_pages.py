"""Page ranks against a dense matrix, and top pages whose partitions stay spread out."""

import contextlib
import io
import random

import numpy as np
import pytest

from lodestar.operators.page_rank import page_rank
from lodestar.plans import pages
from tests.conftest import tables_dir
from tests.oracle import assert_same_rows, duck


def dense_ranks(links, damping, rounds):
    ids = sorted({v for link in links for v in link})
    place = {v: i for i, v in enumerate(ids)}
    matrix = np.zeros((len(ids), len(ids)))
    for src, dst in set(links):
        matrix[place[dst], place[src]] = 1
    out = matrix.sum(axis=0)
    matrix = np.where(out > 0, matrix / np.maximum(out, 1), 1 / len(ids))
    ranks = np.full(len(ids), 1 / len(ids))
    for _ in range(rounds):
        ranks = (1 - damping) / len(ids) + damping * matrix @ ranks
    return dict(zip(ids, ranks))


@pytest.mark.parametrize("hub_threshold", [None, 10])
def test_ranks_match_a_dense_matrix(spark, hub_threshold):
    rng = random.Random(1)
    links = [(0, i) for i in range(60)] + [(rng.randrange(40), rng.randrange(80)) for _ in range(200)] + [(5, 5), (7, 1)] * 3
    edges = spark.createDataFrame(links + [(None, 1), (200, None), (None, None)], "src long, dst long")
    got = {r["page_id"]: r["page_rank"] for r in page_rank(edges, 0.7, 6, hub_threshold).collect()}
    assert got == pytest.approx(dense_ranks(links, 0.7, 6), rel=1e-12)
    assert sum(got.values()) == pytest.approx(1)


def test_ranks_without_links(spark):
    assert page_rank(spark.createDataFrame([(None, 1)], "src long, dst long")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_queries_match_sql(spark, folder):
    path = tables_dir(folder)
    assert_same_rows(pages.page_rank_of_tables(spark, path), duck(path), pages.PAGE_RANK_SQL)
    assert_same_rows(pages.partition_top_pages(spark, path), duck(path), pages.PARTITION_TOP_PAGES_SQL)


def test_rank_lines_are_in_order(spark, tmp_path):
    edges = spark.createDataFrame([(1, 2), (3, 2), (2, 1), (4, 1), (5, 2)], "src long, dst long")
    pages.page_rank_job(edges, str(tmp_path))
    lines = [line for part in sorted((tmp_path / "ranks").glob("part-*")) for line in part.read_text().splitlines()]
    assert [line.split(",")[0] for line in lines] == ["2", "1", "3", "4", "5"]
    assert sum(float(line.split(",")[1]) for line in lines) == pytest.approx(1)


def test_each_task_sends_few_pages_of_a_partition(spark):
    labels = spark.range(10_000).selectExpr("id AS vertex_id", "if(id < 10000, 1L, 2L) AS label")
    edges = spark.range(50_000).selectExpr("0L AS src", "id % 10000 AS dst")
    plan = io.StringIO()
    top = pages.top_pages(labels, edges)
    with contextlib.redirect_stdout(plan):
        top.explain()
    assert "WindowGroupLimit" in plan.getvalue().split("hashpartitioning(label")[1]
    assert [tuple(r) for r in top.orderBy("place").collect()] == [(1, i + 1, i, 5) for i in range(10)]
