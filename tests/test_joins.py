"""The hot-key split join returns what the plain join returns."""

import pytest

from lodestar.operators import graph as g
from lodestar.operators.joins import hot_keys, skew_split_join
from lodestar.sources.tables import load_table
from tests.conftest import tables_dir


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_equals_plain_join(spark, how):
    # Made-up rows: key 1 is hot, key 2 has no partner, NULL keys stay unmatched.
    big = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (3, 0), (None, 0)], "k bigint, v bigint")
    small = spark.createDataFrame([(1, "a"), (3, "c"), (4, "d")], "k bigint, w string")
    assert hot_keys(big, "k", threshold=10) == [1]
    got = sorted(skew_split_join(big, small, "k", how, threshold=10).collect(), key=str)
    want = sorted(big.join(small, "k", how).collect(), key=str)
    assert got == want


def test_edge_cut_with_hot_targets(spark):
    adjacency = load_table(spark, tables_dir("sf0.01"), "adjacency")
    links = g.adjacency_to_edges(adjacency)
    labels = g.spread_labels(links, spark.createDataFrame([(1000000,), (1000011,)], "vertex_id bigint"), 3)
    plain = sorted(g.edge_cut(links, labels, hot_threshold=10 ** 9).collect())
    split = sorted(g.edge_cut(links, labels, hot_threshold=5).collect())
    assert plain == split
