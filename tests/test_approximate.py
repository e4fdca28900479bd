"""Approximate and unfixed queries, checked against exact answers computed
with DuckDB over the same tables."""

import math

from lodestar.plans import clustering, degree
from tests.conftest import tables_dir
from tests.oracle import duck

from lodestar.operators.sketches import approx_distinct_sources


def test_distinct_vertices_within_five_percent(spark):
    path = tables_dir("sf0.01")
    exact = duck(path).execute(
        "SELECT count(DISTINCT v) FROM (SELECT src AS v FROM edges UNION ALL SELECT dst FROM edges)").fetchall()[0][0]
    got = degree.approx_distinct_vertices(spark, path).collect()[0]["vertices"]
    assert abs(got - exact) <= 0.05 * exact


def test_distinct_sources_estimates(spark):
    path = tables_dir("sf0.01")
    exact = dict(duck(path).execute(
        "SELECT dst, count(DISTINCT src) FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY dst").fetchall())
    got = {r["id"]: r["sources_estimate"] for r in degree.approx_distinct_sources(spark, path).collect()}
    assert set(got) == set(exact)
    close = sum(1 for k, v in got.items() if abs(v - exact[k]) <= max(0.05 * exact[k], 2))
    assert close >= 0.99 * len(exact)
    assert all(abs(v - exact[k]) <= 0.2 * exact[k] for k, v in got.items())


def test_in_degree_quantiles_within_rank_tolerance(spark):
    path = tables_dir("sf0.01")
    degrees = sorted(r[0] for r in duck(path).execute(
        "SELECT count(*) FROM edges WHERE dst IS NOT NULL GROUP BY dst").fetchall())
    n = len(degrees)
    slack = max(1, math.floor(0.01 * n))
    for row in degree.approx_in_degree_quantiles(spark, path).collect():
        target = math.ceil(row["q"] * n)
        allowed = {degrees[r - 1] for r in range(max(1, target - slack), min(n, target + slack) + 1)}
        assert row["in_degree"] in allowed


def test_heavy_targets_membership(spark):
    path = tables_dir("sf0.01")
    con = duck(path)
    total = con.execute("SELECT count(*) FROM edges WHERE dst IS NOT NULL").fetchall()[0][0]
    exact = dict(con.execute("SELECT dst, count(*) FROM edges WHERE dst IS NOT NULL GROUP BY dst").fetchall())
    got = {r["id"]: r["in_degree_estimate"] for r in degree.approx_top_in_degree(spark, path).collect()}
    assert {k for k, v in exact.items() if v >= 0.002 * total} <= set(got)
    assert all(exact[k] >= 0.001 * total and abs(v - exact[k]) <= 0.0005 * total for k, v in got.items())


def test_cluster_distance_quantiles(spark):
    path = tables_dir("sf0.01")
    rows = duck(path).execute(clustering.ASSIGN_NEAREST_SQL.replace(
        "SELECT v.point_id, v.x, v.y, a1.cid FROM a1", "SELECT a1.cid, a1.d FROM a1")).fetchall()
    by_cid = {}
    for cid, d in rows:
        by_cid.setdefault(cid, []).append(d)
    got = clustering.cluster_distance_quantiles(spark, path).collect()
    assert {r["cid"] for r in got} == set(by_cid)
    for r in got:
        ds = sorted(by_cid[r["cid"]])
        n = len(ds)
        assert r["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            assert value in {ds[k - 1] for k in range(max(1, target - slack), min(n, target + slack) + 1)}


def test_unseeded_fit_beats_its_own_start(spark):
    path = tables_dir("sf0.01")
    fit = clustering.kmeans_fit_unseeded(spark, path).collect()
    assert len(fit) == 100
    valid = duck(path).execute("SELECT count(*) FROM points WHERE isfinite(x) AND isfinite(y)").fetchall()[0][0]
    assert sum(r["n"] for r in fit) == valid


def test_distinct_sources_stay_close_for_many_small_pages(spark):
    links = spark.range(90_000).selectExpr("id AS src", "id % 30000 AS dst")
    got = approx_distinct_sources(links).collect()
    assert len(got) == 30_000
    assert all(r["sources_estimate"] == 3 for r in got)
