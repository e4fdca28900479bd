"""Approximate link statistics with mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) are partial aggregates: each task builds a
fixed-size sketch and only sketches cross the shuffle, so their cost does not
depend on how many rows a popular page receives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.degree import in_degree, known_links

# Relative standard deviation of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.01
# Logarithm of the registers in a page's sketch of its sources.
SOURCES_LG_K = 12
# Quantile summaries keep rank errors below 1 / QUANTILE_ACCURACY of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_vertices(edges: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: the estimated number of distinct non-null endpoints."""
    ends = (edges.select(F.col("src").alias("v"))
            .union(edges.select(F.col("dst").alias("v"))))
    return ends.agg(F.approx_count_distinct("v", rsd).cast("bigint").alias("vertices"))


def approx_distinct_sources(edges: DataFrame, lg_k: int = SOURCES_LG_K) -> DataFrame:
    """(id, sources_estimate): distinct sources per target, by one sketch of
    2^``lg_k`` registers at most for every target. A sketch holds few sources
    exactly and in little space."""
    return (known_links(edges).groupBy(F.col("dst").alias("id"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("src", lg_k)).cast("bigint").alias("sources_estimate")))


def approx_in_degree_quantiles(edges: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(q, in_degree): quantiles of the in-degree over non-null targets."""
    degrees = in_degree(edges.where(F.col("dst").isNotNull()))
    est = degrees.agg(F.percentile_approx("in_degree", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("in_degree"))
    return (est.select(F.explode(pairs).alias("p"))
            .select(F.col("p.q").alias("q"), F.col("p.in_degree").cast("bigint").alias("in_degree")))


def heavy_targets(edges: DataFrame, share: float = 0.0015) -> DataFrame:
    """(id, in_degree_estimate): pages receiving at least ``share`` of all
    rows with a known target.

    Counts per page are exact partial aggregates; the total is one number.
    Keeping pages at or above 0.15 % reports every page at or above 0.2 %
    and none below 0.1 %, with exact counts."""
    known = edges.where(F.col("dst").isNotNull())
    total = known.count()
    return (in_degree(known).where(F.col("in_degree") >= F.lit(share * total))
            .select("id", F.col("in_degree").alias("in_degree_estimate")))


def approx_distance_quantiles(assigned: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(cid, n, p50, p90) of point-to-centroid distances per cluster."""
    return (assigned.groupBy("cid")
            .agg(F.count("*").alias("n"),
                 F.percentile_approx("distance", [0.5, 0.9], accuracy).alias("_p"))
            .select("cid", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90")))
