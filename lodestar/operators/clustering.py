"""k-means building blocks over DataFrames of 2-D points.

Centroid sets are small: k rows. They travel as Python lists of
``(cid, cx, cy)`` into a vectorised nearest-centroid projection
(``lodestar.functions.geometry``), so that assigning points never joins or
shuffles the points. Every aggregate below
groups by cid (and batch), so Spark combines partial sums inside each task
and shuffles about k rows per partition, whatever the number of points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.geometry import Centroid, distances_to_all, nearest, nearest_with_squared
from lodestar.functions.parsing import is_finite

CENTROID_SCHEMA = "cid bigint, cx double, cy double"


def point_is_valid(x: str = "x", y: str = "y"):
    """True when both coordinates are non-null and finite."""
    return is_finite(x) & is_finite(y)


def valid_points(points: DataFrame) -> DataFrame:
    """Rows usable by the clustering jobs: x and y non-null and finite.
    Repeated rows stay, and each counts."""
    return points.where(point_is_valid())


def point_rejects(points: DataFrame) -> DataFrame:
    """Rows that no clustering job may use: a coordinate that is NULL, NaN or
    infinite. All columns are kept unchanged."""
    return points.where(~F.coalesce(point_is_valid(), F.lit(False)))


def collect_centroids(centroids: DataFrame, x: str = "x", y: str = "y") -> list[Centroid]:
    """The k rows of a centroid table as a list ordered by cid.

    Fails on an empty set: there is nothing to assign to."""
    rows = centroids.select("cid", x, y).collect()
    if not rows:
        raise ValueError("the centroid table is empty")
    if any(r[1] is None or r[2] is None for r in rows):
        raise ValueError("a centroid has a NULL coordinate")
    return sorted((int(r[0]), float(r[1]), float(r[2])) for r in rows)


def centroids_frame(spark: SparkSession, centroids: Sequence[Centroid]) -> DataFrame:
    """A centroid list as a (cid, cx, cy) DataFrame."""
    return spark.createDataFrame([(int(c), float(x), float(y)) for c, x, y in centroids], CENTROID_SCHEMA)


def point_distances(points: DataFrame, centroids: Sequence[Centroid], keep: Sequence[str] = ("point_id",)) -> DataFrame:
    """One row per point and centroid: the kept columns, cid and the
    Euclidean distance. Built by exploding a per-row array of k distances,
    so the k-fold output is produced inside each task without a join."""
    ids, dists = distances_to_all(centroids)
    pairs = points.select(*keep, F.posexplode(dists).alias("_pos", "distance"))
    return pairs.select(*keep, F.element_at(F.lit(ids), F.col("_pos") + 1).alias("cid"), "distance")


def assign_nearest(points: DataFrame, centroids: Sequence[Centroid], with_distance: bool = False) -> DataFrame:
    """Adds ``cid``, the nearest centroid (smallest distance, then smallest
    cid), and optionally ``distance``. Every input row keeps its row."""
    cid, dist = nearest(centroids)
    out = points.withColumn("cid", cid)
    return out.withColumn("distance", dist) if with_distance else out


def cluster_means(assigned: DataFrame) -> DataFrame:
    """Mean of each cluster as (cid, cx, cy). An empty cluster has no row."""
    return assigned.groupBy("cid").agg(F.avg("x").alias("cx"), F.avg("y").alias("cy"))


def cluster_partials(assigned: DataFrame, by: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Mergeable summaries per group and cid: (…, cid, sum_x, sum_y, n)."""
    return (assigned.groupBy(*by, "cid")
            .agg(F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"), F.count("*").alias("n")))


def merge_partials(partials: DataFrame) -> DataFrame:
    """New centroids from summaries: total sums over total counts (never a
    mean of means)."""
    return (partials.groupBy("cid")
            .agg((F.sum("sum_x") / F.sum("n")).alias("cx"), (F.sum("sum_y") / F.sum("n")).alias("cy")))


def cluster_sizes(assigned: DataFrame, centroids: DataFrame) -> DataFrame:
    """Points per centroid, listing every centroid of ``centroids`` (a small
    table of k rows) with 0 when it attracted none."""
    counts = assigned.groupBy("cid").agg(F.count("*").alias("n"))
    return (centroids.select("cid").join(counts, "cid", "left")
            .select("cid", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def lloyd_statistics(points: DataFrame, centroids: Sequence[Centroid]) -> list[tuple[int, float, float, int, float]]:
    """One pass of Lloyd's algorithm: per cid of the nearest centroid, the
    mean point, the count and the sum of squared distances. Returns k rows
    to the driver: (cid, cx, cy, n, cost)."""
    cid, sq = nearest_with_squared(centroids)
    rows = (points.select("x", "y", cid.alias("cid"), sq.alias("_sq"))
            .groupBy("cid")
            .agg(F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.count("*").alias("n"), F.sum("_sq").alias("cost"))
            .collect())
    return sorted((int(r["cid"]), float(r["cx"]), float(r["cy"]), int(r["n"]), float(r["cost"])) for r in rows)
