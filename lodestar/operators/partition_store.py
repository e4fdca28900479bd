"""A graph stored by partition: each page's links within its partition and beyond it.

The table has one folder for each label, so a job on one partition reads that folder
alone. Rows are dealt by label before they are written; adaptive execution spreads a
large partition over several tasks, and so over several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.joins import skew_split_join
from lodestar.sources.storage import stored

STORE_SCHEMA = "vertex_id bigint, inner_neighbors array<bigint>, outer_neighbors array<bigint>, label bigint"


def split_neighbors(adjacency: DataFrame, labels: DataFrame, hot_threshold: int | None = None) -> DataFrame:
    """(label, vertex_id, inner_neighbors, outer_neighbors), one row for each
    (vertex_id, neighbors) row: the neighbours with the page's label and the others,
    both in the row's order. ``labels`` has one (vertex_id, label) row a page. Pages
    without a label are a partition of their own; null neighbours are left out."""
    labels = labels.where("label IS NOT NULL").select("vertex_id", "label")
    # Stored, the row numbers stay the same if a task has to run again.
    rows = stored(adjacency.select("vertex_id", "neighbors", F.monotonically_increasing_id().alias("row")), "adjacency-rows")
    heads = skew_split_join(rows.select("row", "vertex_id"), labels, "vertex_id", "left", hot_threshold)
    links = rows.select("row", F.posexplode("neighbors").alias("place", "dst")).where("dst IS NOT NULL")
    ends = (skew_split_join(links, labels.toDF("dst", "dst_label"), "dst", "left", hot_threshold)
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "dst", "dst_label"))).alias("ends")))

    def neighbors(inner: bool) -> Column:
        chosen = F.filter("ends", lambda end: end["dst_label"].eqNullSafe(F.col("label")) == F.lit(inner))
        return F.coalesce(F.transform(chosen, lambda end: end["dst"]), F.array().cast("array<bigint>"))

    return heads.join(ends, "row", "left").select("label", "vertex_id", neighbors(True).alias("inner_neighbors"),
                                                  neighbors(False).alias("outer_neighbors"))


def write_partitions(rows: DataFrame, path: str) -> None:
    """Write labelled rows to ``path`` with a folder for each label."""
    rows.hint("rebalance", F.col("label")).write.partitionBy("label").parquet(path)


def read_partitions(spark: SparkSession, path: str) -> DataFrame:
    """All rows that :func:`write_partitions` stored. A filter on ``label`` reads only
    the folders of the labels it allows."""
    return spark.read.schema(STORE_SCHEMA).parquet(path).select("label", "vertex_id", "inner_neighbors", "outer_neighbors")
