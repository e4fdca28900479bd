"""Ranks computed without moving all rows, or all of a large group, to one task.

A window ``row_number() OVER (ORDER BY ...)`` without a partition key sends
every row to a single task. Instead the rows are range-partitioned and
sorted by Spark's distributed sort, materialised, and numbered in two
passes: one counts the rows of each partition (one small row per partition),
the other adds the count of all earlier partitions to each row's position
inside its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_total_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` sorted by ``order`` with ``rank_col`` = 1, 2, 3, ... in that
    order. ``order`` must be a total order (ties broken by a key) for the
    rank to be well defined."""
    spark = df.sparkSession
    ordered = df.orderBy(*order).checkpoint(eager=True)
    pos = ordered.select("*", F.spark_partition_id().alias("_part"),
                         F.monotonically_increasing_id().alias("_row"))
    counts = sorted((r["_part"], r["n"]) for r in pos.groupBy("_part").agg(F.count("*").alias("n")).collect())
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _before bigint")
    # One row per partition: a small table with a known bound.
    ranked = pos.join(F.broadcast(offset_df), "_part")
    index_in_part = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_INDEX_BITS)
    return ranked.select(*df.columns, (F.col("_before") + index_in_part + 1).alias(rank_col))


def top_per_group(df: DataFrame, groups: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in a total order, with their place 1..n
    in ``rank_col``.

    A group may hold most of the rows. Every task therefore cuts its rows of a
    group to the first ``n`` before the shuffle: Spark's own group limit does so
    for a small ``n``. Beyond that limit's threshold, the groups are first dealt
    in as many parts as there are shuffle partitions and each part is cut."""
    conf = df.sparkSession.conf
    place = F.row_number()
    if n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        part = F.pmod(F.xxhash64(*df.columns), F.lit(int(conf.get("spark.sql.shuffle.partitions"))))
        parts = df.withColumn("_part", part)
        df = (parts.withColumn("_place", place.over(Window.partitionBy(*groups, "_part").orderBy(*order)))
              .where(F.col("_place") <= n).drop("_part", "_place"))
    return (df.withColumn(rank_col, place.over(Window.partitionBy(*groups).orderBy(*order)))
            .where(F.col(rank_col) <= n))
