"""A join that keeps hot keys out of the shuffle.

When one key of the large side holds a large share of its rows, a shuffle
join sends all of them to one task. ``skew_split_join`` first finds the hot
keys (each above 1 / (HOT_SPLIT x shuffle partitions) of the rows, so there
are at most HOT_SPLIT x partitions of them), joins their rows by
broadcasting the matching rows of the small side, whose keys are unique, and
shuffles only the remaining rows, none of which can overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SPLIT = 8


def hot_keys(df: DataFrame, key: str, threshold: int | None = None) -> list:
    """Values of ``key`` holding more than ``threshold`` rows (by default
    1 / (HOT_SPLIT x shuffle partitions) of all rows). The list is bounded by
    the number of rows over the threshold."""
    if threshold is None:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        threshold = max(1, df.count() // (HOT_SPLIT * parts))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    return [r[key] for r in counts.where(F.col("_n") > threshold).select(key).collect()]


def skew_split_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                    threshold: int | None = None) -> DataFrame:
    """``big.join(small, key, how)`` for a ``small`` side with unique keys,
    with the hot keys of ``big`` joined by broadcast. ``how`` is ``inner`` or
    ``left``."""
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    hot = hot_keys(big, key, threshold)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    # At most one row per hot key: a bounded broadcast.
    hot_part = big.where(is_hot).join(F.broadcast(small.where(is_hot)), key, how)
    rest = big.where(~is_hot | F.col(key).isNull()).join(small.where(~is_hot), key, how)
    return hot_part.unionByName(rest)
