"""Hold-out folds and bounded training samples, both decided by the id alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the row's id falls into ``fold`` of ``folds`` (crc32 of the id as text)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """All rows when there are at most ``most``, else about ``most`` of them,
    picked by a hash of ``key`` so that reruns agree."""
    n = df.count()
    if n <= most:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < int(1e6 * most / n))
