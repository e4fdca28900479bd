"""Typed input tables, one Parquet file or folder per table in a base folder.

Tables of the clustering and graph jobs:

- ``points``: point_id, batch_id, x, y, recorded_at
- ``point_lines``, ``adjacency_lines``, ``edge_lines``: file_name, line_no, line
- ``start_centroids``: cid, x, y
- ``seed_vertices``: vertex_id, seed_rank
- ``adjacency``: vertex_id, neighbors array<bigint>
- ``edges``: src, dst, seen_at
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def spread_small_input(df: DataFrame) -> DataFrame:
    """``df`` spread over all task slots when its scan has fewer partitions
    than slots (a small file is one split), so that row-wise work such as
    parsing runs in parallel. Inputs with many splits are left as they are."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df
