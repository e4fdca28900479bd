"""Keeping an in-degree table current as crawled links are delivered.

The table is kept as parts. A part holds the counts of one delivery, a row for each
day and target, and is written in one pass over the delivered links, however many
days they cover. Nothing is rewritten then: the parts are merged on reading, and
folded into one part after every few deliveries.

Each count is stored under its delivery's name and its day (UTC), which records what
has been merged. If a day comes again in a delivery of the same name, the larger count
of each target holds: a rerun changes nothing, and a day that comes again with late
links grows to its new figures. Late links delivered without the rest of their day
have a delivery name of their own, and are added.

A ledger entry for each version lists its parts. Writing the entry is what makes a
delivery visible, so a run that stops halfway leaves the table as it was, and of two
concurrent runs one fails. Folded parts stay for readers of older versions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.timeparts import utc_day
from lodestar.sources.storage import list_names, new_run_dir, read_bytes, write_bytes
from lodestar.sources.tables import load_table

PART_SCHEMA = "delivery string, batch string, id bigint, in_degree bigint"
NULL_DAY_BATCH = "no-day"
MOST_PARTS = 8


def _parts(spark: SparkSession, table_dir: str) -> tuple[int, list[str]]:
    """The newest version of the table and its parts."""
    version = max((int(name) for name in list_names(spark, f"{table_dir}/_ledger") if name.isdigit()), default=0)
    return version, read_bytes(spark, f"{table_dir}/_ledger/{version}").decode().split() if version else []


def merged_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """(delivery, batch, id, in_degree): what was merged, by delivery and day."""
    _, parts = _parts(spark, table_dir)
    if not parts:
        return spark.createDataFrame([], PART_SCHEMA)
    rows = spark.read.schema(PART_SCHEMA).parquet(*[f"{table_dir}/{part}" for part in parts])
    return rows.groupBy("delivery", "batch", "id").agg(F.max("in_degree").alias("in_degree"))


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """(id, in_degree) of all merged links; a null target is a row too."""
    return merged_counts(spark, table_dir).groupBy("id").agg(F.sum("in_degree").alias("in_degree"))


def merge_links(spark: SparkSession, edges: DataFrame, table_dir: str, delivery: str = "daily",
                most_parts: int = MOST_PARTS) -> None:
    """Merge delivered (dst, seen_at) links into the table at ``table_dir``. Links
    without a time are one batch, like those of a day."""
    def write(rows: DataFrame) -> str:
        part = f"part-{uuid.uuid4().hex[:16]}"
        rows.write.parquet(f"{table_dir}/{part}")
        return part

    def publish(parts: list[str]) -> None:
        write_bytes(spark, f"{table_dir}/_ledger/{version + 1}", "\n".join(parts).encode())

    version, parts = _parts(spark, table_dir)
    batch = F.coalesce(utc_day("seen_at").cast("string"), F.lit(NULL_DAY_BATCH))
    publish([*parts, write(edges.groupBy(F.lit(delivery).alias("delivery"), batch.alias("batch"), F.col("dst").alias("id"))
                           .agg(F.count("*").alias("in_degree")))])
    if len(parts) >= most_parts:
        version += 1
        publish([write(merged_counts(spark, table_dir))])


def in_degree_upsert(spark: SparkSession, edges: DataFrame, table_dir: str, delivery: str = "daily") -> DataFrame:
    """Merge ``edges`` into the table at ``table_dir`` and return it as it is then,
    (id, in_degree)."""
    merge_links(spark, edges, table_dir, delivery)
    return current_table(spark, table_dir)


def in_degree_upsert_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """``in_degree_upsert`` over the tables in ``tables``, writing under a fresh folder
    of the shared checkpoint folder."""
    return in_degree_upsert(spark, load_table(spark, tables, "edges"), new_run_dir(spark, "in-degree-upsert"))


IN_DEGREE_UPSERT_SQL = "SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst"
