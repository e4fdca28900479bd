"""Structured Streaming building blocks: table sources and restart-safe sinks.

Sources read a table's files as a stream (``readStream``), so new files
dropped into the folder are picked up by later triggers. Progress is kept in
a checkpoint folder, so a stopped query resumes at the first unprocessed
file.

Sinks are exactly-once:

- appends use Spark's file sink, whose commit log lists the files of every
  finished micro-batch; readers see committed files only;
- running aggregates run in ``update`` mode: each micro-batch writes the
  groups it changed into its own ``batch_id=<n>`` folder, replacing that
  folder if the batch is replayed after a failure. The current table is the
  newest row of every group. After every few batches these rows are folded
  into one snapshot, and readers take the snapshot and the batches after it.
  An empty marker file makes a snapshot valid, so a stop while it is written
  loses nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.sources.storage import create_marker, is_file, list_names

BATCHES_BETWEEN_SNAPSHOTS = 10


def table_stream(spark: SparkSession, table_file: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table ``table_file`` (a file or folder named
    ``<name>.parquet``) and any later file ``<name>-<number>.parquet`` in its
    folder, read as a stream with the table's own schema."""
    folder, name = os.path.split(table_file.rstrip("/"))
    schema = spark.read.parquet(table_file).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if name.endswith(".parquet") and is_file(spark, table_file):
        stem = name[: -len(".parquet")]
        return reader.option("pathGlobFilter", f"{stem}{{,[-.0-9]*}}.parquet").parquet(folder)
    return reader.parquet(table_file)


def append_to_table(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the stream's rows to the Parquet table at ``path``."""
    writer = (stream.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _snapshot(spark: SparkSession, path: str) -> tuple[int, str]:
    """(last batch, folder) of the newest snapshot; -1 and no folder before the first."""
    marks = (name.removesuffix(".done").partition("@") for name in list_names(spark, f"{path}_folded") if name.endswith(".done"))
    return max(((int(batch), f"{path}_folded/{folder}") for batch, _, folder in marks), default=(-1, ""))


def unfolded_batches(spark: SparkSession, path: str) -> list[str]:
    """Folders of the micro-batches after the newest snapshot."""
    last, _ = _snapshot(spark, path)
    return [f"{path}/{name}" for name in list_names(spark, path)
            if name.startswith("batch_id=") and int(name.partition("=")[2]) > last]


def upsert_updates(stream: DataFrame, path: str, checkpoint: str, keys: Sequence[str], available_now: bool = True,
                   fold_after: int = BATCHES_BETWEEN_SNAPSHOTS) -> StreamingQuery:
    """Write the groups that each micro-batch of an aggregating stream
    changes under ``path/batch_id=<n>``, and a snapshot of all groups under
    ``path_folded`` after every ``fold_after`` batches; see :func:`current_rows`."""
    values = [c for c in stream.columns if c not in keys]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if len(unfolded_batches(spark, path)) >= fold_after:
            folder = uuid.uuid4().hex[:16]
            current_rows(spark, path, keys, values).write.parquet(f"{path}_folded/{folder}")
            create_marker(spark, f"{path}_folded/{batch_id}@{folder}.done")

    writer = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest row of every group written by :func:`upsert_updates`.

    A group is written again by every batch that changes it; its newest row
    holds the running values. The reduction is a grouped ``max_by``, which
    Spark combines inside each task first."""
    last, folded = _snapshot(spark, path)
    batches = unfolded_batches(spark, path)
    columns = [*keys, *values, "batch_id"]
    parts = []
    if folded:
        parts.append(spark.read.parquet(folded).withColumn("batch_id", F.lit(last)).select(*columns))
    if batches or not parts:
        parts.append(spark.read.option("basePath", path).parquet(*(batches or [path])).select(*columns))
    updates = parts[0].unionByName(parts[-1]) if len(parts) > 1 else parts[0]
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return updates.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for queries started with an available-now trigger."""
    for q in queries:
        q.awaitTermination()
