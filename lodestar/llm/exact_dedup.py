"""Exact deduplication of documents, with frequent texts kept out of the shuffle.

Texts are compared by the SHA-256 of their form with each white-space run made
one space. A Misra-Gries pass finds digests that hold a notable share of all
rows; their exact counts and smallest ids are broadcast and resolved where the
rows are. Every other digest meets its copies in one shuffle of short rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.sources.storage import stored
from lodestar.sources.tables import load_table

COUNTERS = 1000


def text_digest(text: str = "text"):
    """SHA-256 of the text with each run of white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def _misra_gries(counters: int):
    """Per task: at most ``counters`` digests with lower bounds of their counts."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"digest": pa.array([], pa.binary()), "seen": pa.array([], pa.int64())})
        for batch in batches:
            new = pa.table({"digest": batch.column(0), "seen": pa.array([1] * len(batch), pa.int64())})
            held = pa.concat_tables([held, new]).group_by("digest").aggregate([("seen", "sum")]) \
                .rename_columns(["digest", "seen"]).sort_by([("seen", "descending")])
            if len(held) > counters:
                held = held.set_column(1, "seen", pc.subtract(held["seen"], held["seen"][counters]))
                held = held.filter(pc.greater(held["seen"], 0))
        yield from held.to_batches()
    return summarise


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """(digest, keep_id, group_size) of frequent digests, exactly counted.

    Every digest with at least 2 / (counters + 1) of all rows is among them,
    and there are never more than counters + 1, whatever the table's size."""
    least = digests.count() / (counters + 1)
    candidates = (digests.select("digest")
                  .mapInArrow(_misra_gries(counters), "digest binary, seen long")
                  .groupBy("digest").agg(F.sum("seen").alias("seen"))
                  .where(F.col("seen") >= F.lit(max(least, 2.0))).select("digest"))
    return (digests.join(F.broadcast(candidates), "digest")
            .groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))


def exact_copies(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per document.

    Of equal texts the row with the smallest doc_id stays. A null text equals
    an empty one. A repeated doc_id counts in ``group_size`` and shares one
    verdict. An empty table gives an empty result; other columns are ignored."""
    digests = stored(documents.select("doc_id", text_digest().alias("digest")), "text-digests")
    frequent = stored(frequent_digests(digests, counters), "frequent-texts")
    copies = Window.partitionBy("digest")
    rest = (digests.join(F.broadcast(frequent), "digest", "left_anti")
            .select("digest", "doc_id", F.min("doc_id").over(copies).alias("keep_id"),
                    F.count("*").over(copies).alias("group_size")))
    return (digests.join(F.broadcast(frequent), "digest").select(*rest.columns).unionByName(rest)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def copies_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``exact_copies`` of the ``documents`` table."""
    return exact_copies(load_table(spark, tables_dir, "documents"))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with one document of each group of equal texts."""
    dropped = exact_copies(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
