"""Tokenised corpora as Parquet files for selective reads.

One row per document, in ascending doc_id order: its id, its number of tokens
and its token list. Token ids are dictionary-encoded (a vocabulary is far
smaller than a corpus), counts and ids delta-encoded where no dictionary pays.
Row groups and pages are bounded, and the page index lets a reader fetch the
tokens of a few documents, or all counts without any token.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.pieces import BATCH_BYTES, encode_texts, merge_pieces, read_tokenizer, vocabulary
from lodestar.llm.words import batches_by_bytes
from lodestar.sources.storage import new_run_dir
from lodestar.sources.tables import load_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

WRITE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(1 << 20),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write (doc_id, n_tokens, tokens) of all documents to a new folder.

    Each document's ids end with ``end_id``; a null or empty text gives that id
    alone. Rows stand in ascending doc_id order over the part files by number, a
    null doc_id first; rows with the same doc_id are ordered by a hash of the text.
    Other columns are ignored, and an empty table gives files without rows."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge = merge_pieces(vocabulary(shared.value))
        for batch in batches:
            for start, end in batches_by_bytes(batch.column("text"), BATCH_BYTES):
                rows = batch.slice(start, end - start)
                ids, offsets = encode_texts(rows.column("text"), merge)
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n_tokens": np.diff(offsets),
                    "tokens": pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    (documents.select("doc_id", "text").orderBy("doc_id", F.xxhash64("text"))
     .mapInArrow(encode, f"doc_id {kind}, n_tokens long, tokens array<int>")
     .write.options(**WRITE_OPTIONS).parquet(path))


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """(file, row, doc_id, n_tokens, start): where each document's ids begin in
    the corpus read as one sequence. Reads counts only, no tokens."""
    rows = spark.read.parquet(path).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"), "doc_id", "n_tokens")
    # One row per file, so this window stays small. Names alone don't sort from part 100000 on.
    number = F.regexp_extract("file", r"^part-(\d+)", 1).try_cast("long")
    before = Window.orderBy(number, F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
             .select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("file").orderBy("row")
    return (rows.withColumn("through", F.sum("n_tokens").over(within)).join(files, "file")
            .select("file", "row", "doc_id", "n_tokens", (F.col("offset") + F.col("through") - F.col("n_tokens")).alias("start")))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """(file, row, ids_crc32): CRC-32 of each document's ids as little-endian
    unsigned 32-bit integers."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ids = tokens.values.to_numpy().astype("<u4", copy=False)
            ends = tokens.offsets.to_numpy()
            yield pa.RecordBatch.from_pydict({
                "file": batch.column("file"), "row": batch.column("row"),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())})

    return (spark.read.parquet(path)
            .select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"), "tokens")
            .mapInArrow(check, "file string, row long, ids_crc32 long"))


def tokenised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32), read back from token files of the
    ``documents`` table."""
    path = new_run_dir(spark, "token-files")
    write_token_files(load_table(spark, tables_dir, "documents"), path, tokenizer_path())
    return (token_positions(spark, path).join(token_checksums(spark, path), ["file", "row"])
            .select("doc_id", "start", "n_tokens", "ids_crc32"))
