"""Phrases of words that stand together more often than apart.

Frequent phrases are found by partitioning. Documents are dealt into shards, and
each shard is mined completely with its share of the support: a phrase that is
frequent over all shards reaches that share in at least one of them. The phrases
found in any shard are then counted exactly over all texts.

Mining goes from words to longer phrases, whose shorter parts have to be among the
phrases found so far. It works on 64-bit hashes, which Spark adds up for all shards
at once, so no task holds a shard. A collision can only add a candidate. What was
found is kept as a bitmap of fixed size; where it lets others through, their exact
counts sort them out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.words import BASE, batches_by_bytes, mix, text_bytes
from lodestar.operators.ranking import top_per_group
from lodestar.sources.storage import stored
from lodestar.sources.tables import load_table

LONGEST = 4
LEAST_COUNT = 30
FIRST_PHRASES = 2000
SHARD_BITS = 2  # more shards lower the support of each until it prunes nothing
FILTER_BITS = 26
UNKNOWN = "und"

_BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", dtype=np.uint8))
_GAPS = _BREAKS | np.isin(np.arange(256), np.frombuffer(b" \t", dtype=np.uint8))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _among(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether the bits of these hashes are set. Their first bits name the bit."""
    bit = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7) & 1).astype(bool)


class Words:
    """The words of many texts: their bytes, each word followed by one space."""

    def __init__(self, texts: pa.Array):
        line_end, nothing = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
        ended = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), nothing, line_end)
        data, offsets = text_bytes(ended)
        gap = _GAPS[data]
        after = gap.copy()  # the first character after a word
        after[1:] &= ~gap[:-1]
        after[:1] = False
        ends = np.flatnonzero(after)
        self.bytes = np.where(gap, np.uint8(32), _LOWER[data])[~gap | after]
        self.starts = np.concatenate([[0], np.flatnonzero(self.bytes == 32) + 1])
        self.piece = np.cumsum(_BREAKS[data])[ends] - _BREAKS[data[ends]]
        self.text = np.searchsorted(offsets, ends, side="right") - 1

    def phrases(self, length: int) -> np.ndarray:
        """Where a phrase of so many words starts: it lies within one piece."""
        piece = self.piece
        return np.flatnonzero(piece[:max(0, len(piece) - length + 1)] == piece[length - 1:])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        if not len(self.text):
            return np.zeros(0, dtype=np.uint64)
        lengths = np.diff(self.starts)
        powers = np.cumprod(np.full(int(lengths.max()), BASE, dtype=np.uint64))
        weighted = powers[np.arange(len(self.bytes)) - np.repeat(self.starts[:-1], lengths)]
        weighted *= self.bytes
        return mix(np.add.reduceat(weighted, self.starts[:-1]))

    def candidates(self, seed: np.ndarray, found: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, starts, hashes) of the phrases of each length whose shorter parts
        are in the bitmap ``found``. ``seed`` has a value for each text; equal phrases
        of texts with other values differ."""
        words = self.hashes()
        total = seed[self.text]
        known = np.ones(len(words) + 1, dtype=bool)
        for length in range(1, LONGEST + 1):
            total = total[:max(0, len(words) - length + 1)] * BASE + words[length - 1:]
            at = self.phrases(length)
            at = at[known[at] & known[at + 1]]
            keys = mix(total[at])
            yield length, at, keys
            known[:] = False
            known[at[_among(keys, found)]] = True

    def spell(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases that start at these words, their words joined by spaces."""
        begins, ends = self.starts[at], self.starts[at + length] - 1
        sizes = ends - begins
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        spelled = self.bytes[np.repeat(begins - offsets[:-1], sizes) + np.arange(offsets[-1])]
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(spelled)])


def _local_counts(length: int, found: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(key, n) of the phrases of one length in (text, language, shard) rows. The
    last bits of a key are its shard."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in batches_by_bytes(batch.column("text")):
                rows = batch.slice(start, end - start)
                words = Words(rows.column("text"))
                seed = rows.column("language").to_numpy().view(np.uint64)
                _, at, keys = next(islice(words.candidates(seed, found.value), length - 1, None))
                shards = rows.column("shard").to_numpy().astype(np.uint64)[words.text[at]]
                keys, n = np.unique(keys >> np.uint64(SHARD_BITS) << np.uint64(SHARD_BITS) | shards, return_counts=True)
                yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": n})
    return count


def mine_shards(documents: DataFrame, support: int) -> np.ndarray:
    """A bitmap of the phrases that reach their part of ``support`` in some shard of
    the (text, lang, shard, n_words) rows."""
    context = documents.sparkSession.sparkContext
    sizes = dict(documents.groupBy("shard").agg(F.sum("n_words")).collect())  # one row for each shard
    total = max(1, sum(sizes.values()))
    least = F.array(*[F.lit(max(1, -(-support * sizes.get(s, 0) // total))) for s in range(1 << SHARD_BITS)])
    texts = documents.select("text", F.xxhash64("lang").alias("language"), "shard")
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bitmap = np.zeros((1 << FILTER_BITS - 15, 4096), dtype=np.uint8)
    for length in range(1, LONGEST + 1):
        local = (texts.mapInArrow(_local_counts(length, context.broadcast(bitmap.ravel())), "key long, n long")
                 .groupBy("key").agg(F.sum("n").alias("n"))
                 .where(F.col("n") >= F.get(least, F.col("key").bitwiseAND((1 << SHARD_BITS) - 1).cast("int"))))
        parts = (local.groupBy(F.shiftright(bit, 15).alias("part"))
                 .agg(F.bitmap_construct_agg(bit.bitwiseAND(32767)).alias("bits")).toArrow())
        for part, bits in zip(parts.column("part").to_pylist(), parts.column("bits").to_pylist()):
            bitmap[part] |= np.frombuffer(bits, dtype=np.uint8)
    return bitmap.ravel()


def frequent_phrases(documents: DataFrame, support: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, f): every phrase of one to four words that occurs at least
    ``support`` times in the (text, lang, shard, n_words) rows of a language."""
    shared = documents.sparkSession.sparkContext.broadcast(mine_shards(documents, support))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in batches_by_bytes(batch.column("text")):
                rows = batch.slice(start, end - start)
                words = Words(rows.column("text"))
                seed = rows.column("language").to_numpy().view(np.uint64)
                for length, at, keys in words.candidates(seed, shared.value):
                    at = at[_among(keys, shared.value)]
                    found = pa.table({"lang": rows.column("lang").take(pa.array(words.text[at])), "phrase": words.spell(at, length)})
                    counted = found.group_by(["lang", "phrase"]).aggregate([([], "count_all")])
                    yield from (counted.rename_columns(["lang", "phrase", "n"])
                                .cast(pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])).to_batches())

    return (documents.select("text", "lang", F.xxhash64("lang").alias("language"))
            .mapInArrow(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("f")).where(F.col("f") >= support))


def _part(words: str, first, length) -> F.Column:
    return F.array_join(F.slice(words, first, length), " ")


def collocations(documents: DataFrame, support: int = LEAST_COUNT, first: int = FIRST_PHRASES) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``first`` phrases of each language
    by score, then by count, then in byte order.

    A-Z are lower-cased. Punctuation and line breaks part a text into pieces, spaces
    and tabs part these into words, and phrases of two to four words lie within a
    piece. A phrase that occurs ``a`` times, cut in two parts that occur ``l`` and
    ``r`` times, scores 2,000,000 a / (l + r), rounded down; its lowest-scoring cut
    counts, the earliest of equal ones. ``n`` is the number of the language's words.
    Phrases that mostly occur inside a longer frequent one are left out.

    A null language is ``und``; null and empty texts have no words. Each of several
    rows with one doc_id counts, and other columns are ignored. An empty table gives
    an empty result."""
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(1 << SHARD_BITS)).cast("int")
    documents = documents.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), shard.alias("shard"),
                                 F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09.,;:!?\x0A-\x0D]+")), F.lit(0)).alias("n_words"))
    frequent = stored(frequent_phrases(documents, support), "frequent-phrases")
    candidates = (frequent.select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
                  .withColumn("length", F.size("words")).where("length > 1"))

    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part("words", 1, F.col("cut")).alias("left"),
                       _part("words", F.col("cut") + 1, F.col("length")).alias("right"))
    score = F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + r)")
    scored = (cuts.join(frequent.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
              .join(frequent.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")))

    # Every shorter phrase inside a candidate, with the count of the commonest such one.
    inner = candidates.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    inner = (inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
             .groupBy("lang", _part("words", F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where("longer IS NULL OR 5 * CAST(longer AS DECIMAL(19, 0)) < 4 * CAST(a AS DECIMAL(19, 0))"))

    totals = documents.groupBy("lang").agg(F.sum("n_words").alias("n"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    ranked = top_per_group(kept.select("lang", "phrase", "a", "best.*"), ["lang"], order, first)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``collocations`` of the ``documents`` table."""
    return collocations(load_table(spark, tables_dir, "documents"))
