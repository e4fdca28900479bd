"""BPE encoding through a lexicon of frequent words, and decoding.

The corpus's most frequent words are compiled into a minimal acyclic
transducer: words share their endings as well as their beginnings, and the
path of a word adds up to its number, which leads to its token ids. The
compiled arrays are one file that every Python worker maps into memory. Words
outside the lexicon are merged exactly, so the lexicon only affects speed.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.pieces import (BATCH_BYTES, Vocabulary, distinct_pieces, encode_texts, flatten, gather,
                                 merge_pieces, read_tokenizer, vocabulary)
from lodestar.llm.token_files import tokenizer_path
from lodestar.llm.words import batches_by_bytes
from lodestar.sources.storage import new_run_dir, stored, write_bytes
from lodestar.sources.tables import load_table

LEXICON_WORDS = 50_000
LONGEST_WORD = 32


def frequent_words(documents: DataFrame, most: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent words of all texts, at most ``most``, in ascending order.

    A task counts every word it reads and reports its ``most`` most frequent
    ones. The least count that ``most`` words reach is found first, and only words
    that reach it are sent to the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"word": pa.array([], pa.large_binary()), "n": pa.array([], pa.int64())})
        for batch in batches:
            for start, end in batches_by_bytes(batch.column(0), BATCH_BYTES):
                pieces, at, _ = distinct_pieces(batch.column(0).slice(start, end - start))
                new = pa.table({"word": pieces, "n": np.bincount(at, minlength=len(pieces))})
                new = new.filter(pc.less_equal(pc.binary_length(new["word"]), LONGEST_WORD))
                held = (pa.concat_tables([held, new]).group_by("word").aggregate([("n", "sum")])
                        .rename_columns(["word", "n"]))
                if len(held) > 8 * most:  # keep the summary bounded; rare words go first
                    held = held.take(pc.select_k_unstable(held, 4 * most, [("n", "descending")]))
        if len(held):
            yield from (held.take(pc.select_k_unstable(held, min(most, len(held)), [("n", "descending")]))
                        .cast(pa.schema({"word": pa.binary(), "n": pa.int64()})).to_batches())

    counted = (documents.select("text").mapInArrow(count, "word binary, n long")
               .groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"))
    counted = stored(counted, "word-counts")
    through = F.sum("words").over(Window.orderBy(F.desc("n")))  # one row for each count that occurs
    least = (counted.groupBy("n").agg(F.count("*").alias("words")).withColumn("through", through)
             .where(F.col("through") <= most).agg(F.min("n")).first()[0])
    return sorted(bytes(r["word"]) for r in counted.where(F.col("n") >= least).collect()) if least else []


class Lexicon:
    """A minimal acyclic transducer from words to token ids.

    Transitions are sorted by (state, byte). ``skipped`` of a transition is the
    number of words that sort before every word taking it from its state, so the
    sum along a path is the word's rank in the lexicon."""

    def __init__(self, keys, targets, skipped, final, ids, offsets):
        self.keys, self.targets, self.skipped, self.final = keys, targets, skipped, final
        self.ids, self.offsets = ids, offsets

    @classmethod
    def build(cls, words: list[bytes], encode: Callable[[bytes], list[int]]) -> Lexicon:
        """Compile ascending distinct words with their ids."""
        known: dict[tuple, int] = {}  # a state's outcome -> its number
        states: list[tuple[bool, tuple]] = []
        counts: list[int] = []
        path: list[list] = [[False, []]]  # states of the latest word, still open: final, transitions

        def close(depth: int) -> None:
            while len(path) > depth:
                final, moves = path.pop()
                outcome = (final, tuple(moves))
                if outcome not in known:
                    known[outcome] = len(states)
                    states.append(outcome)
                    counts.append(final + sum(counts[t] for _, t in moves))
                if path:
                    path[-1][1][-1] = (path[-1][1][-1][0], known[outcome])

        before = b""
        for word in words:
            same = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
            close(same + 1)
            for byte in word[same:]:
                path[-1][1].append((byte, -1))
                path.append([False, []])
            path[-1][0] = True
            before = word
        close(0)

        keys, targets, skipped = [], [], []
        root = len(states) - 1
        for i, (final, moves) in enumerate(states):
            seen = int(final)
            for byte, target in moves:
                keys.append((root - i) * 256 + byte)
                targets.append(root - target)
                skipped.append(seen)
                seen += counts[target]
        order = np.argsort(np.array(keys, dtype=np.int64))
        as_array = lambda x: np.array(x, dtype=np.uint32)
        return cls(as_array(keys)[order], as_array(targets)[order], as_array(skipped)[order],
                   as_array([final for final, _ in states][::-1]), *map(as_array, flatten([encode(w) for w in words])))

    def to_bytes(self) -> bytes:
        parts = [self.keys, self.targets, self.skipped, self.final, self.ids, self.offsets]
        out = io.BytesIO()
        np.save(out, np.concatenate([np.array([len(p) for p in parts], dtype=np.uint32), *parts]))
        return out.getvalue()

    @classmethod
    def mapped(cls, path: str) -> Lexicon:
        """The lexicon in a file of ``to_bytes``, mapped and not copied."""
        whole = np.load(path, mmap_mode="r")
        ends = 6 + np.cumsum(np.asarray(whole[:6], dtype=np.int64))
        return cls(*(whole[a:b] for a, b in zip([6, *ends[:-1]], ends)))

    def find(self, words: pa.Array) -> np.ndarray:
        """The rank of each word (large_binary) in the lexicon, -1 for others."""
        rank = np.full(len(words), -1, dtype=np.int64)
        if not len(words) or not len(self.keys):
            return rank
        ends = np.frombuffer(words.buffers()[1], dtype=np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2], dtype=np.uint8)
        lengths = np.diff(ends)
        live = np.flatnonzero(lengths <= LONGEST_WORD)
        state, total = np.zeros(len(live), dtype=np.int64), np.zeros(len(live), dtype=np.int64)
        for step in range(LONGEST_WORD + 1):
            done = lengths[live] == step
            hit = done & (self.final[state] == 1)
            rank[live[hit]] = total[hit]
            live, state, total = live[~done], state[~done], total[~done]
            if not len(live):
                break
            key = state * 256 + data[ends[live] + step]
            at = np.minimum(np.searchsorted(self.keys, key.astype(np.uint32)), len(self.keys) - 1)
            there = self.keys[at] == key
            live, at = live[there], at[there]
            state, total = self.targets[at].astype(np.int64), total[there] + self.skipped[at]
        return rank

    def encoder(self, words: Vocabulary) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """An encoder of distinct pieces: known ones by the transducer, the
        others by merging."""
        merge = merge_pieces(words)

        def encode(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            rank = self.find(pieces)
            new = rank < 0
            more, more_ends = merge(pieces.filter(pa.array(new)))
            ids = np.concatenate([self.ids, more])
            offsets = np.concatenate([self.offsets[:-1].astype(np.int64), more_ends + len(self.ids)])
            rank[new] = len(self.offsets) - 1 + np.arange(new.sum())
            return gather(ids, offsets, rank)
        return encode


def share_lexicon(spark: SparkSession, lexicon: Lexicon) -> str:
    """Put the lexicon where every worker finds it as a local file of the
    returned name."""
    path = f"{new_run_dir(spark, 'lexicon')}.npy"
    write_bytes(spark, path, lexicon.to_bytes())
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]


def encode_and_decode(documents: DataFrame, tokenizer: str, most: int = LEXICON_WORDS) -> DataFrame:
    """The documents with ``tokens`` (their ids) and ``decoded`` (the text that
    these ids spell) in place of columns of these names.

    A null text is encoded as an empty one: no ids and an empty decoded text.
    An empty table gives an empty result. Every other column is kept."""
    kept = documents.drop("tokens", "decoded")
    names = kept.columns

    def attach(batch: pa.RecordBatch, ids: np.ndarray, offsets: np.ndarray, decoded: list[bytes]) -> dict:
        return {**{name: batch.column(name) for name in names},
                "tokens": pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32)),
                "decoded": pa.array(decoded, pa.binary()).cast(pa.string())}

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return _map_tokens(kept, tokenizer, most, attach, f"{schema}, tokens array<int>, decoded string")


def token_digests(documents: DataFrame, tokenizer: str, most: int = LEXICON_WORDS) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of each document's ids, as
    little-endian unsigned 32-bit integers, and of its decoded text in UTF-8."""
    def digest(batch: pa.RecordBatch, ids: np.ndarray, offsets: np.ndarray, decoded: list[bytes]) -> dict:
        ids = ids.astype("<u4", copy=False)
        return {"doc_id": batch.column("doc_id"), "n_tokens": np.diff(offsets),
                "ids_sha256": [hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])],
                "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in decoded]}

    kind = documents.schema["doc_id"].dataType.simpleString()
    return _map_tokens(documents.select("doc_id", "text"), tokenizer, most, digest,
                       f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _map_tokens(documents: DataFrame, tokenizer: str, most: int, make: Callable[..., dict], schema: str) -> DataFrame:
    """``make`` of each batch with its ids, their offsets and the decoded texts."""
    spark = documents.sparkSession
    spec = read_tokenizer(spark, tokenizer)
    name = share_lexicon(spark, Lexicon.build(frequent_words(documents, most), vocabulary(spec).merge))
    shared = spark.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(shared.value)
        pieces = Lexicon.mapped(SparkFiles.get(name)).encoder(words)
        for batch in batches:
            for start, end in batches_by_bytes(batch.column("text"), BATCH_BYTES):
                rows = batch.slice(start, end - start)
                ids, offsets = encode_texts(rows.column("text"), pieces)
                yield pa.RecordBatch.from_pydict(make(rows, ids, offsets, words.decode(ids, offsets)))

    return documents.mapInArrow(encode, schema)


def token_digests_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``token_digests`` of the ``documents`` table."""
    return token_digests(load_table(spark, tables_dir, "documents"), tokenizer_path())


def reencoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with their token ids and the text decoded from them."""
    return encode_and_decode(docs, tokenizer_path())
