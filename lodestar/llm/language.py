"""Language identification by naive Bayes over hashed character n-grams.

Texts are lower-cased and every run of other characters than letters acts as a
word boundary. The n-grams of one to three characters are hashed into a fixed
number of buckets; a matrix of log-probabilities, buckets by languages, is
broadcast, and each Arrow batch is scored with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.samples import bounded_sample, in_fold
from lodestar.llm.words import batches_by_bytes, text_bytes
from lodestar.sources.tables import load_table

ORDERS = (1, 2, 3)
BUCKET_BITS = 16
TRAINING_DOCUMENTS = 20_000
UNKNOWN = "und"
LEAST_SCORE = 0.5
PIECE_BYTES = 1 << 20
BLOCK = 1 << 16  # n-grams whose log-probabilities are held at once


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points of all texts, 0 for what is no letter and around
    each text, and the offsets of the texts."""
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    lower = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    padded = pc.binary_join_element_wise(space, lower, space, nothing)
    data, offsets = text_bytes(padded)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    return np.where(_letters()[codes], codes, np.uint32(0)), before[offsets]


def _ngram_buckets(codes: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram that starts at each character, and whether it lies
    within its text and holds a letter."""
    key = np.full(len(codes), order, dtype=np.uint32)
    some = np.zeros(len(codes), dtype=bool)
    for i in range(order):
        char = np.concatenate([codes[i:], np.zeros(i, dtype=np.uint32)])
        key = (key ^ char) * np.uint32(0x9E3779B1)
        key ^= key >> np.uint32(15)
        some |= char > 0
    for i in range(1, order):
        some[offsets[1:] - i] = False
    return (key * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS), some


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of buckets by languages, and of the languages."""
    languages: list[str]
    buckets: np.ndarray
    priors: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Most likely language and its posterior probability, for each text."""
        codes, offsets = _characters(texts)
        total = np.tile(self.priors, (len(texts), 1))
        for order in ORDERS:
            buckets, valid = _ngram_buckets(codes, offsets, order)
            buckets = np.where(valid, buckets, np.uint32(len(self.buckets) - 1))
            for start in range(0, len(buckets), BLOCK):
                end = min(start + BLOCK, len(buckets))
                first, last = np.searchsorted(offsets, start, side="right") - 1, np.searchsorted(offsets, end)
                total[first:last] += np.add.reduceat(self.buckets[buckets[start:end]], np.maximum(offsets[first:last] - start, 0),
                                                     axis=0, dtype=np.float64)
        total -= total.max(axis=1, keepdims=True)
        odds = np.exp(total)
        known = np.maximum.reduceat(codes, offsets[:-1]) > 0
        best = odds.argmax(axis=1)
        score = np.where(known, 1 / odds.sum(axis=1), 0.0)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], score


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, bucket, n) of one task's labelled texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for lang in set(langs):
            texts = batch.column("text").filter(pa.array(langs == lang))
            total = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, dtype=np.int64))
            for start, end in batches_by_bytes(texts, PIECE_BYTES):
                codes, offsets = _characters(texts.slice(start, end - start))
                for order in ORDERS:
                    buckets, valid = _ngram_buckets(codes, offsets, order)
                    total += np.bincount(buckets[valid], minlength=len(total))
    for lang, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()),
                                          "bucket": seen.astype(np.int32), "n": total[seen]})


def train_language_model(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit the model to (doc_id, text, lang) rows with a language, at most
    about ``most`` of them. The counts brought to the driver are languages
    times buckets, whatever the number of documents."""
    sample = bounded_sample(labelled.where("lang IS NOT NULL AND text IS NOT NULL"), "doc_id", most)
    rows = (sample.select("lang", "text").mapInArrow(_count_ngrams, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(rows["lang"].unique())
    counts = np.full((1 << BUCKET_BITS, max(1, len(languages))), 0.5)
    np.add.at(counts, (rows["bucket"].to_numpy(dtype=np.int64),
                       np.searchsorted(languages, rows["lang"].to_numpy(dtype=object)) if languages else np.zeros(0, int)),
              rows["n"].to_numpy(dtype=float))
    logs = np.log(counts) - np.log(counts.sum(axis=0))
    none = np.zeros((1, logs.shape[1]))  # the last row stands for no n-gram
    return LanguageModel(languages or [UNKNOWN], np.vstack([logs, none]).astype(np.float32),
                         np.full(logs.shape[1], -np.log(logs.shape[1])))


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for each document: the likeliest language and
    its posterior probability. A null text or one without a letter is ``und``
    with score 0. Only doc_id and text are read."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for start, end in batches_by_bytes(texts, PIECE_BYTES):
                langs, scores = shared.value.predict(texts.slice(start, end - start))
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(start, end - start),
                                                  "lang_pred": pa.array(langs, pa.string()), "score": scores})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): a quarter of the documents is held
    out, and the model learns from the others."""
    documents = load_table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = train_language_model(documents.where(~held_out))
    return predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def with_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those whose text has no letter or no likely language."""
    model = spark.sparkContext.broadcast(train_language_model(docs.where(~in_fold("doc_id", 4, 2))))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in batches_by_bytes(batch.column("text"), PIECE_BYTES):
                rows = batch.slice(start, end - start)
                langs, scores = model.value.predict(rows.column("text"))
                yield rows.filter(pa.array((np.array(langs) != UNKNOWN) & (scores >= LEAST_SCORE)))

    return docs.mapInArrow(keep, docs.schema)
