"""Toxicity scores by weak supervision.

Labelled documents suggest a lexicon: words, and patterns of word beginnings,
that toxic texts hold far more often than others. Each entry is a voter that
votes "toxic" on texts where it occurs. A generative label model estimates from
the votes alone how accurate every voter is, and discounts voters that vote
alike. A linear classifier is then trained on the posterior labels and scores
all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.samples import bounded_sample, in_fold
from lodestar.llm.words import BASE, batches_by_bytes, mix, text_bytes
from lodestar.sources.tables import load_table

TRAINING_DOCUMENTS = 10_000
ENTRIES = 4096
VOTERS = 512
BEGINNINGS = (4, 5, 6, 7, 8)
SAME_VOTES = 0.5  # correlation from which voters are discounted
PRECISE = 0.85
TRUSTED = 0.9  # expected accuracy of a voter before its votes are compared
SURPRISE = 12.0  # least log-likelihood ratio of a lexicon entry; e^12 exceeds the words tried
LEAST_SCORE = 0.7

_LETTER = np.zeros(256, dtype=np.uint8)  # lower-case letters, and any byte of other scripts, as they are
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def lexicon_entries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, however long, and of their beginnings, and the number
    of the text each stands in."""
    data, offsets = text_bytes(texts)
    letters = _LETTER[data]
    inside = letters > 0
    if not inside.any():
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    owner = np.searchsorted(offsets, np.flatnonzero(first), side="right") - 1
    codes, starts = letters[inside].astype(np.uint64) + np.uint64(2), np.flatnonzero(first[inside])
    lengths = np.diff(np.append(starts, len(codes)))
    # Letters are weighted by powers of an odd base that start anew at each word.
    powers = np.cumprod(np.full(int(lengths.max()), BASE, dtype=np.uint64))
    weighted = powers[np.arange(len(codes)) - np.repeat(starts, lengths)] * codes
    hashes, owners = [mix(np.add.reduceat(weighted, starts))], [owner]
    for length in BEGINNINGS:
        long = lengths >= length
        value = weighted[starts[long, None] + np.arange(length)].sum(axis=1, dtype=np.uint64)
        hashes.append(mix(value + np.uint64(1)))  # apart from the whole word of these letters
        owners.append(owner[long])
    return np.concatenate(hashes), np.concatenate(owners)


class Lexicon:
    """A sorted array of entry hashes with a quick test that most others fail."""

    def __init__(self, entries: np.ndarray):
        self.entries = np.sort(entries)
        self._maybe = np.zeros(1 << 20, dtype=bool)
        self._maybe[self.entries >> np.uint64(44)] = True

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text number, entry number) pairs, in ascending order."""
        hashes, owner = lexicon_entries(texts)
        some = self._maybe[hashes >> np.uint64(44)]
        hashes, owner = hashes[some], owner[some]
        at = np.minimum(np.searchsorted(self.entries, hashes), max(len(self.entries) - 1, 0))
        hit = self.entries[at] == hashes if len(self.entries) else np.zeros(len(at), dtype=bool)
        pairs = np.unique(owner[hit] * len(self.entries) + at[hit])
        return np.divmod(pairs, max(len(self.entries), 1))


def label_posteriors(votes: np.ndarray, prior: float, rounds: int = 15) -> np.ndarray:
    """Posterior probability of "toxic" for each row of (texts x voters) votes.

    Each round estimates how often every voter votes on toxic and on other
    texts, and how far voters still agree within the classes. A voter counts by
    the inverse of its correlation with all, so copies of a voter add nothing.
    A voter that doesn't vote abstains; only the silence of all is evidence."""
    votes = votes.astype(np.float64)
    silent, cast = ~votes.any(axis=1), votes.sum(axis=0)
    posterior = np.where(silent, 0.01, TRUSTED)
    for _ in range(rounds):
        toxic, other = posterior.sum(), (1 - posterior).sum()
        # As many votes again, of the expected accuracy, keep rare voters from drifting.
        on_toxic = (posterior @ votes + TRUSTED * cast + 0.5) / (2 * toxic + 1)
        on_other = ((1 - posterior) @ votes + (1 - TRUSTED) * cast + 0.05) / (2 * other + 1)
        silence = np.log((posterior @ silent + 0.5) / (toxic + 1)) - np.log(((1 - posterior) @ silent + 0.5) / (other + 1))
        left = votes - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_other)
        spread = np.sqrt((left ** 2).sum(axis=0)) + 1e-9
        correlation = np.clip((left.T @ left) / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum((correlation * (correlation > SAME_VOTES)).sum(axis=1), 1)
        logit = np.log(prior / (1 - prior)) + votes @ (weight * np.log(on_toxic / on_other)) + silent * silence
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def fit_linear(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, width: int,
               penalty: float = 1e-4, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on 0/1 features given as (row, column) pairs, with
    both classes of equal weight: weights and intercept."""
    weights, bias = np.zeros(width), 0.0
    share = np.where(target > 0.5, 0.5 / max((target > 0.5).sum(), 1), 0.5 / max((target <= 0.5).sum(), 1))
    moment, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, rounds + 1):
        logit = np.bincount(rows, weights[columns], minlength=len(target)) + bias
        error = share * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target)
        slope = np.append(np.bincount(columns, error[rows], minlength=width) + penalty * weights, error.sum())
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.05 * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon entries with their weights, and the intercept."""
    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        owner, entry = self.lexicon.found(texts)
        logit = np.bincount(owner, self.weights[entry], minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _suggested_entries(labelled: DataFrame, prior: float, most: int) -> np.ndarray:
    """Entries that toxic documents hold more often than chance explains, by a
    likelihood ratio against the share of toxic documents."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in batches_by_bytes(batch.column("text")):
                hashes, owner = lexicon_entries(batch.column("text").slice(start, end - start))
                order = np.lexsort((hashes, owner))
                hashes, owner = hashes[order], owner[order]
                new = np.ones(len(hashes), dtype=bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                is_toxic = batch.column("toxic").slice(start, end - start).to_numpy(zero_copy_only=False)[owner[new]]
                yield pa.RecordBatch.from_pydict({"entry": hashes[new].view(np.int64), "toxic": is_toxic.astype(np.int32)})

    clean = F.col("n") - F.col("toxic")
    surprise = (F.col("toxic") * F.log(F.col("toxic") / (F.col("n") * prior))
                + F.when(clean > 0, clean * F.log(clean / (F.col("n") * (1 - prior)))).otherwise(0))
    counts = (labelled.mapInArrow(distinct, "entry long, toxic int").groupBy("entry")
              .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
              .where((F.col("toxic") > F.col("n") * prior) & (surprise >= SURPRISE))
              .orderBy(F.desc(surprise), "entry").limit(most))
    return counts.toArrow().column("entry").to_numpy().view(np.uint64)


def train_toxicity_model(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit the model to (text, toxic) rows, whose number the caller bounds.
    Without toxic rows, every text gets a score near 0."""
    labelled = labelled.where("toxic IS NOT NULL").select("text", "toxic").persist()
    toxic, n = labelled.agg(F.sum("toxic"), F.count("*")).first()
    if not toxic:
        return ToxicityModel(Lexicon(np.zeros(0, dtype=np.uint64)), np.zeros(0), -5.0)
    lexicon = Lexicon(_suggested_entries(labelled, min(toxic / n, 0.99), ENTRIES))
    shared = labelled.sparkSession.sparkContext.broadcast(lexicon)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in batches_by_bytes(batch.column("text")):
                owner, entry = shared.value.found(batch.column("text").slice(start, end - start))
                ends = np.searchsorted(owner, np.arange(end - start + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "entries": pa.ListArray.from_arrays(ends, entry.astype(np.int32)),
                    "toxic": batch.column("toxic").slice(start, end - start).cast(pa.int32())})

    seen = labelled.mapInArrow(occurrences, "entries array<int>, toxic int").toArrow().combine_chunks()
    labelled.unpersist()
    lists, label = seen.column("entries").combine_chunks(), seen.column("toxic").to_numpy()
    rows = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
    entries = lists.flatten().to_numpy()

    # Voters: entries that speak for toxicity whenever they occur.
    on_toxic = np.bincount(entries, label[rows], minlength=len(lexicon.entries))
    on_all = np.bincount(entries, minlength=len(lexicon.entries))
    precise = np.flatnonzero(on_toxic / np.maximum(on_all + 1, 1) >= PRECISE)
    voters = precise[np.argsort(-on_toxic[precise], kind="stable")][:VOTERS]
    votes = np.zeros((n, len(lexicon.entries)), dtype=bool)
    votes[rows, entries] = True
    posterior = label_posteriors(votes[:, voters], toxic / n)
    weights, bias = fit_linear(rows, entries, posterior, len(lexicon.entries))
    return ToxicityModel(lexicon, weights, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of each document: how likely its text is toxic, 0 to 1.
    A null text scores as an empty one. Only doc_id and text are read; repeated rows
    get equal scores, and an empty table gives an empty result."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in batches_by_bytes(batch.column("text")):
                rows = batch.slice(start, end - start)
                yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "score": shared.value.score(rows.column("text"))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def training_rows(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of about ``most`` labelled documents. The chosen labels are
    few, so the texts stay where they are."""
    chosen = bounded_sample(labels.where(F.col(label).isNotNull()).select("doc_id", label).dropDuplicates(["doc_id"]), "doc_id", most)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", label)


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted): a third of the documents is held
    out, and the model learns from labels of the others."""
    documents, labels = (load_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = in_fold("doc_id", 3, 1)
    model = train_toxicity_model(training_rows(documents, labels.where(~held_out), "toxic", TRAINING_DOCUMENTS))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
