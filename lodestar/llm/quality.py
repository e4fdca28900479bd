"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad, judged by its own features, those of the lines next
to it, and the labels of these. Forward-backward gives each line's probability
of being good; weighted by line length they make the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.samples import in_fold
from lodestar.llm.toxicity import training_rows
from lodestar.llm.words import batches_by_bytes, text_bytes, word_hashes
from lodestar.sources.tables import load_table

TRAINING_DOCUMENTS = 4000
LEAST_SCORE = 0.7
PIECE = 64  # training cuts longer documents into pieces of so many lines


def _byte_classes() -> np.ndarray:
    """For each byte whether it counts as: letter, capital, digit, white space,
    sentence mark, other mark, bar."""
    table = np.zeros((7, 256), dtype=bool)
    table[0, 65:91] = table[0, 97:123] = table[0, 128:] = True
    table[1, 65:91] = True
    table[2, 48:58] = True
    table[3, [9, 10, 11, 12, 13, 32]] = True
    table[4, list(b".,;:'?-()\"")] = True
    table[5, 33:127] = True
    table[5] &= ~table[:5].any(axis=0)
    table[6, ord("|")] = True
    return table


_CLASSES = _byte_classes()


@dataclass(frozen=True)
class Lines:
    """Features of all lines of a batch, the length of each, and the offset of
    each text's first line (n + 1 values)."""
    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def line_features(texts: pa.Array) -> Lines:
    """Features of every line that holds more than white space."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.union1d(breaks[breaks < len(data)], offsets[:-1][np.diff(offsets) > 0]).astype(np.int64)
    if not len(starts):
        return Lines(np.zeros((0, 27)), np.zeros(0), np.zeros(len(texts) + 1, dtype=np.int64))
    counts = np.stack([np.add.reduceat(table[data], starts, dtype=np.int64) for table in _CLASSES], axis=1).astype(float)
    size = np.diff(np.append(starts, len(data)))

    words, line = word_hashes(data, np.append(starts, len(data)))
    same = np.concatenate([[False], (words[1:] == words[:-1]) & (line[1:] == line[:-1])])
    n_words = np.maximum(np.bincount(line, minlength=len(starts)), 1)
    repeated = np.bincount(line[same], minlength=len(starts)) / n_words

    letter, capital, digit, space, mark, other, bar = counts.T
    ink = np.maximum(size - space, 1)
    own = np.stack([np.minimum(other / n_words, 3), np.sqrt(other / ink), capital / np.maximum(letter, 1), np.sqrt(digit / ink),
                    bar / n_words, repeated, mark / ink, np.log1p(ink / n_words), np.log1p(n_words) / 5], axis=1)
    filled = size > space
    own, ink = own[filled], ink[filled]
    offsets = np.concatenate([[0], np.cumsum(filled)])[np.searchsorted(starts, offsets)]
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    some = np.diff(offsets) > 0
    first, last = offsets[:-1][some], offsets[1:][some] - 1
    before[first], after[last] = own[first], own[last]  # a line at the edge is its own neighbour
    return Lines(np.concatenate([own, before, after], axis=1), ink, offsets)


def _messages(good: np.ndarray, offsets: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds that the lines before each line, and those after it, add to its own."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = offsets[:-1][order], lengths[order]
    live = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")  # texts with more lines than that

    def passed(message: np.ndarray) -> np.ndarray:
        return np.logaddexp(message + stay, 0) - np.logaddexp(message, stay)

    forward, backward = np.zeros_like(good), np.zeros_like(good)
    for step in range(1, len(live)):
        at = first[:live[step]] + step
        forward[at] = passed(forward[at - 1] + good[at - 1])
        back = first[:live[step]] + lengths[:live[step]] - 1 - step
        backward[back] = passed(backward[back + 1] + good[back + 1])
    return forward, backward


def marginals(good: np.ndarray, offsets: np.ndarray, stay: float) -> np.ndarray:
    """Probability that each line is good. ``good`` has every line's log-odds by
    its features; neighbours with equal labels gain ``stay``."""
    forward, backward = _messages(good, offsets, stay)
    return 1 / (1 + np.exp(-np.clip(good + forward + backward, -30, 30)))


def _pair_agreement(good: np.ndarray, offsets: np.ndarray, stay: float, label: np.ndarray | None = None) -> float:
    """Expected number of neighbouring lines with equal labels, or the number in ``label``."""
    inner = np.ones(max(len(good) - 1, 0), dtype=bool)
    edges = offsets[1:-1]
    inner[edges[(edges > 0) & (edges < len(good))] - 1] = False
    if label is not None:
        return float((label[1:] * label[:-1] + (1 - label[1:]) * (1 - label[:-1]))[inner].sum())
    forward, backward = _messages(good, offsets, stay)
    left, right = (good + forward)[:-1], (good + backward)[1:]  # what each side knows without the other
    odds = np.logaddexp(left + right, 0) + stay - np.logaddexp(left, right)
    return float((1 / (1 + np.exp(-np.clip(odds, -30, 30))))[inner].sum())


@dataclass(frozen=True)
class QualityModel:
    """Scales and weights of line features, the gain of equal neighbours, and
    how a document's share of good text becomes its score."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    stay: float
    slope: float
    middle: float

    def good_share(self, lines: Lines) -> np.ndarray:
        """Length-weighted mean probability of good lines; 1/2 without lines."""
        p = marginals((lines.features - self.mean) / self.scale @ self.weights + self.bias, lines.offsets, self.stay)
        sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[lines.offsets])
        return (sums(p * lines.lengths) + 1e-9) / (sums(lines.lengths) + 2e-9)

    def score(self, texts: pa.Array) -> np.ndarray:
        share = self.good_share(line_features(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * (share - self.middle), -30, 30)))


def _pieces(offsets: np.ndarray) -> np.ndarray:
    """The offsets with longer texts cut into pieces of PIECE lines."""
    return np.unique(np.concatenate([offsets, *(np.arange(a, b, PIECE) for a, b in zip(offsets[:-1], offsets[1:]) if b - a > PIECE)]))


def fit_crf(lines: Lines, quality: np.ndarray, rounds: int = 3, steps: int = 150) -> QualityModel:
    """Fit to documents of known quality. Lines start with their document's
    label; after each round, lines of bad documents that look good are
    relabelled, since junk often stands between good lines."""
    owner = np.repeat(np.arange(len(quality)), np.diff(lines.offsets))
    label = quality[owner].astype(float)
    mean, scale = lines.features.mean(axis=0), lines.features.std(axis=0) + 1e-3
    x, cuts = (lines.features - mean) / scale, _pieces(lines.offsets)
    documents = np.bincount(owner, minlength=len(quality))[owner]
    share = np.where(quality[owner] > 0, 1 / max((quality > 0).sum(), 1), 1 / max((quality == 0).sum(), 1)) / documents
    weights = np.zeros(x.shape[1] + 2)  # features, bias, stay
    for _ in range(rounds):
        moment, square = np.zeros(len(weights)), np.zeros(len(weights))
        agree = _pair_agreement(label, cuts, 0.0, label)
        for step in range(1, steps + 1):
            good = x @ weights[:-2] + weights[-2]
            error = share * (marginals(good, cuts, weights[-1]) - label)
            pairs = (_pair_agreement(good, cuts, weights[-1]) - agree) / max(len(x), 1)
            slope = np.concatenate([error @ x + 1e-3 * weights[:-2], [error.sum(), pairs + 1e-2 * weights[-1]]])
            moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            weights = weights - 0.05 * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        p = marginals(x @ weights[:-2] + weights[-2], cuts, weights[-1])
        label = np.where(quality[owner] > 0, 1.0, (p > 0.5).astype(float))
    model = QualityModel(mean, scale, weights[:-2], weights[-2], weights[-1], 1.0, 0.5)
    return _calibrated(model, model.good_share(lines), quality)


def _calibrated(model: QualityModel, share: np.ndarray, quality: np.ndarray) -> QualityModel:
    """Put the middle where it parts the training documents best."""
    edges = np.unique(share)
    middles = (edges[1:] + edges[:-1]) / 2 if len(edges) > 1 else np.array([0.5])
    good, bad = np.sort(share[quality > 0]), np.sort(share[quality == 0])
    missed = np.searchsorted(good, middles) / max(len(good), 1) + 1 - np.searchsorted(bad, middles) / max(len(bad), 1)
    best = middles[np.flatnonzero(missed <= missed.min() + 1e-12)]
    return QualityModel(model.mean, model.scale, model.weights, model.bias, model.stay, 20.0, float(np.median(best)) - 0.04)


def train_quality_model(labelled: DataFrame) -> QualityModel:
    """Fit the model to (text, quality) rows, whose number the caller bounds.
    If one of the two labels is missing, every text scores the same."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in batches_by_bytes(batch.column("text")):
                lines = line_features(batch.column("text").slice(start, end - start))
                width = lines.features.shape[1]
                yield pa.RecordBatch.from_pydict({
                    "features": pa.ListArray.from_arrays((lines.offsets * width).astype(np.int32), lines.features.ravel().astype(np.float32)),
                    "lengths": pa.ListArray.from_arrays(lines.offsets.astype(np.int32), lines.lengths.astype(np.float32)),
                    "quality": batch.column("quality").slice(start, end - start).cast(pa.int32())})

    rows = (labelled.where("text IS NOT NULL").select("text", "quality")
            .mapInArrow(features, "features array<float>, lengths array<float>, quality int").toArrow().combine_chunks())
    quality = rows.column("quality").to_numpy()
    if len(np.unique(quality)) < 2:
        level = 4.0 if len(quality) and quality[0] else -4.0
        return QualityModel(np.zeros(27), np.ones(27), np.zeros(27), 0.0, 0.0, 1.0, 0.5 - level)
    lengths = rows.column("lengths").combine_chunks()
    values = rows.column("features").combine_chunks().flatten().to_numpy().astype(float)
    return fit_crf(Lines(values.reshape(-1, 27), lengths.flatten().to_numpy().astype(float), lengths.offsets.to_numpy().astype(np.int64)), quality)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of each document: how likely its text is good, 0 to 1.
    A null text scores as an empty one. Only doc_id and text are read."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in batches_by_bytes(batch.column("text")):
                rows = batch.slice(start, end - start)
                yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "score": shared.value.score(rows.column("text"))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted): a quarter of the documents is held
    out, and the model learns from labels of the others."""
    documents, labels = (load_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = in_fold("doc_id", 4, 2)
    model = train_quality_model(training_rows(documents, labels.where(~held_out), "quality", TRAINING_DOCUMENTS))
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
