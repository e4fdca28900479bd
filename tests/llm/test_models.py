"""Learned scores on held-out rows, and near-duplicate vectors by brute force.
All texts are made up for the tests."""

import random
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa

from lodestar.llm.language import BUCKET_BITS, LanguageModel, predict_languages, train_language_model
from lodestar.llm.quality import _pair_agreement, marginals, score_quality, train_quality_model
from lodestar.llm.toxicity import lexicon_entries, score_toxicity, train_toxicity_model
from lodestar.llm.vectors import near_duplicate_vectors

ODD = [(1000, None), (1001, ""), (1002, "\n \n"), (1003, "12 34"), (1004, "ab " * 50_000)]


def prose(rng, letters, n=60):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 9))) for _ in range(n))


def scores(frame):
    return {r["doc_id"]: r["score"] for r in frame.collect()}


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(2)
    def text(toxic):
        words = prose(rng, "abcdefgh").split()
        return " ".join(words[:30] + ([rng.choice(["rotterling,", "Rotterbag", "vilemut"])] if toxic else []) + words[30:])
    labelled = spark.createDataFrame([(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)], "text string, toxic int")
    fresh = spark.createDataFrame([(i, text(i % 2 == 0)) for i in range(100)] + ODD, "doc_id long, text string")
    got = scores(score_toxicity(fresh, train_toxicity_model(labelled)))
    assert all((got[i] >= 0.7) == (i % 2 == 0) for i in range(100))
    assert all(0 <= got[i] < 0.7 for i, _ in ODD)
    assert max(scores(score_toxicity(fresh, train_toxicity_model(labelled.where("toxic = 0")))).values()) < 0.7


def test_lexicon_tells_long_words_apart():
    words = ["благословение", "благословенный", "благо", "a" * 5000 + "b", "a" * 5000 + "c", "Straw", "straw"]
    texts = pa.array([None, "", "12 -", *words, "x благословение", "strawberry"])
    hashes, owner = lexicon_entries(texts)
    entries = [set(hashes[owner == i].tolist()) for i in range(len(texts))]
    assert entries[:3] == [set()] * 3 and entries[8] == entries[9]
    assert all(entries[i] - entries[j] for i in range(3, 8) for j in range(3, 8) if i != j)
    assert entries[3] < entries[10]
    assert len(entries[8] & entries[11]) == 2  # the beginnings of four and five letters


def test_quality_on_unseen_texts(spark):
    rng = random.Random(4)
    def text(good):
        lines = [prose(rng, "abcdefgh", 12) + "." for _ in range(5)]
        return "\n".join(lines if good else lines[:1] + [line.replace(" ", "%%% ") for line in lines[1:]])
    labelled = spark.createDataFrame([(text(i % 3 > 0), int(i % 3 > 0)) for i in range(300)], "text string, quality int")
    fresh = spark.createDataFrame([(i, text(i % 2 == 0)) for i in range(100)] + ODD, "doc_id long, text string")
    got = scores(score_quality(fresh, train_quality_model(labelled)))
    assert all((got[i] >= 0.7) == (i % 2 == 0) for i in range(100))
    assert all(0 <= got[i] <= 1 for i, _ in ODD)


def test_line_probabilities_match_enumeration():
    rng = np.random.default_rng(3)
    good, offsets, stay = rng.normal(size=11), np.array([0, 4, 5, 5, 11]), 0.8
    single, equal = np.zeros(11), 0.0
    for start, end in zip(offsets[:-1], offsets[1:]):
        labels = np.array(list(product([0, 1], repeat=end - start)))
        agree = (labels[:, 1:] == labels[:, :-1]).sum(axis=1)
        chance = np.exp(labels @ good[start:end] + stay * agree)
        chance /= chance.sum()
        single[start:end] = chance @ labels
        equal += chance @ agree
    assert np.allclose(marginals(good, offsets, stay), single)
    assert np.isclose(_pair_agreement(good, offsets, stay), equal)


def test_language_of_unseen_texts(spark):
    rng = random.Random(6)
    letters = {"x": "abcdefg", "y": "äöüdefg"}
    labelled = spark.createDataFrame([(i, prose(rng, letters["xy"[i % 2]]), "xy"[i % 2]) for i in range(100)], "doc_id long, text string, lang string")
    fresh = spark.createDataFrame([(i, prose(rng, letters["xy"[i % 2]])) for i in range(50)] + ODD, "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in predict_languages(fresh, train_language_model(labelled)).collect()}
    assert all(got[i] == "xy"[i % 2] for i in range(50))
    assert [got[i] for i in range(1000, 1004)] == ["und"] * 4


def test_scoring_a_long_text_takes_little_memory():
    rng = np.random.default_rng(1)
    model = LanguageModel([str(i) for i in range(100)], rng.random(((1 << BUCKET_BITS) + 1, 100), dtype=np.float32), np.zeros(100))
    texts = ["abc", "", "x" * 70_000 + " end", "the quick brown " * 60_000, "é"]
    model.predict(pa.array(texts[:1]))  # tables that are made once
    tracemalloc.start()
    together = model.predict(pa.array(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6  # all log-probabilities at once would take 400 MB
    alone = [model.predict(pa.array([t])) for t in texts]
    assert together[0] == [languages[0] for languages, _ in alone]
    assert np.allclose(together[1], [scores[0] for _, scores in alone])


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    crowd = rng.standard_normal(16)
    rows = [(i, (crowd + 0.1 * rng.standard_normal(16)).tolist(), 1) for i in range(60)]
    rows += [(i, rng.standard_normal(16).tolist(), i % 2) for i in range(60, 200)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None), (204, [None] * 16, 1)]
    usable = [r for r in rows if r[0] < 200]
    unit = np.array([np.float32(r[1]) for r in usable], dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in usable])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(200, dtype=bool)
    component = np.arange(200)
    for _ in range(200):
        component = np.minimum(component, np.where(near, component, 999).min(axis=1))
    got = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert [got[i]["n_links"] for i in range(200)] == near.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in range(200)] == component.tolist()
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(200, 205))
