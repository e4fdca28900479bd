"""Operators on documents, against plain Python on small invented rows."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lodestar.llm.exact_dedup import exact_copies
from lodestar.llm.mixing import mix, mixed
from lodestar.llm.near_duplicates import similar_documents

SCHEMA = "doc_id long, text string, lang string, source string, component long, size string"


def documents(spark, texts, sources=None):
    rows = [(i, t, None, sources[i] if sources else "s", 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(sets):
    least = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    return least


def test_exact_copies(spark):
    texts = ["a  b", "a b", None, "", "a\tb", "A b", " "] + ["same"] * 40
    got = {r["doc_id"]: r for r in exact_copies(documents(spark, texts), counters=5).collect()}
    for i, text in enumerate(texts):
        plain = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        same = [j for j, t in enumerate(texts) if re.sub(r"[\x20\x09-\x0D]+", " ", t or "") == plain]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (same[0], len(same), same[0] == i)
        assert got[i]["text_sha256"] == hashlib.sha256(plain.encode()).hexdigest()
    assert exact_copies(documents(spark, texts).limit(0)).count() == 0


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(40))
    texts = [None, "", " \n ", "one", "One", "one two", "a b c d e", "A B c d e"]
    base = [word() for _ in range(80)]
    for _ in range(40):  # copies of one text with a few words changed
        copy = list(base)
        for _ in range(rng.randrange(0, 4)):
            copy[rng.randrange(80)] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(base[:50] + [word() for _ in range(60)]) for _ in range(20)]  # a shared passage
    texts += [" ".join(word() for _ in range(3000))] * 2
    got = {r["doc_id"]: r for r in similar_documents(documents(spark, texts)).collect()}
    sets = [shingles(t) for t in texts]
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i]["component_id"] for i in range(len(texts))] == components(sets)


def test_near_copies_of_an_empty_table(spark):
    assert similar_documents(documents(spark, ["a"]).limit(0)).count() == 0


def test_mix_reaches_its_targets(spark):
    rng = random.Random(5)
    sources = [rng.choice(["a", "b", "c", None]) if i > 2 else "tiny" for i in range(900)]
    texts = [None if i == 5 else " ".join(["w"] * rng.randrange(0, 60)) for i in range(900)]
    rows = mix(documents(spark, texts, sources), shards=4).collect()
    assert len(rows) == 900
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: (r["source_size"], r["target"]) for r in rows}
    assert sum(t for _, t in targets.values()) == pytest.approx(total)
    for source, (size, target) in targets.items():
        assert size == sum(r["size"] for r in rows if r["source"] == source)
        assert target <= 3 * size * (1 + 1e-9)
        assert abs(sum(r["size"] * len(r["shards"]) for r in rows if r["source"] == source) - target) <= 60
    assert max(len(r["shards"]) for r in rows) <= 3
    # a and "c" weigh 5 and 1; tiny, the fourth, stops at three times its size
    assert targets["a"][1] == pytest.approx(5 * targets["c"][1])
    assert targets["tiny"][1] == pytest.approx(3 * targets["tiny"][0])
    again = {r["doc_id"]: r["shards"] for r in mix(documents(spark, texts, sources).orderBy(F.desc("doc_id")), shards=4).collect()}
    assert again == {r["doc_id"]: r["shards"] for r in rows}


def test_mix_of_a_source_without_words(spark):
    rows = mix(documents(spark, [None, "", " ", "a b c", "d e"], ["a", "a", "a", "b", None]), shards=2).collect()
    assert {(r["source"], r["source_size"]) for r in rows} == {("a", 0), ("b", 3), (None, 2)}
    assert sum(r["target"] for r in rows if r["source"] != "a") == pytest.approx(5)
    assert all(r["size"] * len(r["shards"]) == 0 for r in rows if r["source"] == "a")
    assert mix(documents(spark, ["a"]).limit(0)).count() == 0


def test_every_shard_mixes_the_sources_alike(spark):
    texts, sources = ["w " * 10] * 6000, ["abc"[i % 3] for i in range(6000)]
    shards = [(r["source"], shard) for r in mix(documents(spark, texts, sources), shards=4).collect() for shard in r["shards"]]
    for source in "abc":
        whole = sum(s == source for s, _ in shards) / len(shards)
        for shard in range(4):
            own = [s for s, at in shards if at == shard]
            assert len(own) == pytest.approx(len(shards) / 4, rel=0.15)
            assert own.count(source) / len(own) == pytest.approx(whole, abs=0.08)


def test_mixed_documents_keep_their_own_columns(spark):
    docs = spark.createDataFrame([(i, "a b", "s", f"own {i}", i, i, i) for i in range(50)],
                                 "doc_id long, text string, source string, size string, target int, shards int, document int")
    drawn = mixed(spark, docs, "")
    assert drawn.columns == docs.columns
    assert set(map(tuple, drawn.collect())) == set(map(tuple, docs.collect()))
