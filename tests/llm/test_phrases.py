"""Collocations against plain Python, on words made up for the test."""

import random
import re
from collections import Counter

from lodestar.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, score string"


def expected(rows, support, first):
    counts, totals = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {key: a for key, a in counts.items() if a >= support and len(key[1]) > 1}
    inside = Counter()
    for (lang, words), a in found.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inside[lang, words[i:i + k]] = max(inside[lang, words[i:i + k]], a)
    scored = []
    for (lang, words), a in found.items():
        if 100 * inside[lang, words] < 80 * a:
            score, _, left, right = min((2_000_000 * a // (l + r), k, l, r) for k in range(1, len(words))
                                        for l, r in [(counts[lang, words[:k]], counts[lang, words[k:]])])
            scored.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranks, result = Counter(), []
    for lang, score, a, phrase, left, right in sorted(scored):
        ranks[lang] += 1
        if ranks[lang] <= first:
            result.append((lang, ranks[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return result


def made_up_rows():
    rng = random.Random(7)
    words = ["New", "york", "the", "of", "a", "é", "日本", "b'c", "x-y", "Z", "z", "\xa0"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r\n", "!", " ; "]
    rows = [(None, None, None, "x"), (1, "", "en", "x"), (2, " .\n", "en", "x"), (2, "only", "de", "x"),
            (3, "New York " * 3000, "en", "x"), (4, "w" * 100_000, "en", "x"), (5, "of the " * 40, "und", "x")]
    for i in range(400):
        text = "".join(rng.choice(words[:rng.choice([3, 12])]) + rng.choice(gaps) for _ in range(rng.randrange(0, 60)))
        rows += [(i, text, rng.choice(["en", "en", "fr", None]), "x")] * rng.choice([1, 1, 1, 3])
    return rows


def test_collocations_match_plain_python(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for support, first in ((30, 2000), (4, 25)):
        got = sorted(map(tuple, collocations(documents, support, first).collect()))
        assert got == sorted(expected(rows, support, first))
    assert collocations(documents.limit(0)).count() == 0
