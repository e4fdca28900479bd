"""Repeated and nearly equal lines, against all pairs on small invented texts."""

import random
import time

from lodestar.llm.line_dedup import lines_to_keep, nearly_equal_lines


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)):] == b[start + 1:]


def test_lines_match_all_pairs(spark):
    rng = random.Random(2)
    texts = [None, "", "\n \n", "1.\n2.\n1.", "a line of some length\r\na line of some length"]
    bases = ["".join(rng.choice("abé 𝒳") for _ in range(n)) for n in (1, 2, 3, 5, 19, 20, 25, 26, 60)]
    for _ in range(60):
        lines = []
        for _ in range(4):
            line = rng.choice(bases)
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(line) + 1)
                line = line[:at] + rng.choice(["", "a", "z"]) + line[at + rng.randrange(2):]
            lines.append(line)
        texts.append("\n".join(lines))
    seen, expected = [], {}
    for i, text in enumerate(texts):
        lines = [(k, line) for k, line in enumerate((text or "").split("\n")) if line.strip(" \t\n\v\f\r")]
        keep = []
        for k, line in lines:
            if not any(line == s or one_edit(line, s) for s in seen):
                keep.append(k)
            seen.append(line)
        expected[i] = (len(lines), keep)
    got = lines_to_keep(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_lines"], r["kept_lines"]) for r in got} == expected
    assert len(got) == len(texts)


def test_lines_of_a_million_characters(spark):
    line = "".join(random.Random(5).choices("abcdé ", k=1_000_000))
    texts = [line, line[:700_000] + "x" + line[700_001:], line[:-1], line[::-1]]
    start = time.time()
    got = lines_to_keep(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["kept_lines"] for r in got} == {0: [0], 1: [], 2: [], 3: [0]}
    assert time.time() - start < 60


def test_variants_that_agree_by_chance_remove_nothing(spark):
    first = "struct<doc_id: long, line_no: int>"
    lines = spark.createDataFrame([("one line", (1, 0)), ("another line", (2, 0)), ("one lime", (3, 0))], f"line string, first {first}")
    candidates = spark.createDataFrame([((2, 0), (1, 0), 3), ((3, 0), (1, 0), 6)], f"first {first}, earlier {first}, at int")
    assert [r["first"]["doc_id"] for r in nearly_equal_lines(lines, candidates).collect()] == [3]


def test_empty_table_repeated_rows_and_other_columns(spark):
    schema = "doc_id long, text string, line string, first int, kept int"
    assert lines_to_keep(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "a line\nits own", "x", 1, 2)] * 2 + [(2, "a line", "x", 1, 2)]
    got = lines_to_keep(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got)) == [(1, 2, [0, 1]), (1, 2, [0, 1]), (2, 1, [])]
