"""Spark's line parsers against a direct Python rendering of the same rules,
on random lines built from the characters that matter to them."""

import math
import random
import re

from lodestar.sources import lines as line_readers

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
BLANKS = " \t\r\n"
ASCII_WS = " \t\n\x0b\x0c\r"
ALPHABET = "0123456789" * 4 + ",,,,..--++eE  \t\r\n;x\x0b"


def _random_lines(seed, count=3000):
    rng = random.Random(seed)
    lines = []
    for _ in range(count):
        n = rng.choice([0, 1, 2, 3, 5, 8, 13, 21, 30])
        lines.append("".join(rng.choice(ALPHABET) for _ in range(n)))
    # Made-up edge cases next to the random ones.
    lines += ["9223372036854775807,1", "9223372036854775808,1", "-9223372036854775808", "1e308,1e309", "1,2,,,",
              ",,", "1.,.5", "+1,-1", "1 ,2", "1, ,2", "\t7\r,8\n"]
    return lines


def _split_drop_trailing(line):
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def _python_point(line):
    fields = _split_drop_trailing(line)
    if len(fields) < 2:
        return None
    values = []
    for f in fields[:2]:
        t = f.strip(BLANKS)
        if not DECIMAL.fullmatch(t):
            return None
        v = float(t)
        if not math.isfinite(v):
            return None
        values.append(v)
    return tuple(values)


def _as_long(text):
    if not INTEGER.fullmatch(text):
        return None
    v = int(text)
    return v if -2 ** 63 <= v < 2 ** 63 else None


def _python_adjacency(line):
    fields = _split_drop_trailing(line)
    if not fields:
        return None
    ids = [_as_long(f.strip(BLANKS)) for f in fields]
    return None if any(v is None for v in ids) else (ids[0], ids[1:])


def _python_edge(line):
    fields = line.split(",")
    src = _as_long(fields[0].strip(ASCII_WS))
    dst = _as_long(fields[1].strip(ASCII_WS)) if len(fields) > 1 else None
    return src, dst


def _frame(spark, lines):
    return spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)], "file_name string, line_no bigint, line string")


def test_point_parser_matches_rules(spark):
    lines = _random_lines(1)
    df = _frame(spark, lines)
    got = {r["line_no"]: (r["x"], r["y"]) for r in line_readers.read_points(df).collect()}
    want = {i: v for i, v in ((i, _python_point(s)) for i, s in enumerate(lines)) if v is not None}
    assert got == want
    rejected = {r["line_no"] for r in line_readers.point_line_rejects(df).collect()}
    assert rejected == set(range(len(lines))) - set(want)


def test_adjacency_parser_matches_rules(spark):
    lines = _random_lines(2)
    df = _frame(spark, lines)
    got = {r["line_no"]: (r["vertex_id"], list(r["neighbors"])) for r in line_readers.read_adjacency(df).collect()}
    want = {i: v for i, v in ((i, _python_adjacency(s)) for i, s in enumerate(lines)) if v is not None}
    assert got == want


def test_edge_parser_matches_rules(spark):
    lines = _random_lines(3)
    df = _frame(spark, lines)
    got = {r["line_no"]: (r["src"], r["dst"]) for r in line_readers.read_edges(df).collect()}
    assert got == {i: _python_edge(s) for i, s in enumerate(lines)}
