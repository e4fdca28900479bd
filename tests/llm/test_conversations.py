"""Conversation repair against an exhaustive search, on turns made up for the test."""

import hashlib
import random
import re
from functools import cache

from lodestar.llm.conversations import cheapest_edits, repair_conversations

SCHEMA = "text string, conv_id long, turn long, role string, audit int"


def best(roles, faults):
    """(cost, edits) by trying every edit; a bound on inserts ends the recursion."""
    @cache
    def rest(i, before, inserts):
        options = [(0, "")] if i == len(roles) and before in ("", "a") else []
        wanted = "a" if before == "u" else "u"
        if inserts:
            options.append(add(2, "I", rest(i, wanted, inserts - 1)))
        if i < len(roles):
            options.append(add(3, "D", rest(i + 1, before, 2)))
            if faults[i] not in "bd":
                cut = faults[i] == "t"
                if roles[i] == wanted or (roles[i] == "s" and before == ""):
                    options.append(add(cut, "K", rest(i + 1, roles[i], 2)))
                options.append(add(2 + cut, "R", rest(i + 1, wanted, 2)))
        return min(options, default=(10**9, ""))

    def add(cost, letter, tail):
        return cost + tail[0], letter + tail[1]

    return rest(0, "", 2)


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(2)
    for _ in range(1500):
        n = rng.randrange(0, 12)
        roles = "".join(rng.choice("suuuaaa-") for _ in range(n))
        faults = "".join(rng.choice("----tbd") for _ in range(n))
        for part in (2, 5, 32):
            assert cheapest_edits(roles, faults, part) == best(roles, faults), (roles, faults, part)


def test_a_very_long_conversation():
    # A short one repeated: the long one costs as much as its copies.
    cost, edits = cheapest_edits("uau" * 10_000, "--t" * 10_000)
    assert cost == 10_000 * best("uau", "--t")[0]
    assert len(edits.replace("I", "")) == 30_000


def expected(turns):
    """What the repair reports of one conversation, row by row in plain Python."""
    turns = [(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.sha256(t[2].encode()).digest()))
    seen, faults = set(), ""
    for _, role, text in turns:
        text_end = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults += "b" if not text_end else "d" if (role, text) in seen else "t" if text_end[0] not in ".!?" else "-"
        seen.add((role, text))
    roles = "".join(r[:1] if r[:1] in ("s", "u", "a") else "-" for _, r, _ in turns)
    cost, edits = best(roles, faults)
    lines, rest, before = [], iter(turns), ""
    for letter in edits:
        wanted = "assistant" if before == "u" else "user"
        _, role, text = (None, wanted, "") if letter == "I" else next(rest)
        if letter != "D":
            role = wanted if letter == "R" else role
            lines.append(f"{role}:{text}")
            before = "" if role[0] == "s" else role[0]
    numbers = {t for t, _, _ in turns if t is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports_match_plain_python(spark):
    rng = random.Random(4)
    texts = ["Yes.", "No?", "and then", "", " \n", None, "é.", "Why! \t", "long " * 5000 + "."]
    rows = []
    for conv in range(120):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "assistant", "user", "system", "tool", None, ""])
            number = rng.choice([turn, turn, turn, 2, None, turn + 3])
            rows += [(rng.choice(texts), conv if conv else None, number, role, 1)] * rng.choice([1, 1, 1, 2])
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_conversations(turns).collect()}
    assert set(got) == {r[1] for r in rows}
    for conv_id, report in got.items():
        assert report == expected([(t, r, x) for x, c, t, r, _ in rows if c == conv_id]), conv_id


def test_an_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
