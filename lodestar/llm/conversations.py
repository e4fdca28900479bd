"""Repair of conversations whose turns are missing, repeated, empty or misattributed.

A training conversation is an optional system turn and then user and assistant
turns in strict alternation, ending with the assistant. For each conversation
the cheapest edits that restore this form are found by iterative-deepening A*: a
depth-first search tries edits in alphabetical order within a cost bound, which
rises until some path is accepted. That first path is then both the cheapest and
the alphabetically least. A table of what states are known to need keeps those
that failed from being entered again without a larger budget.

The search sees one character for a role and one for a fault of each turn. The
texts only pass by afterwards, one after another, while the repaired conversation
is hashed, so a task never holds the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs; keeping a turn is free

# Where a conversation stands: 0 at its start, 1 after the system turn, 2 after a
# user turn, 3 after an assistant turn. It may end at 0 and 3.
_MAY_FOLLOW = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_WANTED = ("user", "user", "assistant", "user")
_ENDS = (0, 3)

# Longer conversations are searched from their end backwards in parts of so many
# turns, so that each part's faults raise the bound for that part alone.
PART = 8

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


@cache
def _edits(role: str, fault: str) -> list[tuple[tuple[str, int, int], ...]]:
    """(letter, cost, step to the next state) of the edits that a turn allows, for
    each standing before it; without a role, for the end."""
    found = []
    for standing, follow in enumerate(_MAY_FOLLOW):
        wanted = follow[_WANTED[standing][0]] - standing
        extra = TRUNCATED if fault == "t" else 0
        found.append((
            *([("D", DELETE, 4)] if role else []),
            ("I", INSERT, wanted),
            *([("K", extra, 4 + follow[role] - standing)] if role in follow and fault not in ("b", "d") else []),
            *([("R", REROLE + extra, 4 + wanted)] if role and fault not in ("b", "d") else [])))
    return found


def cheapest_edits(roles: str, faults: str, part: int = PART) -> tuple[int, str]:
    """Least cost and edits of a conversation, one character a turn in ``roles``
    (its role's initial) and ``faults`` (``b`` blank, ``d`` duplicate, ``t``
    truncated, else none).

    The edits are K to keep a turn, R to give it the wanted role, D to delete it
    and I to insert an empty turn of the wanted role before it. Blank and
    duplicate turns have to go; a truncated turn that stays costs extra."""
    end = len(roles)
    must = {"b": DELETE, "d": DELETE, "t": TRUNCATED}
    # What each state (4 * turn + standing) needs at least. A search that fails
    # raises it, so no state is entered twice with a budget that did not suffice.
    need = [0] * (4 * end + 4)
    marks = [*zip(roles, faults), ("", "")]

    def edits(state: int) -> tuple[tuple[str, int, int], ...]:
        return _edits(*marks[state // 4])[state % 4]

    def estimate(start: int, goal: int) -> None:
        """What turns ``start`` to ``goal`` need before any search: their faults
        and the least that remains from ``goal`` on."""
        least = min(need[4 * goal:4 * goal + 4])
        for i in range(goal - 1, start - 1, -1):
            least += must.get(faults[i], 0)
            need[4 * i:4 * i + 4] = [least] * 4

    def search(start: int, goal: int) -> tuple[str, int]:
        """The first path from ``start`` to turn ``goal`` under the least bound
        that allows one, and where it ends."""
        while True:
            path: list[str] = []
            stack = [(start, need[start], iter(edits(start)))]
            while stack:
                state, budget, options = stack[-1]
                if state >= 4 * goal and (goal < end or state % 4 in _ENDS):
                    return "".join(path), state
                for letter, cost, step in options:
                    if cost + need[state + step] <= budget:
                        path.append(letter)
                        stack.append((state + step, budget - cost, iter(edits(state + step))))
                        break
                else:
                    need[state] = min(cost + need[state + step] for _, cost, step in edits(state))
                    stack.pop()
                    del path[-1:]

    # From the last part to the second, what every standing at its start needs;
    # then the parts' own paths from the first to the last.
    goals = [*range(part, end, part), end]
    for start, goal in reversed([*zip(goals, goals[1:])]):
        estimate(start, goal)
        for standing in range(4):
            search(4 * start + standing, goal)
    estimate(0, goals[0])
    state, paths = 0, []
    for goal in goals:
        path, state = search(state, goal)
        paths.append(path)
    return need[0], "".join(paths)


def repaired_lines(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[str]:
    """``role:text`` of each turn that the edits leave or insert."""
    standing = 0
    for letter in edits:
        role, text = (_WANTED[standing], "") if letter == "I" else next(turns)
        if letter == "R":
            role = _WANTED[standing]
        if letter != "D":
            standing = _MAY_FOLLOW[standing][role[0]]
            yield f"{role}:{text}"


def _report(turns: Iterable[tuple]) -> tuple:
    """Counts, cost and edits of one conversation's (conv_id, turn, role, fault)."""
    first = latest = None
    distinct, roles, faults = 0, [], []
    for _, number, role, fault in turns:
        if number is not None and number != latest:
            first, latest, distinct = number if first is None else first, number, distinct + 1
        roles.append(role if role in ("s", "u", "a") else "-")
        faults.append(fault)
    gaps = latest - first + 1 - distinct if distinct else 0
    roles, faults = "".join(roles), "".join(faults)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return gaps, *map(faults.count, "bdt"), illegal, *cheapest_edits(roles, faults)


def _with_digest(rows: Iterator[tuple]) -> tuple:
    """The report in a conversation's first row, and the SHA-256 of its repaired
    lines, which are made from the turns in its other rows."""
    report = next(rows)[1]
    whole, between = hashlib.sha256(), ""
    for line in repaired_lines(report["audit"], (row[2:] for row in rows)):
        whole.update((between + line).encode())
        between = "\n"
    return *report.values(), whole.hexdigest()


def _by_conversation(batches: Iterator[pa.RecordBatch], report: Callable[[Iterator[tuple]], tuple],
                     fields: str) -> Iterator[pa.RecordBatch]:
    """``report`` of each conversation's rows, which follow one another."""
    first = next(batches, None)
    if first is None:
        return
    types = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([first.schema.field(0), *((name, types[kind]) for name, kind in map(str.split, fields.split(", ")))])
    rows = (row for batch in chain([first], batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
    found = ((conv_id, *report(own)) for conv_id, own in groupby(rows, itemgetter(0)))
    for some in batched(found, 1000):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256), one row per conversation of (conv_id, turn, role, text).

    Turns are taken by number, those without one first; turns of one number by role
    and then by a digest of the text. ``gaps`` counts the numbers missing between the
    least and the greatest. Each turn counts under its first fault: blank text,
    role and text seen earlier in the conversation, or a text whose last character
    ends no sentence. ``illegal`` counts neighbours that may not follow each other.
    ``audit`` has the cheapest edits of :func:`cheapest_edits`, and ``repaired_sha256``
    is the SHA-256 of the ``role:text`` lines that they leave.

    A null role or text counts as one space. Rows without conv_id are one
    conversation. Other columns are ignored, and an empty table gives an empty
    result."""
    key = turns.schema["conv_id"].dataType.simpleString()
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    turns = turns.withColumn("digest", F.unhex(F.sha2("text", 256)))
    order = [F.col("turn").asc_nulls_first(), "role", "digest"]

    # A few bytes a turn are dealt by conversation, where the search needs them.
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(order[0])) > 1
    marked = (turns.select("conv_id", "turn", "role", "digest", last.alias("last")).repartition("conv_id")
              .withColumn("again", again)
              .withColumn("fault", F.when(F.col("last") == "", "b").when(F.col("again"), "d")
                          .when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-"))
              .sortWithinPartitions("conv_id", *order, "again")
              .select("conv_id", "turn", F.left("role", F.lit(1)).alias("role"), "fault"))

    reports = marked.mapInArrow(lambda batches: _by_conversation(batches, _report, REPORT), f"conv_id {key}, {REPORT}")

    # Each report travels ahead of its conversation's turns.
    ahead = reports.select("conv_id", F.struct(*reports.columns[1:]).alias("report"))
    passing = (ahead.unionByName(turns, allowMissingColumns=True).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("report").isNull(), *order)
               .select("conv_id", "report", "role", "text"))
    fields = f"{REPORT}, repaired_sha256 string"
    return passing.mapInArrow(lambda batches: _by_conversation(batches, _with_digest, fields), f"conv_id {key}, {fields}")
