"""Repeated and nearly equal lines, with DataFrame operations only.

Two lines are nearly equal when one edit (a character put in, left out or
replaced) turns one into the other. Both then have an equal variant: the text with
a gap at one place that holds one character or none. All variants of a line are
hashed, lines with an equal variant meet, and the edit distance of each line to the
earliest of them decides. At most one line for each character fits a variant, so
lines that meet are few. Variants come in three steps, each only for lines that still
share something with another line: halves, lines without one chunk, and lines without
one character of that chunk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.storage import stored
from lodestar.sources.tables import load_table


def first_lines(documents: DataFrame) -> DataFrame:
    """(line, first): each distinct line that is not blank, with the (doc_id,
    line_no) where it stands first. Line numbers start at 0."""
    return (documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
            .groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("first")))


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key stands in another row too."""
    return rows.join(rows.groupBy(key).count().where("count > 1"), key, "left_semi")


def _halves(line: Column) -> Column:
    """Hashes of which nearly equal lines share one: an edit leaves the first or
    the second half of the shorter line as it is."""
    n = F.length(line)
    keys = []
    for shorter in (n, n - 1):
        half = F.floor(shorter / 2).cast("int")
        keys += [F.xxhash64(shorter, F.lit("head"), F.substring(line, F.lit(1), half)),
                 F.xxhash64(shorter, F.lit("tail"), F.substring(line, n - (shorter - half) + 1, shorter - half))]
    return F.array(*keys)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _chunks(line: Column, held: int) -> Column:
    """For variants whose gap holds ``held`` characters of the line: each chunk
    that the gap can be in, with a hash of all that is around it. The line is cut and
    hashed once from its start and once from the end of the first chunk, so the work
    grows with its length."""
    n = F.length(line) + 1 - held
    size = F.ceil(F.sqrt(n)).cast("int")

    def pieces(text: Column) -> Column:
        return F.regexp_extract_all(text, F.concat(F.lit("(?s).{1,"), size.cast("string"), F.lit("}")), F.lit(0))

    def hashes(texts: Column) -> Column:
        return F.transform(texts, lambda x: F.xxhash64(x))

    def chunk(cut: Column, k: Column) -> Column:
        start = k * cut["size"]
        around = F.xxhash64(cut["n"], start, F.slice(cut["before"], F.lit(1), k), F.slice(cut["after"], k + 1, cut["n"]))
        text = F.substring(F.coalesce(F.get(cut["texts"], k), F.lit("")), F.lit(1), cut["size"] - 1 + held)
        return F.struct(around.alias("around"), text.alias("chunk"), start.alias("start"),
                        F.least(cut["size"], cut["n"] - start).alias("places"), F.lit(held).alias("held"))

    after = hashes(pieces(F.substring(line, size + held, F.length(line))))
    cut = _bind(pieces(line), lambda texts: F.struct(n.alias("n"), size.alias("size"), texts.alias("texts"),
                                                     hashes(texts).alias("before"), after.alias("after")))
    return _bind(cut, lambda c: F.transform(F.sequence(F.lit(0), F.ceil(c["n"] / c["size"]).cast("int") - 1),
                                            lambda k: chunk(c, k)))


def lines_with_equal_variants(lines: DataFrame) -> DataFrame:
    """(first, earlier, at) for (line, first) rows of distinct lines: each line with the
    earliest line of every variant that it shares with an earlier one, and the number of
    characters before the gap."""
    halves = _shared(lines.select("first", F.explode(_halves(F.col("line"))).alias("half")), "half").select("first").distinct()
    alike = stored(lines.join(halves, "first", "left_semi"), "lines-alike")
    chunks = alike.select("first", F.explode(F.concat(_chunks(F.col("line"), 1), _chunks(F.col("line"), 0))).alias("c"))
    chunks = stored(_shared(chunks.select("first", "c.*"), "around"), "line-chunks")
    gap = F.explode(F.sequence(F.lit(0), F.col("places") - 1))
    rest = F.concat(F.substring("chunk", F.lit(1), F.col("gap")), F.substring("chunk", F.col("gap") + 1 + F.col("held"), F.length("chunk")))
    return (chunks.withColumn("gap", gap).groupBy(F.xxhash64("around", "gap", rest).alias("variant"))
            .agg(F.collect_list("first").alias("lines"), F.min(F.col("start") + F.col("gap")).alias("at")).where(F.size("lines") > 1)
            .select(F.explode("lines").alias("first"), F.array_min("lines").alias("earlier"), "at")
            .where(F.col("earlier") < F.col("first")).groupBy("first", "earlier").agg(F.min("at").alias("at")))


def nearly_equal_lines(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """The (first, earlier) of those candidates whose lines are one edit apart. Hashes
    that agree by chance therefore never remove a line. What both lines hold before and
    behind the edit is compared as it is, and only the rest by edit distance, whose work
    grows with the square of the length."""
    a, b, at = F.col("line"), F.col("earlier_line"), F.col("at")
    behind = F.greatest(F.least(F.length(a), F.length(b)) - at - 1, F.lit(0))

    def tail(line: Column) -> Column:
        return F.substring(line, F.length(line) - behind + 1, behind)

    def rest(line: Column) -> Column:
        return F.substring(line, at + 1, F.length(line) - behind - at)

    return (candidates.join(lines, "first")
            .join(lines.select(F.col("first").alias("earlier"), F.col("line").alias("earlier_line")), "earlier")
            .where((F.substring(a, F.lit(1), at) == F.substring(b, F.lit(1), at)) & (tail(a) == tail(b))
                   & (F.levenshtein(rest(a), rest(b)) <= 1))
            .select("first", "earlier"))


def lines_to_keep(documents: DataFrame) -> DataFrame:
    """(doc_id, n_lines, kept_lines) of each document: the number of its lines that
    are not blank, and the numbers, from 0, of those to keep.

    A line goes when an equal or nearly equal one stands earlier, by doc_id and
    then by place, even if that one goes too: of a chain of nearly equal lines the
    earliest stays. Blank lines are not counted, and a document without text has none.
    A row that repeats a document gets the same result. Other columns are ignored, and
    an empty table gives an empty result."""
    lines = stored(first_lines(documents), "lines")
    near = nearly_equal_lines(lines, lines_with_equal_variants(lines))
    kept = (lines.select("first").join(near, "first", "left_anti")
            .groupBy(F.col("first.doc_id").alias("id")).agg(F.array_sort(F.collect_list("first.line_no")).alias("kept")))
    filled = F.size(F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    return (documents.select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(filled).alias("n_lines"))
            .join(kept, F.col("doc_id").eqNullSafe(F.col("id")), "left")
            .select("doc_id", "n_lines", F.coalesce("kept", F.array().cast("array<int>")).alias("kept_lines")))


def kept_lines_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lines_to_keep`` of the ``documents`` table."""
    return lines_to_keep(load_table(spark, tables_dir, "documents"))
