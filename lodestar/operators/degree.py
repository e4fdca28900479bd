"""In-degree counts and link-table summaries over (src, dst, seen_at) rows.

Every count here is a grouped aggregate that Spark computes in two phases:
partial counts inside each task, then a shuffle of one row per key and task.
A hub page that receives a large share of all links therefore costs one row
per task in the shuffle, not one row per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.timeparts import utc_day
from lodestar.operators.ranking import with_total_rank


def in_degree(edges: DataFrame) -> DataFrame:
    """(id, in_degree): rows per dst, every row counted; NULL dst is a group."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))


def in_degree_known_source(edges: DataFrame) -> DataFrame:
    """(id, in_degree): rows with a non-null src per dst; a group whose
    sources are all NULL counts 0."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count("src").alias("in_degree"))


def degree_order(count_col: str = "in_degree", id_col: str = "id") -> list:
    """Count descending, then id ascending with NULL first."""
    return [F.col(count_col).desc(), F.col(id_col).asc_nulls_first()]


def order_by_degree(degrees: DataFrame) -> DataFrame:
    """A total order: in-degree descending, then id ascending."""
    return degrees.orderBy(*degree_order())


def in_degree_rank(edges: DataFrame) -> DataFrame:
    """Every dst group with its in-degree and a distinct rank from 1."""
    return with_total_rank(in_degree(edges), degree_order())


def top_in_degree(edges: DataFrame, k: int = 100) -> DataFrame:
    """The k most linked-to pages (non-null dst) with rank 1..k.

    ``orderBy().limit(k)`` runs as a per-task top-k followed by a merge of
    k rows per task; the final numbering covers only those k rows."""
    top = (in_degree(edges.where(F.col("dst").isNotNull()))
           .orderBy(*degree_order()).limit(k))
    return top.select("id", "in_degree", F.row_number().over(Window.orderBy(*degree_order())).cast("int").alias("rank"))


def sort_within_partitions(degrees: DataFrame) -> DataFrame:
    """A distributed sort-by: each partition ordered by count descending (id
    breaks ties), with no total order across partitions and no extra shuffle."""
    return degrees.sortWithinPartitions(*degree_order())


def out_degree(edges: DataFrame) -> DataFrame:
    """(id, out_degree, targets): rows per non-null src, and its distinct
    non-null targets. Both are two-phase aggregates, so a hub source that
    links out very often is spread over many tasks."""
    known = edges.where(F.col("src").isNotNull())
    return (known.groupBy(F.col("src").alias("id"))
            .agg(F.count("*").alias("out_degree"), F.countDistinct("dst").alias("targets")))


def out_links_daily(edges: DataFrame) -> DataFrame:
    """(day, id, out_links): links crawled per UTC day of seen_at and known
    source page; rows without a source or a time are left out. Bursts show
    as a page with far more links on one day than on others."""
    known = edges.where(F.col("src").isNotNull() & F.col("seen_at").isNotNull())
    return (known.groupBy(utc_day("seen_at").alias("day"), F.col("src").alias("id"))
            .agg(F.count("*").alias("out_links")))


def in_degree_distribution(edges: DataFrame) -> DataFrame:
    """(in_degree, pages): how many non-null dst values have each in-degree."""
    return (in_degree(edges.where(F.col("dst").isNotNull()))
            .groupBy("in_degree").agg(F.count("*").alias("pages")))


def known_links(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def in_degree_distinct_sources(edges: DataFrame) -> DataFrame:
    """(id, sources): distinct non-null src per non-null dst. Spark plans
    the distinct count as an aggregate on (dst, src) followed by one on dst,
    so a page with very many sources is spread over many tasks."""
    return (known_links(edges).groupBy(F.col("dst").alias("id"))
            .agg(F.countDistinct("src").alias("sources")))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """One row per (src, dst) pair with both ends known: how many rows carry
    it and the earliest non-null seen_at."""
    return (known_links(edges).groupBy("src", "dst")
            .agg(F.count("*").alias("occurrences"), F.min("seen_at").alias("first_seen_at")))


def edge_quality_summary(edges: DataFrame) -> DataFrame:
    """One row: rows, NULLs per column, self-links, exact repeats (NULLs
    equal) and distinct known (src, dst) pairs.

    Distinct rows and distinct pairs are counted apart from each other and
    from the plain counts. So a task holds one set of bare keys at a time,
    not rows and pairs together with a sum for every figure."""
    plain = edges.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("src").isNull()).alias("null_src"),
        F.count_if(F.col("dst").isNull()).alias("null_dst"),
        F.count_if(F.col("seen_at").isNull()).alias("null_seen_at"),
        F.count_if(F.col("src") == F.col("dst")).alias("self_links"))
    different = edges.select("src", "dst", "seen_at").distinct().agg(F.count("*").alias("distinct_rows"))
    pairs = known_links(edges).select("src", "dst").distinct().agg(F.count("*").alias("distinct_pairs"))
    figures = (plain.unionByName(different, allowMissingColumns=True)
               .unionByName(pairs, allowMissingColumns=True))
    return figures.agg(
        *[F.sum(c).alias(c) for c in ["rows", "null_src", "null_dst", "null_seen_at", "self_links"]],
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.sum("distinct_pairs").alias("distinct_pairs"))
