"""In-degree and link-table queries over a folder of tables (``edges``,
``edge_lines``), and the two file-to-file in-degree jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import degree as d
from lodestar.operators import sketches
from lodestar.sources import lines as line_readers
from lodestar.sources.sinks import load_edge_table, overwrite_table_from_itself, write_count_lines
from lodestar.sources.storage import new_run_dir
from lodestar.sources.tables import load_table, table_path


def _edges(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "edges")


def in_degree(spark: SparkSession, tables: str) -> DataFrame:
    """(id, in_degree): rows per target, NULL target as one group."""
    return d.in_degree(_edges(spark, tables))


def in_degree_known_source(spark: SparkSession, tables: str) -> DataFrame:
    """(id, in_degree): rows with a known source per target."""
    return d.in_degree_known_source(_edges(spark, tables))


def in_degree_rank(spark: SparkSession, tables: str) -> DataFrame:
    """(id, in_degree, rank): every target ranked by in-degree, ties by id."""
    return d.in_degree_rank(_edges(spark, tables))


def top_in_degree(spark: SparkSession, tables: str) -> DataFrame:
    """(id, in_degree, rank): the hundred most linked-to pages."""
    return d.top_in_degree(_edges(spark, tables), 100)


def out_degree(spark: SparkSession, tables: str) -> DataFrame:
    """(id, out_degree, targets): links and distinct targets per source page."""
    return d.out_degree(_edges(spark, tables))


def out_links_daily(spark: SparkSession, tables: str) -> DataFrame:
    """(day, id, out_links): links per UTC day and source page."""
    return d.out_links_daily(_edges(spark, tables))


def in_degree_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """(in_degree, pages): the number of pages with each in-degree."""
    return d.in_degree_distribution(_edges(spark, tables))


def in_degree_distinct_sources(spark: SparkSession, tables: str) -> DataFrame:
    """(id, sources): distinct known sources per known target."""
    return d.in_degree_distinct_sources(_edges(spark, tables))


def in_degree_sorted_within_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """(id, in_degree) ordered by count only inside each partition."""
    return d.sort_within_partitions(d.in_degree(_edges(spark, tables)))


def distinct_edges(spark: SparkSession, tables: str) -> DataFrame:
    """(src, dst, occurrences, first_seen_at) per known link pair."""
    return d.distinct_edges(_edges(spark, tables))


def edge_quality_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One-row quality report of the links table."""
    return d.edge_quality_summary(_edges(spark, tables))


def approx_top_in_degree(spark: SparkSession, tables: str) -> DataFrame:
    """(id, in_degree_estimate): pages with a notable share of all links."""
    return sketches.heavy_targets(_edges(spark, tables))


def approx_distinct_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """(vertices): estimated number of distinct link endpoints."""
    return sketches.approx_distinct_vertices(_edges(spark, tables))


def approx_in_degree_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """(q, in_degree): approximate in-degree quantiles."""
    return sketches.approx_in_degree_quantiles(_edges(spark, tables))


def approx_distinct_sources(spark: SparkSession, tables: str) -> DataFrame:
    """(id, sources_estimate): estimated distinct sources per target."""
    return sketches.approx_distinct_sources(_edges(spark, tables))


def read_edges(spark: SparkSession, tables: str) -> DataFrame:
    """(file_name, line_no, src, dst) for every raw edge line."""
    return line_readers.read_edges(load_table(spark, tables, "edge_lines"))


def edge_line_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Raw edge lines with an unreadable source or target."""
    return line_readers.edge_line_faults(load_table(spark, tables, "edge_lines"))


# ------------------------------------------------------------------- jobs


def in_degree_ranking_job(spark: SparkSession, lines_path: str, out_path: str) -> DataFrame:
    """Raw ``src,dst`` lines to ``id,count`` lines: rows with a known source
    per target, stored in descending count order (ties by id, NULL first).
    Returns the stored rows, read back in that order."""
    edges = line_readers.read_edges(line_readers.load_lines(spark, lines_path))
    ranked = d.order_by_degree(d.in_degree_known_source(edges))
    write_count_lines(ranked, out_path, "id", "in_degree", style="comma")
    return d.order_by_degree(spark.read.schema("id bigint, in_degree bigint").csv(out_path))


def in_degree_table_job(spark: SparkSession, lines_path: str, name: str, location: str) -> DataFrame:
    """Load raw ``src,dst`` lines into the comma-delimited table ``name``
    (dropped and recreated at ``location``), overwrite the table by column
    position with its own in-degree counts, and read it back as
    (id, in_degree) sorted by count within each partition.

    After the overwrite the table's columns keep their names src and dst
    while holding the page and its count; the result names them."""
    edges = line_readers.read_edges(line_readers.load_lines(spark, lines_path))
    load_edge_table(spark, name, edges, location)
    counts = spark.sql(f"SELECT dst, count(*) AS in_degree FROM {name} GROUP BY dst")
    overwrite_table_from_itself(spark, name, counts, stage_root=f"{location}_staging")
    table = spark.table(name).select(F.col("src").alias("id"), F.col("dst").alias("in_degree"))
    return table.sortWithinPartitions(F.col("in_degree").desc())


def in_degree_ranking_job_on_tables(spark: SparkSession, tables: str) -> DataFrame:
    """``in_degree_ranking_job`` over the tables in ``tables``, writing under a fresh folder
    of the shared checkpoint folder."""
    return in_degree_ranking_job(spark, table_path(tables, "edge_lines"),
                                 f"{new_run_dir(spark, 'in-degree-ranking')}/ranking")


def in_degree_table_job_on_tables(spark: SparkSession, tables: str) -> DataFrame:
    """``in_degree_table_job`` over the tables in ``tables``, writing under a fresh folder
    of the shared checkpoint folder."""
    return in_degree_table_job(spark, table_path(tables, "edge_lines"), "edge_table",
                               f"{new_run_dir(spark, 'in-degree-table')}/edge_table")


# Expected-result SQL (DuckDB) used by the tests; tables are views named after
# the tables.
IN_DEGREE_SQL = "SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst"
IN_DEGREE_KNOWN_SOURCE_SQL = "SELECT dst AS id, count(src) AS in_degree FROM edges GROUP BY dst"
IN_DEGREE_RANK_SQL = """
SELECT id, in_degree, row_number() OVER (ORDER BY in_degree DESC, id ASC NULLS FIRST) AS rank
FROM (SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst)"""
TOP_IN_DEGREE_SQL = """
SELECT id, in_degree, CAST(rank AS INTEGER) AS rank FROM (
  SELECT id, in_degree, row_number() OVER (ORDER BY in_degree DESC, id ASC) AS rank
  FROM (SELECT dst AS id, count(*) AS in_degree FROM edges WHERE dst IS NOT NULL GROUP BY dst))
WHERE rank <= 100"""
OUT_DEGREE_SQL = """
SELECT src AS id, count(*) AS out_degree, count(DISTINCT dst) AS targets FROM edges
WHERE src IS NOT NULL GROUP BY src"""
OUT_LINKS_DAILY_SQL = """
SELECT CAST(timezone('UTC', seen_at) AS DATE) AS day, src AS id, count(*) AS out_links FROM edges
WHERE src IS NOT NULL AND seen_at IS NOT NULL GROUP BY 1, 2"""
IN_DEGREE_DISTRIBUTION_SQL = """
SELECT in_degree, count(*) AS pages
FROM (SELECT dst, count(*) AS in_degree FROM edges WHERE dst IS NOT NULL GROUP BY dst)
GROUP BY in_degree"""
IN_DEGREE_DISTINCT_SOURCES_SQL = """
SELECT dst AS id, count(DISTINCT src) AS sources FROM edges
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY dst"""
DISTINCT_EDGES_SQL = """
SELECT src, dst, count(*) AS occurrences, min(seen_at) AS first_seen_at FROM edges
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst"""
EDGE_QUALITY_SUMMARY_SQL = """
SELECT count(*) AS rows,
       count(*) - count(src) AS null_src,
       count(*) - count(dst) AS null_dst,
       count(*) - count(seen_at) AS null_seen_at,
       count(*) FILTER (WHERE src = dst) AS self_links,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT src, dst, seen_at FROM edges)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL))
         AS distinct_pairs
FROM edges"""

_BLANKS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_EDGE_LINES_PARSED = f"""
WITH split_lines AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS f FROM edge_lines
), fields AS (
  SELECT *, trim(f[1], {_BLANKS}) AS fs, trim(f[2], {_BLANKS}) AS fd FROM split_lines
), parsed AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_full_match(fs, '[+-]?[0-9]+') THEN TRY_CAST(fs AS BIGINT) END AS src,
         CASE WHEN regexp_full_match(fd, '[+-]?[0-9]+') THEN TRY_CAST(fd AS BIGINT) END AS dst
  FROM fields
)"""
READ_EDGES_SQL = _EDGE_LINES_PARSED + "\nSELECT file_name, line_no, src, dst FROM parsed"
EDGE_LINE_FAULTS_SQL = (_EDGE_LINES_PARSED +
                        "\nSELECT file_name, line_no, line, src, dst FROM parsed WHERE src IS NULL OR dst IS NULL")
IN_DEGREE_RANKING_JOB_SQL = (_EDGE_LINES_PARSED +
                             "\nSELECT dst AS id, count(src) AS in_degree FROM parsed GROUP BY dst")
IN_DEGREE_TABLE_JOB_SQL = _EDGE_LINES_PARSED + "\nSELECT dst AS id, count(*) AS in_degree FROM parsed GROUP BY dst"
