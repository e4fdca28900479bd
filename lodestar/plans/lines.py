"""Raw-line queries over a folder of tables (``point_lines``,
``adjacency_lines``): typed rows and their quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.sources import lines as line_readers
from lodestar.sources.storage import new_run_dir
from lodestar.sources.tables import load_table


def read_points(spark: SparkSession, tables: str) -> DataFrame:
    """(file_name, line_no, x, y) for every valid point line. The typed points and
    the quarantine of all other lines are stored together."""
    parsed = line_readers.parse_points(load_table(spark, tables, "point_lines"))
    return line_readers.store_lines(parsed, new_run_dir(spark, "point-lines"))


def point_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Point lines that fail validation, as stored."""
    return line_readers.point_line_rejects(load_table(spark, tables, "point_lines"))


def read_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """(file_name, line_no, vertex_id, neighbors) for every valid adjacency line. The
    typed rows and the quarantine of all other lines are stored together."""
    parsed = line_readers.parse_adjacency(load_table(spark, tables, "adjacency_lines"))
    return line_readers.store_lines(parsed, new_run_dir(spark, "adjacency-lines"))


def adjacency_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Adjacency lines that fail validation, as stored."""
    return line_readers.adjacency_line_rejects(load_table(spark, tables, "adjacency_lines"))


# Expected-result SQL (DuckDB) used by the tests. Tables are views named after
# the tables; ASCII blanks are spelled with chr() to stay dialect-neutral.
_BLANKS = "' ' || chr(9) || chr(13) || chr(10)"
_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_INTEGER = "'[+-]?[0-9]+'"

_POINT_LINES_PARSED = f"""
WITH split_lines AS (
  SELECT file_name, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM point_lines
), fields AS (
  SELECT *, trim(f[1], {_BLANKS}) AS fx, trim(f[2], {_BLANKS}) AS fy FROM split_lines
), parsed AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_full_match(fx, {_DECIMAL}) THEN TRY_CAST(fx AS DOUBLE) END AS x,
         CASE WHEN regexp_full_match(fy, {_DECIMAL}) THEN TRY_CAST(fy AS DOUBLE) END AS y,
         len(f) AS n_fields
  FROM fields
), judged AS (
  SELECT *, coalesce(n_fields >= 2 AND isfinite(x) AND isfinite(y), false) AS ok FROM parsed
)"""

READ_POINTS_SQL = _POINT_LINES_PARSED + "\nSELECT file_name, line_no, x, y FROM judged WHERE ok"
POINT_LINE_REJECTS_SQL = _POINT_LINES_PARSED + "\nSELECT file_name, line_no, line FROM judged WHERE NOT ok"

_ADJACENCY_LINES_PARSED = f"""
WITH split_lines AS (
  SELECT file_name, line_no, line,
         list_transform(string_split(regexp_replace(line, ',+$', ''), ','), lambda s: trim(s, {_BLANKS})) AS f
  FROM adjacency_lines
), parsed AS (
  SELECT *, list_transform(f, lambda s: CASE WHEN regexp_full_match(s, {_INTEGER})
                                             THEN TRY_CAST(s AS BIGINT) END) AS ids
  FROM split_lines
), judged AS (
  SELECT *, len(list_filter(ids, lambda i: i IS NULL)) = 0 AS ok FROM parsed
)"""

READ_ADJACENCY_SQL = (_ADJACENCY_LINES_PARSED +
                      "\nSELECT file_name, line_no, ids[1] AS vertex_id, ids[2:] AS neighbors FROM judged WHERE ok")
ADJACENCY_LINE_REJECTS_SQL = _ADJACENCY_LINES_PARSED + "\nSELECT file_name, line_no, line FROM judged WHERE NOT ok"
