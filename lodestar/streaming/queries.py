"""Streaming queries over a folder of tables.

Each function runs its stream to the end of the available input
(``availableNow``), then returns the resulting table as a batch DataFrame.
``state_dir`` holds the checkpoints and output tables; running a function
again with the same ``state_dir`` after a stop resumes where the previous
run ended, neither losing nor repeating input rows.

Event-time streams use a three-day watermark: a row may arrive up to three
days after newer rows and still count in its own UTC day, and the state of
older days is dropped once the watermark passes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.geometry import nearest
from lodestar.functions.timeparts import utc_day
from lodestar.operators.clustering import collect_centroids, point_is_valid
from lodestar.plans.lines import READ_ADJACENCY_SQL, READ_POINTS_SQL
from lodestar.sources import lines as line_readers
from lodestar.sources.storage import new_run_dir
from lodestar.sources.tables import table_path
from lodestar.streaming.running import append_to_table, current_rows, run_to_end, table_stream, upsert_updates

LATENESS = "3 days"


def _ingest(spark: SparkSession, lines_file: str, state_dir: str, parse, rejects) -> DataFrame:
    stream = table_stream(spark, lines_file)
    run_to_end(
        append_to_table(parse(stream), f"{state_dir}/table", f"{state_dir}/checkpoints/table"),
        append_to_table(rejects(stream), f"{state_dir}/quarantine", f"{state_dir}/checkpoints/quarantine"),
    )
    return spark.read.parquet(f"{state_dir}/table")


def ingest_point_stream(spark: SparkSession, lines_file: str, state_dir: str) -> DataFrame:
    """Stream raw point lines into a typed point table (valid lines) and a
    quarantine table (the rest). Returns (file_name, line_no, x, y)."""
    return _ingest(spark, lines_file, state_dir, line_readers.read_points, line_readers.point_line_rejects)


def ingest_adjacency_stream(spark: SparkSession, lines_file: str, state_dir: str) -> DataFrame:
    """Stream raw adjacency lines into a typed adjacency table and a
    quarantine table. Returns (file_name, line_no, vertex_id, neighbors)."""
    return _ingest(spark, lines_file, state_dir, line_readers.read_adjacency, line_readers.adjacency_line_rejects)


def streaming_in_degree(spark: SparkSession, edges_file: str, state_dir: str) -> DataFrame:
    """Running rows per target over a link stream, kept in the stream's
    state store and written per micro-batch. Returns (id, in_degree)."""
    counts = table_stream(spark, edges_file).groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))
    run_to_end(upsert_updates(counts, f"{state_dir}/updates", f"{state_dir}/checkpoints/counts", ["id"]))
    return current_rows(spark, f"{state_dir}/updates", ["id"], ["in_degree"])


def in_degree_daily(spark: SparkSession, edges_file: str, state_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows per UTC day of seen_at and target over a link stream; rows
    without seen_at are left out. Returns (day, id, in_degree)."""
    links = table_stream(spark, edges_file, max_files_per_trigger).where(F.col("seen_at").isNotNull()).withWatermark("seen_at", LATENESS)
    counts = (links.groupBy(F.window("seen_at", "1 day").alias("w"), F.col("dst").alias("id"))
              .agg(F.count("*").alias("in_degree"))
              .select(utc_day(F.col("w.start")).alias("day"), "id", "in_degree"))
    run_to_end(upsert_updates(counts, f"{state_dir}/updates", f"{state_dir}/checkpoints/daily", ["day", "id"]))
    return current_rows(spark, f"{state_dir}/updates", ["day", "id"], ["in_degree"])


def _valid_point_stream(spark: SparkSession, points_file: str, state_dir: str):
    stream = table_stream(spark, points_file)
    rejects = append_to_table(stream.where(~F.coalesce(point_is_valid(), F.lit(False))), f"{state_dir}/rejects",
                              f"{state_dir}/checkpoints/rejects")
    return stream.where(point_is_valid()), rejects


def streaming_cluster_partials(spark: SparkSession, points_file: str, centroids_file: str,
                               state_dir: str) -> DataFrame:
    """Running sums and counts per nearest start centroid over a point
    stream; invalid rows go to ``state_dir/rejects``. Returns
    (cid, n, sum_x, sum_y, cx, cy)."""
    centroids = collect_centroids(spark.read.parquet(centroids_file))
    valid, rejects = _valid_point_stream(spark, points_file, state_dir)
    cid, _ = nearest(centroids)
    sums = (valid.select(cid.alias("cid"), "x", "y").groupBy("cid")
            .agg(F.count("*").alias("n"), F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y")))
    run_to_end(rejects, upsert_updates(sums, f"{state_dir}/updates", f"{state_dir}/checkpoints/sums", ["cid"]))
    table = current_rows(spark, f"{state_dir}/updates", ["cid"], ["n", "sum_x", "sum_y"])
    return table.select("cid", "n", "sum_x", "sum_y", (F.col("sum_x") / F.col("n")).alias("cx"),
                        (F.col("sum_y") / F.col("n")).alias("cy"))


def daily_cluster_counts(spark: SparkSession, points_file: str, centroids_file: str, state_dir: str) -> DataFrame:
    """Per UTC day of recorded_at and nearest start centroid: count and
    mean point over a point stream. Returns (day, cid, n, cx, cy)."""
    centroids = collect_centroids(spark.read.parquet(centroids_file))
    valid, rejects = _valid_point_stream(spark, points_file, state_dir)
    cid, _ = nearest(centroids)
    sums = (valid.withWatermark("recorded_at", LATENESS)
            .select("recorded_at", cid.alias("cid"), "x", "y")
            .groupBy(F.window("recorded_at", "1 day").alias("w"), "cid")
            .agg(F.count("*").alias("n"), F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"))
            .select(utc_day(F.col("w.start")).alias("day"), "cid", "n", "sum_x", "sum_y"))
    run_to_end(rejects, upsert_updates(sums, f"{state_dir}/updates", f"{state_dir}/checkpoints/daily", ["day", "cid"]))
    table = current_rows(spark, f"{state_dir}/updates", ["day", "cid"], ["n", "sum_x", "sum_y"])
    return table.select("day", "cid", "n", (F.col("sum_x") / F.col("n")).alias("cx"),
                        (F.col("sum_y") / F.col("n")).alias("cy"))


# ------------------------------------------------------- over a table folder


def ingest_point_stream_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """``ingest_point_stream`` over the tables in ``tables``, writing under a fresh folder
    of the shared checkpoint folder."""
    return ingest_point_stream(spark, table_path(tables, "point_lines"), new_run_dir(spark, "ingest-points"))


def ingest_adjacency_stream_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """``ingest_adjacency_stream`` over the tables in ``tables``, writing under a fresh folder
    of the shared checkpoint folder."""
    return ingest_adjacency_stream(spark, table_path(tables, "adjacency_lines"), new_run_dir(spark, "ingest-adjacency"))


def streaming_in_degree_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """``streaming_in_degree`` over the tables in ``tables``, writing under a fresh folder
    of the shared checkpoint folder."""
    return streaming_in_degree(spark, table_path(tables, "edges"), new_run_dir(spark, "streaming-in-degree"))


def in_degree_daily_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """``in_degree_daily`` over the tables in ``tables``, writing under a fresh folder
    of the shared checkpoint folder."""
    return in_degree_daily(spark, table_path(tables, "edges"), new_run_dir(spark, "in-degree-daily"))


def streaming_cluster_partials_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """``streaming_cluster_partials`` over the tables in ``tables``, writing under a fresh folder
    of the shared checkpoint folder."""
    return streaming_cluster_partials(spark, table_path(tables, "points"), table_path(tables, "start_centroids"),
                                      new_run_dir(spark, "streaming-cluster-partials"))


def daily_cluster_counts_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """``daily_cluster_counts`` over the tables in ``tables``, writing under a fresh folder
    of the shared checkpoint folder."""
    return daily_cluster_counts(spark, table_path(tables, "points"), table_path(tables, "start_centroids"),
                                new_run_dir(spark, "daily-cluster-counts"))


# Expected-result SQL (DuckDB) used by the tests.
STREAMING_IN_DEGREE_SQL = "SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst"
IN_DEGREE_DAILY_SQL = """
SELECT CAST(timezone('UTC', seen_at) AS DATE) AS day, dst AS id, count(*) AS in_degree FROM edges
WHERE seen_at IS NOT NULL GROUP BY 1, 2"""
INGEST_POINT_STREAM_SQL = READ_POINTS_SQL
INGEST_ADJACENCY_STREAM_SQL = READ_ADJACENCY_SQL
_ASSIGNED_POINTS = """
WITH valid AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, x, y, recorded_at FROM points WHERE isfinite(x) AND isfinite(y)
), assigned AS MATERIALIZED (
  SELECT * FROM (
    SELECT p.rid, p.x, p.y, p.recorded_at, c.cid,
           row_number() OVER (PARTITION BY p.rid ORDER BY
             sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)), c.cid) AS pick
    FROM valid p CROSS JOIN start_centroids c) WHERE pick = 1
)"""
STREAMING_CLUSTER_PARTIALS_SQL = _ASSIGNED_POINTS + """
SELECT cid, count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y, sum(x) / count(*) AS cx, sum(y) / count(*) AS cy
FROM assigned GROUP BY cid"""
DAILY_CLUSTER_COUNTS_SQL = _ASSIGNED_POINTS + """
SELECT CAST(timezone('UTC', recorded_at) AS DATE) AS day, cid, count(*) AS n,
       sum(x) / count(*) AS cx, sum(y) / count(*) AS cy
FROM assigned GROUP BY 1, 2"""
