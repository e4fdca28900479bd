"""Readers for raw text lines held as (file_name, line_no, line) rows.

Each reader parses with built-in column expressions (see
``lodestar.functions.parsing``) and comes with a quarantine reader that
returns the lines it rejects, so that the two together hold every line once.
Parsing is a narrow projection: no shuffle, and it scales with the input.
Jobs that need both use ``store_lines``, which parses once.

``read_text_lines`` turns plain text files into such rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.parsing import edge_fields, id_list, point_fields

LINE_COLUMNS = ["file_name", "line_no", "line"]


def parse_points(lines: DataFrame) -> DataFrame:
    """Every line with its x, y and whether it is valid, see :func:`read_points`."""
    x, y, valid = point_fields("line")
    return lines.select(*LINE_COLUMNS, x.alias("x"), y.alias("y"), valid.alias("valid"))


def read_points(lines: DataFrame) -> DataFrame:
    """Valid ``x,y`` lines as (file_name, line_no, x, y).

    A line is valid when, split on commas with trailing empty fields
    dropped, it has at least two fields and the first two (trimmed of space,
    tab, CR and LF) are finite decimal numbers. Later fields are ignored."""
    return parse_points(lines).where("valid").select("file_name", "line_no", "x", "y")


def read_centroids(lines: DataFrame) -> DataFrame:
    """A centroid list from ``x,y`` lines as (cid, cx, cy): cid numbers the
    lines from 0 in file order (file_name, then line_no), which is the order
    that breaks distance ties. Reading fails on an invalid line, as a list
    without it would be another list. A centroid list is k lines, so the
    numbering is one small window."""
    order = Window.orderBy("file_name", "line_no")
    fault = F.raise_error(F.concat(F.lit("no centroid in "), "file_name", F.lit(", line "), F.col("line_no").cast("string")))
    return (parse_points(lines)
            .select((F.row_number().over(order) - 1).cast("bigint").alias("cid"),
                    F.when(F.col("valid"), F.col("x")).otherwise(fault.cast("double")).alias("cx"),
                    F.col("y").alias("cy")))


def point_line_rejects(lines: DataFrame) -> DataFrame:
    """The lines that :func:`read_points` rejects, exactly as stored."""
    return parse_points(lines).where(~F.col("valid")).select(*LINE_COLUMNS)


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Every line with its vertex_id, neighbors and whether it is valid, see
    :func:`read_adjacency`."""
    ids, valid = id_list("line")
    return (lines.select(*LINE_COLUMNS, ids.alias("ids"), valid.alias("valid"))
            .select(*LINE_COLUMNS, F.element_at("ids", 1).alias("vertex_id"),
                    F.slice("ids", 2, F.size("ids") - 1).alias("neighbors"), "valid"))


def read_adjacency(lines: DataFrame) -> DataFrame:
    """Valid ``id,n1,n2,...`` lines as (file_name, line_no, vertex_id, neighbors).

    Fields are split on commas, trailing empty fields dropped and each field
    trimmed; every field must be a signed 64-bit decimal integer. The head is
    the vertex and the rest its out-neighbours in listed order; a lone id is a
    vertex without out-links."""
    return parse_adjacency(lines).where("valid").select("file_name", "line_no", "vertex_id", "neighbors")


def adjacency_line_rejects(lines: DataFrame) -> DataFrame:
    """The lines that :func:`read_adjacency` rejects, exactly as stored."""
    return parse_adjacency(lines).where(~F.col("valid")).select(*LINE_COLUMNS)


def store_lines(parsed: DataFrame, out_dir: str) -> DataFrame:
    """Write parsed lines under ``out_dir/lines`` in one pass and return the valid
    ones. The folder ``valid=false`` is the quarantine: it holds the other lines
    as they were, with file name and line number."""
    path = f"{out_dir}/lines"
    kept = parsed.withColumn("line", F.when(~F.col("valid"), F.col("line")))
    kept.write.mode("overwrite").partitionBy("valid").parquet(path)
    return parsed.sparkSession.read.schema(kept.schema).parquet(path).where("valid").drop("line", "valid")


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """(file_name, line_no, line) of the invalid lines that :func:`store_lines` put aside."""
    schema = "file_name string, line_no bigint, line string, valid boolean"
    return spark.read.schema(schema).parquet(f"{out_dir}/lines").where("NOT valid").drop("valid")


def read_edges(lines: DataFrame) -> DataFrame:
    """Every ``src,dst`` line as (file_name, line_no, src, dst); a missing or
    malformed field becomes NULL instead of failing the job."""
    src, dst = edge_fields("line")
    return lines.select("file_name", "line_no", src.alias("src"), dst.alias("dst"))


def edge_line_faults(lines: DataFrame) -> DataFrame:
    """Edge lines whose source or target could not be read, with the line as
    stored and what was recovered."""
    src, dst = edge_fields("line")
    return (lines.select(*LINE_COLUMNS, src.alias("src"), dst.alias("dst"))
            .where(F.col("src").isNull() | F.col("dst").isNull()))


def load_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) rows from a Parquet line table (a path
    ending in ``.parquet``) or from plain text files (any other path)."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(*LINE_COLUMNS)
    return read_text_lines(spark, path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as (file_name, line_no, line), line_no counted from 1
    within each file.

    Large files are split across tasks, so a line number is the number of
    lines in the earlier splits of its file plus the position inside its
    split. The per-split counts are one small row per split."""
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_row"),
                   F.col("value").alias("line")))
    splits = raw.groupBy("file_name", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    w = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "_block", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    return (raw.join(offsets, ["file_name", "_block"])
            .select("file_name", (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"), "line"))
