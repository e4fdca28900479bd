"""Writers for text reports and catalog tables.

Reports are small (k centroids, one row per label) or, for in-degree lists,
large; all are written by Spark's file writers, never by collecting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.storage import new_run_dir, remove_own_dir


def _text(c) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def write_centroid_lines(centroids: DataFrame, path: str, style: str = "plain") -> None:
    """One line per centroid, without its id: ``x,y`` (``plain``) or
    ``(x,y)`` (``tuple``). Lines follow cid order in a single file: a
    centroid list is k rows."""
    body = F.concat_ws(",", _text("cx"), _text("cy"))
    line = F.concat(F.lit("("), body, F.lit(")")) if style == "tuple" else body
    (centroids.orderBy("cid").select(line.alias("value"))
     .coalesce(1).write.mode("overwrite").text(path))


def write_count_lines(counts: DataFrame, path: str, key: str, value: str, style: str = "tab") -> None:
    """Key and count per line: separated by a tab, comma or space, or as
    ``(k,n)``. A NULL key is written as an empty field. The part files keep the
    order of sorted rows."""
    seps = {"tab": "\t", "comma": ",", "space": " "}
    k, n = _text(key), _text(value)
    if style == "tuple":
        line = F.concat(F.lit("("), k, F.lit(","), n, F.lit(")"))
    elif style in seps:
        line = F.concat(k, F.lit(seps[style]), n)
    else:
        raise ValueError(f"unknown style {style!r}")
    out = counts.select(line.alias("value"))
    out.write.mode("overwrite").text(path)


def load_edge_table(spark: SparkSession, name: str, rows: DataFrame, location: str) -> None:
    """Drop and recreate ``name`` as a comma-delimited (src bigint, dst
    bigint) table at ``location``, then replace its contents with ``rows``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} (src BIGINT, dst BIGINT) USING csv "
              f"OPTIONS (sep ',') LOCATION '{location}'")
    rows.select("src", "dst").write.insertInto(name, overwrite=True)


def overwrite_table_from_itself(spark: SparkSession, name: str, query: DataFrame, stage_root: str | None = None) -> None:
    """Replace table ``name`` with ``query``, which reads that same table,
    matching columns by position.

    Spark refuses to overwrite a table that the query reads, so the result is
    first staged as Parquet in a fresh folder; the staged copy is removed only
    after the overwrite succeeded."""
    stage = f"{stage_root or new_run_dir(spark, 'stage')}/{name}"
    query.write.mode("overwrite").parquet(stage)
    spark.read.parquet(stage).write.insertInto(name, overwrite=True)
    remove_own_dir(spark, stage)
