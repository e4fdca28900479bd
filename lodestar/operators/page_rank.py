"""PageRank by power iteration over a table of links.

Every page changes in every round, so a round sends along all links: pages meet
their links by source, and what a page is handed is added up inside each task
before the shuffle. The rank of pages without links goes to all pages alike; its
sum is observed while a round is stored, which saves a pass over the pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lodestar.operators.graph import SplitLinks
from lodestar.sources.storage import new_run_dir, remove_own_dir

DAMPING = 0.85
ROUNDS = 20


def page_rank(edges: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS, hub_threshold: int | None = None) -> DataFrame:
    """(page_id, page_rank) of every end of the (src, dst) rows after ``rounds`` rounds.

    Rows that repeat are one link, rows with a null end are none, and a page may link
    to itself. The ranks add up to 1. Links of hub sources (``hub_threshold``) are kept
    out of the shuffle, see ``SplitLinks``. Without links the result is empty."""
    spark = edges.sparkSession
    links = edges.where("src IS NOT NULL AND dst IS NOT NULL").select("src", "dst").distinct()
    split = SplitLinks(links, hub_threshold)

    def store(pages: DataFrame) -> tuple[DataFrame, float, int, str]:
        path, seen = new_run_dir(spark, "page-rank"), Observation()
        idle = F.sum(F.when(F.col("targets") == 0, F.col("page_rank")))
        pages.observe(seen, idle.alias("idle"), F.count(F.lit(1)).alias("pages")).write.parquet(path)
        return spark.read.schema(pages.schema).parquet(path), seen.get["idle"] or 0.0, seen.get["pages"], path

    ends = split.links.selectExpr("stack(2, src, 1L, dst, 0L) AS (page_id, targets)")
    pages, idle, count, path = store(ends.groupBy("page_id").agg(F.sum("targets").alias("targets")).withColumn("page_rank", F.lit(1.0)))
    total = float(count)  # the ranks are kept times the number of pages until the end
    for _ in range(rounds if count else 0):
        senders = pages.where("targets > 0").select(F.col("page_id").alias("vertex_id"), (F.col("page_rank") / F.col("targets")).alias("label"))
        handed = (split.offers(senders).select(F.col("vertex_id").alias("page_id"), F.lit(0).cast("long").alias("targets"), F.col("label").alias("share"))
                  .unionByName(pages.select("page_id", "targets", F.lit(0.0).alias("share"))))
        new = (1 - damping) + damping * (F.sum("share") + F.lit(idle / total))
        before = path
        pages, idle, _, path = store(handed.groupBy("page_id").agg(F.max("targets").alias("targets"), new.alias("page_rank")))
        remove_own_dir(spark, before)
    split.release()
    return pages.select("page_id", (F.col("page_rank") / F.lit(total or 1.0)).alias("page_rank"))
