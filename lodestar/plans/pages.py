"""Which pages matter: by the pages that link to them, and within each partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.degree import degree_order, in_degree
from lodestar.operators.page_rank import DAMPING, ROUNDS, page_rank
from lodestar.operators.ranking import top_per_group
from lodestar.plans.graph import BFS_ROUNDS, PARTITION_BFS_VERTICES_SQL, nearest_seed_labels
from lodestar.sources.sinks import write_count_lines
from lodestar.sources.storage import new_run_dir
from lodestar.sources.tables import load_table

TOP_PAGES = 10


def page_rank_job(edges: DataFrame, out_dir: str, damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """``page_rank`` of the links, stored as ``id,rank`` lines under ``out_dir/ranks``,
    the highest rank first and equal ones by id. Returns (page_id, page_rank)."""
    ranks = page_rank(edges, damping, rounds)
    write_count_lines(ranks.orderBy(F.desc("page_rank"), "page_id"), f"{out_dir}/ranks", "page_id", "page_rank", style="comma")
    return ranks


def page_rank_of_tables(spark: SparkSession, tables: str) -> DataFrame:
    """``page_rank_job`` over ``edges``, writing under a fresh folder of the shared
    checkpoint folder."""
    return page_rank_job(load_table(spark, tables, "edges"), new_run_dir(spark, "page-rank-lines"))


def top_pages(labels: DataFrame, edges: DataFrame, n: int = TOP_PAGES) -> DataFrame:
    """(label, place, vertex_id, in_degree): the ``n`` most linked-to pages of each
    partition of the (vertex_id, label) rows, equal ones by id. Pages without links
    to them or without a label are left out.

    Links are counted before they meet the labels, so both sides of the join have one
    row a page, and each task sends at most ``n`` pages of a partition on."""
    degrees = in_degree(edges.where("dst IS NOT NULL")).withColumnRenamed("id", "vertex_id")
    placed = top_per_group(labels.where("label IS NOT NULL").select("vertex_id", "label").join(degrees, "vertex_id"),
                           ["label"], degree_order(id_col="vertex_id"), n, "place")
    return placed.select("label", "place", "vertex_id", "in_degree")


def partition_top_pages(spark: SparkSession, tables: str) -> DataFrame:
    """``top_pages`` of the nearest-seed partitions of ``adjacency``, by the links
    of ``edges``."""
    return top_pages(nearest_seed_labels(spark, tables, BFS_ROUNDS), load_table(spark, tables, "edges"))


def _page_rank_sql(rounds: int = ROUNDS) -> str:
    parts = ["links AS MATERIALIZED (SELECT DISTINCT src, dst FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL)",
             "pages AS MATERIALIZED (SELECT id, count(DISTINCT dst) AS targets FROM (SELECT src AS id, dst FROM links "
             "UNION ALL SELECT dst, NULL FROM links) GROUP BY id)",
             "r0 AS MATERIALIZED (SELECT id, targets, 1.0::DOUBLE / (SELECT count(*) FROM pages) AS rank FROM pages)"]
    for r in range(rounds):
        parts.append(f"""r{r + 1} AS MATERIALIZED (
  SELECT p.id, p.targets, {1 - DAMPING} / (SELECT count(*) FROM pages) + {DAMPING} * (coalesce(h.handed, 0)
         + (SELECT coalesce(sum(rank), 0) FROM r{r} WHERE targets = 0) / (SELECT count(*) FROM pages)) AS rank
  FROM pages p LEFT JOIN (SELECT k.dst AS id, sum(s.rank / s.targets) AS handed FROM links k JOIN r{r} s ON s.id = k.src
                          GROUP BY k.dst) h ON h.id = p.id)""")
    return "WITH " + ",\n".join(parts) + f"\nSELECT id AS page_id, rank AS page_rank FROM r{rounds}"


PAGE_RANK_SQL = _page_rank_sql()
PARTITION_TOP_PAGES_SQL = f"""
SELECT label, CAST(place AS INTEGER) AS place, vertex_id, in_degree FROM (
  SELECT l.label, row_number() OVER (PARTITION BY l.label ORDER BY d.in_degree DESC, l.vertex_id) AS place, l.vertex_id, d.in_degree
  FROM ({PARTITION_BFS_VERTICES_SQL}) l JOIN (SELECT dst, count(*) AS in_degree FROM edges GROUP BY dst) d ON d.dst = l.vertex_id
  WHERE l.label IS NOT NULL)
WHERE place <= {TOP_PAGES}"""
