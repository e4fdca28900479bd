"""Seeded graph partitioning queries over a folder of tables
(``adjacency``, ``adjacency_lines``, ``edges``, ``seed_vertices``).

Three spreading rules share one engine (``operators.graph.spread_labels``):

- nearest seed ("BFS"), 8 rounds: the smallest seed id among the seeds at
  the least hop distance; unreached pages are not reported;
- first label sticks, 6 rounds: the same labels within 6 hops; heads never
  reached are reported under -1;
- largest first label, 6 rounds, on the graph of adjacency edges: the
  largest seed id at the least distance; vertices are edge endpoints and the
  unreached are reported under -1, in ascending label order.

Adjacency edges are every (vertex_id, element) pair of every row; a page
heading several rows keeps all its links.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import graph as g
from lodestar.operators.components import connected_components
from lodestar.operators.partition_store import read_partitions, split_neighbors, write_partitions
from lodestar.plans.lines import READ_ADJACENCY_SQL
from lodestar.sources import lines as line_readers
from lodestar.sources.sinks import write_count_lines
from lodestar.sources.storage import new_run_dir
from lodestar.sources.tables import load_table, table_path

BFS_ROUNDS = 8
STICKY_ROUNDS = 6
MAX_LABEL_ROUNDS = 6


def _adjacency(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "adjacency").select("vertex_id", "neighbors")


def _links(adjacency: DataFrame) -> DataFrame:
    return g.adjacency_to_edges(adjacency).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def _seeds(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "seed_vertices").select("vertex_id").where(F.col("vertex_id").isNotNull())


def _head_seed_labels(adjacency: DataFrame, seeds: DataFrame, rounds: int | None) -> DataFrame:
    """Nearest-seed labels (smallest seed on ties) from seeds that head a row."""
    heads = g.head_vertices(adjacency)
    return g.spread_labels(_links(adjacency), g.seeds_in(seeds, heads), rounds, rule="min")


def nearest_seed_labels(spark: SparkSession, tables: str, rounds: int = BFS_ROUNDS) -> DataFrame:
    """(vertex_id, label, depth) of the pages that seeds reach within ``rounds`` hops."""
    return _head_seed_labels(_adjacency(spark, tables), _seeds(spark, tables), rounds)


def _endpoint_max_labels(links: DataFrame, seeds: DataFrame, rounds: int) -> tuple[DataFrame, DataFrame]:
    """(vertices, labelled) for the largest-first-label rule on ``links``."""
    vertices = g.vertices_from_edges(links)
    labelled = g.spread_labels(links, g.seeds_in(seeds, vertices), rounds, rule="max")
    return vertices, labelled


def _sticky_sizes(heads: DataFrame, labelled: DataFrame) -> DataFrame:
    """Sizes per label over labelled heads and reached targets, plus the
    unreached heads under -1 (no row when there are none)."""
    reached = g.partition_sizes(labelled, unassigned_label=None)
    unreached = (heads.join(labelled, "vertex_id", "left_anti")
                 .agg(F.count("*").alias("size"))
                 .where(F.col("size") > 0)
                 .select(F.lit(-1).cast("bigint").alias("label"), "size"))
    return reached.unionByName(unreached)


# ---------------------------------------------------------------- queries


def adjacency_to_edges(spark: SparkSession, tables: str) -> DataFrame:
    """(src, dst): one row per element of every neighbours list."""
    return g.adjacency_to_edges(_adjacency(spark, tables))


def merge_adjacency_heads(spark: SparkSession, tables: str) -> DataFrame:
    """(vertex_id, neighbors, out_links): all links of a page in one sorted list."""
    return g.merge_adjacency_heads(_adjacency(spark, tables))


def dangling_targets(spark: SparkSession, tables: str) -> DataFrame:
    """(vertex_id, in_links): linked pages that head no row."""
    return g.dangling_targets(_adjacency(spark, tables))


def vertices_from_edges(spark: SparkSession, tables: str) -> DataFrame:
    """(vertex_id): distinct non-null endpoints of the crawled links."""
    return g.vertices_from_edges(load_table(spark, tables, "edges"))


def first_seeds(spark: SparkSession, tables: str) -> DataFrame:
    """(vertex_id, seed_rank): the ten smallest heads."""
    return g.first_seeds(_adjacency(spark, tables), 10)


def init_labels(spark: SparkSession, tables: str) -> DataFrame:
    """(vertex_id, label, depth): seeds labelled with themselves at depth 0."""
    return g.init_labels(g.head_vertices(_adjacency(spark, tables)), _seeds(spark, tables))


def partition_bfs_vertices(spark: SparkSession, tables: str, rounds: int = BFS_ROUNDS) -> DataFrame:
    """(vertex_id, label, depth) for every head and every reached target."""
    adjacency = _adjacency(spark, tables)
    labelled = _head_seed_labels(adjacency, _seeds(spark, tables), rounds)
    return g.vertex_labels(g.head_vertices(adjacency), labelled)


def partition_bfs_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """(label, size) after 8 nearest-seed rounds; unreached pages left out."""
    labelled = _head_seed_labels(_adjacency(spark, tables), _seeds(spark, tables), BFS_ROUNDS)
    return g.partition_sizes(labelled, unassigned_label=None)


def bfs_depth_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """(depth, pages): pages first reached at each hop count, within 8 rounds."""
    labelled = _head_seed_labels(_adjacency(spark, tables), _seeds(spark, tables), BFS_ROUNDS)
    return labelled.groupBy("depth").agg(F.count("*").alias("pages"))


def partition_sticky_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """(vertex_id, label, depth) when the first label to arrive sticks, 6 rounds."""
    return partition_bfs_vertices(spark, tables, rounds=STICKY_ROUNDS)


def partition_sticky_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """(label, size) after 6 first-label-sticks rounds; unreached heads as -1."""
    adjacency = _adjacency(spark, tables)
    labelled = _head_seed_labels(adjacency, _seeds(spark, tables), STICKY_ROUNDS)
    return _sticky_sizes(g.head_vertices(adjacency), labelled)


def partition_max_label_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """(vertex_id, label, depth) under the largest-first-label rule, 6 rounds."""
    vertices, labelled = _endpoint_max_labels(_links(_adjacency(spark, tables)), _seeds(spark, tables),
                                              MAX_LABEL_ROUNDS)
    return g.vertex_labels(vertices, labelled, keep_reached_targets=False)


def partition_max_label_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """(label, size) in ascending label order, unreached vertices as -1."""
    vertices, labelled = _endpoint_max_labels(_links(_adjacency(spark, tables)), _seeds(spark, tables),
                                              MAX_LABEL_ROUNDS)
    labels = g.vertex_labels(vertices, labelled, keep_reached_targets=False)
    return g.partition_sizes(labels, unassigned_label=-1).orderBy("label")


def partition_max_label_on_edges(spark: SparkSession, tables: str) -> DataFrame:
    """(label, size): largest-first-label rule over the crawled links table."""
    edges = load_table(spark, tables, "edges").select("src", "dst")
    links = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    vertices, labelled = _endpoint_max_labels(links, _seeds(spark, tables), MAX_LABEL_ROUNDS)
    labels = g.vertex_labels(vertices, labelled, keep_reached_targets=False)
    return g.partition_sizes(labels, unassigned_label=-1).orderBy("label")


def partition_sizes_compare(spark: SparkSession, tables: str) -> DataFrame:
    """(label, bfs_size, sticky_size, max_label_size) side by side.

    The sticky labels are the nearest-seed labels within 6 hops, so one
    8-round run serves both of the first two reports."""
    adjacency = _adjacency(spark, tables)
    seeds = _seeds(spark, tables)
    heads = g.head_vertices(adjacency)
    nearest8 = _head_seed_labels(adjacency, seeds, BFS_ROUNDS)
    bfs = g.partition_sizes(nearest8, unassigned_label=None).withColumnRenamed("size", "bfs_size")
    sticky = _sticky_sizes(heads, nearest8.where(F.col("depth") <= STICKY_ROUNDS)).withColumnRenamed(
        "size", "sticky_size")
    max_sizes = partition_max_label_sizes(spark, tables).withColumnRenamed("size", "max_label_size")
    joined = bfs.join(sticky, "label", "full").join(max_sizes, "label", "full")
    return joined.select("label", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                    for c in ("bfs_size", "sticky_size", "max_label_size")])


def partition_edge_cut(spark: SparkSession, tables: str) -> DataFrame:
    """(src_label, dst_label, links): adjacency links by the 8-round
    nearest-seed labels of their ends, -1 for an end without a label."""
    adjacency = _adjacency(spark, tables)
    labelled = _head_seed_labels(adjacency, _seeds(spark, tables), BFS_ROUNDS)
    return g.edge_cut(g.adjacency_to_edges(adjacency), labelled)


def partition_bfs_unbounded(spark: SparkSession, tables: str) -> DataFrame:
    """(label, size, max_depth): nearest-seed partition run until no page changes."""
    labelled = _head_seed_labels(_adjacency(spark, tables), _seeds(spark, tables), None)
    return labelled.groupBy("label").agg(F.count("*").alias("size"), F.max("depth").cast("int").alias("max_depth"))


# ------------------------------------------------------------------- jobs


def _parsed_adjacency(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """Valid adjacency lines, kept for the job's several passes (links,
    heads, sizes); invalid lines are quarantined under ``out_dir/lines``."""
    parsed = line_readers.parse_adjacency(line_readers.load_lines(spark, lines_path))
    return line_readers.store_lines(parsed, out_dir).select("vertex_id", "neighbors").persist(StorageLevel.MEMORY_AND_DISK)


def _finish(spark: SparkSession, adjacency: DataFrame, sizes: DataFrame, path: str, style: str) -> DataFrame:
    """Collect the size report (one row per seed label, plus -1), write it as
    text lines in its order in a single file, and release the parsed input."""
    rows = [tuple(r) for r in sizes.collect()]
    report = spark.createDataFrame(rows, "label bigint, size bigint")
    write_count_lines(report.coalesce(1), path, "label", "size", style=style)
    adjacency.unpersist()
    return report


def partition_bfs_job(spark: SparkSession, lines_path: str, seeds_path: str, out_dir: str,
                      rounds: int = BFS_ROUNDS) -> DataFrame:
    """Raw adjacency lines to ``label<TAB>size`` lines under ``out_dir/sizes``.

    Invalid lines are quarantined under ``out_dir/lines``; the vertex state of every round
    is kept under ``out_dir/state``, and a rerun with the same ``out_dir``
    resumes after the last stored round."""
    adjacency = _parsed_adjacency(spark, lines_path, out_dir)
    seeds = spark.read.parquet(seeds_path).select("vertex_id")
    heads = g.head_vertices(adjacency)
    labelled = g.spread_labels(_links(adjacency), g.seeds_in(seeds, heads), rounds, rule="min",
                               state_dir=f"{out_dir}/state")
    sizes = g.partition_sizes(labelled, unassigned_label=None).orderBy("label")
    return _finish(spark, adjacency, sizes, f"{out_dir}/sizes", "tab")


def partition_sticky_job(spark: SparkSession, lines_path: str, seeds_path: str, out_dir: str,
                         rounds: int = STICKY_ROUNDS) -> DataFrame:
    """Raw adjacency lines to ``(label,size)`` lines, unreached heads as -1.
    A seed id of -1 is rejected, as it would merge with the unreached."""
    seeds = spark.read.parquet(seeds_path).select("vertex_id")
    if seeds.where(F.col("vertex_id") == -1).limit(1).count():
        raise ValueError("seed id -1 is reserved for unreached pages")
    adjacency = _parsed_adjacency(spark, lines_path, out_dir)
    heads = g.head_vertices(adjacency)
    labelled = g.spread_labels(_links(adjacency), g.seeds_in(seeds, heads), rounds, rule="min",
                               state_dir=f"{out_dir}/state")
    sizes = _sticky_sizes(heads, labelled).orderBy("label")
    return _finish(spark, adjacency, sizes, f"{out_dir}/sizes", "tuple")


def partition_max_label_job(spark: SparkSession, lines_path: str, seeds_path: str, out_dir: str,
                            rounds: int = MAX_LABEL_ROUNDS) -> DataFrame:
    """Raw adjacency lines to ``label size`` lines in ascending label order,
    on the graph of the lines' edges; stops early when a round labels no
    vertex."""
    adjacency = _parsed_adjacency(spark, lines_path, out_dir)
    seeds = spark.read.parquet(seeds_path).select("vertex_id")
    vertices, labelled = _endpoint_max_labels(_links(adjacency), seeds, rounds)
    labels = g.vertex_labels(vertices, labelled, keep_reached_targets=False)
    sizes = g.partition_sizes(labels, unassigned_label=-1).orderBy("label")
    return _finish(spark, adjacency, sizes, f"{out_dir}/sizes", "space")


def partition_first_seeds_job(spark: SparkSession, lines_path: str, out_dir: str, seeds: int = 10,
                              rounds: int = BFS_ROUNDS) -> DataFrame:
    """``partition_bfs_job`` without a seed table: the first distinct heads of
    the lines, by file name and line number, are the seeds."""
    lines = line_readers.read_adjacency(line_readers.load_lines(spark, lines_path))
    first = (lines.groupBy("vertex_id").agg(F.min(F.struct("file_name", "line_no")).alias("place"))
             .orderBy("place").limit(seeds).select("vertex_id"))
    first.write.mode("overwrite").parquet(f"{out_dir}/seeds")
    return partition_bfs_job(spark, lines_path, f"{out_dir}/seeds", out_dir, rounds)


def partition_first_seeds_job_on_tables(spark: SparkSession, tables: str) -> DataFrame:
    """``partition_first_seeds_job`` over the tables in ``tables``, writing under a fresh
    folder of the shared checkpoint folder."""
    return partition_first_seeds_job(spark, table_path(tables, "adjacency_lines"), new_run_dir(spark, "first-seeds"))


def partition_bfs_resumed(spark: SparkSession, tables: str, stop_after: int = 3) -> DataFrame:
    """(label, size) of ``partition_bfs_job`` stopped after some rounds and run
    again: the second run goes on from the stored rounds."""
    out_dir = new_run_dir(spark, "partition-resumed")
    paths = table_path(tables, "adjacency_lines"), table_path(tables, "seed_vertices"), out_dir
    partition_bfs_job(spark, *paths, rounds=stop_after)
    return partition_bfs_job(spark, *paths)


def partition_store_job(spark: SparkSession, tables: str) -> DataFrame:
    """(label, vertex_id, inner_neighbors, outer_neighbors): the adjacency rows stored
    by nearest-seed partition under a fresh folder of the shared checkpoint folder,
    links within the partition apart from those that leave it."""
    path = new_run_dir(spark, "partitions")
    write_partitions(split_neighbors(_adjacency(spark, tables), nearest_seed_labels(spark, tables)), path)
    return read_partitions(spark, path)


def page_components(spark: SparkSession, tables: str) -> DataFrame:
    """(vertex_id, component): each page with the smallest page that links reach
    from it, followed in either direction."""
    adjacency = _adjacency(spark, tables)
    links = g.adjacency_to_edges(adjacency)
    pages = g.head_vertices(adjacency).union(links.select("dst")).where("vertex_id IS NOT NULL").distinct()
    components = connected_components(links.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return (pages.join(components, F.col("vertex_id") == F.col("id"), "left")
            .select("vertex_id", F.coalesce("component", "vertex_id").alias("component")))


def partition_bfs_job_on_tables(spark: SparkSession, tables: str) -> DataFrame:
    """``partition_bfs_job`` over the tables in ``tables``, writing under a fresh folder
    of the shared checkpoint folder."""
    return partition_bfs_job(spark, table_path(tables, "adjacency_lines"), table_path(tables, "seed_vertices"),
                             new_run_dir(spark, "partition-bfs"))


def partition_sticky_job_on_tables(spark: SparkSession, tables: str) -> DataFrame:
    """``partition_sticky_job`` over the tables in ``tables``, writing under a fresh folder
    of the shared checkpoint folder."""
    return partition_sticky_job(spark, table_path(tables, "adjacency_lines"), table_path(tables, "seed_vertices"),
                                new_run_dir(spark, "partition-sticky"))


def partition_max_label_job_on_tables(spark: SparkSession, tables: str) -> DataFrame:
    """``partition_max_label_job`` over the tables in ``tables``, writing under a fresh folder
    of the shared checkpoint folder."""
    return partition_max_label_job(spark, table_path(tables, "adjacency_lines"),
                                   table_path(tables, "seed_vertices"), new_run_dir(spark, "partition-max-label"))


# Expected-result SQL (DuckDB) used by the tests; tables are views named after
# the tables. Spreading is unrolled into one common table expression per
# round: lab<r> holds every page labelled within r rounds.
def _graph_chain(adjacency: str, rounds: int, rule: str, seeds_from: str, p: str = "") -> list[str]:
    """CTEs {p}links, {p}heads, {p}verts, {p}seeds and {p}lab0..{p}lab<rounds>
    over the adjacency relation ``adjacency``; seeds are seed ids among
    ``seeds_from`` (``heads`` or ``verts``)."""
    parts = [
        f"{p}adj AS MATERIALIZED (SELECT vertex_id, neighbors FROM {adjacency})",
        f"{p}links AS MATERIALIZED (SELECT src, dst FROM (SELECT vertex_id AS src, unnest(neighbors) AS dst "
        f"FROM {p}adj) WHERE src IS NOT NULL AND dst IS NOT NULL)",
        f"{p}heads AS MATERIALIZED (SELECT DISTINCT vertex_id FROM {p}adj)",
        f"{p}verts AS MATERIALIZED (SELECT DISTINCT vertex_id FROM "
        f"(SELECT src AS vertex_id FROM {p}links UNION ALL SELECT dst FROM {p}links))",
        f"{p}seeds AS MATERIALIZED (SELECT DISTINCT vertex_id FROM seed_vertices "
        f"WHERE vertex_id IN (SELECT vertex_id FROM {p}{seeds_from}))",
        f"{p}lab0 AS MATERIALIZED (SELECT vertex_id, vertex_id AS label, 0 AS depth FROM {p}seeds)",
    ]
    for r in range(1, rounds + 1):
        parts.append(f"""{p}lab{r} AS MATERIALIZED (
  SELECT * FROM {p}lab{r - 1}
  UNION ALL
  SELECT k.dst AS vertex_id, {rule}(f.label) AS label, {r} AS depth
  FROM {p}lab{r - 1} f JOIN {p}links k ON k.src = f.vertex_id
  WHERE f.depth = {r - 1} AND NOT EXISTS (SELECT 1 FROM {p}lab{r - 1} o WHERE o.vertex_id = k.dst)
  GROUP BY k.dst)""")
    return parts


def _graph_sql(adjacency: str, rounds: int, rule: str, seeds_from: str) -> str:
    return "WITH " + ",\n".join(_graph_chain(adjacency, rounds, rule, seeds_from))


def _bfs(rounds: int, adjacency: str = "adjacency") -> str:
    return _graph_sql(adjacency, rounds, "min", "heads")


def _maxl(rounds: int, adjacency: str = "adjacency") -> str:
    return _graph_sql(adjacency, rounds, "max", "verts")


_HEAD_LABELS = """
SELECT coalesce(h.vertex_id, l.vertex_id) AS vertex_id, l.label, CAST(l.depth AS INTEGER) AS depth
FROM heads h FULL JOIN {lab} l ON h.vertex_id = l.vertex_id"""
_STICKY_SIZES = """
SELECT label, count(*) AS size FROM {lab} GROUP BY label
UNION ALL
SELECT -1 AS label, count(*) AS size FROM heads WHERE vertex_id NOT IN (SELECT vertex_id FROM {lab})
HAVING count(*) > 0"""
_MAX_SIZES = """
SELECT coalesce(l.label, -1) AS label, count(*) AS size
FROM verts v LEFT JOIN {lab} l ON v.vertex_id = l.vertex_id GROUP BY 1 ORDER BY 1"""

ADJACENCY_TO_EDGES_SQL = "SELECT vertex_id AS src, unnest(neighbors) AS dst FROM adjacency"
MERGE_ADJACENCY_HEADS_SQL = """
SELECT vertex_id, list_sort(flatten(list(neighbors))) AS neighbors, len(flatten(list(neighbors))) AS out_links
FROM adjacency GROUP BY vertex_id"""
DANGLING_TARGETS_SQL = """
SELECT t AS vertex_id, count(*) AS in_links FROM (SELECT unnest(neighbors) AS t FROM adjacency) e
WHERE NOT EXISTS (SELECT 1 FROM adjacency a WHERE a.vertex_id = e.t) GROUP BY t"""
VERTICES_FROM_EDGES_SQL = """
SELECT DISTINCT v AS vertex_id FROM (SELECT src AS v FROM edges UNION ALL SELECT dst FROM edges) WHERE v IS NOT NULL"""
FIRST_SEEDS_SQL = """
SELECT vertex_id, CAST(row_number() OVER (ORDER BY vertex_id) AS INTEGER) AS seed_rank
FROM (SELECT DISTINCT vertex_id FROM adjacency) ORDER BY vertex_id LIMIT 10"""
INIT_LABELS_SQL = """
SELECT h.vertex_id, CASE WHEN s.vertex_id IS NOT NULL THEN h.vertex_id END AS label,
       CASE WHEN s.vertex_id IS NOT NULL THEN 0 END::INTEGER AS depth
FROM (SELECT DISTINCT vertex_id FROM adjacency) h
LEFT JOIN (SELECT DISTINCT vertex_id FROM seed_vertices) s ON h.vertex_id = s.vertex_id"""
PARTITION_BFS_VERTICES_SQL = _bfs(BFS_ROUNDS) + _HEAD_LABELS.format(lab="lab8")
PARTITION_BFS_SIZES_SQL = _bfs(BFS_ROUNDS) + "\nSELECT label, count(*) AS size FROM lab8 GROUP BY label"
BFS_DEPTH_HISTOGRAM_SQL = (_bfs(BFS_ROUNDS) +
                           "\nSELECT CAST(depth AS INTEGER) AS depth, count(*) AS pages FROM lab8 GROUP BY depth")
PARTITION_STICKY_VERTICES_SQL = _bfs(STICKY_ROUNDS) + _HEAD_LABELS.format(lab="lab6")
PARTITION_STICKY_SIZES_SQL = _bfs(STICKY_ROUNDS) + _STICKY_SIZES.format(lab="lab6")
PARTITION_MAX_LABEL_VERTICES_SQL = _maxl(MAX_LABEL_ROUNDS) + """
SELECT v.vertex_id, l.label, CAST(l.depth AS INTEGER) AS depth
FROM verts v LEFT JOIN lab6 l ON v.vertex_id = l.vertex_id"""
PARTITION_MAX_LABEL_SIZES_SQL = _maxl(MAX_LABEL_ROUNDS) + _MAX_SIZES.format(lab="lab6")
PARTITION_MAX_LABEL_ON_EDGES_SQL = _maxl(
    MAX_LABEL_ROUNDS, "(SELECT src AS vertex_id, [dst] AS neighbors FROM edges "
                      "WHERE src IS NOT NULL AND dst IS NOT NULL)") + _MAX_SIZES.format(lab="lab6")
PARTITION_EDGE_CUT_SQL = _bfs(BFS_ROUNDS) + """
SELECT coalesce(ls.label, -1) AS src_label, coalesce(ld.label, -1) AS dst_label, count(*) AS links
FROM (SELECT vertex_id AS src, unnest(neighbors) AS dst FROM adjacency) k
LEFT JOIN lab8 ls ON ls.vertex_id = k.src LEFT JOIN lab8 ld ON ld.vertex_id = k.dst
GROUP BY 1, 2"""
# This SQL unrolls 40 rounds; compared with the run to a fixed point it
# differs as soon as some page lies deeper than that.
PARTITION_BFS_UNBOUNDED_SQL = _bfs(40) + """
SELECT label, count(*) AS size, CAST(max(depth) AS INTEGER) AS max_depth FROM lab40 GROUP BY label"""
PARTITION_SIZES_COMPARE_SQL = "WITH " + ",\n".join(
    _graph_chain("adjacency", BFS_ROUNDS, "min", "heads")
    + _graph_chain("adjacency", MAX_LABEL_ROUNDS, "max", "verts", p="m")
    + ["bfs AS (SELECT label, count(*) AS size FROM lab8 GROUP BY label)",
       "sticky AS (" + _STICKY_SIZES.format(lab="(SELECT * FROM lab8 WHERE depth <= 6)") + ")",
       "mx AS (" + _MAX_SIZES.format(lab="mlab6").replace("FROM verts", "FROM mverts").replace(" ORDER BY 1", "")
       + ")",
       "all_labels AS (SELECT label FROM bfs UNION SELECT label FROM sticky UNION SELECT label FROM mx)"]) + """
SELECT a.label, coalesce(b.size, 0) AS bfs_size, coalesce(s.size, 0) AS sticky_size,
       coalesce(m.size, 0) AS max_label_size
FROM all_labels a LEFT JOIN bfs b USING (label) LEFT JOIN sticky s USING (label) LEFT JOIN mx m USING (label)"""
_FROM_LINES = f"({READ_ADJACENCY_SQL})"
PARTITION_BFS_JOB_SQL = (_bfs(BFS_ROUNDS, _FROM_LINES) +
                         "\nSELECT label, count(*) AS size FROM lab8 GROUP BY label")
PARTITION_STICKY_JOB_SQL = _bfs(STICKY_ROUNDS, _FROM_LINES) + _STICKY_SIZES.format(lab="lab6")
PARTITION_MAX_LABEL_JOB_SQL = _maxl(MAX_LABEL_ROUNDS, _FROM_LINES) + _MAX_SIZES.format(lab="lab6")
PARTITION_STORE_SQL = _bfs(BFS_ROUNDS) + """,
numbered AS MATERIALIZED (SELECT row_number() OVER () AS n, vertex_id, neighbors FROM adjacency),
ends AS (SELECT n, unnest(neighbors) AS dst, generate_subscripts(neighbors, 1) AS place FROM numbered),
sorted AS (
  SELECT r.n, list(e.dst ORDER BY e.place) FILTER (t.label IS NOT DISTINCT FROM h.label) AS inside,
         list(e.dst ORDER BY e.place) FILTER (t.label IS DISTINCT FROM h.label) AS outside
  FROM numbered r JOIN ends e ON e.n = r.n LEFT JOIN lab8 h ON h.vertex_id = r.vertex_id LEFT JOIN lab8 t ON t.vertex_id = e.dst
  WHERE e.dst IS NOT NULL GROUP BY r.n)
SELECT h.label, r.vertex_id, coalesce(s.inside, []) AS inner_neighbors, coalesce(s.outside, []) AS outer_neighbors
FROM numbered r LEFT JOIN sorted s ON s.n = r.n LEFT JOIN lab8 h ON h.vertex_id = r.vertex_id"""
