"""Directed-graph operators and seeded label spreading.

Label spreading assigns each vertex the label of a seed that reaches it in
the fewest directed hops. Among seeds at that least distance, one rule picks
the smallest seed id and the other the largest. Round r handles only the
vertices first reached in round r (the frontier):

1. join the frontier with the edges on ``src`` and offer each label to ``dst``;
2. reduce offers per target with ``min`` or ``max`` (partial aggregation in
   every task, so a popular target costs one row per task, not one per link);
3. drop targets that already carry a label (an anti-join; adaptive execution
   broadcasts the labelled set while it is small). The labelled pages of earlier
   rounds are rewritten as one set every few rounds, so that a long run doesn't
   read a folder for each round that it has behind it;
4. write the new frontier to shared storage and read it back.

The write in step 4 keeps the plan of every round short and makes each round
durable: a restarted job resumes after the last stored round. Each round is
one Spark job; the frontier is counted by a metric observed during its
write. A frontier small enough is broadcast, so the edges are scanned in
place; a larger one is shuffled with the edges, after the edges of hub
sources have been split off and are met by broadcasting the few hub senders
(see ``SplitLinks``).

Taking the min (or max) over frontier offers is exact: the seeds at least
distance from v are exactly those at least distance from v's in-neighbours
that lie one round earlier.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators.joins import hot_keys, skew_split_join
from lodestar.sources.storage import new_run_dir, path_exists, read_bytes, remove_own_dir, write_bytes

STATE_SCHEMA = "vertex_id bigint, label bigint, depth int"
_FRONTIER_SCHEMA = "vertex_id bigint, label bigint"
ROUNDS_BETWEEN_SETS = 10
# Serialized size of one (vertex_id, label) row, used to size broadcasts.
_ROW_BYTES = 32


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """One (src, dst) row per element of every neighbours list. Repeated
    targets, self-links and heads on several rows all keep their rows."""
    return adjacency.select(F.col("vertex_id").alias("src"), F.explode("neighbors").alias("dst"))


def merge_adjacency_heads(adjacency: DataFrame) -> DataFrame:
    """One row per vertex with the multiset union of its lists, sorted, and
    its length. Lists are concatenated per task before the shuffle."""
    return (adjacency.groupBy("vertex_id")
            .agg(F.sort_array(F.flatten(F.collect_list("neighbors"))).alias("neighbors"))
            .select("vertex_id", "neighbors", F.size("neighbors").cast("bigint").alias("out_links")))


def head_vertices(adjacency: DataFrame) -> DataFrame:
    """Distinct heads of adjacency rows, as (vertex_id)."""
    return adjacency.select("vertex_id").distinct()


def dangling_targets(adjacency: DataFrame) -> DataFrame:
    """Targets that head no row, with the number of list elements naming
    them. Targets are counted before the anti-join, so a popular target is
    one row per task in the shuffle."""
    counts = (adjacency.select(F.explode("neighbors").alias("vertex_id"))
              .groupBy("vertex_id").agg(F.count("*").alias("in_links")))
    return counts.join(head_vertices(adjacency), "vertex_id", "left_anti")


def vertices_from_edges(edges: DataFrame) -> DataFrame:
    """Distinct non-null endpoints of (src, dst) rows, as (vertex_id)."""
    ends = (edges.select(F.col("src").alias("vertex_id"))
            .union(edges.select(F.col("dst").alias("vertex_id"))))
    return ends.where(F.col("vertex_id").isNotNull()).distinct()


def first_seeds(adjacency: DataFrame, n: int = 10) -> DataFrame:
    """The n smallest distinct heads as (vertex_id, seed_rank)."""
    smallest = head_vertices(adjacency).orderBy("vertex_id").limit(n)
    # A window over at most n rows: numbering the limited set is one small task.
    return smallest.select("vertex_id", F.row_number().over(Window.orderBy("vertex_id")).cast("int").alias("seed_rank"))


def init_labels(vertices: DataFrame, seeds: DataFrame) -> DataFrame:
    """Starting state: a seed is labelled with its own id at depth 0; every
    other vertex has NULL label and depth. ``vertices`` has distinct
    vertex_id values; seeds that are not vertices give no row."""
    s = seeds.select("vertex_id").distinct().withColumn("_seed", F.lit(True))
    return (vertices.select("vertex_id").join(s, "vertex_id", "left")
            .select("vertex_id",
                    F.when(F.col("_seed"), F.col("vertex_id")).alias("label"),
                    F.when(F.col("_seed"), F.lit(0)).cast("int").alias("depth")))


def seeds_in(seeds: DataFrame, vertices: DataFrame) -> DataFrame:
    """Seed ids that are also vertices (semi-join), as (vertex_id)."""
    return seeds.select("vertex_id").distinct().join(vertices.select("vertex_id"), "vertex_id", "left_semi")


def assigned_vertices(state: DataFrame, depth: int | None = None) -> DataFrame:
    """Labelled rows of a (vertex_id, label, depth) state; with ``depth``,
    only the vertices labelled in that round (the frontier)."""
    out = state.where(F.col("label").isNotNull())
    return out.where(F.col("depth") == depth) if depth is not None else out


def raw_offers(senders: DataFrame, links: DataFrame, broadcast: bool = False) -> DataFrame:
    """(vertex_id, label) for every out-link of every sender (vertex_id,
    label). ``broadcast`` ships the senders to every task instead of
    shuffling the links; use it only for a sender set of checked size."""
    side = senders.withColumnRenamed("vertex_id", "src")
    return (links.join(F.broadcast(side) if broadcast else side, "src")
            .select(F.col("dst").alias("vertex_id"), "label"))


def best_offer(offers: DataFrame, rule: str = "min") -> DataFrame:
    """Per target, the smallest (``min``) or largest (``max``) offered
    label. Offers are reduced inside each task before the shuffle, so a
    popular target costs one row per task."""
    pick = F.min if rule == "min" else F.max
    return offers.groupBy("vertex_id").agg(pick("label").alias("label"))


def offer_labels(senders: DataFrame, links: DataFrame, rule: str = "min", broadcast: bool = False) -> DataFrame:
    """Each sender offers its label along its out-links; per target the
    smallest or largest offer wins."""
    return best_offer(raw_offers(senders, links, broadcast), rule)


def keep_unassigned(candidates: DataFrame, labelled: DataFrame) -> DataFrame:
    """Candidates whose vertex carries no label yet (an anti-join)."""
    return candidates.join(labelled.select("vertex_id"), "vertex_id", "left_anti")


class SplitLinks:
    """The links split once into those of hub sources and the rest.

    Joined by shuffling on ``src``, one hub source could hold a large share
    of all links and land in one task. Split off (``hot_keys``: sources above
    1 / (8 x shuffle partitions) of the links, a bounded set), the hub links
    stay where they are and meet the few hub senders by broadcast, while the
    rest, with no source above that share, is shuffled evenly."""

    def __init__(self, links: DataFrame, threshold: int | None = None):
        self.hubs = hot_keys(links, "src", threshold)
        is_hub = F.col("src").isin(self.hubs)
        self.hub_links = links.where(is_hub).persist(StorageLevel.MEMORY_AND_DISK)
        # Dealt by source once, as the join of every round needs them.
        parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.rest_links = links.where(~is_hub).repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)

        self.links = self.hub_links.unionByName(self.rest_links)

    def offers(self, senders: DataFrame) -> DataFrame:
        rest = raw_offers(senders, self.rest_links)
        if not self.hubs:
            return rest
        # At most one row per hub: a bounded broadcast.
        hub_senders = senders.where(F.col("vertex_id").isin(self.hubs))
        return raw_offers(hub_senders, self.hub_links, broadcast=True).unionByName(rest)

    def release(self) -> None:
        self.hub_links.unpersist()
        self.rest_links.unpersist()


class LabelledPages:
    """The pages labelled so far, in a bounded number of folders.

    A round adds its own folder of new pages. Once ``most`` of these have gathered,
    they and the set before them are stored as one new set, dealt by page. Spread
    over the rounds, a page is rewritten once every ``most`` rounds."""

    def __init__(self, spark: SparkSession, most: int = ROUNDS_BETWEEN_SETS):
        self._spark, self._most = spark, most
        self._set: str | None = None
        self.folders: list[str] = []

    def _read(self) -> DataFrame:
        return self._spark.read.schema("vertex_id bigint").parquet(*self.folders)

    def add(self, folder: str) -> None:
        self.folders.append(folder)
        if len(self.folders) > self._most:
            path = new_run_dir(self._spark, "labelled-pages")
            self._read().repartition("vertex_id").write.parquet(path)
            self.release()
            self._set, self.folders = path, [path]

    def without(self, candidates: DataFrame) -> DataFrame:
        """The candidates that carry no label yet."""
        return keep_unassigned(candidates, self._read())

    def release(self) -> None:
        if self._set:
            remove_own_dir(self._spark, self._set)
            self._set = None


def _broadcast_rows(spark: SparkSession) -> int:
    threshold = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold")).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", threshold).groups()
    return max(int(number) << (10 * " kmgtp".index(unit or " ")), 0) // _ROW_BYTES


def _claim_state(state_dir: str, edges: DataFrame, seeds: DataFrame, rule: str) -> None:
    """Note what the rounds under ``state_dir`` are of, or fail if they are of
    another run. Rows count in any order."""
    def mark(rows: DataFrame, *columns: str) -> str:
        return str(tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()))

    spark, path = edges.sparkSession, f"{state_dir}/input"
    now = "\n".join([rule, mark(seeds.select("vertex_id").distinct(), "vertex_id"), mark(edges, "src", "dst")])
    if not path_exists(spark, path):
        write_bytes(spark, path, now.encode())
    elif read_bytes(spark, path).decode() != now:
        raise ValueError(f"{state_dir} holds rounds of other links, seeds or another rule")


def spread_labels(edges: DataFrame, seeds: DataFrame, rounds: int | None, rule: str = "min",
                  state_dir: str | None = None,
                  on_round: Callable[[int, int], None] | None = None,
                  broadcast_rows: int | None = None, hub_threshold: int | None = None) -> DataFrame:
    """Labelled vertices after at most ``rounds`` rounds (None: until no
    vertex changes), as (vertex_id, label, depth).

    ``edges`` holds (src, dst) with no NULL; ``seeds`` holds (vertex_id).
    ``rule`` is ``"min"`` or ``"max"``: which seed wins among those at the
    least distance. Unlabelled vertices have no row.

    Each round's new vertices are stored under ``state_dir`` as
    ``depth=<r>``; together they are the state after round r. If
    ``state_dir`` already holds rounds, the run resumes after the last one it
    asks for. It fails if they were stored for other links, seeds or rule.

    A frontier of at most ``broadcast_rows`` rows (by default what fits the
    session's broadcast threshold) is broadcast. A larger one is shuffled
    with the links, after splitting off the links of hub sources (more than
    ``hub_threshold`` links; by default 1 / (8 x shuffle partitions) of all
    links), which are joined by broadcasting the few hub senders instead.
    """
    if rule not in ("min", "max"):
        raise ValueError("rule must be 'min' or 'max'")
    spark = edges.sparkSession
    if state_dir:
        _claim_state(state_dir, edges, seeds, rule)
    state_dir = state_dir or new_run_dir(spark, "spread")
    limit = _broadcast_rows(spark) if broadcast_rows is None else broadcast_rows

    links = edges.select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)

    def round_path(r: int) -> str:
        return f"{state_dir}/depth={r}"

    def read_round(r: int) -> DataFrame:
        return spark.read.schema(_FRONTIER_SCHEMA).parquet(round_path(r))

    def write_counted(df: DataFrame, path: str) -> int:
        # The row count comes from an observed metric of the write itself.
        seen = Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        return int(seen.get["rows"])

    done = 0
    while (rounds is None or done < rounds) and path_exists(spark, f"{round_path(done + 1)}/_SUCCESS"):
        done += 1
    if path_exists(spark, f"{round_path(0)}/_SUCCESS"):
        frontier_rows = read_round(done).count()
    else:
        start = seeds.select("vertex_id").distinct().select("vertex_id", F.col("vertex_id").alias("label"))
        frontier_rows = write_counted(start, round_path(0))
        done = 0

    frontier = read_round(done)
    labelled = LabelledPages(spark)
    for i in range(done + 1):
        labelled.add(round_path(i))
    split = None
    r = done
    while frontier_rows > 0 and (rounds is None or r < rounds):
        r += 1
        if frontier_rows <= limit:
            offers = raw_offers(frontier, links, broadcast=True)
        else:
            split = split or SplitLinks(links, hub_threshold)
            offers = split.offers(frontier)
        frontier_rows = write_counted(labelled.without(best_offer(offers, rule)), round_path(r))
        labelled.add(round_path(r))
        frontier = read_round(r)
        if split and links is not split.links:  # the split copy serves from now on
            links.unpersist()
            links = split.links
        if on_round:
            on_round(r, frontier_rows)

    links.unpersist()
    labelled.release()
    if split:
        split.release()
    paths = [round_path(i) for i in range(r + 1)]
    return spark.read.option("basePath", state_dir).schema(STATE_SCHEMA).parquet(*paths)


def vertex_labels(vertices: DataFrame, labelled: DataFrame, keep_reached_targets: bool = True) -> DataFrame:
    """Per-vertex result: every vertex of ``vertices`` with its label and
    depth (NULL when unreached), plus labelled ids outside ``vertices``
    (targets that head no row) when ``keep_reached_targets``."""
    how = "full" if keep_reached_targets else "left"
    return (vertices.select("vertex_id").join(labelled, "vertex_id", how)
            .select("vertex_id", "label", "depth"))


def partition_sizes(labels: DataFrame, unassigned_label: int | None = -1) -> DataFrame:
    """Vertices per label as (label, size). Unlabelled rows count under
    ``unassigned_label``, or are left out when it is None."""
    if unassigned_label is None:
        labels = labels.where(F.col("label").isNotNull())
        key = F.col("label")
    else:
        key = F.coalesce("label", F.lit(unassigned_label).cast("bigint"))
    return labels.groupBy(key.alias("label")).agg(F.count("*").alias("size"))


def edge_cut(links: DataFrame, labels: DataFrame, unassigned_label: int = -1,
             hot_threshold: int | None = None) -> DataFrame:
    """Links counted by the labels of their ends, (src_label, dst_label, links).

    Links are first counted per (src, dst), then labelled on the target side
    and counted per (src, dst_label): a popular target is reduced to a few
    rows before the source side is joined. The target-side lookup keeps
    popular targets out of the shuffle (``skew_split_join``); after the count
    per (src, dst_label) a source has at most one row per label."""
    lab = labels.where(F.col("label").isNotNull()).select("vertex_id", "label")
    none = F.lit(unassigned_label).cast("bigint")
    pairs = links.groupBy("src", "dst").agg(F.count("*").alias("n"))
    by_dst = (skew_split_join(pairs, lab.withColumnRenamed("vertex_id", "dst"), "dst", "left", hot_threshold)
              .groupBy("src", F.coalesce("label", none).alias("dst_label"))
              .agg(F.sum("n").alias("n")))
    by_src = (by_dst.join(lab.withColumnRenamed("vertex_id", "src"), "src", "left")
              .groupBy(F.coalesce("label", none).alias("src_label"), "dst_label")
              .agg(F.sum("n").alias("links")))
    return by_src.select("src_label", "dst_label", "links")
