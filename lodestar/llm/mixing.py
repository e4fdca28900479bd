"""Mixing sources to target weights, with DataFrame operations only.

Each source is cut into blocks by a hash of the document id, which permutes its
documents. A source takes whole passes over its blocks and, for what is left of
its target, a prefix of them. A splitting tree then halves the taken blocks
again and again at random until every output shard has its own. A random half
holds of each source a multivariate hypergeometric share, so every shard mixes
the sources in the target proportions, and no shard needs to see another's
documents. Only block counts go through the tree, never documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.sources.storage import stored
from lodestar.sources.tables import load_table

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCKS = 256
SLOTS = 4096  # finer parts of a block, where a source's last pass ends
BROADCAST_ROWS = 200_000  # of about 60 bytes


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """(source, source_size, target) for (source, size) rows.

    The sources, ascending with null last, have the given weights in turn and
    share the sum of all sizes. A target stops at ``most`` times its source's
    size; what is over goes to the others by weight, and so on."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", weight.cast("double")).withColumn("most", F.lit(most) * F.col("source_size")))
    everything = Window.partitionBy(F.lit(0))
    # Sources reach their limit in the order of limit by weight, so each one is
    # compared with the share that is left once those before it are full.
    left = Window.orderBy(F.col("most") / F.col("weight"), F.col("source")).rowsBetween(0, Window.unboundedFollowing)
    earlier = F.sum("most").over(everything) - F.sum("most").over(left)
    total = F.sum("source_size").over(everything)
    full = F.col("most") / F.col("weight") <= (total - earlier) / F.sum("weight").over(left)
    share = (total - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything)) \
        / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return (sources.withColumn("full", full)
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("most").cast("double")).otherwise(F.col("weight") * share).alias("target")))


def _last_parts(sizes: DataFrame, part: Column, wanted: DataFrame) -> DataFrame:
    """(source, end, rest): the part where each source's ``rest`` words run out,
    with parts taken in order, and what is left of ``rest`` before it."""
    through = Window.partitionBy("source").orderBy("part")
    parts = (sizes.groupBy("source", part.alias("part")).agg(F.sum("size").alias("size"))
             .withColumn("before", F.sum("size").over(through) - F.col("size")))
    return (parts.join(wanted, parts["source"].eqNullSafe(wanted["source"])).where(F.col("before") <= F.col("rest"))
            .groupBy(parts["source"])
            .agg(F.max(F.struct("part", (F.col("rest") - F.col("before")).alias("rest"), "size")).alias("last"))
            .select("source", F.col("last.part").alias("end"), F.col("last.rest").alias("rest"), F.col("last.size").alias("size")))


def draw_plan(sizes: DataFrame, shards: int, weights: Sequence[float] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """(source, block, source_size, target, last_slot, extra, shards) for (source,
    slot, size) rows: the output shard of each pass over the block. The last of
    these takes only the documents up to ``last_slot`` and those in ``extra``."""
    block = F.floor(F.col("slot") / SLOTS)
    targets = stored(source_targets(sizes, weights, most)
                     .withColumn("passes", F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)) + F.lit(1e-9)))
                     .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "mix-targets")
    ends = _last_parts(sizes, block, targets.select("source", "rest")).drop("size")
    inside = (sizes.alias("s").join(ends.alias("e"), F.col("s.source").eqNullSafe(F.col("e.source"))
                                    & (F.floor(F.col("s.slot") / SLOTS) == F.col("e.end"))).select("s.*"))
    slots = _last_parts(inside, F.col("slot"), ends.select("source", "rest"))
    # Documents are whole, so one more slot is taken where that comes nearer to
    # the target: the one whose size fits what is left best.
    fits = (sizes.alias("s").join(slots.alias("e"), F.col("s.source").eqNullSafe(F.col("e.source")) & (F.col("slot") >= F.col("end")))
            .groupBy("e.source", "end", "rest")
            .agg(F.min(F.struct(F.abs(F.col("s.size") - F.col("rest")).alias("miss"), "slot")).alias("best")))
    cuts = fits.select("source", (F.col("end") - 1).alias("cut"),
                       F.when(F.col("best.miss") < F.col("rest"), F.col("best.slot")).otherwise(-1).alias("extra"))

    blocks = (targets.alias("t").join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
              .select("t.*", "c.cut", "c.extra", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")))
    in_last = F.coalesce((F.col("block") <= F.floor(F.col("cut") / SLOTS)) | (F.col("block") == F.floor(F.col("extra") / SLOTS)),
                         F.lit(False))
    blocks = blocks.select("source", "block", "source_size", "target", "extra",
                           F.when(in_last, F.col("cut")).otherwise(BLOCKS * SLOTS).alias("last_slot"),
                           (F.col("passes") + in_last.cast("int")).cast("int").alias("passes"))
    taken = _split(blocks.where("passes > 0").select("source", "block", F.explode(F.sequence(F.lit(1), "passes")).alias("pass")),
                   shards)
    return (blocks.alias("b").join(taken.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))
                                   & (F.col("b.block") == F.col("t.block")), "left")
            .select("b.source", "b.block", "source_size", "target", "last_slot", "extra",
                    F.coalesce("shards", F.array().cast("array<int>")).alias("shards")))


def _split(drawn: DataFrame, shards: int) -> DataFrame:
    """(source, block, shards): the splitting tree over (source, block, pass) rows."""
    drawn = drawn.withColumn("shard", F.lit(0))
    for level in range(1, shards.bit_length()):
        node = Window.partitionBy("shard")
        place = F.row_number().over(node.orderBy(F.xxhash64("source", "block", "pass", F.lit(level)), "source", "block", "pass"))
        right = (place * 2 > F.count("*").over(node)).cast("int")
        drawn = drawn.withColumn("shard", F.col("shard") * 2 + right)
    passes = F.array_sort(F.collect_list(F.struct("pass", "shard")))
    return drawn.groupBy("source", "block").agg(F.transform(passes, lambda x: x["shard"]).alias("shards"))


def mix(documents: DataFrame, shards: int | None = None, weights: Sequence[float] = WEIGHTS,
        most: int = MOST_PASSES) -> DataFrame:
    """The documents with ``size`` (in words), ``source_size``, ``target`` (of
    the source, in words) and ``shards``: the output shards that take the
    document, one entry for each time. Columns of these names are replaced.

    The shards are 0 to ``shards`` - 1, a power of two (by default at least the
    session's shuffle partitions). Null ids share one place in the permutation;
    a null source is a source of its own, the last; a null text has size 0.
    Reruns on equal rows agree. An empty table gives an empty result."""
    spark = documents.sparkSession
    if shards is None:
        shards = 1 << (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    if shards & (shards - 1):
        raise ValueError("shards must be a power of two")
    slot = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(BLOCKS * SLOTS))
    sizes = stored(documents.select("source", slot.alias("slot"), word_count().alias("size"))
                   .groupBy("source", "slot").agg(F.sum("size").alias("size")), "mix-sizes")
    plan = stored(draw_plan(sizes, shards, weights, most), "mix-plan")
    if plan.count() <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    documents = documents.drop("size", "source_size", "target", "shards")
    same = documents["source"].eqNullSafe(plan["source"]) & (F.floor(slot / SLOTS) == plan["block"])
    whole = F.when((slot <= F.col("last_slot")) | (slot == F.col("extra")), F.col("shards")).otherwise(F.slice("shards", 1, F.size("shards") - 1))
    return documents.join(plan, same).select(documents["*"], word_count().alias("size"), "source_size", "target",
                                             whole.alias("shards"))


def mixture_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken, shards): how many words the mix of the
    ``documents`` table takes from each document, repeats counted, and for which shards."""
    mixed = mix(load_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` as often as the mix takes them, each output shard in one task and
    in an order of its own."""
    # Packed, the documents keep columns that are named like those of the mix.
    packed = docs.select(F.struct("*").alias("document"), "doc_id", "source", "text")
    drawn = mix(packed).select("document", F.posexplode("shards").alias("pass", "shard"))
    shards = 1 << (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    return (drawn.repartitionById(shards, "shard")
            .sortWithinPartitions(F.xxhash64(F.lit("order"), "document.doc_id", "pass")).select("document.*"))
