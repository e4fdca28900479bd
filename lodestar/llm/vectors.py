"""Near-duplicate embeddings by NN-descent.

Equal vectors count as one. The vectors of a label are dealt into cells, and all
pairs inside a cell are compared, so a label that fits into one cell is done. In
larger labels every vector keeps lists of its nearest known neighbours, inside and
outside its component. A round compares the vectors that meet in one list:
neighbours of a common neighbour are likely close. Rounds go on until they join
nothing more and a sample compared with all vectors has no link between two
components. Where only the sample still finds such links, the lists are full of
neighbours that don't lead there, and become twice as long.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators.components import connected_components
from lodestar.sources.storage import stored
from lodestar.sources.tables import load_table

THRESHOLD = 0.98
NEIGHBOURS = 12
AUDIT_VECTORS = 1000
BLOCK = 1024
CELL = BLOCK

_CANDIDATES = "id long, other long, cosine double"


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of unit length in double precision, with zeros behind shorter vectors."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), sizes.max(initial=1)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)  # squares stay within range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(id, label, vector) of the rows that can have links: label and vec_id not
    null, and all components finite and not all zero. Vectors of unequal length have
    no cosine, so the length is part of the label."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where(finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
                             & F.col("vec_id").isNotNull())
            .select(F.col("vec_id").alias("id"), F.concat_ws(" ", F.size("embedding"), "label").alias("label"),
                    F.col("embedding").alias("vector")))


def _nearest(candidates: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest neighbours of each vector inside its component, and
    as many outside."""
    best = Window.partitionBy("id", "outside").orderBy(F.desc("cosine"), "other")
    return candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).drop("rank")


def _pairs(ids: np.ndarray, cosine: np.ndarray, most: int, threshold: float) -> pa.Table:
    """From cosines in groups (groups x members x members; -2: no pair): the
    ``most`` nearest others of each member, and with a null cosine the first
    member that its links reach within the group, however many they are."""
    most = min(most, cosine.shape[2] - 1)
    best = np.argpartition(-cosine, most, axis=2)[:, :, :most] if most > 0 else np.zeros((*ids.shape, 0), dtype=np.int64)
    values = np.take_along_axis(cosine, best, axis=2).ravel()
    others = np.take_along_axis(np.broadcast_to(ids[:, None, :], cosine.shape), best, axis=2).ravel()
    real = values > -2

    near, alone = cosine >= threshold, np.broadcast_to(np.arange(ids.shape[1]), ids.shape)
    first, last = alone, None
    while last is None or (first != last).any():
        last = first
        first = np.minimum(first, np.where(near, first[:, None, :], ids.shape[1]).min(axis=2))
        first = np.take_along_axis(first, first, axis=1)
    linked = first != alone
    roots = np.take_along_axis(ids, first, axis=1)[linked]
    return pa.table({"id": np.concatenate([np.repeat(ids.ravel(), best.shape[2])[real], ids[linked]]),
                     "other": np.concatenate([others[real], roots]),
                     "cosine": pa.concat_arrays([pa.array(values[real]), pa.nulls(len(roots), pa.float64())])})


def compare_cells(vectors: DataFrame, most: int, threshold: float, cell: float = CELL, seed: int = 0) -> DataFrame:
    """Compare all pairs inside each cell. Vectors are dealt into cells by the
    signs of random projections within their label; a label of at most ``cell``
    vectors is one cell, which needs no lists of neighbours."""
    planes = np.random.default_rng(seed).standard_normal((16, 1 << 14))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit(batch.column("vector"))
            bits = (unit @ planes[:, :unit.shape[1]].T > 0) @ (1 << np.arange(16))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bits)], [*batch.schema.names, "sides"])

    def compare(group: pa.Table) -> pa.Table:
        unit = _unit(group.column("vector").combine_chunks())
        cosine = unit @ unit.T
        np.fill_diagonal(cosine, -2)
        lists = most if group.column("cells")[0].as_py() > 1 else 0
        return _pairs(group.column("id").to_numpy()[None], cosine[None], lists, threshold)

    cells = F.pow(F.lit(2), F.least(F.ceil(F.log2(F.greatest(F.col("n") / cell, F.lit(1)))), F.lit(16))).cast("long")
    sizes = vectors.groupBy("label").agg(F.count("*").alias("n")).select("label", cells.alias("cells"))
    dealt = (vectors.select("id", "label", "vector").mapInArrow(sides, f"id long, label string, vector {vectors.schema['vector'].dataType.simpleString()}, sides long")
             .join(F.broadcast(sizes), "label").withColumn("cell", F.pmod("sides", "cells")))
    parts = dealt.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    # Each two parts of a cell meet in one group, so that no pair is left out.
    part = F.pmod(F.xxhash64("id"), "parts").cast("int")
    facing = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_except(F.sequence(F.lit(0), F.col("parts") - 1), F.array("part")))
    return (dealt.join(parts, ["label", "cell"]).withColumn("part", part).withColumn("facing", F.explode(facing))
            .groupBy("label", "cell", F.least("part", "facing").alias("i"), F.greatest("part", "facing").alias("j"))
            .applyInArrow(compare, _CANDIDATES))


def next_candidates(lists: DataFrame, vectors: DataFrame, most: int, threshold: float) -> DataFrame:
    """Compare the vectors that meet in one list: a vector, its neighbours and
    the nearest of those that name it as theirs."""
    named = lists.select(F.col("other").alias("id"), F.col("id").alias("other"), "cosine", "outside")
    meet = (lists.select("id", "other").union(_nearest(named, most).select("id", "other"))
            .union(lists.select("id", F.col("id").alias("other"))).distinct()
            .withColumnsRenamed({"id": "at", "other": "id"}).join(vectors.select("id", "vector"), "id"))
    bundles = max(1, vectors.count() * most // (NEIGHBOURS * BLOCK))

    def compare(bundle: pa.Table) -> pa.Table:
        bundle = bundle.sort_by("at")
        at, ids = bundle.column("at").to_numpy(), bundle.column("id").to_numpy()
        unit = _unit(bundle.column("vector").combine_chunks())
        group = np.cumsum(np.concatenate([[False], at[1:] != at[:-1]]))
        place = np.arange(len(at)) - np.searchsorted(group, group)
        shape = (group[-1] + 1, max(place.max() + 1, 2))
        members, points = np.full(shape, -1, dtype=np.int64), np.zeros((*shape, unit.shape[1]))
        there = np.zeros(shape, dtype=bool)
        members[group, place], points[group, place], there[group, place] = ids, unit, True
        cosine = points @ points.transpose(0, 2, 1)
        cosine[~(there[:, :, None] & there[:, None, :]) | np.eye(shape[1], dtype=bool)] = -2
        return _pairs(members, cosine, 3, threshold)

    return meet.groupBy(F.pmod(F.xxhash64("at"), F.lit(bundles)).alias("bundle")).applyInArrow(compare, _CANDIDATES)


def parted_links(vectors: DataFrame, components: DataFrame, threshold: float, sample: int = AUDIT_VECTORS) -> int:
    """Number of links between two components, over about ``sample`` vectors that
    are compared with all others of their label."""
    share = min(1.0, sample / max(1, vectors.count()))
    placed = vectors.join(components, "id", "left").select("id", "label", "vector", F.coalesce("component", "id").alias("component"))
    asked = placed.where(F.pmod(F.xxhash64(F.lit("audit"), "id"), F.lit(1_000_000)) < int(share * 1e6)).toArrow()
    if not len(asked):
        return 0
    shared = vectors.sparkSession.sparkContext.broadcast(asked)

    def links_between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parted = 0
            for label in pc.unique(batch.column("label")):
                left, right = (rows.filter(pc.equal(rows.column("label"), label)) for rows in (shared.value, batch))
                if len(left):
                    near = _unit(left.column("vector").combine_chunks()) @ _unit(right.column("vector")).T >= threshold
                    parted += int((near & (left.column("component").to_numpy()[:, None] != right.column("component").to_numpy())).sum())
            yield pa.RecordBatch.from_pydict({"parted": [parted]})

    return placed.mapInArrow(links_between, "parted long").agg(F.coalesce(F.sum("parted"), F.lit(0))).first()[0]


def vector_components(vectors: DataFrame, threshold: float = THRESHOLD, most: int = NEIGHBOURS, cell: int = CELL) -> DataFrame:
    """(id, component) of the vectors that have links."""
    def joined(links: DataFrame) -> DataFrame:
        return stored(connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b"))), "vector-components")

    link = F.col("cosine").isNull()
    known = stored(compare_cells(vectors, most, threshold, cell), "vector-candidates")
    components = joined(known.where(link))
    large = vectors.groupBy("label").count().where(F.col("count") > cell)
    if large.isEmpty():
        return components
    searched = stored(vectors.join(F.broadcast(large), "label", "left_semi"), "vectors-searched")
    known, joins = known.where(~link), None
    for step in count(1):
        own, others = components.toDF("id", "own"), components.toDF("other", "others")
        outside = F.coalesce("own", "id") != F.coalesce("others", "other")
        lists = stored(_nearest(known.groupBy("id", "other").agg(F.max("cosine").alias("cosine"))
                                .join(own, "id", "left").join(others, "other", "left")
                                .select("id", "other", "cosine", outside.alias("outside")), most), "vector-lists")
        found = next_candidates(lists, searched, most, threshold)
        if step > 1:  # cells of other projections bring in new neighbours
            found = found.union(compare_cells(searched, most, threshold, cell, seed=step))
        found = stored(found, "vector-candidates")
        components = joined(found.where(link).select("id", "other").union(components))
        known = lists.select("id", "other", "cosine").union(found.where(~link))
        before, joins = joins, components.where("id <> component").count()
        if joins == before:
            if not parted_links(searched, components, threshold):
                return components
            most *= 2


def count_links(members: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(id, n_links) of (id, component, copies, vector) rows: all links with the
    copies of others inside each component. Small components are compared many at a time; a large one is cut
    into blocks, and each pair of blocks is a task of its own."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    bundles = max(1, members.count() // BLOCK)
    rows = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    each = F.sequence(F.lit(0), F.col("blocks") - 1)
    small = F.col("blocks") == 1
    # A row stands on the left of one row of block pairs and on the right of one column.
    tiles = (rows.where(small).select("id", "component", "copies", "vector", F.lit(0).alias("side"), F.lit(0).alias("i"), F.lit(0).alias("j"))
             .union(rows.where(~small).select("id", "component", "copies", "vector", F.lit(1), "block", F.explode(each)))
             .union(rows.where(~small).select("id", "component", "copies", "vector", F.lit(2), F.explode(each), "block")))
    key = F.when(F.col("side") == 0, F.pmod(F.xxhash64("component"), F.lit(bundles))).otherwise(F.col("component"))

    def count_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("component")
        side, component, ids, copies = (tile.column(c).to_numpy() for c in ("side", "component", "id", "copies"))
        unit = _unit(tile.column("vector").combine_chunks())
        found = np.zeros(len(ids), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(component)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(ids)]):
            part = np.arange(start, end)
            left, right = part[side[part] != 2], part[side[part] != 1]
            near = unit[left] @ unit[right].T >= threshold
            found[left] += (near & (ids[left][:, None] != ids[right])) @ copies[right]
        return pa.table({"id": ids, "n_links": found})

    return (tiles.groupBy(key.alias("key"), (F.col("side") > 0).alias("large"), "i", "j").applyInArrow(count_tile, "id long, n_links long")
            .groupBy("id").agg(F.sum("n_links").alias("n_links")))


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = THRESHOLD, most: int = NEIGHBOURS,
                           cell: int = CELL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each (vec_id, label, embedding) row.

    Vectors with equal labels link when their cosine, in double precision, is at
    least ``threshold``. A vector links with nothing if its label is null, or if
    it is null, empty, zero or holds a null or non-finite component, and vectors of
    unequal length don't link. Repeated
    rows of one vec_id count as one vector. Other columns are ignored, and an
    empty table gives an empty result."""
    rows = stored(usable_vectors(embeddings).dropDuplicates(["id"]), "vectors")
    vectors = stored(rows.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors-distinct")
    components = vector_components(vectors, threshold, most, cell)
    counts = count_links(vectors.join(components, "id").select("id", "component", "copies", "vector"), threshold)
    placed = (vectors.join(components, "id", "left").join(counts, "id", "left")
              .select("id", "label", "vector", F.coalesce("component", "id").alias("component"),
                      (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "copies"))
    # Only vectors with copies have to be met by value.
    found = (placed.where("copies = 1").select("id", "component", "n_links")
             .union(rows.join(placed.where("copies > 1").drop("id"), ["label", "vector"]).select("id", "component", "n_links")))
    component = F.coalesce("component", "vec_id")
    return (embeddings.select("vec_id").join(found, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``near_duplicate_vectors`` of the ``embeddings`` table."""
    return near_duplicate_vectors(load_table(spark, tables_dir, "embeddings"))
