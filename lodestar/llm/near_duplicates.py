"""Near-duplicate documents by an exact Jaccard join of word shingles.

Two shingle sets of similarity t share a shingle among the first (1 - t) of
each, in any common order of shingles. Putting crowded shingles last keeps the
groups that meet this way small. Documents of one group stand in order of set
size and form tiles of bounded size; within a tile only sizes within the ratio
t meet. There each pair's hashed bitmaps bound its overlap from above, and the
sorted shingle arrays of pairs that pass are intersected exactly.

Groups of many copies never become all their pairs: equal sets are one, and the
first rounds link every document with a few partners only. The last round takes
all pairs left between different components, so no link between them is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators.components import connected_components
from lodestar.llm.words import batches_by_bytes, mix, shingle_sets
from lodestar.sources.storage import stored
from lodestar.sources.tables import load_table

SIMILARITY = 80  # per cent
CROWD_BITS = 20
BITMAP_BITS = 512
TILE = 2048
PAIRS_AT_ONCE = 500_000
INTERSECTIONS = 256  # with one document, in one group
FILTER_BITS = 24


def _digests(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each shingle set, 0 for an empty one. It names the
    class of all documents with that set."""
    digest = np.zeros(len(offsets) - 1, dtype=np.uint64)
    some = np.diff(offsets) > 0
    if some.any():
        digest[some] = mix(np.add.reduceat(mix(shingles + np.uint64(1)), offsets[:-1][some])) | np.uint64(1)
    return digest.view(np.int64)


def _bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """A bitmap of each set, in which every shingle flips one bit. It has about
    as many bits as the set has shingles, and at least BITMAP_BITS."""
    maps = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        bits = max(BITMAP_BITS, 1 << int(end - start).bit_length())
        flips = np.bincount((shingles[start:end] & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        maps.append(np.packbits(flips.astype(bool)).tobytes())
    return maps


def _fold(bitmap: np.ndarray, size: int) -> np.ndarray:
    """The bitmap that the same set has with fewer bits."""
    while len(bitmap) > size:
        bitmap = bitmap[:len(bitmap) // 2] ^ bitmap[len(bitmap) // 2:]
    return bitmap


def _shortened(bitmap: bytes) -> bytes:
    """Half the bits or fewer, but at least BITMAP_BITS: enough to tell sets
    apart that have little in common."""
    return _fold(np.frombuffer(bitmap, dtype=np.uint64), max(BITMAP_BITS // 64, len(bitmap) // 16)).tobytes()


def _differing_bits(bitmaps: list[bytes], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bits differ between the bitmaps numbered ``a`` and ``b``, each
    pair at the size of its smaller bitmap."""
    sizes = np.fromiter(map(len, bitmaps), dtype=np.int64, count=len(bitmaps))
    size, differ = np.minimum(sizes[a], sizes[b]), np.zeros(len(a), dtype=np.int64)
    for width in np.unique(size):
        wide = np.flatnonzero(sizes >= width)
        folded = np.stack([_fold(np.frombuffer(bitmaps[i], dtype=np.uint64), width // 8) for i in wide])
        row = np.zeros(len(bitmaps), dtype=np.int64)
        row[wide] = np.arange(len(wide))
        pairs = np.flatnonzero(size == width)
        for part in np.array_split(pairs, len(pairs) * int(width) // (32 << 20) + 1):
            differ[part] = np.bitwise_count(folded[row[a[part]]] ^ folded[row[b[part]]]).sum(axis=1, dtype=np.int64)
    return differ


def describe_sets(documents: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, n, id, bitmap, short) of each document: the size of its shingle set,
    the set's class, its bitmap and this folded. And how crowded each bucket of shingle hashes is: 0
    up to twice the mean, then one more for each doubling."""
    size, chunk = 1 << CROWD_BITS, 1 << 14

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.uint32)
        schema = pa.schema({"doc_id": pa.int64(), "n": pa.int64(), "id": pa.int64(), "bitmap": pa.binary(), "short": pa.binary(),
                            "part": pa.int32()})
        for batch in batches:
            for start, end in batches_by_bytes(batch.column("text")):
                shingles, offsets = shingle_sets(batch.column("text").slice(start, end - start))
                total += np.bincount(shingles >> np.uint64(64 - CROWD_BITS), minlength=size).astype(np.uint32)
                bitmaps = _bitmaps(shingles, offsets)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(start, end - start), "n": np.diff(offsets), "id": _digests(shingles, offsets),
                    "bitmap": bitmaps, "short": [_shortened(m) for m in bitmaps],
                    "part": pa.nulls(end - start, pa.int32())}, schema=schema)
        if total.any():
            counts, none = total.reshape(-1, chunk), pa.nulls(size // chunk, pa.int64())
            yield pa.RecordBatch.from_pydict({"doc_id": none, "n": none, "id": none, "bitmap": [c.tobytes() for c in counts],
                                              "short": pa.nulls(size // chunk, pa.binary()),
                                              "part": np.arange(len(counts), dtype=np.int32)}, schema=schema)

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, dtype=np.uint32).astype(np.int64) for c in table.column("bitmap").to_pylist())
        return pa.table({"part": table.column("part").slice(0, 1), "counts": [total.tobytes()]})

    rows = stored(documents.select("doc_id", "text").mapInArrow(describe, "doc_id long, n long, id long, bitmap binary, short binary, part int"),
                  "shingle-set-classes")
    counted = (rows.where("part IS NOT NULL").select("part", "bitmap").groupBy("part")
               .applyInArrow(add, "part int, counts binary").toArrow())
    total = np.zeros(size, dtype=np.int64)
    for part, counts in zip(counted.column("part").to_pylist(), counted.column("counts").to_pylist()):
        total[part * chunk:(part + 1) * chunk] = np.frombuffer(counts, dtype=np.int64)
    return (rows.where("part IS NULL").drop("part"),
            np.log2(np.maximum(total / max(total.mean(), 1), 1)).astype(np.uint8))


def first_shingles(documents: DataFrame, crowded: np.ndarray, similarity: int) -> DataFrame:
    """(shingle, id): the first shingles of each class of equal sets, in the
    order that puts crowded ones last. A task gives each class it meets once."""
    shared = documents.sparkSession.sparkContext.broadcast(crowded)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = {0}
        for batch in batches:
            for start, end in batches_by_bytes(batch.column(0)):
                shingles, offsets = shingle_sets(batch.column(0).slice(start, end - start))
                order = (shared.value[shingles >> np.uint64(64 - CROWD_BITS)].astype(np.uint64) << np.uint64(58)) | (shingles >> np.uint64(6))
                rows, ids = [order[:0]], [np.zeros(0, dtype=np.int64)]
                for digest, a, b in zip(_digests(shingles, offsets).tolist(), offsets[:-1], offsets[1:]):
                    if digest not in seen:
                        seen.add(digest)
                        rows.append(np.sort(order[a:b])[:(b - a) - -(-similarity * (b - a) // 100) + 1])
                        ids.append(np.full(len(rows[-1]), digest))
                yield pa.RecordBatch.from_pydict({"shingle": np.concatenate(rows).view(np.int64), "id": np.concatenate(ids)})

    return documents.where("doc_id IS NOT NULL").select("text").mapInArrow(first, "shingle long, id long")


def _shared_shingles(rows: DataFrame) -> DataFrame:
    """The distinct (shingle, id) rows whose shingle another class has too."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far, and whether it is already known to share
        for batch in batches:
            if not len(batch):
                continue
            joined = pa.Table.from_batches([*([held[0]] if held else []), batch]).combine_chunks()
            shingle, ids = joined.column("shingle").to_numpy(), joined.column("id").to_numpy()
            new = np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (ids[1:] != ids[:-1])])
            joined, shingle = joined.filter(pa.array(new)).combine_chunks(), shingle[new]
            same = shingle[1:] == shingle[:-1]
            shares = np.concatenate([same, [False]]) | np.concatenate([[bool(held and held[1])], same])
            held = joined.slice(len(joined) - 1).to_batches()[0], bool(shares[-1])
            yield from joined.slice(0, len(joined) - 1).filter(pa.array(shares[:-1])).to_batches()
        if held and held[1]:
            yield held[0]

    return (rows.repartition("shingle").sortWithinPartitions("shingle", "id")
            .mapInArrow(keep, "shingle long, id long"))


def _tiles(shared: DataFrame) -> DataFrame:
    """Rows with their tile: a shingle's rows are one tile or, where they are
    more than TILE, parts of which every two make a tile."""
    counts = shared.groupBy("shingle").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts")).where("parts > 1")
    rows = shared.join(counts, "shingle", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("id"), "parts").cast("int")
    rows = rows.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return rows.select(F.xxhash64("shingle", F.least("part", "other"), F.greatest("part", "other")).alias("tile"),
                       F.signum(F.col("part") - F.col("other")).cast("int").alias("side"), "id")


def _bounded_pairs(component: bool, every: bool, similarity: int):
    """Per tile, pairs of different components whose bitmaps allow the wanted
    overlap; unless ``every``, only a few for each document or component."""
    def pairs_of(tile: pa.Table) -> Iterator[pa.RecordBatch]:
        key = tile.column("tile").to_numpy()
        group = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
        n, ids, side = (tile.column(c).to_numpy() for c in ("n", "id", "side"))
        component_of = tile.column("component").to_numpy() if component else ids
        bitmaps = tile.column("bitmap").to_pylist()
        place = group * (1 << 32) + n
        last = np.searchsorted(place, group * (1 << 32) + n * 100 // similarity, side="right")
        partners = last - np.arange(len(ids)) - 1
        ends = np.cumsum(partners)
        start = 0
        while start < len(ids):
            end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS_AT_ONCE, side="right")))
            a = np.repeat(np.arange(start, end), partners[start:end])
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(partners[start:end]) - partners[start:end], partners[start:end])
            start = end
            new = (component_of[a] != component_of[b]) & ((side[a] != side[b]) | (side[a] == 0))
            a, b = a[new], b[new]
            differ = _differing_bits(bitmaps, a, b)
            most = (n[a] + n[b] - differ) // 2
            good = most * (100 + similarity) >= similarity * (n[a] + n[b])
            a, b, differ = a[good], b[good], differ[good]
            if not every and len(a):
                chosen = []
                for own, other in ((component_of[a], b), (component_of[b], a)):
                    for order in (np.lexsort((differ, own)), np.lexsort((other, own))):
                        first = np.concatenate([[True], own[order][1:] != own[order][:-1]])
                        chosen.append(order[first])
                chosen = np.unique(np.concatenate(chosen))
                a, b = a[chosen], b[chosen]
            if len(a):
                yield pa.RecordBatch.from_pydict({"a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of the tile that the next batch may go on with
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            rows = rows.combine_chunks()
            tile = rows.column("tile").to_numpy()
            cut = int(np.flatnonzero(tile == tile[-1])[0])
            held = rows.slice(cut)
            if cut:
                yield from pairs_of(rows.slice(0, cut))
        if held is not None:
            yield from pairs_of(held)
    return run


def _possible(pairs: DataFrame, classes: DataFrame, similarity: int) -> DataFrame:
    """The (a, b) pairs that their full bitmaps allow too."""
    sides = [classes.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("bitmap").alias(f"bitmap_{x}")) for x in ("a", "b")]

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            at = np.arange(len(batch))
            differ = _differing_bits(batch.column("bitmap_a").to_pylist() + batch.column("bitmap_b").to_pylist(), at, at + len(batch))
            yield batch.select(["a", "b"]).filter(pa.array((sizes - differ) // 2 * (100 + similarity) >= similarity * sizes))

    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(bound, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The (a, b) pairs whose shingle sets are similar enough. A document's sets
    meet in groups of up to INTERSECTIONS partners, each with its own copy."""
    place = F.row_number().over(Window.partitionBy("a").orderBy("b"))
    pairs = pairs.withColumn("group", F.floor(place / INTERSECTIONS))
    partners = pairs.join(sets, F.col("b") == F.col("id")).select("a", "group", "b", "shingles")
    own = pairs.select("a", "group").distinct().join(sets, F.col("a") == F.col("id")).select("a", "group", F.lit(None).cast("long"), "shingles")

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = np.zeros(1, dtype=np.uint64)
        for batch in batches:
            found = []
            for a, b, shingles in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "shingles"))):
                theirs = np.frombuffer(shingles, dtype=np.uint64)
                if b is None:
                    mine = theirs
                    continue
                at = np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)
                both = int((mine[at] == theirs).sum())
                if 100 * both >= similarity * (len(mine) + len(theirs) - both):
                    found.append((a, b))
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return (partners.union(own).repartition("a", "group").sortWithinPartitions("a", "group", F.col("b").asc_nulls_first())
            .mapInArrow(intersect, "a long, b long"))


def similar_documents(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per document.

    Documents whose sets of five-word shingles have a Jaccard similarity of at
    least ``similarity`` per cent link; the component is the smallest doc_id
    that links reach. A text of fewer words is one shingle. A null text or one
    without words has no shingle and links with nothing, nor does a null doc_id.
    Equal sets always link. Other columns are ignored; an empty table gives an
    empty result. Repeated doc_ids count as one document with several texts."""
    described, crowded = describe_sets(documents)
    usable = described.where("n > 0 AND doc_id IS NOT NULL")
    shared = stored(_shared_shingles(first_shingles(documents, crowded, similarity)), "shared-shingles")
    classes = stored(usable.join(shared.select("id").distinct(), "id", "left_semi").groupBy("id")
                     .agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bitmap").alias("bitmap"), F.first("short").alias("short")), "meeting-sets")
    tiles = _tiles(shared)

    links, components = None, None
    for every in (False, True):
        short = classes.select("id", "n", F.col("short").alias("bitmap"))
        if components is not None:
            short = short.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
        pairs = (tiles.join(short, "id").repartition("tile").sortWithinPartitions("tile", "n")
                 .mapInArrow(_bounded_pairs(components is not None, every, similarity), "a long, b long").distinct())
        pairs = stored(_possible(pairs, classes, similarity), "near-pairs")
        paired = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        sets = _shingles_of(documents, classes.join(paired, "id", "left_semi").select("doc_id"))
        found = stored(_linked(pairs, sets, similarity), "near-links")
        links = found if links is None else links.union(found)
        components = stored(connected_components(links), "near-components")
    named = (usable.groupBy("id").agg(F.min("doc_id").alias("first")).join(components, "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return (described.join(named.join(least, "component").select("id", "component_id"), "id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _shingles_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, shingles): the class and set of the documents with these doc_ids, and
    of few others. The ids set bits of a bitmap whose size is fixed, so the texts
    stay where they are."""
    def bit(c: str) -> F.Column:
        return F.pmod(F.xxhash64(c), F.lit(1 << FILTER_BITS))

    marks = (ids.select(bit("doc_id").alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toArrow())
    marked = np.zeros(((1 << FILTER_BITS) // 32768 + 2, 32768), dtype=bool)
    for bucket, bits in zip(marks.column("bucket").to_pylist(), marks.column("bits").to_pylist()):
        marked[bucket] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), bitorder="little")
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(marked.ravel()))
    numbered = documents.select("doc_id", "text", (F.bitmap_bucket_number(bit("doc_id")) * 32768
                                                   + F.bitmap_bit_position(bit("doc_id"))).alias("place"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            batch = batch.filter(pa.array((shared.value[place >> 3] >> (7 - (place & 7)) & 1).astype(bool)))
            for start, end in batches_by_bytes(batch.column("text")):
                shingles, offsets = shingle_sets(batch.column("text").slice(start, end - start))
                yield pa.RecordBatch.from_pydict({"id": _digests(shingles, offsets),
                                                  "shingles": [shingles[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]})
    return stored(numbered.mapInArrow(keep, "id long, shingles binary"), "shingle-sets")


def similar_documents_of_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``similar_documents`` of the ``documents`` table."""
    return similar_documents(load_table(spark, tables_dir, "documents"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with the document of the smallest id of each group of near copies."""
    dropped = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
