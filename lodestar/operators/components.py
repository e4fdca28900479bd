"""Connected components of a graph given by its links, without collecting it.

Each round hangs every vertex's larger neighbours on its smallest neighbour
(large star), then does the same among its smaller ones (small star). The links
turn into stars around the smallest vertex of each component in a number of
rounds that grows with the logarithm of its size. Minima are taken inside each
task before the shuffle, so a vertex with very many links stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.sources.storage import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """(a, b), a > b: links hung on the smallest neighbour of each vertex."""
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        hung = links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(roots, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        roots = links.groupBy("a").agg(F.min("b").alias("root"))
        hung = (links.join(roots, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                .unionByName(roots.select("a", F.col("root").alias("b"))))
    return hung.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): every vertex of the (a, b) links with the smallest vertex
    that its links reach. Links may repeat, go either way or join a vertex with
    itself; those with a null end are ignored, and vertices without a link to
    another have no row."""
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "components")
    mark = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        mark = seen
        links = stored(_star(_star(links, larger=True), larger=False), "components")
