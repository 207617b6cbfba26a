"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.corpus import stored


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` for every end of the edges ``a``, ``b``; a component is its smallest id.

    Each round links every vertex and its larger neighbours to the smallest one around
    it, and then its smaller neighbours, which at least halves long chains.  Edges
    shrink to stars; each round is written to the checkpoint folder.
    """
    # stored first, as each round reads its edges several times
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.union(least.where("m < a")).distinct()
        small = down.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(
            down.join(small, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(small).where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
