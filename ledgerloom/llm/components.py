"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns id and root (the smallest id of its component) for every id in `edges` (a, b).

    Neighbours are linked to the smallest id that both sides know until every component is a star
    around its smallest id, which takes a number of passes logarithmic in the size of a component.
    Each pass is a partial aggregate and a join; no component is gathered in one place.
    """
    ordered = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    state = stored(ordered(edges), "component-edges")
    before = None
    while True:
        # Each larger neighbour of an id is linked to the smallest id around it.
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        wide = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        wide = stored(ordered(wide), "component-edges")
        # Then each id and its smaller neighbours are linked to the smallest of them.
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        near = wide.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        state = stored(ordered(near.unionByName(least.withColumnRenamed("least", "b"))), "component-edges")
        now = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return state.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        state.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
