"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.llm.tables import store


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``: root is the smallest node it can reach.

    Two steps repeat until nothing changes. First every node's larger
    neighbours are linked to its smallest neighbour, then the same for its
    smaller ones and itself, so that paths shorten until each component is a
    star. Neighbourhoods are only ever reduced to their minimum, never gathered.
    """
    edges = store(_ordered(links), "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b"), F.col("a"))).toDF("u", "v")
        near = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up = both.join(near, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        down = _ordered(up)
        low = down.groupBy("a").agg(F.min("b").alias("m"))
        across = down.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = store(_ordered(across.union(low)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct()
    )


def _ordered(links: DataFrame) -> DataFrame:
    a, b = (F.col(c) for c in links.columns)
    return links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
