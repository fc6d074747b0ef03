"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyscope.sources.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component.

    ``links`` has two long columns; nulls and self-links are ignored. A
    component is named by its smallest node. Each round points nodes at smaller
    neighbours of their neighbours; the number of rounds grows with the
    logarithm of the longest chain. Every step is an aggregation that combines
    before its shuffle or a join of stored tables, so a node with very many
    links is split like any skewed join key.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    pairs = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                   .distinct(), "links")
    before = None
    while (state := _state(pairs)) != before:
        before = state
        if not state[0]:
            break
        near = pairs.groupBy("node").agg(F.min("low").alias("least"))
        hubs = pairs.groupBy("low").agg(F.min("low").alias("least")).select(F.col("low").alias("node"), "least")
        hubs = stored(near.union(hubs).groupBy("node").agg(F.min("least").alias("least")), "hubs")
        # Larger neighbours of a node move to the least node it knows.
        pairs = stored(pairs.join(hubs.withColumnRenamed("node", "low"), "low")
                       .select("node", F.col("least").alias("low")).distinct(), "links")
        # Smaller neighbours of a node, and the node itself, move to the least of them.
        near = stored(pairs.groupBy("node").agg(F.min("low").alias("least")), "hubs")
        moved = pairs.join(near, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        pairs = stored(moved.union(near.select("node", F.col("least").alias("low"))).distinct(), "links")
    return pairs.select("node", F.col("low").alias("component"))


def _state(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
    return tuple(row)
