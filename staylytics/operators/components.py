"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.sources.sinks import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (one of its nodes) for every node in ``links`` (columns a, b).

    Each round maps every node to whichever of itself and its neighbours has the smallest hash
    and contracts the graph by that map, which keeps connected what was connected.  The hash differs
    from round to round, so the graph shrinks by a constant factor whatever its shape.  The maps are
    then composed from the last to the first.  A node with very many links is only ever aggregated
    with partial sums or joined where large partitions can be split.
    """
    ends = links.where("a != b")
    ends = stored(ends.union(ends.select("b", "a")).distinct(), "links")
    maps: list[DataFrame] = []
    while not ends.isEmpty():
        ranked = lambda c: F.struct(F.xxhash64(F.lit(len(maps)), c).alias("hash"), F.col(c).alias("node"))
        nearest = ends.groupBy("a").agg(F.min(ranked("b")).alias("other"))
        step = nearest.select(F.col("a").alias("node"), F.least("other", ranked("a"))["node"].alias("to"))
        step = stored(step, "contraction")
        maps.append(step)
        moved = ends.join(step.withColumnsRenamed({"node": "a", "to": "to_a"}), "a").join(step.withColumnsRenamed({"node": "b", "to": "to_b"}), "b")
        ends = stored(moved.where("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    if not maps:
        return ends.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = maps.pop().withColumnRenamed("to", "component")
    while maps:
        step, later = maps.pop(), found.withColumnRenamed("node", "to")
        found = step.join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return found
