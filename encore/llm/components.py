"""Connected components of a graph given as a table of links, in a logarithmic number of shuffled steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import stored


def _hang(sides: DataFrame, keep) -> DataFrame:
    """Link the neighbours ``v`` of each node ``u`` that pass ``keep`` to the least node around ``u``."""
    least = sides.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return sides.join(least, "u").where(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (columns ``u``, ``v``: long).

    ``component`` is the smallest node reachable.  Each step hangs neighbours onto the smallest node near them,
    alternately those above a node and those below it, until every node hangs on its component's smallest one.
    A node's neighbours are only ever aggregated or joined, never gathered.  Links with a null end are ignored and
    repeated links do no harm.
    """
    edges = stored(
        links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links"
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        above = _hang(both, F.col("v") > F.col("u")).where("u <> v").distinct()
        own = above.groupBy("u").agg(F.min("v").alias("m"))
        below = above.join(own, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(below.unionByName(own.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
