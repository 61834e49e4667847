"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ends(pointers: DataFrame) -> DataFrame:
    """Where the pointers from ``a`` ``to`` the next node end."""
    while True:
        onward = pointers.select(F.col("a").alias("to"), F.col("to").alias("end"))
        further = pointers.join(onward, "to").select("a", "to", "end").checkpoint()
        pointers = further.select("a", F.col("end").alias("to"))
        if further.where("to <> end").isEmpty():
            return pointers


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every node in ``links`` (``a``, ``b``).

    Each round every node points to its smallest neighbour or to itself, follows
    such pointers to their end in steps of doubling length, and becomes one with
    the node there.  Links between nodes that still differ go on to the next
    round, which has half the nodes at most; rounds go on until no link is left.
    """
    links = links.select("a", "b")
    rounds = []
    while True:
        both = links.union(links.select("b", "a"))
        joined = _ends(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).checkpoint())
        rounds.append(joined.withColumnRenamed("a", "id"))
        at_a, at_b = joined.withColumnRenamed("to", "x"), joined.select(F.col("a").alias("b"), F.col("to").alias("y"))
        apart = links.join(at_a, "a").join(at_b, "b").where("x <> y")
        links = apart.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().checkpoint()
        if links.isEmpty():
            break
    components = rounds.pop().withColumnRenamed("to", "component")
    while rounds:
        further = components.withColumnRenamed("id", "to")
        components = rounds.pop().join(further, "to", "left").select("id", F.coalesce("component", "to").alias("component"))
    return components
