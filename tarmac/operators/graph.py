"""Graph algorithms over the route network, as iterated DataFrame joins.

Nodes and edges are DataFrames; every iteration is a join and an
aggregation, and only one scalar per iteration (a convergence measure)
reaches the driver.  Lineage is cut with ``checkpoint()`` into the
session's checkpoint folder every few iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.relational import dense_index
from tarmac.sinks.locations import checkpoint_dir

CHECKPOINT_EVERY = 4


def _materialize(df: DataFrame, step: int) -> DataFrame:
    if step % CHECKPOINT_EVERY == 0:
        checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id connected to it (edges undirected).

    ``nodes`` has ``id``; ``edges`` has ``src`` and ``dst``.  Min-label
    propagation: each round a node takes the smallest label among itself and
    its neighbours; it stops when no label changes (rounds = component
    diameter).  Returns (id, component).
    """
    und = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    checkpoint_dir(nodes.sparkSession)
    und = und.checkpoint()
    labels = held = nodes.select("id", F.col("id").alias("label")).checkpoint()
    for step in count(1):
        msgs = und.join(labels.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.min("label").alias("_m")
        )
        new = labels.join(msgs, "id", "left").select(
            "id", F.least("label", F.coalesce("_m", "label")).alias("label"), (F.col("_m") < F.col("label")).alias("_ch")
        )
        new = _materialize(new, step + 1)
        changed = new.filter(F.col("_ch")).limit(1).count()
        held.unpersist()
        labels, held = new.drop("_ch"), new
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-11,
) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread evenly.

    ``nodes`` has ``id``; ``edges`` has ``src``, ``dst`` and ``weight``.  The
    fixed point of s(b) = (1-d)/n + d * (sum_a s(a) w(a,b) / out(a) + D/n),
    D being the score held by nodes without outgoing weight, found by power
    iteration until the L1 change falls below ``tol``.  Returns (id, score).
    """
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    checkpoint_dir(nodes.sparkSession)
    # The transition table is small (one row per route); checkpointing it cuts
    # the lineage back to the facts so later plans stay short.
    trans = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("_p")).checkpoint()
    flagged = nodes.join(out_w.select(F.col("src").alias("id"), F.lit(False).alias("_has_out")), "id", "left").select(
        "id", F.col("_has_out").isNull().alias("_dangling")
    )
    scores = held = flagged.withColumn("score", F.lit(1.0 / n)).checkpoint()
    dangling = scores.filter("_dangling").agg(F.sum("score")).first()[0] or 0.0
    for step in count(1):
        contrib = (
            trans.join(scores.select(F.col("id").alias("src"), "score"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("_p") * F.col("score")).alias("_c"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = scores.join(contrib, "id", "left").select(
            "id",
            "_dangling",
            (F.lit(base) + F.lit(damping) * F.coalesce("_c", F.lit(0.0))).alias("score"),
            F.abs(F.lit(base) + F.lit(damping) * F.coalesce("_c", F.lit(0.0)) - F.col("score")).alias("_d"),
        )
        new = _materialize(new, step + 1)
        stats = new.agg(F.sum("_d").alias("delta"), F.sum(F.when(F.col("_dangling"), F.col("score"))).alias("dm")).first()
        held.unpersist()
        scores, held = new.drop("_d"), new
        dangling = stats.dm or 0.0
        if stats.delta < tol:
            break
    return scores.select("id", "score")


def reach_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per node: distinct nodes reachable by one edge and by one or two edges, itself excluded.

    Two-leg reach is the union, over a node's out-neighbours b, of {b} and
    b's out-neighbours.  Each node's closed out-set is a bitmap over dense
    node numbers; a node ORs the bitmaps of its neighbours, so the work is
    one row per edge and per bitmap bucket, never one row per two-leg path.
    Returns (id, one_leg, within_two).
    """
    idx = dense_index(nodes.select("id").distinct(), ["id"], "_n")
    pos = F.col("_n") + 1  # bitmap positions are 1-based
    ids = idx.select("id", F.bitmap_bucket_number(pos).alias("_bucket"), F.bitmap_bit_position(pos).alias("_pos"))
    e = edges.select("src", "dst").distinct()
    one_leg = e.filter(F.col("src") != F.col("dst")).groupBy("src").agg(F.count(F.lit(1)).alias("one_leg"))
    # closed out-set of b: b itself and its out-neighbours, as bitmaps per bucket.
    members = e.select(F.col("src").alias("b"), F.col("dst").alias("m")).unionByName(
        ids.select(F.col("id").alias("b"), F.col("id").alias("m"))
    )
    closed = (
        members.join(ids.withColumnRenamed("id", "m"), "m")
        .groupBy("b", "_bucket")
        .agg(F.bitmap_construct_agg("_pos").alias("_bm"))
    )
    # a's reach: OR of closed(b) over out-neighbours b, plus a itself (removed below).
    via = e.select(F.col("src").alias("a"), F.col("dst").alias("b")).join(closed, "b").select("a", "_bucket", "_bm")
    own = ids.groupBy(F.col("id").alias("a"), "_bucket").agg(F.bitmap_construct_agg("_pos").alias("_bm"))
    reach = (
        via.unionByName(own)
        .groupBy("a", "_bucket")
        .agg(F.bitmap_count(F.bitmap_or_agg("_bm")).alias("_c"))
        .groupBy("a")
        .agg((F.sum("_c") - 1).alias("within_two"))
    )
    has_out = e.select(F.col("src").alias("a")).distinct()
    reach = reach.join(has_out, "a", "left_semi")
    return (
        nodes.select("id")
        .join(one_leg.withColumnRenamed("src", "id"), "id", "left")
        .join(reach.withColumnRenamed("a", "id"), "id", "left")
        .select(
            "id",
            F.coalesce("one_leg", F.lit(0)).cast("long").alias("one_leg"),
            F.coalesce("within_two", F.lit(0)).cast("long").alias("within_two"),
        )
    )
