"""A Merkle manifest of a dataset: digests, roots and a proof for every row.

Rows are leaves, in order, of one tree for each source; the roots of these
trees are the leaves of a last tree.  Runs of ``WIDTH`` neighbours become one
node, level by level.  Leaves are dealt out in superblocks of a few levels
each.  A first pass reduces every superblock to its top node, and the few tops
are treated alike.  Then each superblock's leaves meet, in one cogrouped call,
the outer nodes that their proofs need; there the inner levels are reduced,
the proofs joined and the received rows folded up to the root.

A proof is text: one part for each level, split by ``/``, with the digests of
the run and ``*`` in place of the row's own.  ``fold`` is all it takes to check it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from hashlib import sha256
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.paths import shared_folder

WIDTH = 16
#: Levels within a superblock, and its leaves.
LEVELS = 3
SUPERBLOCK = WIDTH**LEVELS

NODE = "tree string, name string, at long, total long, digest string"
PROVED = f"{NODE}, proof string, subroot string, root string"


def digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 over all values, each as byte count, ``:`` and text, or ``-`` if null, so that no two rows look alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def fold(leaf: str, proof: str) -> str:
    """The root that a leaf leads to by its proof."""
    for level in proof.split("/") if proof else []:
        leaf = sha256(level.replace("*", leaf).encode()).hexdigest()
    return leaf


def _reduce(nodes: list[str], total: int) -> list[list[str]]:
    """The nodes of a superblock by level, its top last; ``total`` is the size of the whole tree."""
    levels = [nodes]
    while total > 1 and len(levels) <= LEVELS:
        last = levels[-1]
        levels.append([sha256("".join(last[k : k + WIDTH]).encode()).hexdigest() for k in range(0, len(last), WIDTH)])
        total = -(-total // WIDTH)
    return levels


def _top(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("at")
    first = nodes.iloc[0]
    top = _reduce(nodes["digest"].tolist(), int(first["total"]))[-1][0]
    row = (first["tree"], None, first["at"] // SUPERBLOCK, -(-first["total"] // SUPERBLOCK), top)
    return pd.DataFrame([row], columns=["tree", "name", "at", "total", "digest"])


def _proofs(nodes: list[str], total: int, above: str) -> list[str]:
    """The proof of each node of a superblock whose top has the proof ``above``."""
    found = [above]
    for level in _reduce(nodes, total)[-2::-1]:
        longer = []
        for k in range(len(level)):
            start = k - k % WIDTH
            run = [*level[start:k], "*", *level[k + 1 : start + WIDTH]]
            longer.append("/".join(filter(None, ("".join(run), found[k // WIDTH]))))
        found = longer
    return found


def _prove_nodes(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("at")
    above = outer.iloc[0]
    proofs = _proofs(nodes["digest"].tolist(), int(nodes["total"].iloc[0]), above["proof"])
    return nodes.drop(columns="block", errors="ignore").assign(proof=proofs, subroot=above["subroot"], root=above["root"])


def _prove_leaves(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    leaves = leaves.sort_values("at")
    above = outer.iloc[0]
    proofs = _proofs(leaves["digest"].tolist(), int(leaves["total"].iloc[0]), above["proof"])
    folded = [fold(leaf, proof) for leaf, proof in zip(leaves["received"], proofs, strict=True)]
    return pd.DataFrame(
        {
            "id": leaves["id"],
            "source": leaves["tree"],
            "leaf": leaves["digest"],
            "proof": proofs,
            "subroot": above["subroot"],
            "root": above["root"],
            "folded_root": folded,
        }
    )


def _number(rows: DataFrame, group: list[str], order: list[str], path: str) -> DataFrame:
    """``rows`` with ``at``, their place in their group from 0, and its ``total``.

    Rows are sorted over all partitions and written, so that a place stays the
    same whatever is computed again.  Only the counts of each partition's groups
    are added up; no task sees a whole group.
    """
    spark = rows.sparkSession
    keys = [*group, *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("_part", F.shiftright("_place", 33))
    whole = Window.partitionBy(*group)
    runs = (
        placed.groupBy(*group, "_part")
        .agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
        .withColumn("total", F.sum("_n").over(whole))
        .withColumn("_before", F.sum("_n").over(whole.orderBy("_part")) - F.col("_n"))
        .select(*(F.col(c).alias(f"_of_{c}") for c in [*group, "_part"]), "total", (F.col("_before") - F.col("_first")).alias("_shift"))
    )
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*group, "_part"]])
    return placed.join(runs, same).withColumn("at", F.col("_place") + F.col("_shift")).select(*rows.columns, "at", "total")


def _superblock(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("at") / SUPERBLOCK).alias("block"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the tops of their superblocks, the tops of those, until each tree has one node."""
    largest = nodes.agg(F.max("total")).first()[0] or 0
    levels = [nodes, _superblock(nodes).applyInPandas(_top, NODE)]
    while largest > SUPERBLOCK:
        largest = -(-largest // SUPERBLOCK)
        levels.append(_superblock(levels[-1]).applyInPandas(_top, NODE))
    return levels


def _join(nodes: DataFrame, outer: DataFrame, prove, schema: str) -> DataFrame:
    return _superblock(nodes).cogroup(outer.groupBy("tree", F.col("at").alias("block"))).applyInPandas(prove, schema)


def prove_rows(rows: DataFrame, leaf: Column, received: Column, doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """``id``, ``source``, ``leaf``, ``proof``, ``subroot``, ``root`` and ``folded_root`` of each row.

    ``leaf`` is the digest of a row as published, ``received`` that of the row
    to be checked: where ``folded_root`` differs from ``root``, the row was
    altered.  Sources are in bytewise order, null first, and their rows by id,
    null first; rows that share an id are ordered by leaf.  A source of one row
    has its leaf as subroot, and a single source's subroot is the root.  An
    empty table has no rows and no root.
    """
    spark = rows.sparkSession
    path = shared_folder(spark, "manifest")
    columns = [F.col(doc_id).alias("id"), F.col(source).cast("string").alias("tree"), leaf.alias("digest"), received.alias("received")]
    # Written first, as sorting reads its input twice and texts are long.
    rows.select(*columns).write.parquet(f"{path}/digests")
    leaves = _number(spark.read.parquet(f"{path}/digests"), ["tree"], ["id", "digest"], f"{path}/leaves")
    nodes = leaves.select("tree", F.lit(None).cast("string").alias("name"), "at", "total", "digest")
    _, *inner = _levels(nodes)
    roots = inner.pop().select(F.col("tree").alias("name"), "digest")
    roots = _number(roots, [], ["name"], f"{path}/sources").select(F.lit(None).cast("string").alias("tree"), "name", "at", "total", "digest")
    *upper, last = _levels(roots)
    proved = last.select("*", F.lit("").alias("proof"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for level in reversed(upper):
        proved = _join(level, proved, _prove_nodes, PROVED)
    proved = proved.select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "proof", F.col("digest").alias("subroot"), "root"
    )
    for level in reversed(inner):
        proved = _join(level, proved, _prove_nodes, PROVED)
    kind = rows.schema[doc_id].dataType.simpleString()
    result = f"id {kind}, source string, leaf string, proof string, subroot string, root string, folded_root string"
    return _join(leaves, proved, _prove_leaves, result)
