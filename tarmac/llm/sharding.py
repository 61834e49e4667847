"""Even shards from a consistent-hash ring with bounded loads.

Each shard stands at many places of a ring, and a row belongs to the next
place clockwise from its key.  No shard takes more than its bound: rows that
find it full go on clockwise.  How far they go depends on counts alone, so the
ring is worked out from one count per ring cell, and rows are then placed by
joins.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 14
PLACES = 64


def _ring(shards: int) -> list[tuple[int, int]]:
    """(cell, shard) of all places in clockwise order."""
    places = [(zlib.crc32(f"shard {s} place {k}".encode()), s) for s in range(shards) for k in range(PLACES)]
    return [(at * CELLS >> 32, s) for at, s in sorted(places)]


def _bounds(rows: int, shards: int, slack: float) -> list[int]:
    """Rows that each shard takes at most; without slack they add up to ``rows`` and differ by one at most."""
    if slack:
        return [int(rows * (1 + slack) / shards) + 1] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def _walk(counts: dict[int, int], shards: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go: (cell, first rank, end rank, shard, slot of the first)."""
    ring = _ring(shards)
    room = _bounds(sum(counts.values()), shards, slack)
    filled = [0] * shards
    placed, waiting, at = [], [], 0
    for cell in sorted(counts):
        while at < len(ring) and ring[at][0] < cell:
            at += 1
        waiting.append((cell, 0, counts[cell], at % len(ring)))
    while waiting:
        onward = []
        for cell, start, end, at in waiting:
            shard = ring[at][1]
            taken = min(end - start, room[shard] - filled[shard])
            if taken:
                placed.append((cell, start, start + taken, shard, filled[shard]))
                filled[shard] += taken
            if start + taken < end:
                onward.append((cell, start + taken, end, (at + 1) % len(ring)))
        waiting = onward
    return placed


def assign_shards(rows: DataFrame, key: str, shards: int, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (its place there, gapless from 0).

    With ``slack`` 0 the counts of any two shards differ by one at most; with
    more, a shard holds up to 1 + ``slack`` times its share and fewer rows move
    when shards are added.  Null is a key like any other.  Rows that agree in
    all columns are interchangeable.  At most ``CELLS`` counts reach the
    driver, and the table of placements is as small.
    """
    spot = F.xxhash64(F.col(key).cast("string"), F.col(key).isNull())
    keyed = rows.withColumn("_spot", spot).withColumn("_cell", F.pmod("_spot", F.lit(CELLS)).cast("int"))
    counts = {r["_cell"]: r["count"] for r in keyed.groupBy("_cell").count().collect()}
    placed = rows.sparkSession.createDataFrame(
        _walk(counts, shards, slack), "_in int, _start long, _end long, shard int, _slot long"
    )
    order = Window.partitionBy("_cell").orderBy("_spot", F.xxhash64(*rows.columns))
    ranked = keyed.withColumn("_rank", F.row_number().over(order) - F.lit(1))
    inside = (F.col("_cell") == F.col("_in")) & (F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_end"))
    return ranked.join(F.broadcast(placed), inside).select(
        *rows.columns, "shard", (F.col("_slot") + F.col("_rank") - F.col("_start")).alias("slot")
    )
