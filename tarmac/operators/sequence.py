"""Ordered per-aircraft sequences without gathering an aircraft's history in one task.

An aircraft's legs are first processed per (aircraft, day): consecutive-leg
tests run in a window over that day only, and each day is summarised by its
first and last leg.  A second window runs over those day summaries per
aircraft (one row per flying day) to handle the pairs that span days.  A
tail number shared by a third of all flights therefore still spreads over
as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_mismatches(
    df: DataFrame,
    entity: str,
    day: str,
    order: Sequence[str],
    prev_col: str,
    next_col: str,
) -> DataFrame:
    """Per entity: rows, and consecutive pairs (in ``day``, then ``order``) where the later
    row's ``next_col`` differs from the earlier row's ``prev_col``.

    Returns (entity, n_rows, n_mismatches).
    """
    w_day = Window.partitionBy(entity, day).orderBy(*order)
    tagged = df.select(
        entity,
        day,
        *order,
        prev_col,
        next_col,
        F.lag(prev_col).over(w_day).alias("_prev"),
    )
    key = F.struct(*[F.col(c) for c in order], F.col(prev_col).alias("_p"), F.col(next_col).alias("_n"))
    days = tagged.groupBy(entity, day).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("_prev").isNotNull() & (F.col(next_col) != F.col("_prev"))).alias("_within"),
        F.min(key).alias("_first"),
        F.max(key).alias("_last"),
    )
    w_ent = Window.partitionBy(entity).orderBy(day)
    across = days.withColumn("_prev_last", F.lag(F.col("_last._p")).over(w_ent)).withColumn(
        "_cross", F.when(F.col("_prev_last").isNotNull() & (F.col("_first._n") != F.col("_prev_last")), 1).otherwise(0)
    )
    return across.groupBy(entity).agg(
        F.sum("_rows").alias("n_rows"), (F.sum("_within") + F.sum("_cross")).alias("n_mismatches")
    )

