"""Grouping, lookup, ranking and top-k building blocks.

Aggregations are written before joins so that only the aggregated rows meet a
dimension; Spark's partial aggregation combines rows map-side, so a hot key
never ships its raw rows through the shuffle.  Dimension joins carry no
broadcast hint: the planner broadcasts a side only when its size is under
``spark.sql.autoBroadcastJoinThreshold`` (statically, or at run time with
adaptive execution) and otherwise plans a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def avg_by(df: DataFrame, key: str | Sequence[str], value: str, alias: str = "average_delay") -> DataFrame:
    """Mean of ``value`` per key (NULLs skipped)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.avg(value).alias(alias))


def conditional_counts(
    df: DataFrame, key: str | Sequence[str], cond: Column, total: str = "total", hits: str = "hits"
) -> DataFrame:
    """Row count and count of rows meeting ``cond`` per key, in one pass."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(total), F.count_if(cond).alias(hits))


def count_by(df: DataFrame, key: str | Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per key; empty groups do not appear."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def sum_by(df: DataFrame, key: str | Sequence[str], value: Column | str, alias: str) -> DataFrame:
    """Sum per key; NULLs skipped, an all-NULL group gives NULL."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(value).alias(alias))


def distinct_lookup(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column."""
    return df.select(column).distinct()


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def sort_desc(df: DataFrame, metric: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Order by ``metric`` descending (NULLs last), then the tie-break columns ascending."""
    return df.orderBy(F.desc_nulls_last(metric), *[F.asc(c) for c in tie_break])


def top_n(df: DataFrame, metric: str, n: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``n`` largest rows by ``metric``; planned as TakeOrderedAndProject, no full sort."""
    return sort_desc(df, metric, tie_break).limit(n)


def rank_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    alias: str = "position",
) -> DataFrame:
    """1..n position within each partition (no gaps, ties broken by ``order``).

    Use on aggregated rows: each window partition is one group's aggregates.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(alias, F.row_number().over(w))


def lookup(df: DataFrame, dim: DataFrame, key: str, dim_key: str = "iata") -> DataFrame:
    """Inner lookup: rows whose key is unknown to the dimension drop out."""
    return df.join(dim, df[key] == dim[dim_key], "inner")


def lookup_keep_dimension(agg: DataFrame, dim: DataFrame, key: str, dim_key: str = "iata") -> DataFrame:
    """Keep every dimension row, attaching the aggregate where its key matches.

    The dimension is the preserved side, so only the aggregate can be
    broadcast; it is the smaller side once aggregated.
    """
    return dim.join(agg, dim[dim_key] == agg[key], "left")


def dense_index(df: DataFrame, order: Sequence[str], alias: str = "idx") -> DataFrame:
    """Attach a dense 0-based index following ``order``, without a single-task window.

    The frame is range-partitioned and sorted; each partition's rows are
    numbered locally, and the per-partition counts (one row per partition)
    give the offsets.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id is (partition id << 33) + row number in partition.
    local = local.withColumn("_local", F.col("_mono") - (F.col("_pid").cast("long") * (1 << 33)))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(alias, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_mono", "_local", "_offset")
    )
