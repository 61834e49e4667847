"""Airport removals and renames applied to the dimension and the facts that use it.

The change list is a small control table.  Renames are resolved in order on
the driver over the change list and the handful of codes it names (the
dimension is consulted only for those codes); the resulting mapping is then
applied to the dimension and facts by Spark joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.integrity import cascade_delete, cascade_update

FK_COLUMNS = ["origin_airport", "destination_airport"]


def _role_codes(facts: DataFrame) -> DataFrame:
    """Each fact's distinct airport codes, one row per (fact, code)."""
    return facts.select(F.explode(F.array_distinct(F.array(*FK_COLUMNS))).alias("code"))


def remove_airports(airports: DataFrame, facts: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply removals (changes with a NULL ``new_iata``).

    Returns (summary, reduced dimension, reduced facts); the summary has one
    row per removal: change_id, iata, in_dimension, facts_removed (facts
    using the code in either role, each fact once).
    """
    removals = changes.filter(F.col("new_iata").isNull()).select("change_id", F.col("old_iata").alias("iata"))
    uses = (
        _role_codes(facts)
        .join(removals.select(F.col("iata").alias("code")).distinct(), "code", "left_semi")
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("facts_removed"))
    )
    known = airports.select(F.col("iata").alias("_known")).join(
        removals.select(F.col("iata").alias("_known")).distinct(), "_known", "left_semi"
    )
    summary = (
        removals.join(uses, removals["iata"] == uses["code"], "left")
        .join(known, removals["iata"] == known["_known"], "left")
        .select(
            "change_id",
            "iata",
            F.col("_known").isNotNull().alias("in_dimension"),
            F.coalesce("facts_removed", F.lit(0)).cast("long").alias("facts_removed"),
        )
    )
    new_dim, new_facts = cascade_delete(airports, facts, removals, "iata", FK_COLUMNS)
    return summary, new_dim, new_facts


def resolve_renames(change_rows: list, present: set[str]) -> tuple[list[tuple], dict[str, str]]:
    """Sequential rename resolution over the change list.

    ``change_rows`` are (change_id, old_iata, new_iata, effective_date) rows
    of renames; ``present`` holds the codes among them that the dimension
    has.  Returns per-change (change_id, old, new, status, sources) where
    sources are the original codes the change rewrites, and the final
    mapping original -> current for every renamed code.
    """
    ordered = sorted(change_rows, key=lambda r: (r[3], r[0]))
    same_day = {}
    for cid, old, new, day in ordered:
        same_day.setdefault((old, day), []).append(cid)
    codes = set(present)
    current = {c: c for c in present}  # original code -> current code
    out = []
    for cid, old, new, day in ordered:
        sources: list[str] = []
        if len(same_day[(old, day)]) > 1:
            status = "conflict"
        elif old not in codes:
            status = "unknown code"
        elif new in codes:
            status = "collision"
        else:
            status = "applied"
            codes.discard(old)
            codes.add(new)
            sources = [orig for orig, cur in current.items() if cur == old]
            for orig in sources:
                current[orig] = new
        out.append((cid, old, new, status, sources))
    mapping = {orig: cur for orig, cur in current.items() if orig != cur}
    return out, mapping


def rename_airports(airports: DataFrame, facts: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply renames in (effective_date, change_id) order, refusing conflicts and collisions.

    Returns (summary, renamed dimension, rewritten facts).  The summary has
    change_id, old_iata, new_iata, status and fields_rewritten.
    """
    spark = facts.sparkSession
    renames = changes.filter(F.col("new_iata").isNotNull()).select("change_id", "old_iata", "new_iata", "effective_date")
    rows = [tuple(r) for r in renames.collect()]  # the control table itself
    named = {r[1] for r in rows} | {r[2] for r in rows}
    named_df = spark.createDataFrame([(c,) for c in sorted(x for x in named if x is not None)], "iata string")
    present = {r.iata for r in airports.select("iata").join(named_df, "iata", "left_semi").collect()}
    resolved, mapping = resolve_renames(rows, present)

    role_counts = (
        facts.select(F.explode(F.array(*FK_COLUMNS)).alias("code"))
        .join(named_df.withColumnRenamed("iata", "code"), "code", "left_semi")
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = [(cid, src) for cid, _, _, status, sources in resolved for src in sources]
    pair_df = spark.createDataFrame(pairs or [], "change_id long, code string")
    rewritten = pair_df.join(role_counts, "code", "left").groupBy("change_id").agg(F.sum(F.coalesce("n", F.lit(0))).alias("fields_rewritten"))
    status_df = spark.createDataFrame(
        [(cid, old, new, status) for cid, old, new, status, _ in resolved],
        "change_id long, old_iata string, new_iata string, status string",
    )
    summary = status_df.join(rewritten, "change_id", "left").select(
        "change_id", "old_iata", "new_iata", "status", F.coalesce("fields_rewritten", F.lit(0)).cast("long").alias("fields_rewritten")
    )
    mapping_df = spark.createDataFrame(sorted(mapping.items()) or [], "old_key string, new_key string")
    new_dim, new_facts = cascade_update(airports, facts, F.broadcast(mapping_df), "iata", FK_COLUMNS)
    return summary, new_dim, new_facts
