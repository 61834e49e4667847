"""Tables with column defaults and NOT NULL rules, and inserts that leave columns out.

Parquet tables enforce neither, so the rules travel with the columns: a
column's default is its ``default`` metadata, and one that may not be null is
marked so.  Staging and quarantine tables take over the rules of the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from tarmac.functions import first_failure, is_long_haul, nan_to_null, parse_date, to_decimal, to_flag, to_int, weekday_index
from tarmac.operators.cleansing import RAW_STRING_COLUMNS
from tarmac.operators.integrity import REJECT_REASON
from tarmac.schemas import (
    CANCELLATION_REASON_MAX_LENGTH,
    DISTANCE_LIMIT,
    DISTANCE_SCALE,
    FACT_COLUMNS,
    FACT_DEFAULTS,
    FACT_NULLABLE,
    FACT_TYPES,
    INTEGER_COLUMNS,
    RAW_FLIGHT_COLUMNS,
    REASON_AIRLINE,
    REASON_DESTINATION,
    REASON_ORIGIN,
    SOURCE_FILE,
)
from tarmac.sinks.warehouse import Warehouse

FACT_TABLE = StructType(
    [
        StructField(
            c,
            FACT_TYPES.get(c, IntegerType()),
            c in FACT_NULLABLE,
            {"default": FACT_DEFAULTS[c]} if c in FACT_DEFAULTS else {},
        )
        for c in FACT_COLUMNS
    ]
)


def create_tables(wh: Warehouse) -> None:
    """Create the fact, staging and quarantine tables of flights if absent."""
    source = StructField(SOURCE_FILE, StringType())
    reason = StructField(REJECT_REASON, StringType(), False)
    wh.create_table("facts", StructType([*FACT_TABLE, source]))
    wh.create_table("staged_facts", StructType([*FACT_TABLE, source]))
    wh.create_table("flights_quarantine", StructType([*FACT_TABLE, source, reason]))


def given_values(raw: DataFrame) -> DataFrame:
    """Raw lines in which NULL, NaN and empty text all mean that the line names no such column."""
    value = {c: F.when(F.col(c) != "", F.col(c)) for c in RAW_STRING_COLUMNS}
    value |= {c: nan_to_null(c) for c, kind in raw.dtypes if kind == "double"}
    return raw.withColumns(value)


def _converted() -> dict[str, Column]:
    """Each raw column as the fact table's type; NULL where the value does not convert."""
    kinds = {c: to_int(c, text=c == "flight_number") for c in INTEGER_COLUMNS}
    kinds |= {"flight_date": parse_date("flight_date"), "day_of_week": weekday_index("day_of_week")}
    kinds |= {c: to_flag(c) for c in ("diverted", "cancelled")}
    # Wider than the column, so that values out of its range can be told from those that do not convert.
    return kinds | {"distance": to_decimal("distance", 38, DISTANCE_SCALE)}


def apply_rules(raw: DataFrame, columns: StructType) -> DataFrame:
    """Raw lines as rows of ``columns``, defaults filled in, with the first broken rule as ``reject_reason`` or NULL."""
    converted = _converted()
    given = given_values(raw).select("*", *(converted.get(c, F.col(c)).alias(f"_{c}") for c in RAW_FLIGHT_COLUMNS))
    fields = [f for f in columns if f.name in RAW_FLIGHT_COLUMNS]
    needed = [f.name for f in fields if not f.nullable and "default" not in f.metadata]
    broken = first_failure(
        [
            *((F.col(c).isNull(), f"{c} is missing") for c in needed),
            *((F.col(f.name).isNotNull() & F.col(f"_{f.name}").isNull(), f"{f.name} does not convert") for f in fields),
            (F.length("cancellation_reason") > CANCELLATION_REASON_MAX_LENGTH, "cancellation_reason too long"),
            (F.abs("_distance") >= DISTANCE_LIMIT, "distance out of range"),
        ]
    )

    def stored(field: StructField) -> Column:
        default = field.metadata.get("default")
        value = F.col(f"_{field.name}")
        if default is not None:
            value = F.coalesce(value, F.lit(default == "true") if isinstance(field.dataType, BooleanType) else F.lit(int(default)))
        return value.try_cast(field.dataType).alias(field.name)

    rows = given.select(SOURCE_FILE, broken.alias(REJECT_REASON), *map(stored, fields))
    return rows.withColumn("is_long_haul", is_long_haul("distance"))


def insert_lines(wh: Warehouse, batch_id: int, raw: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Insert raw lines into the fact table as they are, without cleansing; returns the rows accepted.

    A line that breaks a column rule, or whose airports or airline are unknown,
    is refused into the quarantine table, and the others go on.
    """
    create_tables(wh)
    rows = apply_rules(raw, wh.columns("facts"))
    for column, keys, reason in (
        ("origin_airport", airports, REASON_ORIGIN),
        ("destination_airport", airports, REASON_DESTINATION),
        ("airline", airlines, REASON_AIRLINE),
    ):
        known = keys.select(F.col("iata").alias("_known"))
        unknown = F.when(F.col("_known").isNull(), F.lit(reason))
        rows = rows.join(known, F.col(column) == F.col("_known"), "left")
        rows = rows.withColumn(REJECT_REASON, F.coalesce(REJECT_REASON, unknown)).drop("_known")
    stored = [*FACT_COLUMNS, SOURCE_FILE]
    accepted = rows.where(F.col(REJECT_REASON).isNull()).select(*stored)
    refused = rows.where(F.col(REJECT_REASON).isNotNull()).select(*stored, REJECT_REASON)
    wh.publish(batch_id, {"facts": accepted, "flights_quarantine": refused})
    return wh.read("facts", batch_id).select(*FACT_COLUMNS)
