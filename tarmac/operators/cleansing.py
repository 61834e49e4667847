"""Cleansing of raw on-time lines into typed flights.

The order of the steps matters and follows the extract job: defaults are
filled, incomplete lines dropped, values cast, then hour and code-length
filters applied, and finally the derived columns added.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarmac.functions import (
    day_part,
    is_long_haul_staged,
    parse_date,
    to_flag,
    to_int,
    weekday_index,
)
from tarmac.schemas import (
    CODE_LENGTHS,
    FILL_DEFAULTS,
    INTEGER_COLUMNS,
    RAW_FLIGHT_COLUMNS,
    REQUIRED_RAW_COLUMNS,
)


def blank_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Empty strings become NULL, as a CSV reader returns them; blanks are kept."""
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in cols})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] = FILL_DEFAULTS) -> DataFrame:
    """NULL, and NaN for double columns, become the column's default."""
    out = {}
    types = dict(df.dtypes)
    for c, v in defaults.items():
        col = F.col(c)
        missing = col.isNull() | F.isnan(col) if types[c] in ("double", "float") else col.isNull()
        out[c] = F.when(missing, F.lit(v).cast(types[c])).otherwise(col)
    return df.withColumns(out)


def drop_incomplete(df: DataFrame, columns: Sequence[str] = REQUIRED_RAW_COLUMNS) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``."""
    return df.dropna(subset=list(columns))


def incomplete(columns: Sequence[str] = REQUIRED_RAW_COLUMNS) -> Column:
    """True when any of ``columns`` is NULL."""
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    return cond


def cast_flight_types(df: DataFrame) -> DataFrame:
    """Integers by truncation, strict dates, and integer flags as booleans."""
    casts = {c: to_int(c, text=c == "flight_number") for c in INTEGER_COLUMNS}
    casts["flight_date"] = parse_date("flight_date")
    casts.update({c: to_flag(c) for c in ("diverted", "cancelled")})
    return df.withColumns(casts)


def in_range(column: str, lo: int, hi: int) -> Column:
    """Inclusive range test; NULL fails."""
    return F.coalesce(F.col(column).between(lo, hi), F.lit(False))


def filter_range(df: DataFrame, column: str, lo: int, hi: int) -> DataFrame:
    """Keep rows whose ``column`` lies in [lo, hi]; NULL is dropped."""
    return df.filter(in_range(column, lo, hi))


def length_ok(lengths: Mapping[str, int]) -> Column:
    """All listed columns have exactly the given character length (no trimming)."""
    cond = None
    for c, n in lengths.items():
        t = F.coalesce(F.length(F.col(c)) == n, F.lit(False))
        cond = t if cond is None else (cond & t)
    return cond


def filter_lengths(df: DataFrame, lengths: Mapping[str, int] = CODE_LENGTHS) -> DataFrame:
    """Keep rows whose code columns have exactly the given lengths."""
    return df.filter(length_ok(lengths))


def add_derived(df: DataFrame) -> DataFrame:
    """Add day_part and the staged long-haul flag; map day names to 0..6 / -1."""
    return df.withColumns(
        {
            "day_part": day_part("departure_hour"),
            "is_long_haul": is_long_haul_staged("distance"),
            "day_of_week": weekday_index("day_of_week"),
        }
    )


def clean_flights(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The whole cleansing chain over raw lines.

    ``raw`` has the 20 raw columns (extra columns named in ``keep``, such as
    the source file, are carried along).  Returns the 22 cleaned columns.
    """
    df = blank_to_null(raw.select(*keep, *RAW_FLIGHT_COLUMNS), RAW_STRING_COLUMNS)
    df = fill_defaults(df)
    df = drop_incomplete(df)
    df = cast_flight_types(df)
    df = df.filter(in_range("departure_hour", 0, 24) & length_ok(CODE_LENGTHS))
    return add_derived(df).select(*keep, *CLEAN_COLUMNS)


# Rules that remove raw lines, in the order the chain applies them.
DROP_RULES = [
    "missing required field",
    "departure hour out of range",
    "airport code length",
    "airline code length",
]
KEPT = "kept"


def drop_rule(raw: DataFrame) -> DataFrame:
    """Tag every raw line with the first cleansing rule that drops it, or ``kept``."""
    df = blank_to_null(raw.select(*RAW_FLIGHT_COLUMNS), RAW_STRING_COLUMNS)
    hour = to_int("departure_hour")
    airports = length_ok({"origin_airport": 3, "destination_airport": 3})
    rule = (
        F.when(incomplete(), DROP_RULES[0])
        .when(~F.coalesce(hour.between(0, 24), F.lit(False)), DROP_RULES[1])
        .when(~airports, DROP_RULES[2])
        .when(~length_ok({"airline": 2}), DROP_RULES[3])
        .otherwise(KEPT)
    )
    return df.select(rule.alias("rule"))


RAW_STRING_COLUMNS = [
    "flight_date",
    "day_of_week",
    "airline",
    "flight_number",
    "tail_number",
    "origin_airport",
    "destination_airport",
    "cancellation_reason",
]
CLEAN_COLUMNS = [*RAW_FLIGHT_COLUMNS, "day_part", "is_long_haul"]
