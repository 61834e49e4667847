"""Column expressions used by the cleansing, promotion and report jobs."""

from tarmac.functions.scalar import (
    day_part,
    first_failure,
    flight_hours,
    haversine,
    impute_distance,
    is_long_haul,
    is_long_haul_staged,
    nan_to_null,
    parse_date,
    safe_percent,
    to_decimal,
    to_flag,
    to_int,
    weekday_index,
)
from tarmac.functions.sql import register_functions

__all__ = [
    "day_part",
    "first_failure",
    "flight_hours",
    "haversine",
    "impute_distance",
    "is_long_haul",
    "is_long_haul_staged",
    "nan_to_null",
    "parse_date",
    "register_functions",
    "safe_percent",
    "to_decimal",
    "to_flag",
    "to_int",
    "weekday_index",
]
