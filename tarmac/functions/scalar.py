"""Scalar column functions.

Every function returns a JVM-side Column expression, so the work stays inside
whole-stage code generation.  All casts use the ``try_`` forms: under ANSI
mode a bad value becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schemas import (
    DAY_PARTS,
    EARTH_RADIUS_KM,
    LONG_HAUL_THRESHOLD,
    WEEKDAY_INDEX,
)

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_int(c: Column | str, text: bool = False) -> Column:
    """Number or, with ``text``, number text to int, truncating toward zero.

    Text is read as a number first (``' 77'`` -> 77, ``'12.0'`` -> 12,
    ``'1e3'`` -> 1000); unparsable text, NaN, infinities and values outside
    the int range become NULL.  So does text that ends in a type suffix, which
    a cast to double would accept (``'12D'``).
    """
    number = _col(c).try_cast("double").try_cast("int")
    return F.when(~_col(c).rlike(r"[dDfF]\s*$"), number) if text else number


def to_flag(c: Column | str) -> Column:
    """Integer flag to boolean: 0 is false, anything else true."""
    return _col(c).cast("boolean")


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Strict ``yyyy-MM-dd`` parse; anything else, impossible dates included, is NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, fmt))


def day_part(hour: Column | str, parts: Sequence = DAY_PARTS) -> Column:
    """Name of the part of the day for an integer hour; NULL outside every range."""
    hour = _col(hour)
    expr = None
    for name, ranges in parts:
        cond = None
        for lo, hi in ranges:
            rng = hour.between(lo, hi)
            cond = rng if cond is None else (cond | rng)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def weekday_index(name: Column | str, index: Mapping[str, int] = WEEKDAY_INDEX) -> Column:
    """Exact full day name to 0..6 (Sunday = 0); anything else is -1."""
    lookup = F.create_map(*[F.lit(x) for kv in index.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, _col(name)), F.lit(-1))


def is_long_haul_staged(distance: Column | str, threshold: float = LONG_HAUL_THRESHOLD) -> Column:
    """Raw distance strictly above the threshold; NULL or NaN gives false."""
    d = nan_to_null(distance)
    return F.coalesce(d > F.lit(threshold), F.lit(False))


def is_long_haul(distance: Column | str, threshold: float = LONG_HAUL_THRESHOLD) -> Column:
    """Final (rounded, imputed) distance strictly above the threshold; NULL stays NULL."""
    return _col(distance) > F.lit(threshold)


def haversine(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    radius: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance in kilometres between two points given in degrees.

    Computed in double; the ``asin`` argument is capped at 1 so that rounding
    noise on antipodal points cannot produce NaN.  A NULL input gives NULL.
    """
    p1 = F.radians(_col(lat1).cast("double"))
    p2 = F.radians(_col(lat2).cast("double"))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2).cast("double")) - F.radians(_col(lon1).cast("double"))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    root = F.sqrt(a)
    capped = F.when(root > 1, F.lit(1.0)).otherwise(root)
    return F.lit(2 * radius) * F.asin(capped)


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Round half-up to ``scale`` places as ``decimal(precision, scale)``; overflow is NULL."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def impute_distance(
    distance: Column | str,
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    scale: int = 3,
    radius: float = EARTH_RADIUS_KM,
) -> Column:
    """Supplied distance rounded to ``scale`` places, else the great-circle distance.

    NaN counts as missing.  The result is ``decimal(8, scale)``.
    """
    supplied = to_decimal(nan_to_null(distance), 8, scale)
    computed = to_decimal(haversine(lat1, lon1, lat2, lon2, radius), 8, scale)
    return F.coalesce(supplied, computed)


def flight_hours(dep: Column | str, arr: Column | str) -> Column:
    """Arrival hour minus departure hour, plus 24 when negative; NULL if either is NULL.

    Not a modulo: 0 -> 24 gives 24 while 24 -> 0 gives 0.
    """
    dep, arr = _col(dep), _col(arr)
    return F.when(dep <= arr, arr - dep).when(dep > arr, arr - dep + 24)


def safe_percent(part: Column | str, total: Column | str, scale: int = 2) -> Column:
    """part / total * 100 in double, NULL as 0, rounded half-up to ``scale`` places."""
    ratio = F.try_divide(_col(part).cast("double"), _col(total).cast("double")) * 100
    return F.round(F.coalesce(ratio, F.lit(0.0)), scale)


def first_failure(rules: Iterable[tuple[Column, str]]) -> Column:
    """Reason of the first failing rule, or NULL; each rule is (failure condition, reason).

    Long rule lists are written as "first element of the array of failed
    reasons" rather than one CASE with a branch per rule: over inlined cast
    expressions a many-branch CASE generates far slower code.
    """
    rules = list(rules)
    if len(rules) <= 4:
        expr = None
        for cond, reason in rules:
            expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
        return expr
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for cond, reason in rules]))
    return F.try_element_at(failed, F.lit(1))
