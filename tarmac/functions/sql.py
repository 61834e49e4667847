"""SQL-callable versions of the distance functions.

Registered as SQL functions defined by an expression, so they inline into the
plan like any built-in and never start a Python worker.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tarmac.schemas import EARTH_RADIUS_KM, LONG_HAUL_THRESHOLD

_ROOT = (
    "sqrt(pow(sin(radians(lat_d - lat_o) / 2), 2)"
    " + cos(radians(lat_o)) * cos(radians(lat_d)) * pow(sin(radians(lon_d - lon_o) / 2), 2))"
)
# CASE rather than least(): least() skips NULLs and would turn a missing
# coordinate into half the globe.
GREAT_CIRCLE_SQL = (
    "CAST(2 * {r} * asin(CASE WHEN " + _ROOT + " > 1 THEN 1D ELSE " + _ROOT + " END)"
    " AS DECIMAL(8,3))"
)


def register_functions(spark: SparkSession) -> list[str]:
    """Make ``is_long(distance)`` and ``distance_by_longs_and_lats(lat_o, lon_o, lat_d, lon_d)``
    callable from SQL in this session.

    ``distance_by_longs_and_lats`` returns kilometres as ``decimal(8,3)``; a
    NULL coordinate gives NULL.  ``is_long`` is true above 1000.
    """
    body = GREAT_CIRCLE_SQL.format(r=EARTH_RADIUS_KM)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION distance_by_longs_and_lats("
        "lat_o DOUBLE, lon_o DOUBLE, lat_d DOUBLE, lon_d DOUBLE) RETURNS DECIMAL(8,3) "
        f"RETURN {body}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION is_long(distance DOUBLE) RETURNS BOOLEAN "
        f"RETURN distance > {LONG_HAUL_THRESHOLD}"
    )
    return ["distance_by_longs_and_lats", "is_long"]
