"""Column layouts, defaults and rules shared by every job.

The raw flight layout is the fixed 20-column on-time file layout; it binds by
position when read from CSV.  The fact layout is the warehouse table's column
order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 20 data columns of an on-time file, in file order, with the type a CSV
# reader with a fixed schema assigns.
RAW_FLIGHT_FIELDS = [
    ("flight_date", StringType()),
    ("day_of_week", StringType()),
    ("airline", StringType()),
    ("flight_number", StringType()),
    ("tail_number", StringType()),
    ("origin_airport", StringType()),
    ("destination_airport", StringType()),
    ("departure_delay", DoubleType()),
    ("distance", DoubleType()),
    ("arrival_delay", DoubleType()),
    ("diverted", IntegerType()),
    ("cancelled", IntegerType()),
    ("cancellation_reason", StringType()),
    ("air_system_delay", DoubleType()),
    ("security_delay", DoubleType()),
    ("airline_delay", DoubleType()),
    ("late_aircraft_delay", DoubleType()),
    ("weather_delay", DoubleType()),
    ("departure_hour", DoubleType()),
    ("arrival_hour", DoubleType()),
]
RAW_FLIGHT_COLUMNS = [name for name, _ in RAW_FLIGHT_FIELDS]
RAW_FLIGHT_SCHEMA = StructType([StructField(n, t, True) for n, t in RAW_FLIGHT_FIELDS])

# Lineage column: the landing path a line came from.  Carried through every
# stage so that per-file reconciliation stays possible.
SOURCE_FILE = "source_file"

AIRPORT_SCHEMA = StructType(
    [
        StructField("iata", StringType(), True),
        StructField("name", StringType(), True),
        StructField("city", StringType(), True),
        StructField("latitude", DoubleType(), True),
        StructField("longitude", DoubleType(), True),
    ]
)
AIRLINE_SCHEMA = StructType(
    [StructField("iata", StringType(), True), StructField("name", StringType(), True)]
)
CITY_SCHEMA = StructType([StructField("id", LongType(), True), StructField("name", StringType(), True)])

# Delay columns that default to 0 when missing or NaN.
DELAY_COLUMNS = [
    "departure_delay",
    "arrival_delay",
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
]
CAUSE_DELAY_COLUMNS = [
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
]
FLAG_COLUMNS = ["diverted", "cancelled"]
FILL_DEFAULTS = {**{c: 0.0 for c in DELAY_COLUMNS}, **{c: 0 for c in FLAG_COLUMNS}}

# Fields without which a raw line is dropped before any cast.
REQUIRED_RAW_COLUMNS = [
    "flight_date",
    "day_of_week",
    "airline",
    "flight_number",
    "tail_number",
    "origin_airport",
    "destination_airport",
]

# Columns cast from a number (or number text) to int by truncation.
INTEGER_COLUMNS = ["flight_number", "departure_hour", "arrival_hour", *DELAY_COLUMNS]

# Exact code lengths kept by the cleansing step.
CODE_LENGTHS = {"origin_airport": 3, "destination_airport": 3, "airline": 2}

# Full English day names mapped to Sunday = 0 ... Saturday = 6.
WEEKDAY_INDEX = {
    "Sunday": 0,
    "Monday": 1,
    "Tuesday": 2,
    "Wednesday": 3,
    "Thursday": 4,
    "Friday": 5,
    "Saturday": 6,
}

# Parts of the day by integer departure hour (inclusive ranges); hour 24 is Night.
DAY_PARTS = [
    ("Night", [(0, 5), (24, 24)]),
    ("Morning", [(6, 11)]),
    ("Afternoon", [(12, 17)]),
    ("Evening", [(18, 23)]),
]

CLEAN_FLIGHT_COLUMNS = [*RAW_FLIGHT_COLUMNS, "day_part", "is_long_haul"]

# Warehouse fact column order.
FACT_COLUMNS = [
    "flight_date",
    "day_of_week",
    "airline",
    "flight_number",
    "tail_number",
    "origin_airport",
    "destination_airport",
    "departure_delay",
    "arrival_delay",
    "distance",
    "is_long_haul",
    "diverted",
    "cancelled",
    "cancellation_reason",
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
    "departure_hour",
    "arrival_hour",
]

# Staged flights: cleaned rows without day_part.
STAGED_FLIGHT_COLUMNS = [c for c in CLEAN_FLIGHT_COLUMNS if c != "day_part"]

# Fact table column rules, checked in this order; the first failure is the
# row's reject reason.
FACT_NOT_NULL = [
    "flight_date",
    "day_of_week",
    "airline",
    "flight_number",
    "tail_number",
    "origin_airport",
    "destination_airport",
    "departure_delay",
    "arrival_delay",
    "diverted",
    "cancelled",
    "air_system_delay",
    "security_delay",
    "airline_delay",
    "late_aircraft_delay",
    "weather_delay",
]
CANCELLATION_REASON_MAX_LENGTH = 1
# What the fact table stores in columns that an inserted row leaves out; others without a value are null.
FACT_DEFAULTS = {
    "departure_delay": "0",
    "arrival_delay": "0",
    "distance": "0",
    "air_system_delay": "0",
    "security_delay": "0",
    "airline_delay": "0",
    "late_aircraft_delay": "0",
    "weather_delay": "0",
    "diverted": "false",
    "cancelled": "false",
}
# The only fact columns that may be null.
FACT_NULLABLE = ["cancellation_reason", "departure_hour", "arrival_hour"]
# Fact columns that are no integers.
FACT_TYPES = {
    "flight_date": DateType(),
    "airline": StringType(),
    "tail_number": StringType(),
    "origin_airport": StringType(),
    "destination_airport": StringType(),
    "distance": DecimalType(8, 3),
    "is_long_haul": BooleanType(),
    "diverted": BooleanType(),
    "cancelled": BooleanType(),
    "cancellation_reason": StringType(),
}
# numeric(8,3): values must stay below 10^5 in absolute value.
DISTANCE_LIMIT = 100000.0
DISTANCE_SCALE = 3
COORDINATE_LIMIT = 10000.0  # numeric(10,6)
COORDINATE_SCALE = 6

# Airport and airline code widths in the warehouse.
AIRPORT_CODE_WIDTH = 3
AIRLINE_CODE_WIDTH = 2

EARTH_RADIUS_KM = 6371.0
LONG_HAUL_THRESHOLD = 1000.0

# Reject reasons.
REASON_CITY_NOT_FOUND = "city not found in cities table"
REASON_ORIGIN = "origin airport not found"
REASON_DESTINATION = "destination airport not found"
REASON_AIRLINE = "airline not found"
