"""What the main jobs return, restated as DuckDB SQL over the same tables.

The tests run these statements in DuckDB, with each table registered as a view
under its own name, and compare the rows with the Spark jobs.  They are an
independent statement of each job's result, not a second implementation to
run in production.  Shared steps are written once as CTEs and composed.
"""

from __future__ import annotations

_FILLED = """
filled AS (
  SELECT source_file,
    NULLIF(flight_date, '') AS flight_date, NULLIF(day_of_week, '') AS day_of_week,
    NULLIF(airline, '') AS airline, NULLIF(flight_number, '') AS flight_number,
    NULLIF(tail_number, '') AS tail_number, NULLIF(origin_airport, '') AS origin_airport,
    NULLIF(destination_airport, '') AS destination_airport,
    CASE WHEN departure_delay IS NULL OR isnan(departure_delay) THEN 0 ELSE departure_delay END AS departure_delay,
    distance,
    CASE WHEN arrival_delay IS NULL OR isnan(arrival_delay) THEN 0 ELSE arrival_delay END AS arrival_delay,
    COALESCE(diverted, 0) AS diverted, COALESCE(cancelled, 0) AS cancelled,
    NULLIF(cancellation_reason, '') AS cancellation_reason,
    CASE WHEN air_system_delay IS NULL OR isnan(air_system_delay) THEN 0 ELSE air_system_delay END AS air_system_delay,
    CASE WHEN security_delay IS NULL OR isnan(security_delay) THEN 0 ELSE security_delay END AS security_delay,
    CASE WHEN airline_delay IS NULL OR isnan(airline_delay) THEN 0 ELSE airline_delay END AS airline_delay,
    CASE WHEN late_aircraft_delay IS NULL OR isnan(late_aircraft_delay) THEN 0 ELSE late_aircraft_delay END AS late_aircraft_delay,
    CASE WHEN weather_delay IS NULL OR isnan(weather_delay) THEN 0 ELSE weather_delay END AS weather_delay,
    departure_hour, arrival_hour
  FROM flight_rows
)"""

_CLEAN = (
    "WITH"
    + _FILLED
    + """,
typed AS (
  SELECT source_file,
    CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(flight_date, '%Y-%m-%d') AS DATE) END AS flight_date,
    CASE day_of_week WHEN 'Sunday' THEN 0 WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3
      WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 ELSE -1 END AS day_of_week,
    airline,
    TRY_CAST(trunc(TRY_CAST(flight_number AS DOUBLE)) AS INTEGER) AS flight_number,
    tail_number, origin_airport, destination_airport,
    TRY_CAST(trunc(departure_delay) AS INTEGER) AS departure_delay,
    distance,
    TRY_CAST(trunc(arrival_delay) AS INTEGER) AS arrival_delay,
    diverted <> 0 AS diverted, cancelled <> 0 AS cancelled, cancellation_reason,
    TRY_CAST(trunc(air_system_delay) AS INTEGER) AS air_system_delay,
    TRY_CAST(trunc(security_delay) AS INTEGER) AS security_delay,
    TRY_CAST(trunc(airline_delay) AS INTEGER) AS airline_delay,
    TRY_CAST(trunc(late_aircraft_delay) AS INTEGER) AS late_aircraft_delay,
    TRY_CAST(trunc(weather_delay) AS INTEGER) AS weather_delay,
    TRY_CAST(trunc(departure_hour) AS INTEGER) AS departure_hour,
    TRY_CAST(trunc(arrival_hour) AS INTEGER) AS arrival_hour
  FROM filled
  WHERE flight_date IS NOT NULL AND day_of_week IS NOT NULL AND airline IS NOT NULL
    AND flight_number IS NOT NULL AND tail_number IS NOT NULL AND origin_airport IS NOT NULL
    AND destination_airport IS NOT NULL
),
clean AS (
  SELECT *,
    CASE WHEN departure_hour BETWEEN 0 AND 5 OR departure_hour = 24 THEN 'Night'
         WHEN departure_hour BETWEEN 6 AND 11 THEN 'Morning'
         WHEN departure_hour BETWEEN 12 AND 17 THEN 'Afternoon'
         WHEN departure_hour BETWEEN 18 AND 23 THEN 'Evening' END AS day_part,
    CASE WHEN distance IS NULL OR isnan(distance) THEN false ELSE distance > 1000 END AS is_long_haul
  FROM typed
  WHERE departure_hour BETWEEN 0 AND 24
    AND length(origin_airport) = 3 AND length(destination_airport) = 3 AND length(airline) = 2
),
contract AS (
  SELECT *,
    CASE WHEN flight_date IS NULL THEN 'flight_date is null'
      WHEN day_of_week IS NULL THEN 'day_of_week is null'
      WHEN airline IS NULL THEN 'airline is null'
      WHEN flight_number IS NULL THEN 'flight_number is null'
      WHEN tail_number IS NULL THEN 'tail_number is null'
      WHEN origin_airport IS NULL THEN 'origin_airport is null'
      WHEN destination_airport IS NULL THEN 'destination_airport is null'
      WHEN departure_delay IS NULL THEN 'departure_delay is null'
      WHEN arrival_delay IS NULL THEN 'arrival_delay is null'
      WHEN diverted IS NULL THEN 'diverted is null'
      WHEN cancelled IS NULL THEN 'cancelled is null'
      WHEN air_system_delay IS NULL THEN 'air_system_delay is null'
      WHEN security_delay IS NULL THEN 'security_delay is null'
      WHEN airline_delay IS NULL THEN 'airline_delay is null'
      WHEN late_aircraft_delay IS NULL THEN 'late_aircraft_delay is null'
      WHEN weather_delay IS NULL THEN 'weather_delay is null'
      WHEN length(cancellation_reason) > 1 THEN 'cancellation_reason too long'
      WHEN NOT isnan(distance) AND abs(round(distance, 3)) >= 100000 THEN 'distance out of range'
    END AS reject_reason
  FROM clean
),
airports_dim AS (
  SELECT iata, name, city, CAST(latitude AS DECIMAL(10,6)) AS latitude,
    CAST(longitude AS DECIMAL(10,6)) AS longitude, feed_version AS first_version
  FROM (
    SELECT *, row_number() OVER (PARTITION BY iata ORDER BY feed_version, name, city, latitude, longitude) AS rn
    FROM airport_feed
    WHERE iata IS NOT NULL AND length(iata) <= 3 AND name IS NOT NULL AND city IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL AND abs(latitude) < 10000 AND abs(longitude) < 10000
  ) WHERE rn = 1
),
airlines_dim AS (
  SELECT iata, name, feed_version AS first_version
  FROM (
    SELECT *, row_number() OVER (PARTITION BY iata ORDER BY feed_version, name) AS rn
    FROM carrier_feed WHERE iata IS NOT NULL AND length(iata) <= 2 AND name IS NOT NULL
  ) WHERE rn = 1
),
resolved AS (
  SELECT c.*, o.iata AS o_iata, o.latitude AS olat, o.longitude AS olon,
    d.iata AS d_iata, d.latitude AS dlat, d.longitude AS dlon, a.iata AS a_iata
  FROM contract c
  LEFT JOIN airports_dim o ON o.iata = c.origin_airport
  LEFT JOIN airports_dim d ON d.iata = c.destination_airport
  LEFT JOIN airlines_dim a ON a.iata = c.airline
  WHERE c.reject_reason IS NULL
),
facts_raw AS (
  SELECT *,
    CAST(CASE WHEN distance IS NULL OR isnan(distance)
      THEN round(2 * 6371 * asin(least(1.0, sqrt(
        pow(sin(radians(CAST(dlat AS DOUBLE) - CAST(olat AS DOUBLE)) / 2), 2)
        + cos(radians(CAST(olat AS DOUBLE))) * cos(radians(CAST(dlat AS DOUBLE)))
          * pow(sin(radians(CAST(dlon AS DOUBLE) - CAST(olon AS DOUBLE)) / 2), 2)))), 3)
      ELSE round(distance, 3) END AS DECIMAL(8,3)) AS final_distance,
    distance IS NULL OR isnan(distance) AS imputed
  FROM resolved
  WHERE o_iata IS NOT NULL AND d_iata IS NOT NULL AND a_iata IS NOT NULL
),
facts AS (
  SELECT source_file, flight_date, day_of_week, airline, flight_number, tail_number, origin_airport,
    destination_airport, departure_delay, arrival_delay, final_distance AS distance,
    final_distance > 1000 AS is_long_haul, diverted, cancelled, cancellation_reason, air_system_delay,
    security_delay, airline_delay, late_aircraft_delay, weather_delay, departure_hour, arrival_hour, imputed
  FROM facts_raw
),
quarantine AS (
  SELECT source_file, flight_number, airline, origin_airport, destination_airport,
    CASE WHEN o_iata IS NULL THEN 'origin airport not found'
      WHEN d_iata IS NULL THEN 'destination airport not found'
      ELSE 'airline not found' END AS reject_reason
  FROM resolved
  WHERE o_iata IS NULL OR d_iata IS NULL OR a_iata IS NULL
)
"""
)

_CLEAN_COLUMNS = (
    "flight_date, day_of_week, airline, flight_number, tail_number, origin_airport, destination_airport, "
    "departure_delay, distance, arrival_delay, diverted, cancelled, cancellation_reason, air_system_delay, "
    "security_delay, airline_delay, late_aircraft_delay, weather_delay, departure_hour, arrival_hour, "
    "day_part, is_long_haul"
)
_FACT_COLUMNS = (
    "flight_date, day_of_week, airline, flight_number, tail_number, origin_airport, destination_airport, "
    "departure_delay, arrival_delay, distance, is_long_haul, diverted, cancelled, cancellation_reason, "
    "air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay, departure_hour, "
    "arrival_hour"
)
_HOURS = (
    "CASE WHEN departure_hour <= arrival_hour THEN arrival_hour - departure_hour "
    "WHEN departure_hour > arrival_hour THEN arrival_hour - departure_hour + 24 END"
)

CLEAN_FLIGHT_ROWS_SQL = _CLEAN + f"SELECT {_CLEAN_COLUMNS} FROM clean"

MERGE_AIRPORTS_SQL = _CLEAN + "SELECT * FROM airports_dim"

MERGE_AIRLINES_SQL = _CLEAN + "SELECT * FROM airlines_dim"

REJECT_CONTRACT_VIOLATIONS_SQL = (
    _CLEAN
    + """SELECT flight_date, airline, flight_number, tail_number, origin_airport, destination_airport,
  source_file, reject_reason FROM contract WHERE reject_reason IS NOT NULL"""
)

PROMOTE_FLIGHTS_SQL = _CLEAN + f"SELECT {_FACT_COLUMNS} FROM facts"

QUARANTINE_ORPHAN_FLIGHTS_SQL = (
    _CLEAN
    + """SELECT flight_number, airline, origin_airport, destination_airport, reject_reason,
  current_date AS rejected_at FROM quarantine"""
)

TOP_DELAYED_AIRLINES_SQL = (
    _CLEAN
    + """SELECT a.iata, a.name, avg(c.departure_delay) AS average_delay
FROM clean c JOIN airlines_dim a ON a.iata = c.airline
GROUP BY a.iata, a.name ORDER BY average_delay DESC, a.iata LIMIT 5"""
)

AIRLINE_DELAY_RANKING_SQL = (
    _CLEAN
    + """SELECT iata, name, average_delay,
  CAST(row_number() OVER (ORDER BY average_delay DESC, iata) AS INTEGER) AS position
FROM (SELECT a.iata, a.name, avg(c.departure_delay) AS average_delay
      FROM clean c JOIN airlines_dim a ON a.iata = c.airline GROUP BY a.iata, a.name)
ORDER BY position"""
)

AIRPORT_CANCELLATION_RATES_SQL = (
    _CLEAN
    + """SELECT a.iata, a.name,
  round(COALESCE(CAST(s.cancelled_total AS DOUBLE) / s.total * 100, 0), 2) AS percent_of_cancelled
FROM airports_dim a LEFT JOIN (
  SELECT origin_airport, count(*) AS total, count(*) FILTER (WHERE cancelled) AS cancelled_total
  FROM clean GROUP BY origin_airport) s ON s.origin_airport = a.iata
ORDER BY percent_of_cancelled DESC, a.iata"""
)

DISRUPTIONS_BY_DAY_PART_SQL = (
    _CLEAN
    + """SELECT day_part, count(*) AS count_of_delays_and_cancellations
FROM clean WHERE departure_delay > 0 OR cancelled
GROUP BY day_part ORDER BY count_of_delays_and_cancellations DESC, day_part"""
)

AIRLINE_FLIGHT_HOURS_SQL = (
    _CLEAN
    + f"""SELECT f.airline, a.name, CAST(sum({_HOURS}) AS BIGINT) AS summary_time
FROM facts f JOIN airlines_dim a ON a.iata = f.airline
GROUP BY f.airline, a.name ORDER BY summary_time DESC NULLS LAST, f.airline"""
)

CLEANSING_DROP_AUDIT_SQL = (
    "WITH"
    + _FILLED
    + """,
tagged AS (
  SELECT CASE
    WHEN flight_date IS NULL OR day_of_week IS NULL OR airline IS NULL OR flight_number IS NULL
      OR tail_number IS NULL OR origin_airport IS NULL OR destination_airport IS NULL THEN 'missing required field'
    WHEN TRY_CAST(trunc(departure_hour) AS INTEGER) BETWEEN 0 AND 24 IS NOT TRUE THEN 'departure hour out of range'
    WHEN length(origin_airport) <> 3 OR length(destination_airport) <> 3 THEN 'airport code length'
    WHEN length(airline) <> 2 THEN 'airline code length'
    ELSE 'kept' END AS rule
  FROM filled
),
rules(rule) AS (VALUES ('missing required field'), ('departure hour out of range'),
  ('airport code length'), ('airline code length'), ('kept'))
SELECT r.rule, count(t.rule) AS n_rows FROM rules r LEFT JOIN tagged t ON t.rule = r.rule GROUP BY r.rule"""
)

WEEKDAY_CONSISTENCY_SQL = (
    _CLEAN
    + """, cats(category) AS (VALUES ('no date'), ('unrecognised name'), ('matches'), ('differs')),
tagged AS (
  SELECT CASE WHEN flight_date IS NULL THEN 'no date' WHEN day_of_week = -1 THEN 'unrecognised name'
    WHEN day_of_week = dayofweek(flight_date) THEN 'matches' ELSE 'differs' END AS category FROM clean)
SELECT c.category, count(t.category) AS n_rows FROM cats c LEFT JOIN tagged t USING (category) GROUP BY c.category"""
)

TAIL_UTILIZATION_SQL = (
    _CLEAN
    + f"""SELECT tail_number, count(*) AS n_flights, count(DISTINCT flight_date) AS n_days,
  count(DISTINCT airline) AS n_airlines, CAST(sum({_HOURS}) AS BIGINT) AS total_hours
FROM facts GROUP BY tail_number"""
)

MONTHLY_AIRLINE_DELAY_RANK_SQL = (
    _CLEAN
    + """SELECT month, airline, n_flights, average_delay,
  CAST(row_number() OVER (PARTITION BY month ORDER BY average_delay DESC, airline) AS INTEGER) AS position
FROM (SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month, airline, count(*) AS n_flights,
        avg(departure_delay) AS average_delay FROM facts GROUP BY 1, 2)"""
)

DELAY_PERCENTILES_BY_AIRLINE_SQL = (
    _CLEAN
    + """SELECT airline, max(n) AS n_flights,
  min(departure_delay) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
  min(departure_delay) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
  min(departure_delay) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99
FROM (SELECT airline, departure_delay,
        row_number() OVER (PARTITION BY airline ORDER BY departure_delay) AS rn,
        count(*) OVER (PARTITION BY airline) AS n
      FROM facts WHERE NOT cancelled)
GROUP BY airline"""
)

TOP_ROUTES_SQL = (
    _CLEAN
    + """SELECT origin_airport, destination_airport, n_flights,
  CAST(row_number() OVER (ORDER BY n_flights DESC, origin_airport, destination_airport) AS INTEGER) AS position
FROM (SELECT origin_airport, destination_airport, count(*) AS n_flights FROM facts GROUP BY 1, 2)
ORDER BY position LIMIT 20"""
)

AIRPORT_TRAFFIC_SQL = (
    _CLEAN
    + """SELECT a.iata, a.name, COALESCE(d.n, 0) AS departures, COALESCE(r.n, 0) AS arrivals,
  COALESCE(d.n, 0) + COALESCE(r.n, 0) AS movements
FROM airports_dim a
LEFT JOIN (SELECT origin_airport, count(*) AS n FROM facts GROUP BY 1) d ON d.origin_airport = a.iata
LEFT JOIN (SELECT destination_airport, count(*) AS n FROM facts GROUP BY 1) r ON r.destination_airport = a.iata"""
)

ROUTE_CANCELLATION_RATES_SQL = (
    _CLEAN
    + """SELECT origin_airport, destination_airport, count(*) AS n_flights,
  count(*) FILTER (WHERE cancelled) AS n_cancelled,
  round(CAST(count(*) FILTER (WHERE cancelled) AS DOUBLE) / count(*) * 100, 2) AS percent_cancelled
FROM facts GROUP BY 1, 2"""
)

FILE_RECONCILIATION_SQL = (
    _CLEAN
    + """SELECT r.source_file, r.n AS raw_rows, COALESCE(c.n, 0) AS cleaned_rows, COALESCE(f.n, 0) AS facts,
  COALESCE(j.n, 0) AS contract_rejects, COALESCE(q.n, 0) AS quarantined_flights
FROM (SELECT source_file, count(*) AS n FROM flight_rows GROUP BY 1) r
LEFT JOIN (SELECT source_file, count(*) AS n FROM clean GROUP BY 1) c USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS n FROM facts GROUP BY 1) f USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS n FROM contract WHERE reject_reason IS NOT NULL GROUP BY 1) j
  USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS n FROM quarantine GROUP BY 1) q USING (source_file)"""
)

LONG_HAUL_SHARE_BY_AIRLINE_SQL = (
    _CLEAN
    + """SELECT airline, count(*) AS n_flights, count(*) FILTER (WHERE is_long_haul) AS long_haul_flights,
  count(*) FILTER (WHERE imputed) AS imputed_flights,
  CAST(count(*) FILTER (WHERE is_long_haul) AS DOUBLE) / count(*) AS long_haul_share
FROM facts GROUP BY airline"""
)

DELAY_CAUSE_TOTALS_BY_AIRLINE_SQL = (
    _CLEAN
    + """SELECT airline, count(*) AS n_flights, CAST(sum(air_system_delay) AS BIGINT) AS air_system_minutes,
  CAST(sum(security_delay) AS BIGINT) AS security_minutes, CAST(sum(airline_delay) AS BIGINT) AS airline_minutes,
  CAST(sum(late_aircraft_delay) AS BIGINT) AS late_aircraft_minutes,
  CAST(sum(weather_delay) AS BIGINT) AS weather_minutes,
  count(*) FILTER (WHERE air_system_delay > 0 OR security_delay > 0 OR airline_delay > 0
    OR late_aircraft_delay > 0 OR weather_delay > 0) AS delayed_flights
FROM facts GROUP BY airline"""
)

COLUMN_NULL_PROFILE_SQL = """
SELECT column_name, n_missing, n_rows, CAST(n_missing AS DOUBLE) / n_rows AS missing_share FROM (
  UNPIVOT (
    SELECT count(*) AS n_rows,
      count(*) FILTER (WHERE flight_date IS NULL OR flight_date = '') AS flight_date,
      count(*) FILTER (WHERE day_of_week IS NULL OR day_of_week = '') AS day_of_week,
      count(*) FILTER (WHERE airline IS NULL OR airline = '') AS airline,
      count(*) FILTER (WHERE flight_number IS NULL OR flight_number = '') AS flight_number,
      count(*) FILTER (WHERE tail_number IS NULL OR tail_number = '') AS tail_number,
      count(*) FILTER (WHERE origin_airport IS NULL OR origin_airport = '') AS origin_airport,
      count(*) FILTER (WHERE destination_airport IS NULL OR destination_airport = '') AS destination_airport,
      count(*) FILTER (WHERE departure_delay IS NULL OR isnan(departure_delay)) AS departure_delay,
      count(*) FILTER (WHERE distance IS NULL OR isnan(distance)) AS distance,
      count(*) FILTER (WHERE arrival_delay IS NULL OR isnan(arrival_delay)) AS arrival_delay,
      count(*) FILTER (WHERE diverted IS NULL) AS diverted,
      count(*) FILTER (WHERE cancelled IS NULL) AS cancelled,
      count(*) FILTER (WHERE cancellation_reason IS NULL OR cancellation_reason = '') AS cancellation_reason,
      count(*) FILTER (WHERE air_system_delay IS NULL OR isnan(air_system_delay)) AS air_system_delay,
      count(*) FILTER (WHERE security_delay IS NULL OR isnan(security_delay)) AS security_delay,
      count(*) FILTER (WHERE airline_delay IS NULL OR isnan(airline_delay)) AS airline_delay,
      count(*) FILTER (WHERE late_aircraft_delay IS NULL OR isnan(late_aircraft_delay)) AS late_aircraft_delay,
      count(*) FILTER (WHERE weather_delay IS NULL OR isnan(weather_delay)) AS weather_delay,
      count(*) FILTER (WHERE departure_hour IS NULL OR isnan(departure_hour)) AS departure_hour,
      count(*) FILTER (WHERE arrival_hour IS NULL OR isnan(arrival_hour)) AS arrival_hour
    FROM flight_rows
  ) ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_missing
)"""

LEDGER_ORPHANS_SQL = """SELECT file_name, batch_id, committed_at FROM load_ledger
WHERE file_name NOT IN (SELECT file_name FROM landing_files)"""

STAGE_CITY_NAMES_SQL = "SELECT DISTINCT name FROM airport_feed"

DUCKDB_SQL = {
    "clean_flight_rows": CLEAN_FLIGHT_ROWS_SQL,
    "merge_airports": MERGE_AIRPORTS_SQL,
    "merge_airlines": MERGE_AIRLINES_SQL,
    "reject_contract_violations": REJECT_CONTRACT_VIOLATIONS_SQL,
    "promote_flights": PROMOTE_FLIGHTS_SQL,
    "quarantine_orphan_flights": QUARANTINE_ORPHAN_FLIGHTS_SQL,
    "top_delayed_airlines": TOP_DELAYED_AIRLINES_SQL,
    "airline_delay_ranking": AIRLINE_DELAY_RANKING_SQL,
    "airport_cancellation_rates": AIRPORT_CANCELLATION_RATES_SQL,
    "disruptions_by_day_part": DISRUPTIONS_BY_DAY_PART_SQL,
    "airline_flight_hours": AIRLINE_FLIGHT_HOURS_SQL,
    "cleansing_drop_audit": CLEANSING_DROP_AUDIT_SQL,
    "weekday_consistency": WEEKDAY_CONSISTENCY_SQL,
    "tail_utilization": TAIL_UTILIZATION_SQL,
    "monthly_airline_delay_rank": MONTHLY_AIRLINE_DELAY_RANK_SQL,
    "delay_percentiles_by_airline": DELAY_PERCENTILES_BY_AIRLINE_SQL,
    "top_routes": TOP_ROUTES_SQL,
    "airport_traffic": AIRPORT_TRAFFIC_SQL,
    "route_cancellation_rates": ROUTE_CANCELLATION_RATES_SQL,
    "file_reconciliation": FILE_RECONCILIATION_SQL,
    "long_haul_share_by_airline": LONG_HAUL_SHARE_BY_AIRLINE_SQL,
    "delay_cause_totals_by_airline": DELAY_CAUSE_TOTALS_BY_AIRLINE_SQL,
    "column_null_profile": COLUMN_NULL_PROFILE_SQL,
    "ledger_orphans": LEDGER_ORPHANS_SQL,
    "stage_city_names": STAGE_CITY_NAMES_SQL,
}
