"""Reports and audits over one load.

Each function takes a ``FlightLoad`` (or plain DataFrames) and returns a lazy
DataFrame.  Aggregation always precedes any join to a dimension, and windows
only ever run over aggregated rows (one row per group), so no window
partition holds raw flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import day_part, flight_hours, parse_date, safe_percent
from tarmac.operators.cleansing import DROP_RULES, KEPT, drop_rule
from tarmac.operators.integrity import REJECT_REASON, check_keys
from tarmac.operators.relational import (
    conditional_counts,
    lookup_keep_dimension,
    rank_within,
    sort_desc,
    top_n,
)
from tarmac.plans.warehouse import CONTRACT, FACT, OUTCOME, QUARANTINE, REJECT, FlightLoad
from tarmac.schemas import RAW_FLIGHT_COLUMNS, RAW_FLIGHT_FIELDS, SOURCE_FILE

DAY_PART_NAMES = ["Night", "Morning", "Afternoon", "Evening"]


def disrupted() -> Column:
    """Left late (truncated delay above 0) or was cancelled."""
    return (F.col("departure_delay") > 0) | F.col("cancelled")


def _month(c: str = "flight_date") -> Column:
    return F.trunc(F.col(c), "month")


def _stack(df: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    """Turn a one-row frame of counts into one row per column."""
    return df.unpivot([], names, label, value)


# Batch reports over cleaned rows ------------------------------------------------


def airline_delay_ranking(ld: FlightLoad) -> DataFrame:
    """Every known airline by mean departure delay, worst first, with its position."""
    avg = ld.clean.groupBy("airline").agg(F.avg("departure_delay").alias("average_delay"))
    named = avg.join(ld.airlines.select("iata", "name"), avg["airline"] == F.col("iata"), "inner")
    ranked = rank_within(named, [], [F.desc("average_delay"), F.asc("iata")])
    return ranked.select("iata", "name", "average_delay", "position").orderBy("position")


def top_delayed_airlines(ld: FlightLoad, n: int = 5) -> DataFrame:
    """The ``n`` airlines with the worst mean departure delay."""
    avg = ld.clean.groupBy("airline").agg(F.avg("departure_delay").alias("average_delay"))
    named = avg.join(ld.airlines.select("iata", "name"), avg["airline"] == F.col("iata"), "inner")
    return top_n(named.select("iata", "name", "average_delay"), "average_delay", n, ["iata"])


def airport_cancellation_rates(ld: FlightLoad) -> DataFrame:
    """Percent of departures cancelled at every known airport; 0 without departures."""
    counts = conditional_counts(ld.clean, "origin_airport", F.col("cancelled"), "total", "cancelled_total")
    joined = lookup_keep_dimension(counts, ld.airports.select("iata", "name"), "origin_airport")
    out = joined.select("iata", "name", safe_percent("cancelled_total", "total").alias("percent_of_cancelled"))
    return sort_desc(out, "percent_of_cancelled", ["iata"])


def disruptions_by_day_part(clean: DataFrame) -> DataFrame:
    """Late or cancelled departures per day part, most first."""
    counts = (
        clean.filter(disrupted())
        .groupBy("day_part")
        .agg(F.count(F.lit(1)).alias("count_of_delays_and_cancellations"))
    )
    return sort_desc(counts, "count_of_delays_and_cancellations", ["day_part"])


def airline_delay_by_day_part(ld: FlightLoad) -> DataFrame:
    """Mean departure delay, flights and late flights per known airline and day part."""
    known = ld.clean.join(ld.airlines.select(F.col("iata").alias("airline")), "airline", "left_semi")
    return known.groupBy("airline", "day_part").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg("departure_delay").alias("average_delay"),
        F.count_if(F.col("departure_delay") > 0).alias("late_flights"),
    )


def weekday_consistency(clean: DataFrame) -> DataFrame:
    """Stated day of week against the date's weekday (Sunday = 0)."""
    actual = F.dayofweek("flight_date") - 1
    no_date = F.col("flight_date").isNull()
    unknown = ~no_date & (F.col("day_of_week") == -1)
    rest = ~no_date & ~unknown
    one = clean.agg(
        F.count_if(no_date).alias("no date"),
        F.count_if(unknown).alias("unrecognised name"),
        F.count_if(rest & (F.col("day_of_week") == actual)).alias("matches"),
        F.count_if(rest & (F.col("day_of_week") != actual)).alias("differs"),
    )
    return _stack(one, ["no date", "unrecognised name", "matches", "differs"], "category", "n_rows")


# Raw-line and landing audits ---------------------------------------------------


def cleansing_drop_audit(raw: DataFrame) -> DataFrame:
    """Lines removed by each cleansing rule (first rule wins), plus the kept lines."""
    tagged = drop_rule(raw)
    names = [*DROP_RULES, KEPT]
    one = tagged.agg(*[F.count_if(F.col("rule") == r).alias(r) for r in names])
    return _stack(one, names, "rule", "n_rows")


def column_null_profile(raw: DataFrame) -> DataFrame:
    """Missing values per raw column: NULL, empty string, or NaN in a double column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, dtype in RAW_FLIGHT_FIELDS:
        c = F.col(name)
        if dtype.typeName() == "string":
            missing = c.isNull() | (c == "")
        elif dtype.typeName() == "double":
            missing = c.isNull() | F.isnan(c)
        else:
            missing = c.isNull()
        aggs.append(F.count_if(missing).alias(name))
    one = raw.agg(*aggs)
    stacked = one.unpivot(["_rows"], RAW_FLIGHT_COLUMNS, "column_name", "n_missing")
    return stacked.select(
        "column_name",
        "n_missing",
        F.col("_rows").alias("n_rows"),
        F.try_divide(F.col("n_missing").cast("double"), F.col("_rows").cast("double")).alias("missing_share"),
    )


def repeated_lines_by_file(raw: DataFrame) -> DataFrame:
    """Per file: lines, distinct lines (all 20 columns, NULLs and NaNs equal) and repeats.

    Lines are told apart by 128 bits of hashes, so whole lines aren't shuffled.  Hashes
    skip NULLs, so which columns are NULL is hashed too.
    """
    missing = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in RAW_FLIGHT_COLUMNS))
    hashes = F.xxhash64(missing, *RAW_FLIGHT_COLUMNS).alias("_a"), F.xxhash64(*RAW_FLIGHT_COLUMNS[::-1], missing).alias("_b")
    per_line = raw.select(SOURCE_FILE, *hashes).groupBy(SOURCE_FILE, "_a", "_b").agg(F.count(F.lit(1)).alias("_c"))
    per_file = per_line.groupBy(SOURCE_FILE).agg(
        F.sum("_c").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_file.withColumn("n_repeated", F.col("n_lines") - F.col("n_distinct"))


def csv_files(landing: DataFrame) -> DataFrame:
    """Landing rows whose base name ends in ``.csv`` exactly (case counts)."""
    return landing.filter(F.col("file_name").endswith(".csv"))


def resent_files(landing: DataFrame, raw: DataFrame) -> DataFrame:
    """Base names landed under several paths, the kept path, and whether all copies agree.

    Copies agree when every distinct line occurs in every copy the same number
    of times; lines are compared on all 20 columns with NULLs equal.
    """
    files = csv_files(landing)
    multi = files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_paths"), F.min("path").alias("kept_path")
    ).filter(F.col("n_paths") >= 2)
    paths = files.join(multi.select("file_name", "n_paths"), "file_name").select("file_name", "path", "n_paths")
    lines = raw.join(paths, raw[SOURCE_FILE] == paths["path"], "inner")
    per_copy = lines.groupBy("file_name", "n_paths", "path", *RAW_FLIGHT_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    per_line = per_copy.groupBy("file_name", "n_paths", *RAW_FLIGHT_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"), F.min("_c").alias("_lo"), F.max("_c").alias("_hi")
    )
    agree = per_line.groupBy("file_name").agg(
        F.bool_and((F.col("_copies") == F.col("n_paths")) & (F.col("_lo") == F.col("_hi"))).alias("_agree")
    )
    return multi.join(agree, "file_name", "left").select(
        "file_name", "n_paths", "kept_path", F.coalesce("_agree", F.lit(True)).alias("same_content")
    )


def file_arrival_lag(raw: DataFrame, landing: DataFrame) -> DataFrame:
    """Per landed file: dated lines, their date span and the oldest line's lateness in days."""
    dated = raw.select(SOURCE_FILE, parse_date("flight_date").alias("d"))
    per_file = dated.groupBy(SOURCE_FILE).agg(
        F.count("d").alias("n_dated"), F.min("d").alias("min_date"), F.max("d").alias("max_date")
    )
    # Calendar date of the UTC instant, independent of the session time zone.
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds("modified_at") / 86400).cast("int"))
    files = landing.select(F.col("path"), landed_day.alias("_landed"))
    joined = per_file.join(files, per_file[SOURCE_FILE] == files["path"], "inner")
    return joined.select(
        SOURCE_FILE, "n_dated", "min_date", "max_date", F.datediff("_landed", "min_date").alias("max_lag_days")
    )


def ledger_orphans(ledger: DataFrame, landing: DataFrame) -> DataFrame:
    """Ledger entries whose file is no longer in the landing area."""
    return ledger.join(landing.select("file_name").distinct(), "file_name", "left_anti").select(
        "file_name", "batch_id", "committed_at"
    )


def archive_inventory(landing: DataFrame) -> DataFrame:
    """What each archive expanded to."""
    return (
        landing.filter(F.col("archive").isNotNull())
        .groupBy("archive")
        .agg(
            F.count(F.lit(1)).alias("n_members"),
            F.count_if(F.col("file_name").endswith(".csv")).alias("csv_members"),
            F.sum("size_bytes").alias("member_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


# Reference feed audits ---------------------------------------------------------


def airport_feed_conflicts(feed: DataFrame) -> DataFrame:
    """Codes whose feed rows carry more than one (name, city, latitude, longitude)."""
    variant = F.struct("name", "city", "latitude", "longitude")
    return (
        feed.filter(F.col("iata").isNotNull())
        .groupBy("iata")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(variant).alias("n_variants"),
            F.count_distinct("feed_version").alias("n_versions"),
        )
        .filter(F.col("n_variants") > 1)
    )


def carrier_name_collisions(airlines: DataFrame) -> DataFrame:
    """Names held by two or more codes in the airline dimension."""
    return (
        airlines.groupBy("name")
        .agg(F.count(F.lit(1)).alias("n_codes"), F.sort_array(F.collect_list("iata")).alias("codes"))
        .filter(F.col("n_codes") >= 2)
    )


def stage_city_names(feed: DataFrame) -> DataFrame:
    """Distinct airport names, compared exactly; a NULL name gives one NULL row."""
    return feed.select("name").distinct()


def unknown_code_summary(ld: FlightLoad) -> DataFrame:
    """Codes used by cleaned flights that the dimensions do not know, with their uses."""
    roles = ld.clean.select(F.explode(F.array("origin_airport", "destination_airport")).alias("code"))
    airports = (
        roles.join(ld.airports.select(F.col("iata").alias("code")), "code", "left_anti")
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("n_uses"))
        .withColumn("kind", F.lit("airport"))
    )
    airlines = (
        ld.clean.select(F.col("airline").alias("code"))
        .join(ld.airlines.select(F.col("iata").alias("code")), "code", "left_anti")
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("n_uses"))
        .withColumn("kind", F.lit("airline"))
    )
    return airports.unionByName(airlines).select("kind", "code", "n_uses")


def audit_reference_keys(ld: FlightLoad) -> DataFrame:
    """Primary- and foreign-key violations over the raw feeds and cleaned flights."""
    return check_keys(
        ld.clean.sparkSession,
        {"airports_pk": (ld.airport_feed, "iata"), "airlines_pk": (ld.carrier_feed, "iata")},
        {
            "flights_origin_fk": (ld.clean, "origin_airport", ld.airport_feed, "iata"),
            "flights_destination_fk": (ld.clean, "destination_airport", ld.airport_feed, "iata"),
            "flights_airline_fk": (ld.clean, "airline", ld.carrier_feed, "iata"),
        },
    )


# Load outcomes -------------------------------------------------------------------


def reject_statistics(ld: FlightLoad) -> DataFrame:
    """Rejected rows per output table and reason, from one pass over the lines."""
    tables = F.when(F.col(OUTCOME) == REJECT, "contract_rejects").when(F.col(OUTCOME) == QUARANTINE, "flights_quarantine")
    flights = ld.resolved.select(
        tables.alias("source_table"),
        F.when(F.col(OUTCOME) == REJECT, F.col(CONTRACT)).otherwise(F.col(REJECT_REASON)).alias(REJECT_REASON),
    ).where(F.col("source_table").isNotNull())
    airports = ld.airport_quarantine.select(F.lit("airports_quarantine").alias("source_table"), REJECT_REASON)
    counts = flights.unionByName(airports).groupBy("source_table", REJECT_REASON).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.orderBy("source_table", F.desc("n_rows"), REJECT_REASON)


def file_reconciliation(ld: FlightLoad) -> DataFrame:
    """Per file: lines read, cleaned, promoted, rejected and quarantined."""
    raw = ld.raw.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("raw_rows"))
    outcomes = {"facts": FACT, "contract_rejects": REJECT, "quarantined_flights": QUARANTINE}
    cleaned = ld.resolved.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("cleaned_rows"),
        *(F.count_if(F.col(OUTCOME) == kind).alias(name) for name, kind in outcomes.items()),
    )
    return raw.join(cleaned, SOURCE_FILE, "left").select(
        SOURCE_FILE, "raw_rows", *(F.coalesce(c, F.lit(0)).alias(c) for c in ["cleaned_rows", *outcomes])
    )


def airline_on_time_share(facts: DataFrame, minutes: int = 15) -> DataFrame:
    """Share of each airline's flown flights that arrived at most ``minutes`` late, per month."""
    flown = facts.where(~F.col("cancelled") & ~F.col("diverted"))
    counts = flown.groupBy("airline", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("n_flown"), F.count_if(F.col("arrival_delay") <= minutes).alias("n_on_time")
    )
    return counts.withColumn("on_time_share", F.col("n_on_time") / F.col("n_flown"))


def tail_turnaround_times(facts: DataFrame) -> DataFrame:
    """Hours from an arrival to the aircraft's next departure from there on the same day.

    Departures are gathered as the set of their hours per aircraft, airport and
    day, which has 25 members at most however many lines share a tail number.
    """
    legs = facts.where(~F.col("cancelled") & (F.col("origin_airport") != F.col("destination_airport")))
    departures = legs.groupBy("tail_number", F.col("origin_airport").alias("airport"), F.col("flight_date").alias("day")).agg(
        F.collect_set("departure_hour").alias("hours")
    )
    overnight = F.coalesce(F.col("arrival_hour") < F.col("departure_hour"), F.lit(False))
    arrivals = (
        legs.where(~F.col("diverted") & F.col("arrival_hour").isNotNull())
        .groupBy(
            "tail_number",
            F.col("destination_airport").alias("airport"),
            F.date_add("flight_date", overnight.cast("int")).alias("day"),
            "arrival_hour",
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    later = F.array_min(F.filter("hours", lambda hour: hour >= F.col("arrival_hour")))
    gaps = arrivals.join(departures, ["tail_number", "airport", "day"]).withColumn("gap", later - F.col("arrival_hour"))
    return (
        gaps.where(F.col("gap").isNotNull())
        .groupBy("tail_number", "airport")
        .agg(
            F.sum("n").alias("n_turnarounds"),
            F.min("gap").cast("int").alias("min_hours"),
            (F.sum(F.col("gap") * F.col("n")) / F.sum("n")).alias("avg_hours"),
        )
    )


# Reports over committed facts ----------------------------------------------------


def airline_flight_hours(facts: DataFrame, airlines: DataFrame) -> DataFrame:
    """Total flight hours per airline code, largest first, as data for the hours chart."""
    hours = facts.groupBy("airline").agg(
        F.sum(flight_hours("departure_hour", "arrival_hour")).cast("long").alias("summary_time")
    )
    named = hours.join(airlines.select("iata", "name"), hours["airline"] == F.col("iata"), "inner")
    return sort_desc(named.select("airline", "name", "summary_time"), "summary_time", ["airline"])


def tail_utilization(facts: DataFrame) -> DataFrame:
    """Per aircraft: flights, flying days, airlines and flight hours."""
    return facts.groupBy("tail_number").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_distinct("flight_date").alias("n_days"),
        F.count_distinct("airline").alias("n_airlines"),
        F.sum(flight_hours("departure_hour", "arrival_hour")).cast("long").alias("total_hours"),
    )


def rolling_cancellation_rate(facts: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day cancellation rate per departure airport for each day it had departures."""
    daily = facts.groupBy("origin_airport", "flight_date").agg(
        F.count(F.lit(1)).alias("day_flights"), F.count_if("cancelled").alias("_day_cancelled")
    )
    day_no = F.unix_date("flight_date")
    w = Window.partitionBy("origin_airport").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(
        "origin_airport",
        "flight_date",
        "day_flights",
        F.sum("day_flights").over(w).alias("window_flights"),
        F.sum("_day_cancelled").over(w).alias("window_cancelled"),
    ).withColumn("window_rate", F.col("window_cancelled") / F.col("window_flights"))


def monthly_airline_delay_rank(facts: DataFrame) -> DataFrame:
    """Per month, airlines by mean departure delay (1 = worst)."""
    agg = facts.groupBy(_month().alias("month"), "airline").agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg("departure_delay").alias("average_delay")
    )
    return rank_within(agg, ["month"], [F.desc("average_delay"), F.asc("airline")])


def departure_hour_profile(facts: DataFrame) -> DataFrame:
    """Departures and late share per airport and hour of day."""
    return (
        facts.groupBy("origin_airport", "departure_hour")
        .agg(F.count(F.lit(1)).alias("n_flights"), F.count_if(F.col("departure_delay") > 0).alias("late_flights"))
        .withColumn("late_share", F.col("late_flights") / F.col("n_flights"))
    )


def disruption_rollup(facts: DataFrame) -> DataFrame:
    """Disrupted flights by airline and day part, with airline subtotals and a grand total."""
    df = facts.withColumns({"day_part": day_part("departure_hour"), "_dis": disrupted()})
    agg = df.rollup("airline", "day_part").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if("_dis").alias("disrupted"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return agg.select(level.alias("level"), "airline", "day_part", "n_flights", "disrupted")


def airline_day_part_pivot(facts: DataFrame) -> DataFrame:
    """One row per airline with disrupted flights per day part as columns."""
    dp = day_part("departure_hour")
    dis = disrupted()
    cols = [F.count_if(dis & (dp == name)).alias(name.lower()) for name in DAY_PART_NAMES]
    out = facts.groupBy("airline").agg(*cols)
    total = sum((F.col(n.lower()) for n in DAY_PART_NAMES[1:]), F.col(DAY_PART_NAMES[0].lower()))
    return out.withColumn("total", total)


def nearest_rank_percentiles(
    df: DataFrame, key: str, value: str, quantiles: dict[str, float]
) -> DataFrame:
    """Exact nearest-rank percentiles: the smallest value v with at least p of the rows <= v.

    Rows are first counted per (key, value); a running sum over those counts
    (one window row per distinct value, not per raw row) locates each rank,
    so a hot key never has to hold its rows in one place.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumns(
        {"_cum": F.sum("_c").over(w), "_n": F.sum("_c").over(Window.partitionBy(key))}
    )
    aggs = [F.first("_n").alias("n_flights")]
    for alias, p in quantiles.items():
        # ceil(p * n) rows must be at or below the value.
        need = F.ceil(F.lit(p) * F.col("_n") - F.lit(1e-9))
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col(value))).alias(alias))
    return cum.groupBy(key).agg(*aggs)


def delay_percentiles_by_airline(facts: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile of departure delay per airline (not cancelled)."""
    flown = facts.filter(~F.col("cancelled"))
    return nearest_rank_percentiles(flown, "airline", "departure_delay", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def airline_share_by_airport(facts: DataFrame) -> DataFrame:
    """Each airline's share of an airport's departures and its position there."""
    counts = facts.groupBy("origin_airport", "airline").agg(F.count(F.lit(1)).alias("n_flights"))
    with_total = counts.withColumn(
        "share", F.col("n_flights") / F.sum("n_flights").over(Window.partitionBy("origin_airport"))
    )
    return rank_within(with_total, ["origin_airport"], [F.desc("n_flights"), F.asc("airline")])


def busiest_tails_per_airline(facts: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most-flown aircraft of each airline."""
    counts = facts.groupBy("airline", "tail_number").agg(F.count(F.lit(1)).alias("n_flights"))
    ranked = rank_within(counts, ["airline"], [F.desc("n_flights"), F.asc("tail_number")])
    return ranked.filter(F.col("position") <= n)


def monthly_airline_disruption_rate(facts: DataFrame) -> DataFrame:
    """Share of each airline's flights per month that left late or were cancelled."""
    return (
        facts.groupBy("airline", _month().alias("month"))
        .agg(F.count(F.lit(1)).alias("n_flights"), F.count_if(disrupted()).alias("disrupted"))
        .withColumn("disruption_rate", F.col("disrupted") / F.col("n_flights"))
    )


def route_cancellation_rates(facts: DataFrame) -> DataFrame:
    """Cancellation percentage of every flown route (direction counts)."""
    counts = facts.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count_if("cancelled").alias("n_cancelled")
    )
    return counts.withColumn(
        "percent_cancelled", F.round(F.col("n_cancelled") / F.col("n_flights") * 100, 2)
    )


def cancellation_reasons_by_airline(facts: DataFrame) -> DataFrame:
    """How each airline's cancellations split across reason codes (as given)."""
    counts = (
        facts.filter(F.col("cancelled"))
        .groupBy("airline", "cancellation_reason")
        .agg(F.count(F.lit(1)).alias("n_cancelled"))
    )
    return counts.withColumn(
        "share", F.col("n_cancelled") / F.sum("n_cancelled").over(Window.partitionBy("airline"))
    )


def delay_cause_totals_by_airline(facts: DataFrame) -> DataFrame:
    """Minutes of delay attributed to each cause per airline."""
    causes = {
        "air_system_minutes": "air_system_delay",
        "security_minutes": "security_delay",
        "airline_minutes": "airline_delay",
        "late_aircraft_minutes": "late_aircraft_delay",
        "weather_minutes": "weather_delay",
    }
    any_cause = None
    for c in causes.values():
        t = F.col(c) > 0
        any_cause = t if any_cause is None else (any_cause | t)
    return facts.groupBy("airline").agg(
        F.count(F.lit(1)).alias("n_flights"),
        *[F.sum(c).cast("long").alias(a) for a, c in causes.items()],
        F.count_if(any_cause).alias("delayed_flights"),
    )


def airport_traffic(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures, arrivals and movements at every known airport."""
    dep = facts.groupBy(F.col("origin_airport").alias("_k")).agg(F.count(F.lit(1)).alias("departures"))
    arr = facts.groupBy(F.col("destination_airport").alias("_k2")).agg(F.count(F.lit(1)).alias("arrivals"))
    out = (
        airports.select("iata", "name")
        .join(dep, F.col("iata") == dep["_k"], "left")
        .join(arr, F.col("iata") == arr["_k2"], "left")
    )
    d = F.coalesce("departures", F.lit(0))
    a = F.coalesce("arrivals", F.lit(0))
    return out.select("iata", "name", d.alias("departures"), a.alias("arrivals"), (d + a).alias("movements"))


def long_haul_share_by_airline(facts_with_lineage: DataFrame) -> DataFrame:
    """Share of each airline's facts that are long-haul after imputation."""
    return (
        facts_with_lineage.groupBy("airline")
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.count_if("is_long_haul").alias("long_haul_flights"),
            F.count_if("_imputed").alias("imputed_flights"),
        )
        .withColumn("long_haul_share", F.col("long_haul_flights") / F.col("n_flights"))
    )


def top_routes(facts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest routes with their position."""
    counts = facts.groupBy("origin_airport", "destination_airport").agg(F.count(F.lit(1)).alias("n_flights"))
    top = top_n(counts, "n_flights", n, ["origin_airport", "destination_airport"])
    # Ranks the n kept rows only.
    return rank_within(top, [], [F.desc("n_flights"), F.asc("origin_airport"), F.asc("destination_airport")])


# Aircraft sequences --------------------------------------------------------------

LEG_ORDER = ["departure_hour", "flight_number", "origin_airport", "destination_airport"]


def tail_rotation_breaks(facts: DataFrame) -> DataFrame:
    """Per aircraft: flown legs and how often a leg departs from somewhere other
    than where the previous leg landed (legs ordered by date, hour, flight
    number, origin, destination)."""
    from tarmac.operators.sequence import consecutive_mismatches

    flown = facts.filter(~F.col("cancelled"))
    out = consecutive_mismatches(flown, "tail_number", "flight_date", LEG_ORDER, "destination_airport", "origin_airport")
    return out.select("tail_number", F.col("n_rows").alias("n_legs"), F.col("n_mismatches").cast("long").alias("n_breaks"))


def delay_propagation_chains(facts: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Chains of late-aircraft delay started by one late arrival.

    Within an aircraft's flying day (legs ordered as in the rotation
    report, cancelled legs left out), a leg is knocked on when the leg
    before it arrived ``late_minutes`` or more late and the leg itself
    reports late-aircraft delay.  A chain is a late-arriving root leg
    followed by the run of knocked-on legs.  One row per chain with at least
    one knocked-on leg: tail_number, flight_date, root_flight_number,
    root_origin, root_arrival_delay, n_propagated (knocked-on legs),
    propagated_minutes (their late-aircraft minutes) and last_destination.
    """
    w = Window.partitionBy("tail_number", "flight_date").orderBy(*LEG_ORDER)
    legs = facts.filter(~F.col("cancelled")).select(
        "tail_number",
        "flight_date",
        *LEG_ORDER,
        "arrival_delay",
        "late_aircraft_delay",
        F.lag("arrival_delay").over(w).alias("_prev_arr"),
    )
    link = (F.col("_prev_arr") >= late_minutes) & (F.col("late_aircraft_delay") > 0)
    run_no = F.sum(F.when(F.coalesce(link, F.lit(False)), 0).otherwise(1)).over(
        w.rowsBetween(Window.unboundedPreceding, 0)
    )
    tagged = legs.withColumn("_link", F.coalesce(link, F.lit(False))).withColumn("_run", run_no)
    root_key = F.struct(*[F.col(c) for c in LEG_ORDER], F.col("arrival_delay"))
    last_key = F.struct(*[F.col(c) for c in LEG_ORDER])
    chains = tagged.groupBy("tail_number", "flight_date", "_run").agg(
        F.min(F.when(~F.col("_link"), root_key)).alias("_root"),
        F.count_if("_link").alias("n_propagated"),
        F.sum(F.when(F.col("_link"), F.col("late_aircraft_delay")).otherwise(0)).cast("long").alias("propagated_minutes"),
        F.max(last_key).alias("_last"),
    )
    return chains.filter(F.col("n_propagated") > 0).select(
        "tail_number",
        "flight_date",
        F.col("_root.flight_number").alias("root_flight_number"),
        F.col("_root.origin_airport").alias("root_origin"),
        F.col("_root.arrival_delay").alias("root_arrival_delay"),
        "n_propagated",
        "propagated_minutes",
        F.col("_last.destination_airport").alias("last_destination"),
    )


def named_facts(facts: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Facts with the name of their airline, and the name and city of both airports."""
    named = facts.join(airlines.select(F.col("iata").alias("airline"), F.col("name").alias("airline_name")), "airline")
    for role in ("origin", "destination"):
        own = airports.select(
            F.col("iata").alias(f"{role}_airport"), F.col("name").alias(f"{role}_name"), F.col("city").alias(f"{role}_city")
        )
        named = named.join(own, f"{role}_airport")
    added = ["airline_name", "origin_name", "origin_city", "destination_name", "destination_city"]
    return named.select(*facts.columns, *added)
