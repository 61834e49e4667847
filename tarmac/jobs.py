"""Ready-to-run jobs: each takes a SparkSession and the folder holding the landed
tables (``flight_rows``, ``airport_feed``, ``carrier_feed``, ``city_lookup``,
``landing_files``, ``load_ledger``, ``code_changes`` as Parquet) and returns
the job's result as a DataFrame.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import deliveries, reports, routes
from tarmac.schemas import CLEAN_FLIGHT_COLUMNS
from tarmac.sources.tables import flight_load, read_table


# Cleansing and the warehouse chain -------------------------------------------


def clean_flight_rows(spark: SparkSession, root: str) -> DataFrame:
    """All raw lines cleansed into typed flights with day part and staged long-haul flag."""
    return flight_load(spark, root).clean.select(*CLEAN_FLIGHT_COLUMNS)


def merge_airports(spark: SparkSession, root: str) -> DataFrame:
    """Both airport feed versions merged insert-if-absent into the airport dimension."""
    return flight_load(spark, root).airports


def merge_airlines(spark: SparkSession, root: str) -> DataFrame:
    """Both carrier feed versions merged insert-if-absent into the airline dimension."""
    return flight_load(spark, root).airlines


def reject_contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned flights breaking a fact column rule, with the first broken rule."""
    return flight_load(spark, root).contract_rejects


def promote_flights(spark: SparkSession, root: str) -> DataFrame:
    """Contract-valid flights resolved against the merged dimensions, as facts."""
    return flight_load(spark, root).facts


def quarantine_orphan_flights(spark: SparkSession, root: str) -> DataFrame:
    """Contract-valid flights with an unknown origin, destination or airline."""
    return flight_load(spark, root).flight_quarantine


def quarantine_unknown_city_airports(spark: SparkSession, root: str) -> DataFrame:
    """Airport feed rows whose city is not in the city list."""
    return flight_load(spark, root).airport_quarantine


def stage_city_names(spark: SparkSession, root: str) -> DataFrame:
    """Replace the city staging table with the distinct airport names, and return them."""
    from tarmac.sinks.locations import fresh_location
    from tarmac.sinks.warehouse import write_staging

    base = fresh_location(spark, "stage_city_names")
    write_staging(reports.stage_city_names(read_table(spark, root, "airport_feed")), base, "cities")
    return spark.read.parquet(f"{base}/staging/cities")


# Batch reports ------------------------------------------------------------------


def top_delayed_airlines(spark: SparkSession, root: str) -> DataFrame:
    """Five airlines with the worst mean departure delay."""
    return reports.top_delayed_airlines(flight_load(spark, root))


def airline_delay_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every known airline ranked by mean departure delay."""
    return reports.airline_delay_ranking(flight_load(spark, root))


def airport_cancellation_rates(spark: SparkSession, root: str) -> DataFrame:
    """Percent of departures cancelled at every known airport."""
    return reports.airport_cancellation_rates(flight_load(spark, root))


def disruptions_by_day_part(spark: SparkSession, root: str) -> DataFrame:
    """Late or cancelled departures per part of the day."""
    return reports.disruptions_by_day_part(flight_load(spark, root).clean)


def airline_delay_by_day_part(spark: SparkSession, root: str) -> DataFrame:
    """Mean delay and flights per known airline and part of the day."""
    return reports.airline_delay_by_day_part(flight_load(spark, root))


def weekday_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Stated weekday against the flight date's weekday."""
    return reports.weekday_consistency(flight_load(spark, root).clean)


def unknown_code_summary(spark: SparkSession, root: str) -> DataFrame:
    """Codes used by cleaned flights that the dimensions do not know."""
    return reports.unknown_code_summary(flight_load(spark, root))


def audit_reference_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key violations over the raw feeds and cleaned flights."""
    return reports.audit_reference_keys(flight_load(spark, root))


def reject_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per output table and reason."""
    return reports.reject_statistics(flight_load(spark, root))


def file_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: read, cleaned, promoted, rejected and quarantined lines."""
    return reports.file_reconciliation(flight_load(spark, root))


def distance_unit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Supplied distances against great-circle kilometres per route."""
    return routes.distance_unit_audit(flight_load(spark, root))


# Raw and landing audits -----------------------------------------------------------


def cleansing_drop_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines removed by each cleansing rule."""
    return reports.cleansing_drop_audit(read_table(spark, root, "flight_rows"))


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per raw column."""
    return reports.column_null_profile(read_table(spark, root, "flight_rows"))


def repeated_lines_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated lines per landed file."""
    return reports.repeated_lines_by_file(read_table(spark, root, "flight_rows"))


def resent_files(spark: SparkSession, root: str) -> DataFrame:
    """Base names landed under several paths and whether the copies agree."""
    return reports.resent_files(read_table(spark, root, "landing_files"), read_table(spark, root, "flight_rows"))


def file_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Date span and lateness of each landed file's lines."""
    return reports.file_arrival_lag(read_table(spark, root, "flight_rows"), read_table(spark, root, "landing_files"))


def ledger_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Ledger entries for files gone from the landing area."""
    return reports.ledger_orphans(read_table(spark, root, "load_ledger"), read_table(spark, root, "landing_files"))


def archive_inventory(spark: SparkSession, root: str) -> DataFrame:
    """What each archive expanded to."""
    return reports.archive_inventory(read_table(spark, root, "landing_files"))


def airport_feed_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Airport codes listed with differing attributes."""
    return reports.airport_feed_conflicts(read_table(spark, root, "airport_feed"))


def carrier_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Airline names held by more than one code."""
    return reports.carrier_name_collisions(flight_load(spark, root).airlines)


# Reports over facts ---------------------------------------------------------------


def airline_flight_hours(spark: SparkSession, root: str) -> DataFrame:
    """Commit the facts and airlines, then total the flight hours per airline over the warehouse's tables."""
    ld, wh = flight_load(spark, root), _new_warehouse(spark, "airline_flight_hours")
    wh.publish(1, {"facts": ld.stored_facts, "airlines": ld.airlines})
    return reports.airline_flight_hours(wh.read("facts"), wh.read("airlines"))


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return flight_load(spark, root).facts


def tail_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Flights, days, airlines and hours per aircraft."""
    return reports.tail_utilization(_facts(spark, root))


def rolling_cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day trailing cancellation rate per departure airport."""
    return reports.rolling_cancellation_rate(_facts(spark, root))


def monthly_airline_delay_rank(spark: SparkSession, root: str) -> DataFrame:
    """Monthly airline ranking by mean departure delay."""
    return reports.monthly_airline_delay_rank(_facts(spark, root))


def departure_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Departures and late share per airport and hour."""
    return reports.departure_hour_profile(_facts(spark, root))


def disruption_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Disrupted flights by airline and day part with subtotals."""
    return reports.disruption_rollup(_facts(spark, root))


def airline_day_part_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Disrupted flights per airline with a column per day part."""
    return reports.airline_day_part_pivot(_facts(spark, root))


def delay_percentiles_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Exact delay percentiles per airline."""
    return reports.delay_percentiles_by_airline(_facts(spark, root))


def airline_share_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Airline shares of departures per airport."""
    return reports.airline_share_by_airport(_facts(spark, root))


def busiest_tails_per_airline(spark: SparkSession, root: str) -> DataFrame:
    """Three most-flown aircraft per airline."""
    return reports.busiest_tails_per_airline(_facts(spark, root))


def monthly_airline_disruption_rate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of late or cancelled flights per airline."""
    return reports.monthly_airline_disruption_rate(_facts(spark, root))


def route_cancellation_rates(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation percentage per flown route."""
    return reports.route_cancellation_rates(_facts(spark, root))


def cancellation_reasons_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Split of each airline's cancellations by reason code."""
    return reports.cancellation_reasons_by_airline(_facts(spark, root))


def delay_cause_totals_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Delay minutes per cause and airline."""
    return reports.delay_cause_totals_by_airline(_facts(spark, root))


def airport_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Departures and arrivals at every known airport."""
    ld = flight_load(spark, root)
    return reports.airport_traffic(ld.facts, ld.airports)


def long_haul_share_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Long-haul and imputed-distance shares per airline."""
    return reports.long_haul_share_by_airline(flight_load(spark, root).facts_with_lineage)


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    """Twenty busiest routes."""
    return reports.top_routes(_facts(spark, root))


def route_distances(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle length of every flown route."""
    ld = flight_load(spark, root)
    return routes.route_distances(ld.facts, ld.airports)


def approx_distinct_tails_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct aircraft per airline."""
    return routes.approx_distinct_tails_by_airline(_facts(spark, root))


def approx_delay_quantiles_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delay median and 90th percentile per departure airport."""
    return routes.approx_delay_quantiles_by_airport(_facts(spark, root))


def approx_busiest_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes with at least one percent of all facts."""
    return routes.approx_busiest_routes(_facts(spark, root))


# Landing, staging, commit and replay -------------------------------------------


def land_new_files(spark: SparkSession, root: str) -> DataFrame:
    """New flight CSV files, one path per base name, skipping names already loaded."""
    from tarmac.sources.landing import land_new_files as pick

    return pick(read_table(spark, root, "landing_files"), read_table(spark, root, "load_ledger"))


def stage_flight_batch(spark: SparkSession, root: str, show_reports: bool = True) -> DataFrame:
    """The extract job over every raw line: print the batch reports, replace the four
    staging tables, and return the staged flights."""
    from tarmac.plans.loads import stage_batch
    from tarmac.schemas import STAGED_FLIGHT_COLUMNS
    from tarmac.sinks.locations import fresh_location

    staged = stage_batch(flight_load(spark, root), fresh_location(spark, "stage_flight_batch"), show_reports=show_reports)
    return staged.select(*STAGED_FLIGHT_COLUMNS)


def commit_staged_batch(spark: SparkSession, root: str) -> DataFrame:
    """Stage every raw line, then commit the staging table as one batch into an empty
    warehouse and return the appended facts."""
    from dataclasses import replace

    from tarmac.plans.loads import commit_batch, empty_staging, stage_batch, staged_flights
    from tarmac.schemas import FACT_COLUMNS
    from tarmac.sinks.locations import fresh_location
    from tarmac.sinks.warehouse import Warehouse

    base = fresh_location(spark, "commit_staged_batch")
    ld = flight_load(spark, root)
    ld = replace(ld, staged=stage_batch(ld, base, show_reports=False))
    wh = Warehouse(spark, f"{base}/warehouse")
    commit_batch(ld, wh, 1)
    empty_staging(spark, base, staged_flights(ld).schema)
    return wh.read("facts", 1).select(*FACT_COLUMNS)


def load_flight_batch(spark: SparkSession, root: str, batch_id: int = 1) -> DataFrame:
    """One complete scheduled load into an empty warehouse; returns the batch metrics."""
    from tarmac.plans.loads import run_batch
    from tarmac.sinks.locations import fresh_location
    from tarmac.sinks.warehouse import Warehouse

    base = fresh_location(spark, "load_flight_batch")
    return run_batch(
        spark,
        flight_load(spark, root),
        read_table(spark, root, "landing_files"),
        read_table(spark, root, "load_ledger"),
        Warehouse(spark, f"{base}/warehouse"),
        batch_id,
        staging_root=base,
    )


def replay_flight_batch(spark: SparkSession, root: str, batch_id: int = 1) -> DataFrame:
    """Visible table sizes after rerunning a committed batch, and after retrying a
    batch that stopped before its ledger row; both equal one clean run."""
    from tarmac.plans.loads import run_batch, visible_counts
    from tarmac.sinks.locations import fresh_location
    from tarmac.sinks.warehouse import BatchInterrupted, Warehouse

    manifest = read_table(spark, root, "landing_files")
    ledger = read_table(spark, root, "load_ledger")
    parts = []

    rerun = Warehouse(spark, fresh_location(spark, "replay_flight_batch") + "/rerun")
    for _ in range(2):
        run_batch(spark, flight_load(spark, root), manifest, ledger, rerun, batch_id).collect()
    parts.append(visible_counts(rerun).withColumn("scenario", F.lit("rerun")))

    retry = Warehouse(spark, fresh_location(spark, "replay_flight_batch") + "/retry")
    try:
        run_batch(spark, flight_load(spark, root), manifest, ledger, retry, batch_id, interrupt_before_ledger=True)
    except BatchInterrupted:
        pass
    stopped = visible_counts(retry).agg(F.sum("n_rows")).first()[0]
    if stopped:
        raise RuntimeError("rows of an unfinished batch are visible")
    run_batch(spark, flight_load(spark, root), manifest, ledger, retry, batch_id).collect()
    parts.append(visible_counts(retry).withColumn("scenario", F.lit("retry")))
    return parts[0].unionByName(parts[1]).select("scenario", "table_name", "n_rows")


def backfill_all_batches(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild a warehouse with every landed month as its own batch, in month order."""
    from tarmac.plans.backfill import backfill
    from tarmac.sinks.locations import fresh_location
    from tarmac.sinks.warehouse import Warehouse

    wh = Warehouse(spark, fresh_location(spark, "backfill_all_batches") + "/warehouse")
    return backfill(flight_load(spark, root), read_table(spark, root, "landing_files"), wh)


def _new_warehouse(spark: SparkSession, job: str):
    from tarmac.sinks.locations import fresh_location
    from tarmac.sinks.warehouse import Warehouse

    return Warehouse(spark, fresh_location(spark, job) + "/warehouse")


def _deliveries(spark: SparkSession, root: str, job: str):
    """A warehouse with one batch for each month in which files arrived."""
    from tarmac.plans.backfill import publish_files

    wh = _new_warehouse(spark, job)
    publish_files(replace(flight_load(spark, root), cities=None), deliveries.delivery_batches(read_table(spark, root, "landing_files")), wh)
    return wh


def withdraw_flight_batch(spark: SparkSession, root: str) -> DataFrame:
    """Load every file of the ledger under its batch, then take the latest batch back out;
    per file, its facts before and after and whether a load would pick it up again."""
    from tarmac.plans.backfill import publish_files
    from tarmac.plans.corrections import first_paths, withdraw_batch
    from tarmac.sources.landing import select_new_files

    landed, ledger = read_table(spark, root, "landing_files"), read_table(spark, root, "load_ledger")
    wh = _new_warehouse(spark, "withdraw_flight_batch")
    files = ledger.join(first_paths(landed), "file_name", "left").select("file_name", "path", "batch_id")
    publish_files(replace(flight_load(spark, root), cities=None), files, wh)
    counts = withdraw_batch(wh, wh.batches()[-1])
    again = select_new_files(landed, wh.committed_files()).select("file_name", F.lit(True).alias("loads_again"))
    return counts.join(again, "file_name", "left").select(
        "file_name", "batch_id", "facts_before", "facts_after", F.coalesce("loads_again", F.lit(False)).alias("loads_again")
    )


def release_quarantined_flights(spark: SparkSession, root: str) -> DataFrame:
    """Load all lines with the first version of both feeds, then merge the second one and
    promote the quarantined flights whose codes have become known; returns these."""
    from tarmac.plans.corrections import release_quarantined
    from tarmac.plans.loads import commit_batch

    ld = flight_load(spark, root)
    wh = _new_warehouse(spark, "release_quarantined_flights")
    first, later = F.col("feed_version") == 1, F.col("feed_version") > 1
    commit_batch(replace(ld, airport_feed=ld.airport_feed.where(first), carrier_feed=ld.carrier_feed.where(first)), wh, 1)
    return release_quarantined(wh, ld.airport_feed.where(later), ld.carrier_feed.where(later))


def insert_raw_flights(spark: SparkSession, root: str) -> DataFrame:
    """Insert every raw line without cleansing into a new fact table with defaults and
    NOT NULL rules; returns the accepted rows."""
    from tarmac.plans.inserts import insert_lines

    ld = flight_load(spark, root)
    return insert_lines(_new_warehouse(spark, "insert_raw_flights"), 1, ld.raw, ld.airports, ld.airlines)


def replace_resent_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the first copy of each landed file, then let the newest copy take its place where
    a file was delivered again; per such file, what the correction changed."""
    from tarmac.plans.backfill import backfill
    from tarmac.plans.corrections import correct_resent_files

    landed = read_table(spark, root, "landing_files")
    ld = replace(flight_load(spark, root), cities=None)
    wh = _new_warehouse(spark, "replace_resent_files")
    backfill(ld, landed, wh)
    return correct_resent_files(wh, ld, landed.where(F.col("file_name").endswith(".csv")))


def compact_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load files by the month they arrived in, then regroup the facts into few files per flight month."""
    from tarmac.plans.corrections import compact_facts

    return compact_facts(_deliveries(spark, root, "compact_warehouse"))


def refresh_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary per airline and month, then refresh the months that the latest batch touches."""
    from tarmac.plans.summary import read_summary, refresh_summary

    wh = _deliveries(spark, root, "refresh_monthly_summary")
    latest = wh.read("facts").agg(F.max("batch_id")).first()[0] or 0
    earlier = max((b for b in wh.batches() if b < latest), default=0)
    refresh_summary(wh, earlier)
    refresh_summary(wh, latest)
    return read_summary(wh, latest)


def publish_flight_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the facts with airline and airport names as monthly CSV extracts, and read them back."""
    from tarmac.sinks.extracts import publish_extracts, read_extracts
    from tarmac.sinks.locations import fresh_location

    ld = flight_load(spark, root)
    path = fresh_location(spark, "publish_flight_extracts")
    named = reports.named_facts(ld.facts, ld.airports, ld.airlines)
    publish_extracts(named, path, "month", F.date_format("flight_date", "yyyy-MM"))
    return read_extracts(spark, path, named.schema)


# Cascades ----------------------------------------------------------------------


def _cascade(spark: SparkSession, root: str, job: str, apply) -> DataFrame:
    """Write the facts, then the changed dimension and facts beside them; returns the summary of changes."""
    from tarmac.sinks.locations import fresh_location

    ld, out = flight_load(spark, root), fresh_location(spark, job)
    ld.facts.write.parquet(f"{out}/before")
    summary, dim, facts = apply(ld.airports, spark.read.parquet(f"{out}/before"), read_table(spark, root, "code_changes"))
    dim.write.parquet(f"{out}/airports")
    facts.write.parquet(f"{out}/facts")
    return summary


def cascade_remove_airports(spark: SparkSession, root: str) -> DataFrame:
    """Remove airports marked for removal and every fact using them; the reduced
    dimension and facts are written to a new location."""
    from tarmac.plans.cascades import remove_airports

    return _cascade(spark, root, "cascade_remove_airports", remove_airports)


def cascade_rename_airports(spark: SparkSession, root: str) -> DataFrame:
    """Apply airport renames in order, refusing conflicts and collisions; the renamed
    dimension and rewritten facts are written to a new location."""
    from tarmac.plans.cascades import rename_airports

    return _cascade(spark, root, "cascade_rename_airports", rename_airports)


# Aircraft sequences and the route network ---------------------------------------


def airline_on_time_share(spark: SparkSession, root: str) -> DataFrame:
    """Per airline and month: flown flights and the share that arrived within 15 minutes of schedule."""
    return reports.airline_on_time_share(_facts(spark, root))


def current_flight_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per flight, from the file delivered last, with the number of its reports."""
    files = read_table(spark, root, "landing_files")
    return deliveries.current_flight_records(flight_load(spark, root).facts_with_lineage, files)


def monthly_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each month's flights and cancelled share changed as later files arrived."""
    files = read_table(spark, root, "landing_files")
    return deliveries.monthly_restatements(flight_load(spark, root).facts_with_lineage, files)


def one_stop_connections(spark: SparkSession, root: str) -> DataFrame:
    """Airport pairs without a direct flight: their one-stop connections and the hub with most of them."""
    from tarmac.plans import connections

    return connections.one_stop_connections(current_flight_records(spark, root))


def tail_turnaround_times(spark: SparkSession, root: str) -> DataFrame:
    """Per followed aircraft and airport: hours on the ground before the next departure of the day."""
    load = replace(flight_load(spark, root), raw=read_table(spark, root, "aircraft_legs"))
    return reports.tail_turnaround_times(load.facts)


def tail_rotation_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Per aircraft: legs and departures away from the previous landing airport."""
    return reports.tail_rotation_breaks(_facts(spark, root))


def delay_propagation_chains(spark: SparkSession, root: str) -> DataFrame:
    """Chains of late-aircraft delay knocked on from one late arrival."""
    return reports.delay_propagation_chains(_facts(spark, root))


def airport_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected parts of the flown route network."""
    from tarmac.plans import network

    ld = flight_load(spark, root)
    return network.airport_network_components(ld.facts, ld.airports)


def airport_hub_rank(spark: SparkSession, root: str) -> DataFrame:
    """Airports ranked by flight-weighted PageRank."""
    from tarmac.plans import network

    ld = flight_load(spark, root)
    return network.airport_hub_rank(ld.facts, ld.airports)


def reachable_within_two_legs(spark: SparkSession, root: str) -> DataFrame:
    """Airports reachable with one or two flown legs."""
    from tarmac.plans import network

    ld = flight_load(spark, root)
    return network.reachable_within_two_legs(ld.facts, ld.airports)


# Models --------------------------------------------------------------------------


def cancellation_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation model trained before July 2024 and tested after (ROC AUC)."""
    from tarmac.plans import models

    ld = flight_load(spark, root)
    return models.cancellation_risk_model(ld.facts, ld.airports)


def arrival_delay_model(spark: SparkSession, root: str) -> DataFrame:
    """Arrival-delay model trained before July 2024 and tested after (RMSE)."""
    from tarmac.plans import models

    return models.arrival_delay_model(_facts(spark, root))


# Streaming ---------------------------------------------------------------------


def _table_glob(root: str, name: str) -> str:
    """A file pattern naming one table: a file stream's base path must be a folder."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def _flight_rows_path(root: str) -> str:
    return _table_glob(root, "flight_rows")


def stream_disruptions_by_day_part(spark: SparkSession, root: str) -> DataFrame:
    """Running late-or-cancelled counts per day part over raw lines read as a stream."""
    from tarmac.sinks.locations import fresh_location
    from tarmac.streaming import flights as st

    base = fresh_location(spark, "stream_disruptions_by_day_part")
    agg = st.disruptions_by_day_part_stream(st.line_stream(spark, _flight_rows_path(root)))
    st.run_available(agg, f"{base}/out", f"{base}/checkpoint", "complete")
    return st.latest_snapshot(spark, f"{base}/out")


def stream_airline_delay(spark: SparkSession, root: str) -> DataFrame:
    """Running flights and mean delay per known airline over raw lines read as a stream."""
    from tarmac.sinks.locations import fresh_location
    from tarmac.streaming import flights as st

    base = fresh_location(spark, "stream_airline_delay")
    airlines = flight_load(spark, root).airlines
    agg = st.airline_delay_stream(st.line_stream(spark, _flight_rows_path(root)), airlines)
    st.run_available(agg, f"{base}/out", f"{base}/checkpoint", "complete")
    return st.latest_snapshot(spark, f"{base}/out")


def stream_daily_counts_with_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Flights per airport and day from a stream, dropping rows later than the watermark."""
    from tarmac.sinks.locations import fresh_location
    from tarmac.streaming import flights as st

    base = fresh_location(spark, "stream_daily_counts_with_watermark")
    agg = st.daily_counts_with_watermark(st.line_stream(spark, _flight_rows_path(root)))
    st.run_available(agg, f"{base}/out", f"{base}/checkpoint", "update")
    return st.latest_per_key(spark, f"{base}/out", ["origin_airport", "flight_date"])


def stream_flight_files(spark: SparkSession, root: str) -> DataFrame:
    """Load landed flight files as they arrive, each file once; returns the final facts."""
    from tarmac.sinks.locations import fresh_location
    from tarmac.sinks.warehouse import Warehouse
    from tarmac.streaming import flights as st

    base = fresh_location(spark, "stream_flight_files")
    wh = Warehouse(spark, f"{base}/warehouse")
    landing = read_table(spark, root, "landing_files")
    ld = flight_load(spark, root)
    load = st.file_loader(spark, ld.raw, ld.airport_feed, ld.carrier_feed, ld.cities, read_table(spark, root, "load_ledger"), wh)
    st.stream_files(spark, _table_glob(root, "landing_files"), landing.schema, load, f"{base}/checkpoint")
    if not wh.has("facts"):
        return ld.facts.limit(0)
    return st.final_facts(wh)


def stream_aircraft_positions(spark: SparkSession, root: str) -> DataFrame:
    """Where each followed aircraft is, kept up to date while its lines arrive as a stream."""
    from tarmac.sinks.locations import fresh_location
    from tarmac.streaming import flights as st

    base = fresh_location(spark, "stream_aircraft_positions")
    ld = replace(flight_load(spark, root), raw=st.line_stream(spark, _table_glob(root, "aircraft_legs")))
    st.run_available(st.aircraft_positions_stream(ld.facts), f"{base}/out", f"{base}/checkpoint", "update")
    return st.latest_per_key(spark, f"{base}/out", ["tail_number"])
