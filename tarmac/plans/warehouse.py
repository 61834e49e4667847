"""The flight load as one lazily built set of DataFrames.

``FlightLoad`` turns raw lines plus the two reference feeds into cleaned
rows, contract rejects, merged dimensions, facts and quarantines.  Nothing
runs until an action is called on one of its frames, so every report that
reads ``facts`` is planned by Catalyst from the raw scan onwards, with
filters and column pruning reaching the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.cleansing import clean_flights
from tarmac.functions import first_failure
from tarmac.operators.integrity import (
    REJECT_REASON,
    fact_contract_rules,
    merge_airline_feed,
    merge_airport_feed,
    attach_references,
    promote_resolved,
    quarantine_airports,
)
from tarmac.schemas import FACT_COLUMNS, SOURCE_FILE

CONTRACT = "_contract"
OUTCOME = "_outcome"
FACT, REJECT, QUARANTINE = "fact", "reject", "quarantine"


@dataclass
class FlightLoad:
    """One load's frames.

    ``raw`` holds raw lines with a ``source_file`` column; ``airport_feed`` and
    ``carrier_feed`` hold the versioned reference feeds.  ``airports`` and
    ``airlines`` default to the merge of those feeds; pass already merged
    dimensions to resolve against a warehouse's current state instead.
    ``rejected_at`` is the run date stamped on quarantine rows (default: today).
    ``carry`` names extra raw columns (such as a batch id) kept on every row.
    ``staged`` holds flights already cleansed, which then stand for the raw lines.
    """

    raw: DataFrame
    airport_feed: DataFrame
    carrier_feed: DataFrame
    cities: DataFrame | None = None
    rejected_at: str | None = None
    dims: tuple[DataFrame, DataFrame] | None = field(default=None, repr=False)
    carry: tuple[str, ...] = ()
    staged: DataFrame | None = None

    def _run_date(self):
        return F.to_date(F.lit(self.rejected_at)) if self.rejected_at else F.current_date()

    @cached_property
    def clean(self) -> DataFrame:
        """Cleaned rows with their source file; staged ones have no ``day_part``."""
        if self.staged is not None:
            return self.staged
        return clean_flights(self.raw, keep=[SOURCE_FILE, *self.carry])

    @cached_property
    def checked(self) -> DataFrame:
        """Cleaned rows with ``_contract``: the first broken fact column rule, or NULL."""
        return self.clean.withColumn(CONTRACT, first_failure(fact_contract_rules()))

    @property
    def rejects(self) -> DataFrame:
        """Cleaned rows that break a column rule, with ``reject_reason``."""
        return (
            self._outcome(REJECT)
            .drop(REJECT_REASON, "_olat", "_olon", "_dlat", "_dlon", OUTCOME)
            .withColumnRenamed(CONTRACT, REJECT_REASON)
        )

    @cached_property
    def airports(self) -> DataFrame:
        return self.dims[0] if self.dims else merge_airport_feed(self.airport_feed)

    @cached_property
    def airlines(self) -> DataFrame:
        return self.dims[1] if self.dims else merge_airline_feed(self.carrier_feed)

    @cached_property
    def resolved(self) -> DataFrame:
        """Every cleaned row with both coordinate pairs, the orphan reason and its outcome.

        ``_outcome`` is 'reject' (a column rule fails), 'quarantine' (a
        reference is unknown) or 'fact'.  It is decided above the dimension
        joins: a filter there refers to join outputs, so the optimizer cannot
        push it into the cleansing projection, and the casts run once per row.
        """
        attached = attach_references(self.checked, self.airports, self.airlines)
        outcome = (
            F.when(F.col(CONTRACT).isNotNull(), REJECT)
            .when(F.col(REJECT_REASON).isNotNull(), QUARANTINE)
            .otherwise(FACT)
        )
        return attached.withColumn(OUTCOME, outcome)

    def _outcome(self, kind: str) -> DataFrame:
        return self.resolved.filter(F.col(OUTCOME) == kind)

    @cached_property
    def facts_with_lineage(self) -> DataFrame:
        """Facts plus ``source_file`` and ``_imputed`` (distance was missing)."""
        rows = self._outcome(FACT).drop(CONTRACT, OUTCOME, "day_part")
        return promote_resolved(rows)

    @property
    def facts(self) -> DataFrame:
        """Warehouse facts in table column order."""
        return self.facts_with_lineage.select(*FACT_COLUMNS)

    @property
    def stored_facts(self) -> DataFrame:
        """Facts as the warehouse keeps them: with the file they came from."""
        return self.facts_with_lineage.select(*FACT_COLUMNS, SOURCE_FILE, *self.carry)

    @cached_property
    def quarantine_with_lineage(self) -> DataFrame:
        """Orphan flights as the warehouse keeps them: whole, so that they can be promoted later."""
        return (
            self._outcome(QUARANTINE)
            .drop("day_part", "_olat", "_olon", "_dlat", "_dlon", CONTRACT, OUTCOME)
            .withColumn("rejected_at", self._run_date())
        )

    @property
    def flight_quarantine(self) -> DataFrame:
        return self.quarantine_with_lineage.select(
            "flight_number", "airline", "origin_airport", "destination_airport", REJECT_REASON, "rejected_at"
        )

    @property
    def contract_rejects(self) -> DataFrame:
        return self.rejects.select(
            "flight_date",
            "airline",
            "flight_number",
            "tail_number",
            "origin_airport",
            "destination_airport",
            SOURCE_FILE,
            REJECT_REASON,
            *self.carry,
        )

    @property
    def airport_quarantine(self) -> DataFrame:
        """Staged airport rows whose city is not in the city list (advisory)."""
        if self.cities is None:
            raise ValueError("no city list was given")
        return quarantine_airports(self.airport_feed, self.cities).withColumn("rejected_at", self._run_date())
