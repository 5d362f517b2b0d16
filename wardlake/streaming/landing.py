"""Streaming jobs that ingest bedside events into the bronze and silver layers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.numbers import finite_or_null
from wardlake.operators.frames import flag_new_rows, union_all
from wardlake.operators.lookup import Lookup
from wardlake.plans.bronze import (
    BRONZE,
    LOADER,
    conform_to_bronze_schema,
    validate_events,
    filter_new_rows,
)
from wardlake.plans.silver import SILVER, standardize
from wardlake.session import cached
from wardlake.sources.csv_files import parse_records
from wardlake.sources.hospital import REQUIRED_COLUMNS, SCHEMAS
from wardlake.sources.lake import Lake
from wardlake.sources.table import REJECT_REASON, BatchMarker, TableSpec
from wardlake.streaming.feeds import start_stream

CSV_FEED = "csv_feed"

# Use a separate table: batch silver is rebuilt from bronze, and these rows bypass bronze.
LIVE_SILVER = replace(SILVER, name="silver.live_parameters")
DISTINCT_EVENTS = TableSpec(
    "source.distinct_chartevents", SCHEMAS["chartevents"], time="charttime"
)


def start_csv_to_bronze(
    lines: DataFrame, item_lookup: Lookup, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Parse a stream of CSV ``lines`` and append the new, valid bedside events to bronze.

    Records whose key was already stored by a batch load are skipped; duplicates within the feed are
    kept. Malformed lines and records that fail validation go to the bronze quarantine.
    """
    bronze, source = lake.table(BRONZE), "chartevents"

    def write_batch(batch: DataFrame, marker: BatchMarker) -> None:
        with cached(
            parse_records(batch, SCHEMAS[source], REQUIRED_COLUMNS[source])
        ) as records:
            is_parsed = F.isnull(REJECT_REASON)
            bad_lines = records.where(~is_parsed).withColumn(
                "source_table", F.lit(source)
            )
            new_rows = filter_new_rows(
                bronze,
                validate_events(records.where(is_parsed), source, item_lookup),
                CSV_FEED,
            )
            bronze.append(
                union_all([new_rows, bad_lines]).withColumn(LOADER, F.lit(CSV_FEED)),
                marker,
            )

    return start_stream(lines, CSV_FEED, [bronze], write_batch, every)


def start_silver_ingest(
    events: DataFrame, vocabulary: Lookup, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Standardize bedside ``events`` as they arrive, and append each to silver exactly once."""
    silver = lake.table(LIVE_SILVER)
    rows = standardize(conform_to_bronze_schema(events, "chartevents"), vocabulary)
    return start_stream(rows, "silver_ingest", [silver], silver.append, every)


def start_event_deduplication(
    events: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and store bedside events, regardless of how late a duplicate arrives.

    A correction differs from the original in at least one column, so both rows are kept.
    """
    table = lake.table(DISTINCT_EVENTS)

    def write_batch(batch: DataFrame, marker: BatchMarker) -> None:
        existing = (
            table.read_near(batch, REQUIRED_COLUMNS["chartevents"])
            if table.exists()
            else None
        )
        table.append(flag_new_rows(batch, existing).where("is_new"), marker)

    rows = events.withColumn("valuenum", finite_or_null("valuenum"))
    return start_stream(rows, "drop_resent", [table], write_batch, every)
