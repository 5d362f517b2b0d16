"""Streaming jobs that maintain the metrics shown on ward dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.concepts import SOFA_INPUTS
from wardlake.operators.lookup import Lookup
from wardlake.operators.merge import incoming, stored
from wardlake.operators.reshape import WINDOW
from wardlake.plans.readings import PATIENT_WINDOW_KEY, to_readings
from wardlake.plans.refresh import LIVE_SOFA, refresh_scores, add_hour_window
from wardlake.session import cached
from wardlake.sources.lake import Lake
from wardlake.sources.table import BatchMarker, TableSpec
from wardlake.streaming.feeds import start_stream

VITAL_SIGNS = ("heart_rate", "sbp", "dbp", "mean_bp", "spo2", "resp_rate")
DASHBOARD_CONCEPTS = (*SOFA_INPUTS, "mean_bp")

# Both tables store a count and a sum rather than a mean, so batches can be merged incrementally.
HOURLY_VITALS = TableSpec(
    "gold.hourly_vitals", key=(*PATIENT_WINDOW_KEY, "concept_name"), time=WINDOW
)
LATEST_VALUES = TableSpec(
    "gold.latest_values", key=("subject_id", "concept_name"), clustered_by="subject_id"
)

SOFA_READINGS = TableSpec("silver.sofa_readings", time=WINDOW, in_arrival_order=True)


def start_hourly_vitals(
    events: DataFrame, vocabulary: Lookup, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly vital sign aggregates per patient. Late readings update their own window."""
    table = lake.table(HOURLY_VITALS)
    merge_exprs = {
        "n": stored("n") + incoming("n"),
        "min_value": F.least(stored("min_value"), incoming("min_value")),
        "max_value": F.greatest(stored("max_value"), incoming("max_value")),
        "total": stored("total") + incoming("total"),
    }

    def write_batch(batch: DataFrame, marker: BatchMarker) -> None:
        hourly_stats = batch.groupBy(*table.spec.key).agg(
            F.count("*").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("total"),
        )
        table.accumulate(hourly_stats, merge_exprs, marker)

    readings = add_hour_window(to_readings(events, vocabulary, VITAL_SIGNS))
    return start_stream(readings, "hourly_vitals", [table], write_batch, every)


def hourly_vitals(lake: Lake) -> DataFrame:
    """Return the current count, min, max and mean of readings per patient, hour and vital sign."""
    hourly_stats = lake.table(HOURLY_VITALS).read()
    return hourly_stats.withColumn("mean_value", F.col("total") / F.col("n")).drop(
        "total"
    )


def start_latest_values(
    events: DataFrame, vocabulary: Lookup, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain each patient's most recently charted value of every score input.

    Out-of-order readings with an older ``charttime`` are ignored. Readings with the same
    ``charttime`` are averaged, even across micro-batches.
    """
    table = lake.table(LATEST_VALUES)
    key = table.spec.key
    latest_time = F.greatest(stored("charttime"), incoming("charttime"))

    def sum_at_latest_time(name: str) -> Column:
        stored_value, incoming_value = (
            F.when(side("charttime") == latest_time, side(name)).otherwise(0)
            for side in (stored, incoming)
        )
        return stored_value + incoming_value

    merge_exprs = {
        "charttime": latest_time,
        "n": sum_at_latest_time("n"),
        "total": sum_at_latest_time("total"),
    }

    def write_batch(batch: DataFrame, marker: BatchMarker) -> None:
        stats_by_time = batch.groupBy(*key, "charttime").agg(
            F.count("*").alias("n"), F.sum("value").alias("total")
        )
        latest_stats = stats_by_time.groupBy(*key).agg(
            F.max("charttime").alias("charttime"),
            *(F.max_by(name, "charttime").alias(name) for name in ("n", "total")),
        )
        table.accumulate(latest_stats, merge_exprs, marker)

    readings = to_readings(events, vocabulary, DASHBOARD_CONCEPTS)
    return start_stream(readings, "latest_values", [table], write_batch, every)


def latest_values(lake: Lake) -> DataFrame:
    """Return the time and value of the latest reading per patient and score input."""
    latest_stats = lake.table(LATEST_VALUES).read()
    return latest_stats.withColumn("value", F.col("total") / F.col("n")).drop(
        "n", "total"
    )


def start_sofa_hourly(
    events: DataFrame, vocabulary: Lookup, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly SOFA scores that match a batch run over all events received so far.

    A late reading updates its own hour and every later hour its value is forward-filled into.
    Read the result with ``plans.refresh.read_current_scores``.
    """
    history = lake.table(SOFA_READINGS)
    scores = lake.table(LIVE_SOFA)

    def write_batch(batch: DataFrame, marker: BatchMarker) -> None:
        with cached(batch) as new_readings:
            history.append(new_readings, marker)
            refresh_scores(scores, history, new_readings, marker)

    readings = add_hour_window(to_readings(events, vocabulary, SOFA_INPUTS))
    return start_stream(readings, "sofa_hourly", [scores, history], write_batch, every)
