"""Streaming jobs that detect clinical events spanning multiple records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.physiology import shock_index
from wardlake.functions.times import HOUR, window_start
from wardlake.operators.episodes import END, START, merge_episodes
from wardlake.operators.frames import flag_new_rows, union_all
from wardlake.operators.lookup import Lookup
from wardlake.plans.readings import PATIENT_KEY, PATIENT_TIME_KEY, to_readings
from wardlake.session import materialize
from wardlake.sources.lake import Lake
from wardlake.sources.table import BatchMarker, TableSpec
from wardlake.streaming.feeds import start_stream

VENTILATION_MAX_GAP = 12 * HOUR

SHOCK_READINGS = TableSpec("silver.shock_readings", time="charttime")
SHOCK_ALERTS = TableSpec("gold.shock_alerts", time="charttime")
VENTILATION_EPISODES = TableSpec(
    "gold.ventilation_episodes",
    f"subject_id bigint, {START} timestamp_ntz, {END} timestamp_ntz, entry_count bigint",
    key=("subject_id", START),
    clustered_by="subject_id",
)


def start_shock_alerts(
    events: DataFrame, vocabulary: Lookup, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append an alert when heart rate is at least the systolic pressure charted at the same time.

    The two readings may arrive arbitrarily far apart. Readings are deduplicated before the join, so
    duplicates cause neither repeated alerts nor join fan-out.
    """
    history = lake.table(SHOCK_READINGS)
    alerts = lake.table(SHOCK_ALERTS)

    def write_batch(batch: DataFrame, marker: BatchMarker) -> None:
        existing = (
            history.read_near(batch, PATIENT_TIME_KEY) if history.exists() else None
        )
        flagged_readings = materialize(flag_new_rows(batch, existing))
        # Write alerts first: once the readings are stored, a replayed batch finds no new rows.
        alerts.append(_detect_new_shock_alerts(flagged_readings), marker)
        history.append(flagged_readings.where("is_new").drop("is_new"), marker)

    readings = to_readings(events, vocabulary, ["heart_rate", "sbp"]).where(
        F.col("value") > 0
    )
    return start_stream(readings, "shock_alerts", [alerts, history], write_batch, every)


def start_ventilation_episodes(
    events: DataFrame, vocabulary: Lookup, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Sessionize each patient's ventilator readings into episodes with a maximum gap of 12 hours.

    A late reading may extend an episode or merge two; superseded episodes are deleted.
    """
    table = lake.table(VENTILATION_EPISODES)

    def write_batch(batch: DataFrame, marker: BatchMarker) -> None:
        # Readings in a tumbling window the size of the maximum gap always belong to one episode.
        intervals = batch.groupBy(
            *PATIENT_KEY, window_start("charttime", VENTILATION_MAX_GAP)
        ).agg(
            F.min("charttime").alias(START),
            F.max("charttime").alias(END),
            F.count("*").alias("entry_count"),
            F.lit(True).alias("changed"),
        )
        if not table.exists():
            table.put(_merge_ventilation_episodes(intervals), marker)
            return
        intervals = materialize(intervals)
        existing = table.read_near(intervals, PATIENT_KEY)
        episodes = _merge_ventilation_episodes(union_all([existing, intervals]))
        joined = episodes.join(
            existing.select(*table.spec.key), list(table.spec.key), "full"
        )
        is_superseded = F.isnull("entry_count")
        table.put(
            joined.where(F.col("changed") | is_superseded), marker, delete=is_superseded
        )

    readings = to_readings(
        events, vocabulary, ["vent_mode", "vent_status"], plausible=False
    )
    ventilated_readings = readings.where(
        (F.col("concept_name") == "vent_mode") | (F.col("value") > 0)
    )
    return start_stream(
        ventilated_readings, "ventilation_episodes", [table], write_batch, every
    )


def _merge_ventilation_episodes(intervals: DataFrame) -> DataFrame:
    aggregations = {"entry_count": F.sum, "changed": F.max}
    return merge_episodes(intervals, PATIENT_KEY, VENTILATION_MAX_GAP, aggregations)


def _detect_new_shock_alerts(flagged_readings: DataFrame) -> DataFrame:
    def select_readings(concept: str) -> DataFrame:
        return flagged_readings.where(F.col("concept_name") == concept).selectExpr(
            *PATIENT_TIME_KEY, f"value AS {concept}", f"is_new AS new_{concept}"
        )

    return (
        select_readings("heart_rate")
        .join(select_readings("sbp"), list(PATIENT_TIME_KEY))
        .where("heart_rate >= sbp AND (new_heart_rate OR new_sbp)")
        .select(
            *PATIENT_TIME_KEY, "heart_rate", "sbp", shock_index().alias("shock_index")
        )
    )
