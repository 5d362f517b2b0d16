"""Incremental refresh of hourly SOFA scores for late-arriving readings.

Each hourly row stores its observed means alongside its scores. A late reading therefore only
requires rereading the raw readings for its own hour; forward-filling its value into the patient's
later hours uses the stored hourly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.concepts import SOFA_INPUTS
from wardlake.functions.bands import risk_category
from wardlake.functions.times import HOUR, window_start
from wardlake.operators.reshape import WINDOW
from wardlake.plans.readings import (
    PATIENT_KEY,
    PATIENT_WINDOW_KEY,
    compute_hourly_means,
)
from wardlake.plans.sofa import SOFA, score_hours
from wardlake.session import materialize
from wardlake.sources.table import BatchMarker, Table, TableSpec

LIVE_SOFA = TableSpec(
    "gold.sofa_live", key=PATIENT_WINDOW_KEY, clustered_by="subject_id"
)

_OBSERVED = "observed"


def add_hour_window(readings: DataFrame) -> DataFrame:
    """Add a ``time_window`` column containing ``charttime`` truncated to the hour."""
    return readings.withColumn(WINDOW, window_start("charttime", HOUR))


def refresh_scores(
    score_table: Table,
    readings: DataFrame | Table,
    new_readings: DataFrame,
    batch_marker: BatchMarker | None = None,
) -> None:
    """Incrementally update ``score_table`` from ``readings``, which must include ``new_readings``.

    If ``readings`` is a table organized by ``time_window``, the scan is pruned to the data around
    the new readings. Only new or changed hours are upserted. If the score table does not exist, it
    is built from all readings.
    """
    if score_table.has(batch_marker):
        return
    if not score_table.exists():
        all_readings = readings.read() if isinstance(readings, Table) else readings
        score_table.put(
            _score_observations(_aggregate_observations(all_readings)), batch_marker
        )
        return

    join_keys = list(PATIENT_WINDOW_KEY)
    state = F.struct(*(component.parameter for component in SOFA.components), _OBSERVED)
    affected_hours = materialize(
        add_hour_window(new_readings).select(join_keys).distinct()
    )
    if isinstance(readings, Table):
        affected_readings = readings.read_near(affected_hours, join_keys, exact=True)
    else:
        affected_readings = add_hour_window(readings).join(
            affected_hours, join_keys, "left_semi"
        )
    merged_df = (
        score_table.read_near(affected_hours, PATIENT_KEY, exact=True)
        .select(*join_keys, state.alias("before"))
        .join(_aggregate_observations(affected_readings), join_keys, "full")
        .withColumn(_OBSERVED, F.coalesce(_OBSERVED, f"before.{_OBSERVED}"))
    )
    changed_df = _score_observations(merged_df, "before").where(
        ~state.eqNullSafe(F.col("before"))
    )
    score_table.put(changed_df.drop("before"), batch_marker)


def read_current_scores(score_table: Table) -> DataFrame:
    """Read the stored scores and add their risk category."""
    return (
        score_table.read()
        .drop(_OBSERVED)
        .withColumn("score_category", risk_category(SOFA.name))
    )


def find_score_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the patient-hours in ``after_df`` that are new or whose total differs from ``before_df``."""
    old_scores = before_df.select(
        *PATIENT_WINDOW_KEY, F.col(SOFA.name).alias("score_before")
    )
    new_scores = after_df.select(
        *PATIENT_WINDOW_KEY, F.col(SOFA.name).alias("score_after")
    )
    change_type = F.when(F.isnull("score_before"), "inserted").otherwise("updated")
    return (
        new_scores.join(old_scores, list(PATIENT_WINDOW_KEY), "left")
        .where(~F.col("score_after").eqNullSafe(F.col("score_before")))
        .select(
            *PATIENT_WINDOW_KEY,
            change_type.alias("change_type"),
            "score_before",
            "score_after",
        )
    )


def _aggregate_observations(readings: DataFrame) -> DataFrame:
    hourly_df = compute_hourly_means(readings, SOFA_INPUTS)
    return hourly_df.select(
        *PATIENT_WINDOW_KEY, F.struct(*SOFA_INPUTS).alias(_OBSERVED)
    )


def _score_observations(hourly_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    return score_hours(
        hourly_df.select("*", f"{_OBSERVED}.*"), [_OBSERVED, *passthrough_cols]
    )
