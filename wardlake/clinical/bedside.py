"""Blood pressure, oxygenation and fluid balance metrics based on charted event timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.bands import below
from wardlake.functions.numbers import is_finite, snap_to_zero
from wardlake.functions.physiology import ROOM_AIR_FIO2, pf_ratio
from wardlake.functions.times import (
    DAY,
    HOUR,
    to_calendar_date,
    last_date_in_interval,
    start_of_day,
    seconds_between,
)
from wardlake.operators.episodes import find_episodes
from wardlake.operators.frames import union_all
from wardlake.operators.intervals import aggregate_spans
from wardlake.operators.series import forward_fill_with_max_age, each_day
from wardlake.plans.readings import (
    TIMESTAMP_SERIES,
    PATIENT_TIME_KEY,
    pivot_by_timestamp,
    load_readings,
)
from wardlake.sources.hospital import Sources

HYPOTENSION_THRESHOLD = 65
HYPOTENSION_MAX_GAP = 2 * HOUR
RESPONSE_WINDOW = 2 * HOUR
FIO2_MAX_AGE = 4 * HOUR


def get_administered_inputs(sources: Sources) -> DataFrame:
    """Return drug and fluid input events, excluding those with status ``Rewritten``."""
    return sources.table("inputevents").where(
        "statusdescription IS DISTINCT FROM 'Rewritten'"
    )


def hypotension_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find episodes of mean pressure below 65 mmHg, with their time range and minimum value.

    An episode ends at a reading of 65 mmHg or higher, or at a gap of more than two hours.
    """
    pressures = (
        _read_mean_pressures(Sources(spark, source_dir))
        .groupBy(*PATIENT_TIME_KEY)
        .agg(F.avg("value").alias("min_bp"))
        .withColumn("point_count", F.lit(1))
    )
    is_low = below("min_bp", HYPOTENSION_THRESHOLD)
    aggregations = {"point_count": F.sum, "min_bp": F.min}
    return find_episodes(
        pressures, TIMESTAMP_SERIES, is_low, HYPOTENSION_MAX_GAP, aggregations
    )


def drug_pressure_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute mean pressure in the two hours before and after each start of an allow-listed drug.

    A reading exactly at the start time belongs to the "before" window.
    """
    sources = Sources(spark, source_dir)
    start_key = ["subject_id", "itemid", "starttime"]
    drugs = sources.dictionary("d_items").where(F.col("in_extract"))
    drug_starts = (
        drugs.match(get_administered_inputs(sources)).select(start_key).distinct()
    )
    pressure_totals = (
        _read_mean_pressures(sources)
        .groupBy(*PATIENT_TIME_KEY)
        .agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    )
    is_before = F.col("before")
    starttime = F.col("starttime")
    period_totals = aggregate_spans(
        drug_starts.withColumn("before", F.explode(F.lit([True, False]))),
        pressure_totals,
        TIMESTAMP_SERIES,
        {"n": F.sum, "total": F.sum},
        start=F.when(is_before, starttime - RESPONSE_WINDOW).otherwise(starttime),
        length=RESPONSE_WINDOW,
        include_start=is_before,
        include_end=True,
    )

    def build_aggs(period: str, in_period: Column) -> list[Column]:
        count, total = (
            F.sum(F.when(in_period, F.col(name))) for name in ("n", "total")
        )
        return [
            F.coalesce(count, F.lit(0)).alias(f"n_{period}"),
            (total / count).alias(f"bp_{period}"),
        ]

    return period_totals.groupBy(start_key).agg(
        *build_aggs("before", is_before), *build_aggs("after", ~is_before)
    )


def pf_ratio_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the P/F ratio of each blood gas using the latest FiO2 as of its chart time.

    FiO2 is forward-filled for up to four hours and defaults to room air when missing.
    """
    concepts = ["pao2", "fio2"]
    wide_df = pivot_by_timestamp(
        load_readings(Sources(spark, source_dir), concepts), concepts
    )
    cleaned_df = wide_df.withColumn("fio2", F.when(F.col("fio2") > 0, F.col("fio2")))
    filled_df = forward_fill_with_max_age(
        cleaned_df, TIMESTAMP_SERIES, "fio2", FIO2_MAX_AGE, time_as="fio2_time"
    )
    return (
        filled_df.where(F.isnotnull("pao2"))
        .fillna({"fio2": ROOM_AIR_FIO2})
        .select(
            *PATIENT_TIME_KEY, "pao2", "fio2_time", "fio2", pf_ratio().alias("pf_ratio")
        )
    )


def fluid_balance_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each patient's daily fluid intake, output and balance in millilitres.

    Infusion volumes are prorated across days by duration. Exact duplicate events are dropped.
    """
    sources = Sources(spark, source_dir)
    start = F.col("starttime")
    end = F.col("endtime")
    day = F.col("day_start")
    overlap_seconds = seconds_between(F.greatest(start, day), F.least(end, day + DAY))
    fraction = F.when(
        end > start, F.try_divide(overlap_seconds, seconds_between(start, end))
    ).otherwise(1.0)
    intake = (
        _extract_volumes_ml(get_administered_inputs(sources), "amount", "amountuom")
        .transform(each_day, to_calendar_date(start), last_date_in_interval(start, end))
        .withColumn("day_start", start_of_day("day"))
        .select("subject_id", day, (F.col("ml") * fraction).alias("intake_ml"))
    )
    output = _extract_volumes_ml(
        sources.table("outputevents"), "value", "valueuom"
    ).select(
        "subject_id",
        start_of_day("charttime").alias("day_start"),
        F.col("ml").alias("output_ml"),
    )
    return (
        union_all([intake, output])
        .groupBy("subject_id", day)
        .agg(
            F.sum("intake_ml").alias("intake_ml"), F.sum("output_ml").alias("output_ml")
        )
        .fillna(0.0, ["intake_ml", "output_ml"])
        .withColumn(
            "balance_ml", snap_to_zero(F.col("intake_ml") - F.col("output_ml"), 1e-6)
        )
    )


def _read_mean_pressures(sources: Sources) -> DataFrame:
    return load_readings(sources, ["mean_bp"], tables=["chartevents"])


def _extract_volumes_ml(events: DataFrame, amount_col: str, unit_col: str) -> DataFrame:
    """Filter ``events`` to positive volumes, deduplicate, and add the volume as ``ml``."""
    normalized_unit = F.lower(F.trim(unit_col))
    ml_per_unit = F.when(normalized_unit == "ml", 1.0).when(
        normalized_unit == "l", 1000.0
    )
    valid_events = events.where(
        is_finite(amount_col) & (F.col(amount_col) > 0) & ml_per_unit.isNotNull()
    )
    return valid_events.distinct().withColumn("ml", F.col(amount_col) * ml_per_unit)
