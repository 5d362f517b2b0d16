"""Approximate aggregates over the full history, using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.numbers import is_finite
from wardlake.functions.times import to_calendar_date
from wardlake.plans.readings import read_measurement_events
from wardlake.sources.hospital import Sources
from wardlake.sources.lake import Lake
from wardlake.sources.table import TableSpec

PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000

# 2**14 HyperLogLog (HLL) registers use at most 16 KiB and give a standard error of 0.8 percent.
REGISTER_BITS = 14

DAILY_PATIENTS = TableSpec("gold.daily_patient_sketches")


def approx_item_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each item's count, min, max and approximate percentiles to help set its limits."""
    events_df = read_measurement_events(Sources(spark, source_dir)).where(
        is_finite("valuenum")
    )
    estimates = F.percentile_approx(
        "valuenum", list(PERCENTILES.values()), RANK_ACCURACY
    )
    return events_df.groupBy("source_table", "itemid").agg(
        F.count("*").alias("n"),
        F.min("valuenum").alias("min_value"),
        *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        F.max("valuenum").alias("max_value"),
    )


def build_daily_sketches(events_df: DataFrame) -> DataFrame:
    """Aggregate mapped events into a row count and a patient HLL sketch per concept and day."""
    dated_df = events_df.where(F.isnotnull("charttime")).withColumn(
        "day", to_calendar_date("charttime")
    )
    return dated_df.groupBy("concept_name", "day").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("subject_id", REGISTER_BITS).alias("patients"),
    )


def merge_sketches(daily_df: DataFrame) -> DataFrame:
    """Roll up row counts and distinct patient estimates per concept, by month and for ``all``."""
    periods = F.array(F.date_format("day", "yyyy-MM"), F.lit("all"))
    # Unioning a sketch with itself makes the estimate depend only on its registers, not on
    # insertion order, so the result is deterministic.
    patient_sketch = F.hll_union_agg("patients")
    return (
        daily_df.withColumn("period", F.explode(periods))
        .groupBy("concept_name", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union(patient_sketch, patient_sketch)).alias(
                "patient_estimate"
            ),
        )
    )


def approx_patient_coverage(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate how many patients have each concept, per month and overall.

    The daily sketches are persisted so that other date ranges can be queried later without
    rescanning the events.
    """
    sources = Sources(spark, source_dir)
    table = Lake.at(spark, lake_dir).table(DAILY_PATIENTS)
    table.replace(
        build_daily_sketches(sources.vocabulary.match(read_measurement_events(sources)))
    )
    return merge_sketches(table.read())
