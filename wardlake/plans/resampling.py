"""Jobs that pivot long-format readings into wide tables, by timestamp or by time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.concepts import CORE_CONCEPTS
from wardlake.functions.times import DAY, HOUR
from wardlake.operators.frames import union_with_labels
from wardlake.operators.reshape import pivot, resample, unpivot
from wardlake.plans.readings import (
    PATIENT_KEY,
    PATIENT_TIME_KEY,
    pivot_by_timestamp,
    compute_hourly_means,
    load_readings,
)
from wardlake.sources.hospital import Sources
from wardlake.sources.lake import Lake
from wardlake.sources.table import TableSpec

CHART_BY_LABEL = TableSpec("gold.chart_by_label", time="charttime")


def pivot_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot to one row per patient and timestamp, with the mean of each core concept."""
    return pivot_by_timestamp(
        load_readings(Sources(spark, source_dir), CORE_CONCEPTS), CORE_CONCEPTS
    )


def pivot_discovered_columns(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the allow-listed bedside items to a wide table and profile its columns.

    The pivot columns are inferred from the labels in the data. Labels that differ only in case get
    numbered column names; ``operators.reshape.get_column_labels`` maps them back to their labels.
    """
    sources = Sources(spark, source_dir)
    table = Lake.at(spark, lake_dir).table(CHART_BY_LABEL)
    allowed_items = sources.dictionary("d_items").where(F.col("in_extract"))
    labelled_df = allowed_items.match(sources.table("chartevents"))
    table.replace(pivot(labelled_df, PATIENT_TIME_KEY, by="label", value="valuenum"))
    return profile_columns(table.read())


def profile_columns(wide_df: DataFrame) -> DataFrame:
    """Return the label, non-null count, null count and mean of each measure column.

    ``wide_df`` must be keyed by patient and timestamp.
    """
    row_count = wide_df.agg(F.count("*")).scalar()
    return (
        unpivot(wide_df, PATIENT_TIME_KEY)
        .groupBy(F.col("concept_name").alias("label"))
        .agg(F.count("*").alias("filled_cells"), F.avg("value").alias("mean_value"))
        .withColumn("empty_cells", row_count - F.col("filled_cells"))
        .select("label", "filled_cells", "empty_cells", "mean_value")
    )


def resample_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute hourly means of the core concepts per patient, omitting hours without readings."""
    return compute_hourly_means(
        load_readings(Sources(spark, source_dir), CORE_CONCEPTS), CORE_CONCEPTS
    )


def resample_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact daily medians per patient from each concept's per-timestamp means."""
    return resample(
        pivot_wide(spark, source_dir),
        PATIENT_KEY,
        "charttime",
        CORE_CONCEPTS,
        DAY,
        "median",
    )


def resample_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the hourly min and max per patient, as two rows distinguished by ``method``."""
    wide_df = pivot_wide(spark, source_dir)
    dfs_by_method = {
        m: resample(wide_df, PATIENT_KEY, "charttime", CORE_CONCEPTS, HOUR, m)
        for m in ("min", "max")
    }
    return union_with_labels(dfs_by_method, "method")
