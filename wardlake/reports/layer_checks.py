"""Data quality reports on the contents and row attrition of the bronze and silver layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.concepts import CATEGORIES
from wardlake.functions.columns import first_matching_condition
from wardlake.operators.frames import create_local_df, union_all
from wardlake.operators.ranking import top_n_rows, top_n_rows_per_group
from wardlake.operators.statistics import Distribution
from wardlake.plans.bronze import (
    EXTRACT_SPECS,
    REJECT_RULES,
    conform_to_bronze_schema,
    validate_sources,
)
from wardlake.plans.readings import is_outside_limits
from wardlake.plans.silver import convert_units, silver_clean, build_silver_from_sources
from wardlake.sources.hospital import Sources
from wardlake.sources.table import REJECT_REASON

SAMPLE_SIZE = 10


def first_rows_per_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten earliest bronze rows per item, for spot-checking a load."""
    group_cols = ["source_table", "itemid"]
    order_cols = ["charttime", "subject_id", "valuenum"]
    bronze_df = validate_sources(Sources(spark, source_dir)).where(
        F.isnull(REJECT_REASON)
    )
    sample_df = top_n_rows_per_group(bronze_df, group_cols, order_cols, SAMPLE_SIZE)
    return sample_df.select(
        *group_cols, "rn", "parameter_name", "subject_id", "charttime", "valuenum"
    )


def silver_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten earliest non-outlier silver rows, with deterministic tie-breaking."""
    plausible_df = build_silver_from_sources(Sources(spark, source_dir)).where(
        ~F.col("is_outlier")
    )
    sort_keys_df = plausible_df.select(
        "charttime", "subject_id", "concept_name", "value"
    )
    return top_n_rows(sort_keys_df, SAMPLE_SIZE).select(
        "row_no", "subject_id", "charttime", "concept_name", "value"
    )


def coverage(
    silver_df: DataFrame, expected: Mapping[str, Sequence[str]] = CATEGORIES
) -> DataFrame:
    """Report presence, row count and patient count for each ``expected`` concept, by category."""
    expected_df = create_local_df(
        silver_df.sparkSession,
        [
            (category, name)
            for category, concepts in expected.items()
            for name in concepts
        ],
        "category string, concept_name string",
    )
    counts_df = expected_df.join(
        _count_rows_and_patients(silver_df, "concept_name"), "concept_name", "left"
    )
    is_present = F.isnotnull("row_count").alias("present")
    return counts_df.select(
        "category", "concept_name", is_present, "row_count", "patient_count"
    ).fillna(0)


def concept_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report concept coverage in the cleaned data; a missing concept would silently score 0."""
    return coverage(silver_clean(spark, source_dir))


def distinct_concepts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows and patients for every concept in silver, including unexpected ones."""
    return _count_rows_and_patients(
        build_silver_from_sources(Sources(spark, source_dir)),
        "concept_id",
        "concept_name",
    )


def layer_attrition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count source rows by outcome: the first step that drops them, or ``kept``.

    The bronze and silver rules are evaluated in a single pass without filtering out any rows.
    """
    sources = Sources(spark, source_dir)
    events_df = union_all(
        sources.dictionary(spec.dictionary).annotate(
            conform_to_bronze_schema(sources.table(name), name)
        )
        for name, spec in EXTRACT_SPECS.items()
    )
    outcome = (
        F.when(F.isnull("listed"), "unknown_item")
        .when(~F.col("in_extract").eqNullSafe(True), "not_selected")
        .when(first_matching_condition(REJECT_RULES).isNotNull(), "rejected")
        .when(F.isnull("concept_id"), "unmapped")
        .when(F.isnull("valuenum"), "no_number")
        .when(is_outside_limits("value"), "outlier")
        .otherwise("kept")
    )
    classified_df = convert_units(sources.vocabulary.annotate(events_df)).withColumn(
        "outcome", outcome
    )
    return _count_rows_and_patients(classified_df, "source_table", "outcome")


def profile_units(silver_df: DataFrame) -> DataFrame:
    """Report row count, outlier count and value range per source item and exact unit string."""
    group_cols = ["concept_name", "source_itemid", "unit"]
    totals_df = Distribution(
        silver_df, group_cols, tallies={"outlier_count": F.col("is_outlier")}
    ).totals()
    share = F.col("row_count") / F.sum("row_count").over(
        Window.partitionBy("concept_name")
    )
    return totals_df.withColumnRenamed("n", "row_count").withColumn("unit_share", share)


def concept_unit_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile units to reveal mismatches, which appear as a rare unit with a high outlier rate."""
    return profile_units(build_silver_from_sources(Sources(spark, source_dir)))


def _count_rows_and_patients(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("subject_id").alias("patient_count"),
    )
