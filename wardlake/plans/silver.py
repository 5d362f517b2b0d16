"""Silver: numeric bronze events mapped to standard concepts and units, with outliers flagged."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.concepts import COMPARISON_CONCEPTS
from wardlake.operators.lookup import Lookup
from wardlake.plans.bronze import (
    BRONZE,
    EXTRACT_SPECS,
    load_bronze,
    validate_sources,
    read_valid_events,
)
from wardlake.plans.readings import is_outside_limits
from wardlake.sources.hospital import Sources
from wardlake.sources.lake import Lake
from wardlake.sources.table import BatchMarker, Table, TableSpec

SILVER = TableSpec(
    "silver.standardized_parameters",
    """subject_id bigint, hadm_id bigint, stay_id bigint, charttime timestamp_ntz,
    concept_id bigint, concept_name string, value double, unit string, is_error boolean,
    is_outlier boolean, source_itemid bigint, source_table string""",
    required=("subject_id", "charttime", "concept_id", "concept_name", "source_itemid"),
    time="charttime",
    row_ids=True,
    in_arrival_order=True,
)


@dataclass(frozen=True)
class UnitConversion:
    """A Spark SQL ``formula`` converting ``valuenum`` on an exact ``itemid`` and ``unit`` match."""

    itemid: int
    unit: str
    formula: str
    target_unit: str


UNIT_CONVERSIONS = (UnitConversion(223762, "°F", "(valuenum - 32) * 5 / 9", "°C"),)


def convert_units(
    events_df: DataFrame, conversions: Sequence[UnitConversion] = UNIT_CONVERSIONS
) -> DataFrame:
    """Derive ``value`` and ``unit`` from ``valuenum`` and ``valueuom`` using any matching rule."""
    value, unit = F.col("valuenum"), F.col("valueuom")
    for rule in conversions:
        is_match = (F.col("itemid") == rule.itemid) & (F.col("valueuom") == rule.unit)
        value = F.when(is_match, F.expr(rule.formula)).otherwise(value)
        unit = F.when(is_match, rule.target_unit).otherwise(unit)
    return events_df.withColumns({"value": value, "unit": unit})


def standardize(
    bronze_df: DataFrame,
    vocabulary: Lookup,
    conversions: Sequence[UnitConversion] = UNIT_CONVERSIONS,
) -> DataFrame:
    """Return one silver row per mapped numeric bronze row. Outliers are flagged and kept.

    Requires no shuffle, and ``bronze_df`` may be a streaming DataFrame.
    """
    mapped_df = vocabulary.match(bronze_df.where(F.isnotnull("valuenum")))
    return convert_units(mapped_df, conversions).select(
        "subject_id",
        "hadm_id",
        "stay_id",
        "charttime",
        "concept_id",
        "concept_name",
        "value",
        "unit",
        F.col("error").alias("is_error"),
        is_outside_limits("value").alias("is_outlier"),
        F.col("itemid").alias("source_itemid"),
        "source_table",
    )


def build_silver_from_sources(sources: Sources) -> DataFrame:
    """Build silver rows directly from the sources, without writing bronze or silver tables."""
    sources.load_lookups(*EXTRACT_SPECS)
    return standardize(read_valid_events(sources), sources.vocabulary)


def filter_plausible_rows(
    silver_df: DataFrame, concepts: Sequence[str] = COMPARISON_CONCEPTS
) -> DataFrame:
    """Return the non-outlier rows for ``concepts``, regardless of ``is_error``."""
    return silver_df.where(~F.col("is_outlier") & F.col("concept_name").isin(*concepts))


def update_silver(bronze: Table, silver: Table, vocabulary: Lookup) -> None:
    """Incrementally standardize unprocessed bronze loads into silver.

    Silver records a fingerprint of the mapping and limits, and is rebuilt if they change.
    """
    marker = BatchMarker(
        f"{bronze.spec.name} under {vocabulary.fingerprint()}", bronze.last_change()
    )
    last_processed = silver.progress(marker.source)
    if last_processed is None or last_processed < bronze.last_replacement():
        silver.replace(
            standardize(bronze.read_loads(0, marker.number), vocabulary), marker
        )
    elif last_processed < marker.number:
        silver.append(
            standardize(bronze.read_loads(last_processed, marker.number), vocabulary),
            marker,
        )


def ensure_silver(sources: Sources, lake: Lake) -> Table:
    """Return the lake's silver table, building it from the sources if it does not exist."""
    silver = lake.table(SILVER)
    if not silver.exists():
        silver.replace(build_silver_from_sources(sources))
    return silver


def silver_standardize(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update bronze and then silver, and return the stored silver rows."""
    sources = Sources(spark, source_dir)
    lake = Lake.at(spark, lake_dir)
    bronze = lake.table(BRONZE)
    silver = lake.table(SILVER)
    sources.load_lookups(*EXTRACT_SPECS)
    load_bronze(bronze, validate_sources(sources))
    update_silver(bronze, silver, sources.vocabulary)
    return silver.read()


def silver_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the non-outlier silver rows for the 19 concepts used to compare scoring methods."""
    return filter_plausible_rows(build_silver_from_sources(Sources(spark, source_dir)))
