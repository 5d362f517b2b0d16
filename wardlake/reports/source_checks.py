"""Data quality checks and basic profiling for newly imported source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators import constraints
from wardlake.operators.constraints import ForeignKey, RowRule, Rule, UniqueKey
from wardlake.plans.bronze import EXTRACT_SPECS, MAX_UNIT_LENGTH
from wardlake.sources.hospital import SCHEMAS, Sources


def _build_event_rules(table: str) -> list[Rule]:
    spec = EXTRACT_SPECS[table]
    time_col, unit_col = (
        spec.columns.get(name, name) for name in ("charttime", "valueuom")
    )
    return [
        RowRule(table, "null_time", f"{time_col} IS NULL"),
        RowRule(table, "unit_too_long", f"length({unit_col}) > {MAX_UNIT_LENGTH}"),
        UniqueKey(table, "repeated_key", ("subject_id", time_col, "itemid")),
        ForeignKey(table, "unknown_patient", "subject_id", "patients"),
        ForeignKey(table, "unknown_admission", "hadm_id", "admissions"),
        ForeignKey(table, "unknown_item", "itemid", spec.dictionary),
    ]


def _build_visit_rules(
    table: str, key_col: str, start_col: str, end_col: str
) -> list[Rule]:
    return [
        RowRule(table, "ends_before_start", f"{end_col} < {start_col}"),
        UniqueKey(table, "repeated_key", (key_col,)),
        ForeignKey(table, "unknown_patient", "subject_id", "patients"),
    ]


SOURCE_RULES = (
    UniqueKey("patients", "repeated_key", ("subject_id",)),
    *_build_visit_rules("admissions", "hadm_id", "admittime", "dischtime"),
    *_build_visit_rules("icustays", "stay_id", "intime", "outtime"),
    *(rule for table in EXTRACT_SPECS for rule in _build_event_rules(table)),
)


def build_source_constraint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count source table violations of each unique key, foreign key, not-null and length rule."""
    return constraints.count_violations(Sources(spark, source_dir).table, SOURCE_RULES)


def count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows in each source table for reconciliation against the delivery manifest."""
    return constraints.count_rows(Sources(spark, source_dir).table, list(SCHEMAS))


def admissions_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count hospital admissions per admitted patient, in descending order of count."""
    admissions_df = Sources(spark, source_dir).table("admissions")
    counts_df = admissions_df.groupBy("subject_id").agg(
        F.count("*").alias("num_admissions")
    )
    # Most patients have one admission, so the second sort key prevents partition skew.
    return counts_df.orderBy(F.desc("num_admissions"), "subject_id")


def get_patient_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each admission of a known patient, with the patient's gender and age."""
    sources = Sources(spark, source_dir)
    return (
        sources.table("patients")
        .join(sources.table("admissions"), "subject_id")
        .select(
            "subject_id", "gender", "anchor_age", "hadm_id", "admittime", "dischtime"
        )
    )
