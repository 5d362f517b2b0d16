"""ICU stay-level analyses. Events are joined to stays by patient and time, not by stay id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.bands import risk_category
from wardlake.functions.times import DAY, HOUR, seconds_between, window_start
from wardlake.operators.intervals import aggregate_spans, find_covering_intervals
from wardlake.operators.reshape import AGGREGATES, WINDOW, aggregate
from wardlake.plans.readings import (
    TIMESTAMP_SERIES,
    PATIENT_TIME_KEY,
    PATIENT_WINDOW_KEY,
    load_readings,
)
from wardlake.plans.sofa import SOFA, compute_hourly_scores
from wardlake.sources.hospital import Sources
from wardlake.sources.lake import Lake
from wardlake.sources.table import TableSpec

# The aggregate that selects the clinically worst value of each concept.
WORST_VALUE_AGGREGATES = {
    "heart_rate": "max",
    "sbp": "min",
    "mean_bp": "min",
    "spo2": "min",
    "gcs_total": "min",
    "pao2": "min",
    "platelets": "min",
    "bilirubin": "max",
    "creatinine": "max",
}

FIRST_DAY_FEATURES_TABLE = TableSpec("gold.stay_first_day_features")


def assign_to_stays(events: DataFrame, stays: DataFrame) -> DataFrame:
    """Add the matching ``stay_id`` and elapsed ``hours_in_icu`` at each event's chart time.

    Overlapping stays are resolved by latest ``intime``, then smallest id; ``matching_stays``
    counts the candidates. A stay with a null ``outtime`` is treated as ongoing.
    """
    # Bitwise NOT reverses the sort order of the ids without risk of overflow.
    rank = F.struct("intime", F.bitwise_not("stay_id").alias("precedence"), "stay_id")
    matched_stays = find_covering_intervals(
        events, stays, TIMESTAMP_SERIES, start="intime", end="outtime", rank=rank
    )
    return events.join(matched_stays, list(PATIENT_TIME_KEY), "left").select(
        *events.columns,
        "best.stay_id",
        (seconds_between(F.col("best.intime"), "charttime") / 3600).alias(
            "hours_in_icu"
        ),
        F.coalesce("matches", F.lit(0)).alias("matching_stays"),
    )


def labs_to_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each laboratory result, which has no stay id, to the ICU stay it was taken in."""
    sources = Sources(spark, source_dir)
    lab_results = sources.table("labevents").select("labevent_id", *PATIENT_TIME_KEY)
    return assign_to_stays(lab_results, sources.table("icustays"))


def build_first_day_features(sources: Sources) -> DataFrame:
    """Return demographics and worst readings in the first 24 hours per stay with an ``intime``."""
    features = {
        f"{concept}_{agg_name}": concept
        for concept, agg_name in WORST_VALUE_AGGREGATES.items()
    }
    worst_value_exprs = [
        aggregate(
            WORST_VALUE_AGGREGATES[concept],
            F.when(F.col("concept_name") == concept, F.col("value")),
        ).alias(name)
        for name, concept in features.items()
    ]
    timestamp_features = (
        load_readings(sources, list(WORST_VALUE_AGGREGATES))
        .groupBy(*PATIENT_TIME_KEY)
        .agg(*worst_value_exprs, F.count("*").alias("reading_count"))
    )
    aggregations = {
        name: AGGREGATES[WORST_VALUE_AGGREGATES[concept]]
        for name, concept in features.items()
    }
    first_day_features = aggregate_spans(
        sources.table("icustays").select("stay_id", "subject_id", "hadm_id", "intime"),
        timestamp_features,
        TIMESTAMP_SERIES,
        {**aggregations, "reading_count": F.sum},
        start=F.col("intime"),
        length=DAY,
    )
    return first_day_features.join(
        sources.table("patients"), "subject_id", "left"
    ).select(
        "stay_id",
        "subject_id",
        "hadm_id",
        "gender",
        "anchor_age",
        *features,
        F.coalesce("reading_count", F.lit(0)).alias("reading_count"),
    )


def stay_first_day_features(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write one feature row per ICU stay, with no data leakage from after its first 24 hours."""
    table = Lake.at(spark, lake_dir).table(FIRST_DAY_FEATURES_TABLE)
    table.replace(build_first_day_features(Sources(spark, source_dir)).drop("hadm_id"))
    return table.read()


def get_mortality_outcomes(sources: Sources) -> DataFrame:
    """Return the ``hadm_id`` and ``died`` flag of each admission with a known outcome."""
    admissions = sources.table("admissions").selectExpr(
        "hadm_id", "hospital_expire_flag AS died"
    )
    return admissions.where(F.col("died").isin(0, 1))


def mortality_by_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute hospital mortality by SOFA risk category, per ward and overall.

    The category comes from the maximum SOFA score of the admission's first ICU day. Mortality that
    does not increase with the category suggests a scoring error.
    """
    sources = Sources(spark, source_dir)
    first_stays = (
        sources.table("icustays")
        .where(F.isnotnull("intime"))
        .groupBy("hadm_id")
        .agg(
            F.min(F.struct("intime", "stay_id", "subject_id", "first_careunit")).alias(
                "stay"
            )
        )
        .select("hadm_id", "stay.*")
        .join(get_mortality_outcomes(sources), "hadm_id")
        .withColumn("first_hour", window_start("intime", HOUR))
    )
    first_day_hours = F.sequence(
        "first_hour", F.col("first_hour") + (DAY - HOUR), F.lit(HOUR)
    )
    admission_scores = (
        first_stays.withColumn(WINDOW, F.explode(first_day_hours))
        .join(compute_hourly_scores(sources), list(PATIENT_WINDOW_KEY))
        .groupBy("hadm_id", "first_careunit", "died")
        .agg(F.max(SOFA.name).alias("score"))
        .withColumn("score_category", risk_category("score"))
    )
    group_cols = ["first_careunit", "score_category"]
    metrics = {
        "admission_count": F.count("*"),
        "deaths": F.sum("died"),
        "mortality": F.avg("died"),
        "mean_score": F.avg("score"),
    }
    scope = F.when(F.grouping("first_careunit") == 1, "all").otherwise("ward")
    return (
        admission_scores.groupingSets([group_cols, ["score_category"]], *group_cols)
        .agg(
            scope.alias("scope"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("scope", *group_cols, *metrics)
    )
