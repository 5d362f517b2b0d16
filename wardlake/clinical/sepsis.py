"""Sepsis-3 labels for four-hour windows (Singer et al., Seymour et al., JAMA 2016).

Sepsis is a suspected infection together with a rise in SOFA of two points or more, from 48 hours
before to 24 hours after the time of suspicion. The published definition derives suspected infection
from antibiotics and cultures, as in ``sepsis_labels_from_orders``. For hospitals without order data,
``sepsis_labels`` uses signs of infection instead. These are research labels and not a diagnosis.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.clinical.organ_failure import SOFA_RISE_THRESHOLD
from wardlake.functions.times import DAY, window_start
from wardlake.operators.frames import union_all, union_with_labels
from wardlake.operators.lookup import Lookup
from wardlake.operators.reshape import WINDOW
from wardlake.operators.series import forward_fill_with_max_age
from wardlake.plans.bronze import EXTRACT_SPECS, read_valid_events
from wardlake.plans.cascade import (
    WINDOW_LENGTH,
    WINDOW_OFFSET,
    compute_four_hourly_scores,
)
from wardlake.plans.readings import (
    TIMESTAMP_SERIES,
    PATIENT_KEY,
    PATIENT_TIME_KEY,
    PATIENT_WINDOW_KEY,
    WINDOW_SERIES,
)
from wardlake.plans.silver import build_silver_from_sources, standardize
from wardlake.plans.sofa import SOFA
from wardlake.sources.hospital import Sources

BASELINE_LOOKBACK = 2 * DAY
RISE_BEFORE_SUSPICION = 2 * DAY
RISE_AFTER_SUSPICION = DAY
DOSE_AFTER_CULTURE = 3 * DAY
CULTURE_AFTER_DOSE = DAY

# A temperature outside this range (Celsius) is a sign of infection (Levy et al., Crit Care Med 2003).
NORMAL_TEMPERATURE = (36.0, 38.3)

# Lab results above these thresholds also count: procalcitonin in ng/mL, C-reactive protein in mg/L.
INFECTION_MARKERS = {51288: 0.5, 51250: 100.0}

_ZERO_OFFSET = timedelta(0)


def find_infection_signs(bronze: DataFrame, vocabulary: Lookup) -> DataFrame:
    """Return the patient and ``charttime`` of each fever, hypothermia or high infection marker."""
    temperatures = standardize(
        bronze, vocabulary.where(F.col("concept_name") == "temperature")
    )
    is_normal = F.col("value").between(*NORMAL_TEMPERATURE)
    abnormal_temps = temperatures.where(~F.col("is_outlier") & ~is_normal)
    predicates = (
        f"itemid = {item_id} AND valuenum > {threshold}"
        for item_id, threshold in INFECTION_MARKERS.items()
    )
    elevated_labs = bronze.where(F.col("source_table") == "labevents").where(
        " OR ".join(predicates)
    )
    return union_all(
        df.select(*PATIENT_TIME_KEY) for df in (abnormal_temps, elevated_labs)
    )


def find_suspected_infections(doses: DataFrame, cultures: DataFrame) -> DataFrame:
    """Return the patient, ``charttime`` and ``confirmed_at`` time of each suspected infection.

    Each dose is matched to the latest culture in the preceding 72 hours, and each culture to the
    latest dose in the preceding 24 hours. The earlier timestamp is the time of suspicion.
    """
    orders = union_with_labels({"dose": doses, "culture": cultures}, "kind").dropna()
    order_flags = orders.groupBy(*PATIENT_TIME_KEY).agg(
        *(
            F.max(F.when(F.col("kind") == kind, True)).alias(kind)
            for kind in ("dose", "culture")
        )
    )

    def match_orders(
        first_kind: str, second_kind: str, max_gap: timedelta
    ) -> DataFrame:
        filled_df = forward_fill_with_max_age(
            order_flags, TIMESTAMP_SERIES, first_kind, max_gap, time_as="first_time"
        )
        return filled_df.where(F.col(first_kind) & F.col(second_kind))

    pairs = union_all(
        [
            match_orders("culture", "dose", DOSE_AFTER_CULTURE),
            match_orders("dose", "culture", CULTURE_AFTER_DOSE),
        ]
    ).selectExpr(*PATIENT_KEY, "first_time AS charttime", "charttime AS confirmed_at")
    return pairs.groupBy(*PATIENT_TIME_KEY).agg(
        F.min("confirmed_at").alias("confirmed_at")
    )


def label_sepsis(scores: DataFrame, suspicion_times: DataFrame) -> DataFrame:
    """Add sepsis labels to each four-hour window of ``scores`` using suspected infection times.

    ``sofa_rise`` is the window's total minus the minimum over the preceding 48 hours. A window with
    a significant rise is ``sepsis_prospective`` if infection was suspected in that window or the
    preceding 24 hours, which requires no lookahead. ``sepsis_retrospective`` also counts infections
    suspected in the following 48 hours, dating the onset as a chart review would.
    """
    suspected_windows = suspicion_times.select(
        *PATIENT_KEY,
        window_start("charttime", WINDOW_LENGTH, WINDOW_OFFSET).alias(WINDOW),
    ).distinct()
    windows = scores.select(*PATIENT_WINDOW_KEY, SOFA.name).join(
        suspected_windows.withColumn("infection_suspected", F.lit(True)),
        list(PATIENT_WINDOW_KEY),
        "full",
    )
    rise = F.col(SOFA.name) - F.min(SOFA.name).over(
        WINDOW_SERIES.within(-BASELINE_LOOKBACK, _ZERO_OFFSET)
    )

    def has_sepsis(lookahead: timedelta) -> Column:
        suspicion_window = WINDOW_SERIES.within(-RISE_AFTER_SUSPICION, lookahead)
        return (rise >= SOFA_RISE_THRESHOLD) & F.max("infection_suspected").over(
            suspicion_window
        )

    labels = {
        "sofa_rise": rise,
        "sepsis_prospective": has_sepsis(_ZERO_OFFSET),
        "sepsis_retrospective": has_sepsis(RISE_BEFORE_SUSPICION),
    }
    return windows.fillna(False).withColumns(labels).where(F.isnotnull(SOFA.name))


def sepsis_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute prospective and retrospective sepsis labels for each four-hour window."""
    sources = Sources(spark, source_dir)
    sources.load_lookups(*EXTRACT_SPECS)
    bronze = read_valid_events(sources)
    scores = compute_four_hourly_scores(standardize(bronze, sources.vocabulary))
    return label_sepsis(scores, find_infection_signs(bronze, sources.vocabulary))


def suspected_infections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify suspected infections from antibiotic doses and culture orders close in time."""
    orders = Sources(spark, source_dir).check("antibiotic_doses", "culture_orders")
    return find_suspected_infections(*orders)


def sepsis_labels_from_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute retrospective sepsis labels per four-hour window from antibiotics and cultures."""
    scores = compute_four_hourly_scores(
        build_silver_from_sources(Sources(spark, source_dir))
    )
    return label_sepsis(scores, suspected_infections(spark, source_dir)).drop(
        "sepsis_prospective"
    )
