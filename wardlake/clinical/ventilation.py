"""Cohort-level correlation between ventilator settings and oxygenation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.clinical.bedside import pf_ratio_asof
from wardlake.functions.bands import DECIMALS
from wardlake.functions.columns import is_in_ids
from wardlake.functions.numbers import is_finite
from wardlake.functions.times import HOUR
from wardlake.operators.frames import union_all
from wardlake.operators.series import Series, forward_fill_with_max_age
from wardlake.operators.statistics import rank_correlation
from wardlake.plans.readings import PATIENT_TIME_KEY
from wardlake.session import store
from wardlake.sources.hospital import Sources

# Item ids for ventilator volumes, rates, pressures and inspiratory time.
VENTILATOR_ITEMS = (224684, 224685, 224687, 224690, 224695, 224696, 224700, 224738)
SETTING_MAX_AGE = 4 * HOUR


def asof_join_settings(
    blood_gases: DataFrame, events: DataFrame, items: Sequence[int]
) -> DataFrame:
    """As-of join each blood gas ``pf_ratio`` to the latest ``setting`` per item within four hours.

    Uses a union and forward fill to avoid generating candidate pairs that would be discarded.
    """
    settings = (
        events.where(is_in_ids("itemid", items) & is_finite("valuenum"))
        .groupBy(*PATIENT_TIME_KEY, "itemid")
        .agg(F.avg("valuenum").alias("setting"))
    )
    exploded_items = F.explode(F.lit(list(items)).cast("array<bigint>")).alias("itemid")
    timeline = union_all(
        [settings, blood_gases.select(*PATIENT_TIME_KEY, exploded_items, "pf_ratio")]
    )
    # Settings have a null pf_ratio, so they sort before blood gases with the same timestamp.
    series = Series(("subject_id", "itemid"), "charttime", tiebreak=("pf_ratio",))
    pairs = forward_fill_with_max_age(
        timeline, series, "setting", SETTING_MAX_AGE, time_as="set_at"
    ).dropna()
    return pairs.withColumns(
        {name: F.round(name, DECIMALS) for name in ("setting", "pf_ratio")}
    )


def ventilator_oxygenation(
    spark: SparkSession, source_dir: str, items: Sequence[int] = VENTILATOR_ITEMS
) -> DataFrame:
    """Compute the rank correlation between each ventilator setting and its matched P/F ratios."""
    events = Sources(spark, source_dir).table("chartevents")
    pairs = store(asof_join_settings(pf_ratio_asof(spark, source_dir), events, items))
    counts = pairs.groupBy("itemid").agg(
        F.count("*").alias("pair_count"),
        F.count_distinct("subject_id").alias("patient_count"),
    )
    return counts.join(
        rank_correlation(pairs, "itemid", "setting", "pf_ratio"), "itemid"
    )
