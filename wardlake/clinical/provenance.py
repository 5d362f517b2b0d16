"""Trace each component of an hourly SOFA score to its source measurements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.concepts import SOFA_INPUTS
from wardlake.functions.columns import sum_of
from wardlake.functions.times import HOUR, seconds_between, window_start
from wardlake.operators.reshape import WINDOW
from wardlake.operators.scores import Component
from wardlake.operators.series import carry
from wardlake.plans import sofa
from wardlake.plans.readings import (
    PATIENT_KEY,
    PATIENT_TIME_KEY,
    PATIENT_WINDOW_KEY,
    WINDOW_SERIES,
    load_readings,
)
from wardlake.sources.hospital import Sources

# Required concepts for components with a derived parameter. Others require only the parameter.
_REQUIRED_INPUTS = {sofa.RESPIRATORY: ("pao2",), sofa.CARDIOVASCULAR: ("sbp", "dbp")}


def build_score_provenance(long_df: DataFrame) -> DataFrame:
    """Return one row per patient, scored hour and component, with its ``points`` and ``basis``.

    ``basis`` is ``measured`` (in that hour), ``carried`` (forward-filled) or ``missing``.
    ``age_hours`` is the age of the oldest source hour, and ``reading_count`` is the number of
    readings in the source hours.
    """
    source_cols = [f"source_{name}" for name in SOFA_INPUTS]
    filled_df = carry(
        _hourly_means_with_provenance(long_df),
        WINDOW_SERIES,
        [*SOFA_INPUTS, *source_cols],
    )
    provenance_structs = F.array(*map(_build_provenance_struct, sofa.SOFA.components))
    scored_df = sofa.score_imputed_hours(filled_df, keep=["fio2", *source_cols])
    return scored_df.select(*PATIENT_WINDOW_KEY, F.inline(provenance_structs))


def sofa_provenance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each hourly SOFA component is measured, imputed or missing, and its age."""
    return build_score_provenance(
        load_readings(Sources(spark, source_dir), SOFA_INPUTS)
    )


def _hourly_means_with_provenance(long_df: DataFrame) -> DataFrame:
    """Compute hourly means, each with a ``source_`` struct holding its hour and reading count."""
    timestamp_means = long_df.groupBy(*PATIENT_TIME_KEY, "concept_name").agg(
        F.avg("value").alias("value"), F.count("*").alias("n")
    )
    pivot_exprs = [
        F.expr(f"{agg_sql} FILTER (WHERE concept_name = '{name}') AS {prefix}{name}")
        for name in SOFA_INPUTS
        for prefix, agg_sql in (("", "avg(value)"), ("n_", "sum(n)"))
    ]
    hourly_means = timestamp_means.groupBy(
        *PATIENT_KEY, window_start("charttime", HOUR).alias(WINDOW)
    ).agg(*pivot_exprs)
    source_template = (
        f"if(n_{{0}} > 0, ({WINDOW} AS hour, n_{{0}} AS n), NULL) AS source_{{0}}"
    )
    return hourly_means.selectExpr("*", *map(source_template.format, SOFA_INPUTS))


def _build_provenance_struct(component: Component) -> Column:
    source_cols = [
        F.col(f"source_{name}")
        for name in _REQUIRED_INPUTS.get(component, [component.parameter])
    ]
    count = sum_of(source["n"] for source in source_cols)
    if component is sofa.RESPIRATORY:
        source_cols.append(F.when(F.col("fio2") > 0, F.col("source_fio2")))
        count += F.coalesce(source_cols[-1]["n"], F.lit(0))
    oldest_hour = F.when(
        count.isNotNull(), F.least(WINDOW, *(source["hour"] for source in source_cols))
    )
    age = F.floor(seconds_between(oldest_hour, WINDOW) / HOUR.total_seconds())
    return F.struct(
        F.lit(component.name).alias("component"),
        F.col(sofa.SOFA.column_of(component)).alias("points"),
        F.when(age == 0, "measured")
        .when(age > 0, "carried")
        .otherwise("missing")
        .alias("basis"),
        age.alias("age_hours"),
        F.coalesce(count, F.lit(0)).alias("reading_count"),
    )
