"""DuckDB SQL for the method comparison reports."""

from wardlake.concepts import SOFA_INPUTS
from wardlake.plans.presets_sql import (
    DAILY_LAST_GOLD,
    DAILY_MEDIAN_GOLD,
    HOURLY_LOCF_GOLD,
)
from wardlake.plans.readings_sql import (
    CLOCK_HOUR,
    READINGS,
    select_list_sql,
    hourly,
    risk,
)
from wardlake.plans.sofa_sql import HOURLY_SOFA, scored
from wardlake.reports.score_checks_sql import build_summary_stats_sql

_METHODS = {
    "hourly_locf": HOURLY_LOCF_GOLD,
    "daily_median": DAILY_MEDIAN_GOLD,
    "daily_last": DAILY_LAST_GOLD,
}
_SCORE_COLUMNS = "'^sofa_score'"
_TOTALS = " UNION ALL ".join(
    f"SELECT '{name}' AS method, sofa_score FROM ({gold_query}) WHERE sofa_score IS NOT NULL"
    for name, gold_query in _METHODS.items()
)

SCORE_STATISTICS_PER_METHOD = " UNION ALL ".join(
    f"SELECT '{name}' AS method, * FROM ({build_summary_stats_sql(gold_query, _SCORE_COLUMNS)})"
    for name, gold_query in _METHODS.items()
)

SCORE_HISTOGRAM = f"""
SELECT method, score::INT AS score, count(*) FILTER (sofa_score = score) AS frequency,
       frequency / nullif(count(sofa_score), 0) AS share
FROM (SELECT method, unnest(range(25)) AS score FROM unnest({list(_METHODS)}) m(method))
LEFT JOIN ({_TOTALS}) USING (method)
GROUP BY method, score"""

SCORE_DENSITY = f"""
WITH totals AS ({_TOTALS})
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density)
FROM (
    SELECT method, step::INT AS grid_no, step / 4 AS x, bandwidth,
           avg(exp(-pow((step / 4 - sofa_score) / bandwidth, 2) / 2)) / bandwidth / sqrt(2 * pi())
               AS density
    FROM (SELECT method, stddev_samp(sofa_score) * pow(count(*), -0.2) AS bandwidth,
                 unnest(range(97)) AS step
          FROM totals GROUP BY method HAVING count(DISTINCT sofa_score) > 1)
    JOIN totals USING (method)
    GROUP BY method, step, bandwidth)"""

ALIGNED_TIMELINES = f"""
SELECT subject_id, time_window, hadm_id, stay_id,
       h.sofa_score AS hourly_sofa_score, h.sofa_score_cns AS hourly_sofa_score_cns,
       h.gcs_total AS hourly_gcs_total, h.map_calc AS hourly_map_calc,
       d.sofa_score AS daily_sofa_score, d.sofa_score_cns AS daily_sofa_score_cns,
       d.gcs_total AS daily_gcs_total, d.map_calc AS daily_map_calc
FROM ({HOURLY_LOCF_GOLD}) h FULL JOIN ({DAILY_MEDIAN_GOLD}) d USING (subject_id, time_window)"""

_PATIENT_MEDIAN = "coalesce({0}, median({0}) OVER (PARTITION BY subject_id))"
_MEDIAN_FILLED = f"""
SELECT * REPLACE ({select_list_sql(SOFA_INPUTS, _PATIENT_MEDIAN)}) FROM ({hourly(SOFA_INPUTS)})"""

RISK_AGREEMENT = f"""
SELECT {risk("f.sofa_score")} AS category_locf, {risk("m.sofa_score")} AS category_median,
       count(*) AS hour_count, count(DISTINCT subject_id) AS patient_count,
       avg(m.sofa_score - f.sofa_score) AS mean_difference
FROM ({HOURLY_SOFA}) f JOIN ({scored(_MEDIAN_FILLED)}) m USING (subject_id, time_window)
GROUP BY ALL"""

IMPUTATION_ERRORS = f"""
WITH hours AS (
    SELECT subject_id, concept_name, {CLOCK_HOUR} AS hour, avg(value) AS value
    FROM (SELECT subject_id, concept_name, charttime, avg(value) AS value
          FROM ({READINGS}) GROUP BY ALL)
    GROUP BY ALL),
estimates AS (
    SELECT concept_name, value, lag(value) OVER series AS locf, lead(value) OVER series AS nocb,
           avg(value) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
                            EXCLUDE CURRENT ROW) AS mean
    FROM hours WINDOW series AS (PARTITION BY subject_id, concept_name ORDER BY hour))
SELECT * REPLACE ({select_list_sql(["mae", "rmse"], "if({0} < 1e-9, 0, {0})")})
FROM (SELECT concept_name, method, count(*) AS n, avg(abs(estimate - value)) AS mae,
             sqrt(avg(pow(estimate - value, 2))) AS rmse
      FROM estimates UNPIVOT (estimate FOR method IN (locf, nocb, mean)) GROUP BY ALL)"""
