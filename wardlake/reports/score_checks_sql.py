"""DuckDB SQL for the audits and summaries of the hourly scores."""

from wardlake.concepts import SOFA_INPUTS
from wardlake.plans.readings_sql import UNFILTERED_READINGS, hourly
from wardlake.plans.sofa_sql import HOURLY_SOFA


def build_summary_stats_sql(source_sql: str, column_pattern: str) -> str:
    """Build a summary statistics query for the columns matching a DuckDB ``column_pattern``."""
    return f"""
    SELECT column_name, count(value) AS n, avg(value) AS mean_value,
           if(stddev_samp(value) < 1e-9, 0, stddev_samp(value)) AS std_dev,
           min(value) AS min_value, quantile_cont(value, 0.25) AS q25,
           quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
           max(value) AS max_value
    FROM (SELECT COLUMNS({column_pattern})::DOUBLE
          FROM (SELECT t.* FROM (SELECT 1) LEFT JOIN ({source_sql}) t ON true))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name"""


_INPUT_CHECKS = " UNION ALL ".join(
    f"""SELECT '{name}' AS input_name, count({name}) AS n_values, max({name}) AS max_value,
               count(*) FILTER (round({name}, 9) {implausible_condition}) AS n_implausible FROM hours"""
    for name, implausible_condition in {
        "pf_ratio": "> 1000",
        "platelets": "> 1000",
        "bilirubin": "> 50",
        "map_calc": "> 200",
        "creatinine": "> 20",
        "gcs_total": "NOT BETWEEN 3 AND 15",
    }.items()
)

INPUT_PLAUSIBILITY = f"""
WITH hours AS (
    SELECT *, pao2 / 0.21 AS pf_ratio, (sbp + 2 * dbp) / 3 AS map_calc
    FROM ({hourly(SOFA_INPUTS, UNFILTERED_READINGS)}))
SELECT *, if(n_values = 0, 'empty', if(n_implausible > 0, 'warning', 'ok')) AS status
FROM ({_INPUT_CHECKS})"""

HIGH_SCORES = f"""
SELECT (row_number() OVER (ORDER BY subject_id, time_window))::INT AS row_no, subject_id,
       time_window, sofa_score, count(*) OVER () AS high_rows
FROM ({HOURLY_SOFA}) WHERE sofa_score > 15 QUALIFY row_no <= 5"""

GOLD_COLUMN_STATISTICS = build_summary_stats_sql(
    HOURLY_SOFA, "* EXCLUDE (subject_id, time_window)"
)

LONGEST_TIMELINE = f"""
WITH scores AS ({HOURLY_SOFA})
SELECT row_number() OVER (ORDER BY time_window) AS row_no, * FROM scores
WHERE subject_id = (
    SELECT subject_id FROM scores GROUP BY subject_id ORDER BY count(*) DESC, subject_id LIMIT 1)
ORDER BY time_window"""
