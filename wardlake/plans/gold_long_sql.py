"""DuckDB SQL for the long-format gold tables. It uses joins where the jobs use a single aggregate."""

from wardlake.plans.readings_sql import CLOCK_HOUR, points, risk
from wardlake.plans.silver_sql import PLAUSIBLE_SILVER_ROWS


def filled_hours_sql(silver_sql: str = PLAUSIBLE_SILVER_ROWS) -> str:
    """Return SQL for long-format, forward-filled hourly means of plausible silver rows."""
    return f"""
    WITH observed AS (
        SELECT subject_id, concept_name, {CLOCK_HOUR} AS window_start, avg(value) AS value
        FROM (SELECT subject_id, concept_name, charttime, avg(value) AS value
              FROM ({silver_sql}) GROUP BY ALL)
        GROUP BY ALL),
    filled AS (
        SELECT subject_id, window_start, concept_name,
               last_value(observed.value IGNORE NULLS)
                   OVER (PARTITION BY subject_id, concept_name ORDER BY window_start) AS latest
        FROM (SELECT DISTINCT subject_id, window_start FROM observed)
        JOIN (SELECT DISTINCT subject_id, concept_name FROM observed) USING (subject_id)
        LEFT JOIN observed USING (subject_id, concept_name, window_start)
        QUALIFY latest IS NOT NULL),
    ids AS (
        SELECT target_concept_name AS concept_name, min(target_concept_id) AS concept_id
        FROM parameter_mapping GROUP BY ALL)
    SELECT subject_id, window_start, concept_id, concept_name, latest AS value
    FROM filled JOIN ids USING (concept_name)
    UNION ALL
    SELECT subject_id, window_start, 3050453, 'pf_ratio',
           p.latest / if(f.latest > 0, f.latest, 0.21)
    FROM (SELECT * FROM filled WHERE concept_name = 'pao2') p
    LEFT JOIN (SELECT * FROM filled WHERE concept_name = 'fio2') f
        USING (subject_id, window_start)"""


def _concept_subquery_sql(concept: str) -> str:
    return f"""(
        SELECT subject_id, window_start, value AS {concept} FROM hours
        WHERE concept_name = '{concept}')"""


def _join_concepts_sql(*concepts: str) -> str:
    joins = (
        f"JOIN {_concept_subquery_sql(concept)} USING (subject_id, window_start)"
        for concept in concepts[1:]
    )
    return " ".join([_concept_subquery_sql(concepts[0]), *joins])


def derived_parameters_sql(imputed_sql: str) -> str:
    """Return SQL that computes derived parameters from an imputed long-format table."""
    return f"""
    WITH hours AS ({imputed_sql})
    SELECT subject_id, window_start, 37168599::BIGINT AS concept_id,
           'Mean arterial pressure' AS concept_name, (sbp + 2 * dbp) / 3 AS value, 'mmHg' AS unit,
           true AS is_derived, 'MAP = (SBP + 2*DBP) / 3' AS derivation_method
    FROM {_join_concepts_sql("sbp", "dbp")}
    UNION ALL
    SELECT subject_id, window_start, 4141365, 'Shock index', heart_rate / sbp, NULL, true,
           'Shock index = Heart rate / Systolic blood pressure'
    FROM {_join_concepts_sql("heart_rate", "sbp")} WHERE sbp > 0"""


def daily_statistics_sql(imputed_sql: str) -> str:
    """Return SQL that computes daily statistics from an imputed long-format table."""
    return f"""
    SELECT subject_id, day AS window_start, day + INTERVAL 1 DAY AS window_end, concept_id,
           concept_name, min(value) AS min_value, max(value) AS max_value,
           avg(value) AS mean_value, median(value) AS median_value,
           if(stddev_samp(value) < 1e-9, 0, stddev_samp(value)) AS std_dev, count(*) AS count,
           '1 day' AS aggregation_window
    FROM (SELECT * EXCLUDE (window_start), window_start::DATE::TIMESTAMP AS day FROM ({imputed_sql}))
    GROUP BY subject_id, day, concept_id, concept_name"""


FILLED_HOURS = filled_hours_sql()
DERIVED_PARAMETERS = derived_parameters_sql(FILLED_HOURS)
DAILY_STATISTICS = daily_statistics_sql(FILLED_HOURS)

COMPLETE_CASE_SOFA = f"""
WITH hours AS ({FILLED_HOURS})
SELECT subject_id, window_start, 4296653::BIGINT AS score_id,
       'Sequential Organ Failure Assessment Score' AS score_name,
       (lungs + heart + liver + blood + kidneys + brain)::DOUBLE AS score_value,
       {risk("score_value")} AS score_category,
       to_json({{
           respiratory: {{score: lungs, value: round(pf_ratio, 9)}},
           cardiovascular: {{score: heart, value: round(pressure, 9)}},
           liver: {{score: liver, value: round(bilirubin, 9)}},
           coagulation: {{score: blood, value: round(platelets, 9)}},
           renal: {{score: kidneys, value: round(creatinine, 9)}},
           neurological: {{score: brain, value: round(gcs_total, 9)}}
       }})::VARCHAR AS score_components
FROM (
    SELECT *, (sbp + 2 * dbp) / 3 AS pressure,
           {points("pf_ratio", "<", 400, 300, 200, 100)} AS lungs,
           {points("pressure", "<", 70, 65)} AS heart,
           {points("bilirubin", ">=", 1.2, 2, 6, 12)} AS liver,
           {points("platelets", "<", 150, 100, 50, 20)} AS blood,
           {points("creatinine", ">=", 1.2, 2, 3.5, 5)} AS kidneys,
           {points("gcs_total", "<", 15, 13, 10, 6)} + {points("gcs_total", ">", 15)} AS brain
    FROM {_join_concepts_sql("pf_ratio", "sbp", "dbp", "bilirubin", "platelets", "creatinine", "gcs_total")})
"""
