"""DuckDB SQL for hourly SOFA score provenance, using as-of joins."""

from wardlake.plans.readings_sql import CLOCK_HOUR, READINGS
from wardlake.plans.sofa_sql import COMPONENTS, HOURLY_SOFA

COMPONENT_SOURCES = f"""
WITH observed AS (
    SELECT subject_id, concept_name, {CLOCK_HOUR} AS hour, avg(value) AS value, sum(n) AS n
    FROM (SELECT subject_id, concept_name, charttime, avg(value) AS value, count(*) AS n
          FROM ({READINGS}) GROUP BY ALL)
    GROUP BY ALL),
uses (component, concept_name, needed) AS (VALUES
    ('respiratory', 'pao2', true), ('respiratory', 'fio2', false), ('cardiovascular', 'sbp', true),
    ('cardiovascular', 'dbp', true), ('coagulation', 'platelets', true), ('cns', 'gcs_total', true),
    ('liver', 'bilirubin', true), ('renal', 'creatinine', true)),
asked AS (
    SELECT subject_id, time_window, points, uses.*
    FROM (UNPIVOT ({HOURLY_SOFA}) ON {", ".join(COMPONENTS)} INTO NAME organ VALUE points)
    JOIN uses ON organ = 'sofa_score_' || component),
traced AS (
    SELECT a.subject_id, time_window, component, points, bool_or(hour IS NULL) AS missing,
           date_diff('hour', min(hour), time_window) AS age, sum(n)::BIGINT AS total
    FROM asked a ASOF LEFT JOIN observed o
      ON o.subject_id = a.subject_id AND o.concept_name = a.concept_name AND time_window >= hour
    WHERE needed OR value > 0
    GROUP BY a.subject_id, time_window, component, points)
SELECT subject_id, time_window, component, points,
       if(missing, 'missing', if(age = 0, 'measured', 'carried')) AS basis,
       if(missing, NULL, age) AS age_hours, if(missing, 0, total) AS reading_count
FROM traced"""
