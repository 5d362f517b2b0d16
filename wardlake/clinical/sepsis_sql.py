"""DuckDB SQL for the sepsis labels."""

from wardlake.plans.bronze_sql import BRONZE_ROWS
from wardlake.plans.cascade_sql import FOUR_HOURLY_SOFA
from wardlake.plans.silver_sql import PLAUSIBLE_SILVER_ROWS


def _build_suspicion_predicate(hours_before: int, hours_after: int) -> str:
    return f"""EXISTS (
        SELECT 1 FROM signs
        WHERE signs.subject_id = w.subject_id
          AND charttime >= w.time_window - INTERVAL {hours_before} HOUR
          AND charttime < w.time_window + INTERVAL {4 + hours_after} HOUR)"""


def _build_labels_query(suspicion_query: str) -> str:
    return f"""
    WITH windows_scored AS ({FOUR_HOURLY_SOFA}), signs AS ({suspicion_query})
    SELECT subject_id, time_window, sofa_score, {_build_suspicion_predicate(0, 0)} AS infection_suspected,
           sofa_rise, sofa_rise >= 2 AND {_build_suspicion_predicate(24, 0)} AS sepsis_prospective,
           sofa_rise >= 2 AND {_build_suspicion_predicate(24, 48)} AS sepsis_retrospective
    FROM (SELECT *, sofa_score - min(sofa_score) OVER (
                        PARTITION BY subject_id ORDER BY time_window
                        RANGE INTERVAL 48 HOUR PRECEDING) AS sofa_rise
          FROM windows_scored) w"""


_SIGNS_OF_INFECTION = f"""
SELECT subject_id, charttime FROM ({PLAUSIBLE_SILVER_ROWS})
WHERE concept_name = 'temperature' AND (value < 36 OR value > 38.3)
UNION ALL
SELECT subject_id, charttime FROM ({BRONZE_ROWS})
WHERE source_table = 'labevents'
  AND (itemid = 51288 AND valuenum > 0.5 OR itemid = 51250 AND valuenum > 100)"""

SUSPECTED_INFECTIONS = """
WITH orders AS (
    SELECT subject_id, charttime, 'dose' AS kind, 72 AS hours FROM antibiotic_doses
    UNION SELECT subject_id, charttime, 'culture', 24 FROM culture_orders)
SELECT subject_id, charttime, min(confirmed_at) AS confirmed_at
FROM (
    SELECT b.subject_id, b.kind, b.charttime AS confirmed_at, max(a.charttime) AS charttime
    FROM orders a JOIN orders b
      ON a.subject_id = b.subject_id AND a.kind <> b.kind
     AND a.charttime BETWEEN b.charttime - to_hours(b.hours) AND b.charttime
    GROUP BY b.subject_id, b.kind, b.charttime)
GROUP BY subject_id, charttime"""

SEPSIS_LABELS = _build_labels_query(_SIGNS_OF_INFECTION)
SEPSIS_LABELS_FROM_ORDERS = f"""
SELECT * EXCLUDE (sepsis_prospective) FROM ({_build_labels_query(SUSPECTED_INFECTIONS)})"""
