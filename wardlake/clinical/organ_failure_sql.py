"""DuckDB SQL for the full daily SOFA score and hourly SOFA rise events."""

from wardlake.plans.readings_sql import select_list_sql
from wardlake.plans.sofa_sql import COMPONENTS, HOURLY_SOFA

FULL_DAILY_SOFA = f"""
WITH days AS (
    SELECT subject_id, time_window::DATE::TIMESTAMP AS day_start, {select_list_sql(COMPONENTS, "max({})")}
    FROM ({HOURLY_SOFA}) GROUP BY ALL),
infusions AS (
    SELECT subject_id, starttime, endtime, target_concept_name AS drug,
           drug IN ('epinephrine', 'norepinephrine') AS strong,
           CASE WHEN drug = 'dopamine' AND rate > 15 OR strong AND rate > 0.1 THEN 4
                WHEN drug = 'dopamine' AND rate > 5 OR strong THEN 3
                WHEN drug IN ('dopamine', 'dobutamine') THEN 2 END AS points
    FROM inputevents JOIN parameter_mapping ON source_itemid = itemid
    WHERE isfinite(rate) AND rate > 0 AND rateuom = 'mcg/kg/min'
      AND statusdescription IS DISTINCT FROM 'Rewritten'),
treated AS (
    SELECT subject_id, day_start, max(points) AS points FROM days JOIN infusions USING (subject_id)
    WHERE day_start = starttime::DATE OR day_start > starttime AND day_start < endtime
    GROUP BY ALL),
urine AS (
    SELECT subject_id, charttime::DATE::TIMESTAMP AS day_start, sum(value) AS urine_ml
    FROM outputevents JOIN parameter_mapping ON source_itemid = itemid
    WHERE target_concept_name = 'urine' AND value BETWEEN 0 AND 1000 GROUP BY ALL),
collected AS (
    SELECT *, lead(day_start) OVER series - lag(day_start) OVER series = INTERVAL 2 DAY AS whole
    FROM urine WINDOW series AS (PARTITION BY subject_id ORDER BY day_start))
SELECT subject_id, day_start, urine_ml, {", ".join(COMPONENTS)},
       {" + ".join(COMPONENTS)} AS sofa_score
FROM (
    SELECT * REPLACE (
        greatest(sofa_score_cardiovascular, points) AS sofa_score_cardiovascular,
        greatest(sofa_score_renal, CASE WHEN whole AND round(urine_ml, 9) < 200 THEN 4
                                        WHEN whole AND round(urine_ml, 9) < 500 THEN 3 END)
            AS sofa_score_renal)
    FROM days
    LEFT JOIN treated USING (subject_id, day_start)
    LEFT JOIN collected USING (subject_id, day_start))"""

SOFA_RISES = f"""
SELECT *, sofa_score - baseline AS rise
FROM (SELECT subject_id, time_window, sofa_score,
             min(sofa_score) OVER (PARTITION BY subject_id ORDER BY time_window
                                   RANGE INTERVAL 24 HOUR PRECEDING EXCLUDE CURRENT ROW) AS baseline
      FROM ({HOURLY_SOFA}))
QUALIFY rise >= 2
    AND coalesce(lag(rise) OVER (PARTITION BY subject_id ORDER BY time_window), 0) < 2"""
