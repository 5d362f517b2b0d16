"""DuckDB SQL for the blood pressure, oxygenation and fluid balance metrics."""

from wardlake.plans.readings_sql import READINGS, filter_concepts_sql

_MEAN_PRESSURES = (
    f"{filter_concepts_sql(READINGS, ['mean_bp'])} AND source_table = 'chartevents'"
)


def _average_by_charttime(subquery: str) -> str:
    return f"SELECT subject_id, charttime, avg(value) AS value FROM ({subquery}) GROUP BY ALL"


HYPOTENSION_EPISODES = f"""
WITH marked AS (
    SELECT *, round(value, 9) < 65 AS low,
           round(lag(value) OVER series, 9) < 65
               AND charttime <= lag(charttime) OVER series + INTERVAL 2 HOUR AS follows_low
    FROM ({_average_by_charttime(_MEAN_PRESSURES)})
    WINDOW series AS (PARTITION BY subject_id ORDER BY charttime))
SELECT subject_id, min(charttime) AS start_time, max(charttime) AS end_time,
       count(*) AS point_count, min(value) AS min_bp
FROM (SELECT *, count(*) FILTER (follows_low IS NOT TRUE)
                    OVER (PARTITION BY subject_id ORDER BY charttime) AS episode
      FROM marked WHERE low)
GROUP BY subject_id, episode"""

PRESSURE_AROUND_DRUG_STARTS = f"""
SELECT s.subject_id, itemid, starttime,
       count(value) FILTER (charttime <= starttime) AS n_before,
       avg(value) FILTER (charttime <= starttime) AS bp_before,
       count(value) FILTER (charttime > starttime) AS n_after,
       avg(value) FILTER (charttime > starttime) AS bp_after
FROM (SELECT DISTINCT subject_id, itemid, starttime FROM inputevents JOIN d_items USING (itemid)
      WHERE in_extract AND statusdescription IS DISTINCT FROM 'Rewritten') s
LEFT JOIN ({_MEAN_PRESSURES}) r
  ON r.subject_id = s.subject_id
 AND charttime BETWEEN starttime - INTERVAL 2 HOUR AND starttime + INTERVAL 2 HOUR
GROUP BY ALL"""

PF_RATIO_PER_BLOOD_GAS = f"""
SELECT gas.subject_id, gas.charttime, gas.value AS pao2, max(setting.charttime) AS fio2_time,
       coalesce(arg_max(setting.value, setting.charttime), 0.21) AS fio2, pao2 / fio2 AS pf_ratio
FROM ({_average_by_charttime(filter_concepts_sql(READINGS, ["pao2"]))}) gas
LEFT JOIN ({_average_by_charttime(filter_concepts_sql(READINGS, ["fio2"]))}) setting
  ON setting.subject_id = gas.subject_id AND setting.value > 0
 AND setting.charttime BETWEEN gas.charttime - INTERVAL 4 HOUR AND gas.charttime
GROUP BY gas.subject_id, gas.charttime, gas.value"""

DAILY_FLUID_BALANCE = """
WITH given AS (
    SELECT subject_id, starttime, if(endtime > starttime, endtime, NULL) AS endtime,
           amount * if(lower(trim(amountuom, ' ')) = 'l', 1000, 1) AS ml
    FROM (SELECT DISTINCT * FROM inputevents)
    WHERE isfinite(amount) AND amount > 0 AND lower(trim(amountuom, ' ')) IN ('ml', 'l')
      AND statusdescription IS DISTINCT FROM 'Rewritten'),
volumes AS (
    SELECT subject_id, starttime::DATE::TIMESTAMP AS day_start, ml AS intake, 0 AS output
    FROM given WHERE endtime IS NULL
    UNION ALL
    SELECT subject_id, day,
           ml * date_diff('microsecond', greatest(starttime, day),
                          least(endtime, day + INTERVAL 1 DAY))
              / date_diff('microsecond', starttime, endtime), 0
    FROM (SELECT *, unnest(range(starttime::DATE::TIMESTAMP, endtime, INTERVAL 1 DAY)) AS day
          FROM given WHERE endtime IS NOT NULL)
    UNION ALL
    SELECT subject_id, charttime::DATE::TIMESTAMP, 0,
           value * if(lower(trim(valueuom, ' ')) = 'l', 1000, 1)
    FROM (SELECT DISTINCT * FROM outputevents)
    WHERE isfinite(value) AND value > 0 AND lower(trim(valueuom, ' ')) IN ('ml', 'l'))
SELECT subject_id, day_start, sum(intake) AS intake_ml, sum(output) AS output_ml,
       if(abs(intake_ml - output_ml) <= 1e-6, 0, intake_ml - output_ml) AS balance_ml
FROM volumes GROUP BY subject_id, day_start"""
