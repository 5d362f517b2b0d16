"""DuckDB SQL for the correlation of ventilator settings with oxygenation."""

from wardlake.clinical.bedside_sql import PF_RATIO_PER_BLOOD_GAS

_MEAN_RANK = """rank() OVER (PARTITION BY itemid ORDER BY {0})
    + (count(*) OVER (PARTITION BY itemid, {0}) - 1) / 2"""

SETTING_CORRELATIONS = f"""
WITH settings AS (
    SELECT subject_id, itemid, charttime, avg(valuenum) AS value FROM chartevents
    WHERE itemid IN (224684, 224685, 224687, 224690, 224695, 224696, 224700, 224738)
      AND isfinite(valuenum)
    GROUP BY ALL),
pairs AS (
    SELECT itemid, g.subject_id, round(arg_max(value, s.charttime), 9) AS setting,
           round(pf_ratio, 9) AS ratio
    FROM ({PF_RATIO_PER_BLOOD_GAS}) g JOIN settings s
      ON s.subject_id = g.subject_id
     AND s.charttime BETWEEN g.charttime - INTERVAL 4 HOUR AND g.charttime
    GROUP BY itemid, g.subject_id, g.charttime, pf_ratio)
SELECT itemid, count(*) AS pair_count, count(DISTINCT subject_id) AS patient_count,
       median(setting) AS median_setting, median(ratio) AS median_pf_ratio,
       if(min(x) = max(x) OR min(y) = max(y), NULL, if(abs(corr(x, y)) < 1e-9, 0, corr(x, y)))
           AS rank_correlation
FROM (SELECT *, {_MEAN_RANK.format("setting")} AS x, {_MEAN_RANK.format("ratio")} AS y FROM pairs)
GROUP BY itemid"""
