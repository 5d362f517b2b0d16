"""DuckDB SQL for the SpO2-to-PaO2 curve, using the max-min formula for isotonic regression."""

from wardlake.plans.readings_sql import hourly

OXYGEN_CURVE = f"""
WITH levels AS (
    SELECT floor(round(spo2, 9))::BIGINT AS spo2_level, count(*) AS pair_count,
           avg(pao2) AS mean_pao2
    FROM ({hourly(["spo2", "pao2"])}) WHERE spo2 IS NOT NULL AND pao2 IS NOT NULL GROUP BY ALL),
stretches AS (
    SELECT a.spo2_level AS low, z.spo2_level AS high,
           sum(m.mean_pao2 * m.pair_count) / sum(m.pair_count) AS mean
    FROM levels m JOIN levels a ON a.spo2_level <= m.spo2_level
                  JOIN levels z ON z.spo2_level >= m.spo2_level
    GROUP BY ALL)
SELECT spo2_level, pair_count, mean_pao2, max(lowest) AS fitted_pao2
FROM (SELECT levels.*, low, min(mean) AS lowest
      FROM levels JOIN stretches ON spo2_level BETWEEN low AND high GROUP BY ALL)
GROUP BY ALL"""
