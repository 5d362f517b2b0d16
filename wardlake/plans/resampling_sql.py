"""DuckDB SQL for the pivoted and resampled tables."""

from wardlake.concepts import CORE_CONCEPTS
from wardlake.plans.readings_sql import (
    CALENDAR_DAY,
    READINGS,
    filter_concepts_sql,
    pivot_sql,
    resampled,
)

CORE_READINGS = filter_concepts_sql(READINGS, CORE_CONCEPTS)

READINGS_BY_TIMESTAMP = pivot_sql(CORE_READINGS, CORE_CONCEPTS)
HOURLY_MEANS = resampled(CORE_READINGS, CORE_CONCEPTS)
DAILY_MEDIANS = resampled(CORE_READINGS, CORE_CONCEPTS, "median", CALENDAR_DAY)

HOURLY_EXTREMES = f"""
SELECT 'min' AS method, * FROM ({resampled(CORE_READINGS, CORE_CONCEPTS, "min")})
UNION ALL
SELECT 'max', * FROM ({resampled(CORE_READINGS, CORE_CONCEPTS, "max")})"""

LABEL_PROFILES = """
WITH cells AS (
    SELECT subject_id, charttime, label, avg(valuenum) AS value
    FROM chartevents JOIN d_items USING (itemid)
    WHERE in_extract AND label IS NOT NULL AND isfinite(valuenum)
    GROUP BY ALL)
SELECT label, count(*) AS filled_cells,
       (SELECT count(DISTINCT (subject_id, charttime)) FROM cells) - count(*) AS empty_cells,
       avg(value) AS mean_value
FROM cells GROUP BY label"""
