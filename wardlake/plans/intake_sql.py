"""DuckDB SQL for parsing numeric strings."""

from wardlake.plans.readings_sql import EVENTS

PARSED_VALUE_TEXT = rf"""
SELECT source_table, subject_id, charttime, itemid, parsed,
       CASE WHEN parsed IS NULL THEN 'not_numeric'
            WHEN valuenum IS NULL OR NOT isfinite(valuenum) THEN 'recovered'
            WHEN parsed = valuenum THEN 'agrees'
            ELSE 'differs' END AS outcome
FROM (
    SELECT *, trim(value, ' ') AS bare, try_cast(bare AS DOUBLE) AS number,
           if(regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(number), number, NULL) AS parsed
    FROM ({EVENTS}))"""
