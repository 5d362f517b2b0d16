"""DuckDB SQL for the bronze and silver data quality checks."""

from wardlake.concepts import CATEGORIES
from wardlake.plans.bronze_sql import BRONZE_ROWS, VALIDATED_SOURCE_ROWS
from wardlake.plans.silver_sql import (
    CLEAN_SILVER_ROWS,
    CONVERTED_VALUE,
    PLAUSIBLE_SILVER_ROWS,
    SILVER_ROWS,
)

EARLIEST_ROWS_PER_ITEM = f"""
SELECT source_table, itemid,
       (row_number() OVER (PARTITION BY source_table, itemid
                           ORDER BY charttime, subject_id, valuenum NULLS LAST))::INT AS rn,
       parameter_name, subject_id, charttime, valuenum
FROM ({BRONZE_ROWS}) QUALIFY rn <= 10"""

EARLIEST_SILVER_ROWS = f"""
SELECT (row_number() OVER (ORDER BY charttime, subject_id, concept_name, value))::INT AS row_no,
       subject_id, charttime, concept_name, value
FROM ({PLAUSIBLE_SILVER_ROWS}) QUALIFY row_no <= 10"""

_EXPECTED = ", ".join(
    f"('{category}', '{name}')"
    for category, names in CATEGORIES.items()
    for name in names
)

CONCEPT_COVERAGE = f"""
SELECT category, concept_name, count(subject_id) > 0 AS present, count(subject_id) AS row_count,
       count(DISTINCT subject_id) AS patient_count
FROM (VALUES {_EXPECTED}) expected(category, concept_name)
LEFT JOIN ({CLEAN_SILVER_ROWS}) USING (concept_name)
GROUP BY ALL"""

DISTINCT_CONCEPTS = f"""
SELECT concept_id, concept_name, count(*) AS row_count, count(DISTINCT subject_id) AS patient_count
FROM ({SILVER_ROWS}) GROUP BY ALL"""

ROW_OUTCOMES = f"""
SELECT source_table,
       CASE WHEN entry IS NULL THEN 'unknown_item'
            WHEN in_extract IS NOT TRUE THEN 'not_selected'
            WHEN refused THEN 'rejected'
            WHEN source_itemid IS NULL THEN 'unmapped'
            WHEN valuenum IS NULL THEN 'no_number'
            WHEN {CONVERTED_VALUE} NOT BETWEEN min_value AND max_value THEN 'outlier'
            ELSE 'kept' END AS outcome,
       count(*) AS row_count, count(DISTINCT subject_id) AS patient_count
FROM ({VALIDATED_SOURCE_ROWS})
LEFT JOIN parameter_mapping ON source_itemid = itemid
LEFT JOIN physiological_limits ON concept_id = target_concept_id
GROUP BY ALL"""

UNIT_PROFILES = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY concept_name) AS unit_share
FROM (SELECT concept_name, source_itemid, unit, count(*) AS row_count,
             count(*) FILTER (is_outlier) AS outlier_count, min(value) AS min_value,
             median(value) AS median_value, max(value) AS max_value
      FROM ({SILVER_ROWS}) GROUP BY ALL)"""
