"""DuckDB SQL for the silver rows."""

from wardlake.concepts import COMPARISON_CONCEPTS
from wardlake.plans.bronze_sql import BRONZE_ROWS, VALIDATED_SOURCE_ROWS
from wardlake.plans.readings_sql import filter_concepts_sql

IS_FAHRENHEIT = "itemid = 223762 AND valueuom = '°F'"
CONVERTED_VALUE = f"if({IS_FAHRENHEIT}, (valuenum - 32) * 5 / 9, valuenum)"


def standardize_sql(
    bronze_query: str = BRONZE_ROWS,
    mapping_table: str = "parameter_mapping",
    limits_table: str = "physiological_limits",
) -> str:
    """Return SQL that standardizes ``bronze_query`` into silver rows using the lookup tables."""
    return f"""
    SELECT subject_id, hadm_id, stay_id, charttime, target_concept_id AS concept_id,
           target_concept_name AS concept_name, {CONVERTED_VALUE} AS value,
           if({IS_FAHRENHEIT}, '°C', valueuom) AS unit, error AS is_error,
           coalesce({CONVERTED_VALUE} NOT BETWEEN min_value AND max_value, false) AS is_outlier,
           itemid AS source_itemid, source_table
    FROM ({bronze_query}) b
    JOIN {mapping_table} m ON m.source_itemid = b.itemid
    LEFT JOIN {limits_table} l ON l.concept_id = m.target_concept_id
    WHERE isfinite(valuenum)"""


SILVER_ROWS = standardize_sql()
PLAUSIBLE_SILVER_ROWS = f"SELECT * FROM ({SILVER_ROWS}) WHERE NOT is_outlier"
CLEAN_SILVER_ROWS = filter_concepts_sql(PLAUSIBLE_SILVER_ROWS, COMPARISON_CONCEPTS)

_SELECTED_EVENTS = f"""
SELECT * FROM ({VALIDATED_SOURCE_ROWS})
WHERE NOT refused AND CASE source_table
    WHEN 'chartevents' THEN itemid IN (220045, 220050, 220179, 223761, 223762, 290102, 290103)
    WHEN 'labevents' THEN itemid IN (50971, 51222, 59001)
    WHEN 'inputevents' THEN itemid = 290201
    ELSE itemid IN (290301, 290302) END"""

SAMPLE_SELECTION_SILVER_ROWS = f"""
WITH concepts (items, concept_id, name, min_value, max_value) AS (VALUES
    ([220045], 101, 'pulse', 20, 250), ([220050, 220179], 102, 'systolic', 60, 230),
    ([223761, 223762], 103, 'temperature', 32, 43), ([290102], 104, 'weight', 25, 300),
    ([51222], 105, 'lactate', 0.2, 25), ([59001], 106, 'chloride', 70, 140),
    ([290201, 290202], 107, 'infusion', NULL, NULL), ([290301, 290302], 108, 'drainage', 0, 2000)),
mapped AS (
    SELECT unnest(items) AS source_itemid, concept_id::BIGINT AS target_concept_id,
           name AS target_concept_name
    FROM concepts)
{standardize_sql(_SELECTED_EVENTS, "mapped", "concepts")}"""
