"""DuckDB SQL for readings, plus shared query builders."""

from __future__ import annotations

from collections.abc import Sequence

EVENTS = """
SELECT 'chartevents' AS source_table, subject_id, charttime, storetime, itemid, value, valuenum
FROM chartevents
UNION ALL
SELECT 'labevents', subject_id, charttime, storetime, itemid, value, valuenum FROM labevents"""

UNFILTERED_READINGS = f"""
SELECT source_table, subject_id, charttime, storetime, target_concept_id AS concept_id,
       target_concept_name AS concept_name, valuenum AS value
FROM ({EVENTS}) JOIN parameter_mapping ON itemid = source_itemid
WHERE charttime IS NOT NULL AND isfinite(valuenum)"""

READINGS = f"""
SELECT * FROM ({UNFILTERED_READINGS}) r
WHERE NOT EXISTS (
    SELECT 1 FROM physiological_limits l
    WHERE l.concept_id = r.concept_id AND (r.value < l.min_value OR r.value > l.max_value))"""

CLOCK_HOUR = "date_trunc('hour', charttime)::TIMESTAMP"
CALENDAR_DAY = "date_trunc('day', charttime)::TIMESTAMP"


def select_list_sql(columns: Sequence[str], template: str) -> str:
    """Build a SELECT list that applies ``template`` to each column, aliased to the column's name."""
    return ", ".join(f"{template.format(name)} AS {name}" for name in columns)


def filter_concepts_sql(long_sql: str, concepts: Sequence[str]) -> str:
    """Return SQL that filters a long-format query to ``concepts``."""
    return f"SELECT * FROM ({long_sql}) WHERE concept_name IN ({', '.join(map(repr, concepts))})"


def pivot_sql(long_sql: str, concepts: Sequence[str], keys: str = "subject_id") -> str:
    """Return SQL that pivots to one column per concept, averaging by ``keys`` and timestamp."""
    select_list = select_list_sql(concepts, "avg(value) FILTER (concept_name = '{}')")
    return f"SELECT {keys}, charttime, {select_list} FROM ({long_sql}) GROUP BY ALL"


def resampled(
    long_sql: str,
    concepts: Sequence[str],
    agg_func: str = "avg",
    window: str = CLOCK_HOUR,
    keys: str = "subject_id",
) -> str:
    """Return SQL that applies ``agg_func`` to the per-timestamp means in each ``window``."""
    return f"""
    SELECT {keys}, {window} AS time_window, {select_list_sql(concepts, agg_func + "({})")}
    FROM ({pivot_sql(long_sql, concepts, keys)}) GROUP BY ALL"""


def hourly(concepts: Sequence[str], long_sql: str = READINGS) -> str:
    """Return SQL for the hourly means of patient-hours that have at least one of ``concepts``."""
    return resampled(filter_concepts_sql(long_sql, concepts), concepts)


def carried(
    wide_sql: str,
    concepts: Sequence[str],
    window_spec: str = "PARTITION BY subject_id ORDER BY time_window",
) -> str:
    """Return SQL that fills each concept's nulls with its last non-null value over ``window_spec``."""
    select_list = select_list_sql(
        concepts, "last_value({} IGNORE NULLS) OVER (" + window_spec + ")"
    )
    return f"SELECT * REPLACE ({select_list}) FROM ({wide_sql})"


def points(value_col: str, operator: str, *thresholds: float) -> str:
    """Return SQL that scores one point per threshold the rounded value passes. Nulls score 0."""
    terms = (
        f"coalesce(round({value_col}, 9) {operator} {t}, false)::INT"
        for t in thresholds
    )
    return f"({' + '.join(terms)})"


def risk(total_col: str) -> str:
    """Return SQL that maps a total SOFA score to its risk category."""
    return f"if({total_col} >= 10, 'High risk', if({total_col} >= 6, 'Medium risk', 'Low risk'))"
