"""DuckDB SQL for the summary of all seven tables."""

from wardlake.plans import gold_long_sql
from wardlake.plans.bronze_sql import BRONZE_ROWS
from wardlake.plans.presets_sql import DEFAULT_GOLD
from wardlake.plans.silver_sql import SILVER_ROWS

# Maps each table name to its time column and query.
STORED_TABLES = {
    "clinical_parameters": ("charttime", BRONZE_ROWS),
    "standardized_parameters": ("charttime", SILVER_ROWS),
    "imputed_parameters": ("window_start", gold_long_sql.FILLED_HOURS),
    "derived_parameters": ("window_start", gold_long_sql.DERIVED_PARAMETERS),
    "temporal_aggregations": ("window_start", gold_long_sql.DAILY_STATISTICS),
    "clinical_scores": ("window_start", gold_long_sql.COMPLETE_CASE_SOFA),
    "gold_parameters": ("time_window", DEFAULT_GOLD),
}

TABLE_SUMMARIES = " UNION ALL ".join(f"""
    SELECT '{table_name}' AS table_name, count(*) AS row_count,
           count(DISTINCT subject_id) AS patient_count, min({time_col}) AS first_time,
           max({time_col}) AS last_time
    FROM ({query})""" for table_name, (time_col, query) in STORED_TABLES.items())
