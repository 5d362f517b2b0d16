"""DuckDB SQL for each imputation method."""

from wardlake.concepts import CORE_CONCEPTS
from wardlake.plans.readings_sql import carried, select_list_sql, pivot_sql
from wardlake.plans.resampling_sql import CORE_READINGS, HOURLY_MEANS


def _fill_nulls_sql(fill_expr: str, wide_sql: str = HOURLY_MEANS) -> str:
    return f"SELECT * REPLACE ({select_list_sql(CORE_CONCEPTS, 'coalesce({0}, ' + fill_expr + ')')}) FROM ({wide_sql})"


def _union_by_method_sql(**queries: str) -> str:
    selects = (
        f"SELECT '{method}' AS method, * FROM ({query})"
        for method, query in queries.items()
    )
    return " UNION ALL ".join(selects)


FORWARD_FILLED = carried(HOURLY_MEANS, CORE_CONCEPTS)
BACKWARD_FILLED = carried(
    HOURLY_MEANS, CORE_CONCEPTS, "PARTITION BY subject_id ORDER BY time_window DESC"
)
FILLED_WITH_PATIENT_MEAN = _fill_nulls_sql("avg({0}) OVER (PARTITION BY subject_id)")
FILLED_WITH_PATIENT_MEDIAN = _fill_nulls_sql(
    "median({0}) OVER (PARTITION BY subject_id)"
)
FILLED_WITH_PATIENT_THEN_COHORT_MEDIAN = _fill_nulls_sql(
    "median({0}) OVER ()", FILLED_WITH_PATIENT_MEDIAN
)
FILLED_WITH_CONSTANTS = _union_by_method_sql(
    zero=_fill_nulls_sql("0"), constant=_fill_nulls_sql("-1")
)

FILLED_WITH_COHORT_STATISTICS = _union_by_method_sql(
    mean=_fill_nulls_sql("avg({0}) OVER ()"),
    median=_fill_nulls_sql("median({0}) OVER ()"),
)
FILLED_ACROSS_COHORT = _union_by_method_sql(
    locf=carried(HOURLY_MEANS, CORE_CONCEPTS, "ORDER BY time_window, subject_id"),
    nocb=carried(
        HOURLY_MEANS, CORE_CONCEPTS, "ORDER BY time_window DESC, subject_id DESC"
    ),
)

_LATEST_NON_NULL = """
(max(struct_pack(charttime, value := {0})) FILTER ({0} IS NOT NULL)
    OVER (PARTITION BY subject_id ORDER BY charttime)).value"""

FILLED_AS_OF_EACH_ROW = f"""
SELECT subject_id, charttime, source_table, {", ".join(CORE_CONCEPTS)}
FROM ({_fill_nulls_sql(_LATEST_NON_NULL, pivot_sql(CORE_READINGS, CORE_CONCEPTS, "subject_id, source_table"))})"""

HOURLY_GRID = f"""
WITH hours AS ({HOURLY_MEANS})
SELECT grid.subject_id, grid.time_window, {select_list_sql(CORE_CONCEPTS, "arg_max({}, hours.time_window)")}
FROM (SELECT subject_id,
             unnest(generate_series(min(time_window), max(time_window), INTERVAL 1 HOUR))
                 AS time_window
      FROM hours GROUP BY subject_id) grid
JOIN hours ON hours.subject_id = grid.subject_id
          AND hours.time_window BETWEEN grid.time_window - INTERVAL 24 HOUR AND grid.time_window
GROUP BY grid.subject_id, grid.time_window"""
