"""DuckDB SQL for the half-hourly circulation table."""

from wardlake.plans.readings_sql import filter_concepts_sql, resampled
from wardlake.plans.silver_sql import PLAUSIBLE_SILVER_ROWS

_CONCEPTS = ("heart_rate", "sbp", "dbp")
_ROWS = filter_concepts_sql(
    f"{PLAUSIBLE_SILVER_ROWS} AND is_error IS NOT TRUE", _CONCEPTS
)

HALF_HOURLY_CIRCULATION = f"""
SELECT *, (sbp + 2 * dbp) / 3 AS map_calc, heart_rate / nullif(sbp, 0) AS shock_index
FROM ({resampled(_ROWS, _CONCEPTS, window="time_bucket(INTERVAL 30 MINUTE, charttime)")})"""
