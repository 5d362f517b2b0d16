"""DuckDB SQL for the built-in formulas and sample scores."""

from wardlake.plans.presets_sql import (
    CNS_POINTS,
    COAGULATION_POINTS,
    LIVER_POINTS,
    RENAL_POINTS,
)
from wardlake.plans.readings_sql import UNFILTERED_READINGS, hourly
from wardlake.plans.resampling_sql import HOURLY_MEANS

BEDSIDE_FORMULAS = f"""
SELECT * REPLACE (h.fio2 * 100 AS fio2), 0.21::DOUBLE AS room_air, (sbp + 2 * dbp) / 3 AS map_calc,
       heart_rate / nullif(sbp, 0) AS shock_index, pao2 / nullif(h.fio2, 0) AS pf_ratio,
       pao2 / 0.21 AS pf_room_air
FROM ({hourly(["heart_rate", "sbp", "dbp", "pao2", "fio2"], UNFILTERED_READINGS)}) h"""

SAMPLE_SCORES = f"""
SELECT subject_id, time_window, 5 * {LIVER_POINTS} AS organ_liver,
       5 * {RENAL_POINTS} AS organ_renal, least(organ_liver + organ_renal, 24) AS organ,
       CASE WHEN round(sbp, 9) < 70 THEN 9 WHEN round(sbp, 9) < 110 THEN 2 ELSE 1 END
           AS circulation_pressure,
       circulation_pressure AS circulation
FROM ({HOURLY_MEANS})"""

RANGE_CHECKED_SCORE = f"""
SELECT *, if(count(cns) OVER () > 0, cns, 0) + if(count(coagulation) OVER () > 0, coagulation, 0)
           AS total
FROM (SELECT *, if(count(gcs_total) OVER () > 0, {CNS_POINTS}, NULL) AS cns,
             if(count(platelets) OVER () > 0, {COAGULATION_POINTS}, NULL) AS coagulation
      FROM ({hourly(["gcs_total", "platelets"], UNFILTERED_READINGS)}))"""
