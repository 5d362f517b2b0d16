"""DuckDB SQL for the hourly SOFA score."""

from wardlake.concepts import SOFA_INPUTS
from wardlake.plans.readings_sql import carried, hourly, points

COMPONENTS = [
    f"sofa_score_{organ}"
    for organ in (
        "respiratory",
        "cardiovascular",
        "coagulation",
        "cns",
        "liver",
        "renal",
    )
]


def standard_bands_sql(mean_pressure_col: str) -> str:
    """Return the SQL select list for the six SOFA components and their sum."""
    return f"""
    {points("pf_ratio", "<", 400, 300, 200, 100)} AS sofa_score_respiratory,
    {points(mean_pressure_col, "<", 70, 65)} AS sofa_score_cardiovascular,
    {points("platelets", "<", 150, 100, 50, 20)} AS sofa_score_coagulation,
    {points("gcs_total", "<", 15, 13, 10, 6)} AS sofa_score_cns,
    {points("bilirubin", ">=", 1.2, 2, 6, 12)} AS sofa_score_liver,
    {points("creatinine", ">=", 1.2, 2, 3.5, 5)} AS sofa_score_renal,
    {" + ".join(COMPONENTS)} AS sofa_score"""


def scored(imputed_query: str) -> str:
    """Return SQL that computes SOFA scores for the hourly rows of ``imputed_query``."""
    return f"""
    SELECT subject_id, time_window, pao2 / if(fio2 > 0, fio2, 0.21) AS pf_ratio,
           (sbp + 2 * dbp) / 3 AS map_calc, platelets, gcs_total, bilirubin, creatinine,
           {standard_bands_sql("map_calc")}
    FROM ({imputed_query})"""


HOURLY_SOFA = scored(carried(hourly(SOFA_INPUTS), SOFA_INPUTS))
