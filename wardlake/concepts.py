"""Names and ids of the clinical concepts used by the built-in jobs."""

import math

# Concepts used to compare scoring methods, grouped by clinical category.
CATEGORIES = {
    "vitals": ("sbp", "dbp", "mean_bp", "spo2", "temperature", "resp_rate"),
    "neurological": ("gcs_total", "gcs_verbal", "gcs_motor", "gcs_eye"),
    "ventilation": ("vent_mode", "vent_status", "fio2"),
    "output": ("urine",),
    "laboratory": ("creatinine", "bilirubin", "pao2", "platelets", "sodium"),
}

COMPARISON_CONCEPTS = tuple(name for names in CATEGORIES.values() for name in names)
BEDSIDE_CONCEPTS = tuple(
    name for name in COMPARISON_CONCEPTS if name not in CATEGORIES["laboratory"]
)
VASOPRESSORS = ("norepinephrine", "epinephrine", "dopamine", "dobutamine")
ALL_CONCEPTS = ("heart_rate", *COMPARISON_CONCEPTS, *VASOPRESSORS)

SOFA_INPUTS = (
    "sbp",
    "dbp",
    "gcs_total",
    "pao2",
    "fio2",
    "platelets",
    "bilirubin",
    "creatinine",
)
CORE_CONCEPTS = ("heart_rate", *SOFA_INPUTS)

# OMOP concept ids for values that are derived rather than charted.
MEAN_PRESSURE_ID = 37168599
SHOCK_INDEX_ID = 4141365
PF_RATIO_ID = 3050453
SOFA_ID = 4296653

# Minimum and maximum Glasgow Coma Scale total.
GCS_RANGE = (3, 15)

# Plausible input range per component. Out-of-range values suggest a unit or data entry error.
PLAUSIBLE_RANGES = {
    "respiratory": (-math.inf, 1000),
    "coagulation": (-math.inf, 1000),
    "liver": (-math.inf, 50),
    "cardiovascular": (-math.inf, 200),
    "renal": (-math.inf, 20),
    "cns": GCS_RANGE,
}

# Totals above this are rare enough to suggest a data quality issue.
HIGH_SOFA_THRESHOLD = 15

# Column name aliases for each score input, in order of preference. Plain PaO2 is
# not the P/F ratio and is therefore not one of its aliases.
ALIASES = {
    "MAP": ("Mean arterial pressure",),
    "Platelets": ("Platelets [#/volume] in Blood", "Thrombocytes", "Platelet count"),
    "Bilirubin.total": (
        "Bilirubin.total [Mass/volume] in Serum or Plasma",
        "Total bilirubin",
        "Bilirubin",
    ),
    "Creatinine": (
        "Creatinine [Mass/volume] in Serum or Plasma",
        "Serum creatinine",
        "Creatinine level",
    ),
    "PaO2_FiO2_ratio": ("PaO2/FiO2", "P/F ratio"),
}
