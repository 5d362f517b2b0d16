"""DuckDB SQL for the source table checks."""

from wardlake.sources.hospital import SCHEMAS


def _build_violation_queries(table: str, key: str, **conditions: str) -> list[str]:
    count_exprs = {
        name: f"count(*) FILTER ({condition})" for name, condition in conditions.items()
    }
    count_exprs["repeated_key"] = f"count(*) - count(DISTINCT row({key}))"
    return [
        f"""SELECT '{table}' AS table_name, '{name}' AS rule_name, count(*) AS checked_rows,
                   {count_expr} AS violations FROM {table}"""
        for name, count_expr in count_exprs.items()
    ]


def _build_orphan_key_condition(key: str, parent_table: str) -> str:
    return f"{key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {parent_table})"


def _build_event_violation_queries(
    table: str, time_col: str, unit_col: str, dictionary_table: str
) -> list[str]:
    return _build_violation_queries(
        table,
        f"subject_id, {time_col}, itemid",
        null_time=f"{time_col} IS NULL",
        unknown_patient=_build_orphan_key_condition("subject_id", "patients"),
        unknown_admission=_build_orphan_key_condition("hadm_id", "admissions"),
        unknown_item=_build_orphan_key_condition("itemid", dictionary_table),
        unit_too_long=f"length({unit_col}) > 50",
    )


def _build_visit_violation_queries(
    table: str, key: str, invalid_interval_condition: str
) -> list[str]:
    orphan_condition = _build_orphan_key_condition("subject_id", "patients")
    return _build_violation_queries(
        table,
        key,
        unknown_patient=orphan_condition,
        ends_before_start=invalid_interval_condition,
    )


CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    [
        *_build_violation_queries("patients", "subject_id"),
        *_build_visit_violation_queries(
            "admissions", "hadm_id", "dischtime < admittime"
        ),
        *_build_visit_violation_queries("icustays", "stay_id", "outtime < intime"),
        *_build_event_violation_queries(
            "chartevents", "charttime", "valueuom", "d_items"
        ),
        *_build_event_violation_queries(
            "labevents", "charttime", "valueuom", "d_labitems"
        ),
        *_build_event_violation_queries(
            "inputevents", "starttime", "amountuom", "d_items"
        ),
        *_build_event_violation_queries(
            "outputevents", "charttime", "valueuom", "d_items"
        ),
    ]
)

TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in SCHEMAS
)

ADMISSIONS_PER_PATIENT = """
SELECT subject_id, count(*) AS num_admissions FROM admissions GROUP BY ALL ORDER BY 2 DESC"""

ADMISSIONS_WITH_DEMOGRAPHICS = """
SELECT subject_id, gender, anchor_age, hadm_id, admittime, dischtime
FROM patients JOIN admissions USING (subject_id)"""
