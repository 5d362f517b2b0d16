"""Builders for small source tables. All records, labels and corrupted text are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import at
from wardlake.concepts import ALL_CONCEPTS, CATEGORIES, VASOPRESSORS
from wardlake.sources.hospital import ORDER_SCHEMAS, SCHEMAS

ITEM_IDS = {name: 100 + index for index, name in enumerate(ALL_CONCEPTS)}
CONCEPT_IDS = {name: 9000 + index for index, name in enumerate(ALL_CONCEPTS)}
FAHRENHEIT_ITEM = 223762
PROCALCITONIN_ITEM = 51288
UNKNOWN_ITEM = 999

LIMITS = {
    "sbp": (50, 250),
    "temperature": (30, 45),
    "sodium": (110, 170),
    "platelets": (5, 1000),
    "urine": (0, 1000),
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_event(
    concept: str, hours: float, value: float | None, patient: int = 1, **overrides
) -> dict:
    """Build a chart or lab event row."""
    ids = {"subject_id": patient, "hadm_id": 10 * patient, "stay_id": 100 * patient}
    return {
        **ids,
        "charttime": at(hours),
        "itemid": ITEM_IDS[concept],
        "valuenum": value,
        **overrides,
    }


def make_mapping_row(item_id: int, concept_id: int, name: str) -> dict:
    return {
        "source_itemid": item_id,
        "source_parameter_name": name,
        "target_concept_id": concept_id,
        "target_concept_name": name,
        "target_domain_id": "Measurement",
        "target_vocabulary_id": "test",
    }


def make_lookup_tables() -> dict[str, list[dict]]:
    """Build item and mapping tables for every concept, plus physiological limits for a subset."""
    labels = {
        **{item_id: name for name, item_id in ITEM_IDS.items()},
        FAHRENHEIT_ITEM: "temperature",
    }
    item_rows = [
        {"itemid": item_id, "label": name, "in_extract": True}
        for item_id, name in labels.items()
    ]
    return {
        "d_items": item_rows,
        "d_labitems": list(item_rows),
        "parameter_mapping": [
            make_mapping_row(i, CONCEPT_IDS[name], name) for i, name in labels.items()
        ],
        "physiological_limits": [
            {
                "concept_id": CONCEPT_IDS[name],
                "concept_name": name,
                "min_value": low,
                "max_value": high,
            }
            for name, (low, high) in LIMITS.items()
        ],
    }


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write ``rows`` to Parquet using the source schema of ``table_name``; missing fields are null."""
    fields = (
        field.split() for field in (SCHEMAS | ORDER_SCHEMAS)[table_name].split(",")
    )
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write(output_dir: Path, **tables: list[dict]) -> str:
    """Write a source dataset from ``tables`` and the default lookups; all other tables are empty."""
    tables = make_lookup_tables() | tables
    for name in SCHEMAS | ORDER_SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


# Boundary values and outliers for the thresholds and limits.
_VALUES = {
    "heart_rate": (0, 60, 90, 100, 135),
    "sbp": (0, 49, 50, 70, 90, 110, 250, 251),
    "dbp": (-5, 40, 52.5, 60, 80),
    "mean_bp": (50, 60, 64.9999999999, 65, 70, 85),
    "spo2": (0, 88, 92.9999999999, 97, 100, 120),
    "temperature": (35, 37, 38.3, 39, 98.6),
    "gcs_total": (2, 3, 5, 9, 12, 14, 15, 16),
    "fio2": (-1, 0, 0.21, 0.5, 40),
    "pao2": (21, 42, 63, 84, 200),
    "platelets": (4, 20, 50, 100, 150, 300),
    "bilirubin": (0.1, 1.1, 1.2, 1.3, 2, 6, 12, 60),
    "creatinine": (0.5, 1.2, 2, 3.5, 5, 25),
    "sodium": (90, 140),
    "urine": (-1, 0, 50, 150, 200, 500, 1001),
    "vent_status": (0, 0, 1),
}
_TEXTS = (
    None,
    "",
    " ",
    " 98 ",
    "+5",
    ".5",
    "5.",
    "7e0",
    "1e999",
    "<5",
    "7,5",
    "12d",
    "0x1p3",
    "NaN",
    "Infinity",
    "９８",
    "60\n",
    "\t60",
    "60",
    "note " * 4000,
)
_EDGE_CASE_LABELS = (
    "Rate",
    "rate",
    "rate",
    "rate ",
    "a.b [c]",
    "`peak`",
    "${x}",
    "Δ°",
    "",
    "charttime",
    None,
    "x" * 255,
    "x" * 256,
)
_PATIENTS = (1, 1, 1, 5, 7, -10, 2**40)
_PERIOD_STARTS = (
    at(-30),
    at(-30),
    at(-30),
    datetime(2024, 1, 30, 12),
    datetime(1969, 12, 30, 12),
)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate source tables with nulls, duplicates, ties, non-finite values and inconsistencies."""
    choice = random.Random(seed).choice

    def random_time() -> datetime:
        jitter = choice([0, 0, 0, 0, 0, 1800, 3599.999999, 0.000001])
        return choice(_PERIOD_STARTS) + timedelta(
            hours=choice(range(72)), seconds=jitter
        )

    def add_random_offset(
        start: datetime | None, *hours: float | None
    ) -> datetime | None:
        offset = choice(hours)
        return (
            None if start is None or offset is None else start + timedelta(hours=offset)
        )

    def generate_events(
        concepts: list[str], min_rows: int, *extra_item_ids: int
    ) -> list[dict]:
        rows = []
        while len(rows) < min_rows:
            patient = choice(_PATIENTS)
            chart_time = random_time()
            for concept in (choice(concepts) for _ in range(choice([1, 2, 8]))):
                numeric_values = [
                    *_VALUES.get(concept, (1, 4, 5)) * 6,
                    None,
                    math.nan,
                    math.inf,
                ]
                row = {
                    "subject_id": patient,
                    "hadm_id": choice([1, 1, 1, 2, 99, None]),
                    "stay_id": choice([1, 1, 1, 2, None]),
                    "charttime": chart_time,
                    "storetime": add_random_offset(
                        chart_time, None, -1, 0, 0, 1, 1.5, 12, 13, 500
                    ),
                    "itemid": choice(
                        [ITEM_IDS[concept]] * 8
                        + [choice([UNKNOWN_ITEM, *extra_item_ids])]
                    ),
                    "value": choice(_TEXTS),
                    "valuenum": choice(numeric_values),
                    "valueuom": choice(
                        ["°F", "°F", "°f", "mL", " L ", None, "é" * 50, "u" * 51]
                    ),
                }
                rows += [row] * choice([1, 1, 1, 2])
        return rows

    def random_interval(
        start: datetime | None,
    ) -> tuple[datetime | None, datetime | None]:
        return start, add_random_offset(start, None, -1, 0, 2, 24, 30, 2000)

    edge_case_ids = range(500, 500 + len(_EDGE_CASE_LABELS))
    tables = make_lookup_tables()
    tables["d_items"] += [
        *(
            {"itemid": i, "label": s, "in_extract": True}
            for i, s in zip(edge_case_ids, _EDGE_CASE_LABELS)
        ),
        {"itemid": 600, "label": "Not selected", "in_extract": False},
        {"itemid": 601, "label": "Undecided", "in_extract": None},
    ]
    tables["d_labitems"] += [
        {"itemid": PROCALCITONIN_ITEM, "label": "PCT", "in_extract": True}
    ]
    tables["parameter_mapping"] += [
        make_mapping_row(500, 1, "sbp"),
        make_mapping_row(501, 2, "SBP"),
        make_mapping_row(504, 3, "a.b [c]"),
        make_mapping_row(600, CONCEPT_IDS["dbp"], "dbp"),
    ]

    chart_concepts = [*ALL_CONCEPTS, *["mean_bp", "heart_rate", "sbp"] * 3]
    lab_concepts = [*CATEGORIES["laboratory"], "fio2"]
    tables["chartevents"] = generate_events(
        chart_concepts, 3000, *edge_case_ids, 600, 601, *[FAHRENHEIT_ITEM] * 5
    )
    tables["labevents"] = [
        {
            **row,
            "labevent_id": event_id,
            "charttime": choice([row["charttime"]] * 30 + [None]),
        }
        for event_id, row in enumerate(
            generate_events(lab_concepts, 700, PROCALCITONIN_ITEM)
        )
    ]
    tables["outputevents"] = [
        {**row, "value": row["valuenum"]} for row in generate_events(["urine"], 300)
    ]
    tables["inputevents"] = [
        {
            **row,
            **dict(zip(("starttime", "endtime"), random_interval(row["charttime"]))),
            "amount": row["valuenum"],
            "amountuom": row["valueuom"],
            "rate": choice([None, math.nan, 0, 0.1, 0.2, 5, 15, 16]),
            "rateuom": choice(["mcg/kg/min", "MCG/KG/MIN", None]),
            "statusdescription": choice(["Rewritten", "rewritten", "Finished", None]),
        }
        for row in generate_events(list(VASOPRESSORS), 150, 600)
    ]
    tables["inputevents"] += tables["inputevents"][:20]
    tables["patients"] = [
        {
            "subject_id": patient,
            "gender": choice(["F", "M", None]),
            "anchor_age": choice([40, None]),
        }
        for patient in (1, 5, -10, 2**40, 3)
    ]
    tables["admissions"] = [
        {
            "hadm_id": hadm_id,
            "subject_id": choice(_PATIENTS),
            **dict(zip(("admittime", "dischtime"), random_interval(random_time()))),
            "hospital_expire_flag": choice([0, 0, 1, 1, 2, None]),
        }
        for hadm_id in range(25)
    ]
    tables["icustays"] = [
        {
            "stay_id": stay_id,
            "subject_id": choice([*_PATIENTS, 3]),
            "hadm_id": choice(range(28)),
            "first_careunit": choice(["North", "north", None]),
            **dict(
                zip(
                    ("intime", "outtime"),
                    random_interval(
                        choice([random_time(), random_time(), at(2), None])
                    ),
                )
            ),
        }
        for stay_id in range(-5, 60)
    ]
    for name in ORDER_SCHEMAS:
        timestamps = [None, *(random_time() for _ in range(40))] * 2
        tables[name] = [
            {"subject_id": choice(_PATIENTS), "charttime": ts} for ts in timestamps
        ]
    return tables
