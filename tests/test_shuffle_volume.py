"""Test that jobs do not shuffle rows unnecessarily."""

import re

import pytest

from tests import hospital
from tests.hospital import make_event
from tests.rows import assert_rows, at, values
from wardlake import Sources
from wardlake.plans import bronze
from wardlake.sources import table as tables


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each table write."""
    plans = []
    original_write = tables.Table._write_files

    def record_plan_and_write(table, df, name):
        plans.append(
            re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
        )
        return original_write(table, df, name)

    monkeypatch.setattr(tables.Table, "_write_files", record_plan_and_write)
    return plans


def make_hourly_df(spark, num_patients):
    return spark.range(num_patients).selectExpr(
        "id AS subject_id",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 9 HOURS AS window_start",
        "id % 2 AS concept_id",
        "string(id % 2) AS concept_name",
        "1D AS value",
    )


def test_reload_joins_only_changed_days(spark, lake, tmp_path, monkeypatch):
    def load_batch(name, events):
        sources = Sources(spark, hospital.write(tmp_path / name, chartevents=events))
        bronze.load_bronze(table, bronze.validate_sources(sources, ["chartevents"]))

    table, join_inputs = lake.table(bronze.BRONZE), []
    events = [make_event("sbp", hour, 100) for hour in range(240)]
    load_batch("first", events)
    monkeypatch.setattr(
        bronze,
        "never_broadcast",
        lambda keys_df: join_inputs.append(keys_df) or keys_df,
    )
    load_batch("second", [*events[:100], make_event("sbp", 100.5, 90), *events[101:]])

    assert join_inputs[0].count() == 24
    inserted_df = table.read(lineage=True).where("load_no = 2")
    assert_rows(inserted_df.select("charttime", "valuenum"), [(at(100.5), 90)])
