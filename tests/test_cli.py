from pathlib import Path

import pytest

from tests import hospital
from tests.hospital import make_event
from tests.rows import assert_rows, at, values
from wardlake.cli import find_jobs, main
from wardlake.streaming.boards import hourly_vitals

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "sofa_daily_worst.yaml"
EVENTS = [
    make_event("sbp", 7, 80),
    make_event("dbp", 7, 40),
    make_event("gcs_total", 8, 9),
    make_event("gcs_total", 9, 15),
]


@pytest.fixture
def run(lake, capsys):
    def run_cli(*args):
        main([*map(str, args), "--lake", lake.root])
        return capsys.readouterr().out

    return run_cli


def test_jobs_command_lists_every_job(run):
    assert len(run("jobs").splitlines()) == len(find_jobs())
    assert {"sofa_hourly", "labs_to_stays", "learned_organ_profiles"} <= set(
        find_jobs()
    )


def test_layers_gold_config_and_sql_run_end_to_end(run, lake, tmp_path):
    pytest.importorskip("yaml")
    source_dir = hospital.write(tmp_path / "in", chartevents=EVENTS)
    run("layers", "--source", source_dir, "--until", "silver")
    run("compact", "silver.standardized_parameters")
    run("gold", EXAMPLE_CONFIG_PATH)
    run(
        "sql",
        "SELECT time_window, partial_sofa FROM sofa_daily_worst",
        "--save",
        "gold.answer",
    )

    assert_rows(lake.table("gold.answer").read(), [(at(6), 5)])
    assert "gold.answer: time_window, partial_sofa" in run("tables")


def test_imported_table_can_be_used_as_job_source(run, lake, tmp_path):
    # Both records are synthetic; the second is deliberately truncated.
    header = "hadm_id,subject_id,admittime,dischtime,hospital_expire_flag"
    (tmp_path / "admissions.csv").write_text(
        f"{header}\n1,7,2024-01-01 00:00:00,,\n2,7\n"
    )
    assert "1 rows loaded, 1 lines" in run(
        "import-csv", "admissions", tmp_path / "admissions.csv"
    )
    run(
        "job",
        "admissions_per_patient",
        "--source",
        f"{lake.root}/source",
        "--save",
        "gold.counts",
    )
    assert_rows(lake.table("gold.counts").read(), [(7, 1)])


def test_stream_command_processes_available_files(run, lake, empty_dir, tmp_path):
    hospital.write_table(tmp_path / "feed/chartevents/0.parquet", "chartevents", EVENTS)
    run("stream", "hourly_vitals", tmp_path / "feed", "--source", empty_dir)
    assert values(hourly_vitals(lake), "mean_value", "concept_name") == [40, 80]


def test_missing_source_table_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="no table chartevents"):
        run("layers", "--source", tmp_path / "nowhere")
