"""Test CSV import and export. All lines, including malformed ones, are synthetic."""

import gzip
from pathlib import Path

import pytest

from tests.rows import assert_rows, at, values
from wardlake import Sources
from wardlake.operators.frames import create_local_df
from wardlake.plans.intake import import_csv
from wardlake.sources import csv_files
from wardlake.sources.csv_files import export_csv, read_export
from wardlake.sources.table import RefusedRowsError

HEADER = "subject_id,hadm_id,stay_id,charttime,storetime,itemid,value,valuenum,valueuom"
ROW_PREFIX = "1,,,2024-03-10 02:30:00,,7,"

# Maps the text following ROW_PREFIX to its parsed (value, valuenum, valueuom).
ACCEPTED = {
    "98,98,%": ("98", 98, "%"),
    " 98 ,-1e2, mL ": (" 98 ", -100, " mL "),
    '"a, ""b""","5",""': ('a, "b"', 5, None),
    '"""",,': ('"', None, None),
    '"C:\\",,Übergabe': ("C:\\", None, "Übergabe"),
    '"' + 'x,""' * 20_000 + '",,': ('x,"' * 20_000, None, None),
}
REJECTED = {
    ROW_PREFIX + '"cut off, mid': "broken quoting",
    ROW_PREFIX + '5" tall,,': "broken quoting",
    ROW_PREFIX + '"a"b,,': "broken quoting",
    ROW_PREFIX + "1,1": "wrong number of fields",
    ROW_PREFIX + "1,1,,extra": "wrong number of fields",
    " ": "wrong number of fields",
    ROW_PREFIX + ",NaN,": "invalid valuenum",
    ROW_PREFIX + ",12d,": "invalid valuenum",
    ROW_PREFIX + ", 5,": "invalid valuenum",
    ",,,2024-03-10 02:30:00,,7,,,": "missing subject_id",
    '1,,,"",,7,,,': "missing charttime",
    "1,,,2023-02-29 00:00:00,,7,,,": "invalid charttime",
    f"1,{2**63},,2024-03-10 02:30:00,,7,,,": "invalid hadm_id",
}
EXPECTED = [(1, None, None, at(2.5), None, 7, *fields) for fields in ACCEPTED.values()]


@pytest.fixture
def delivery(tmp_path) -> str:
    input_dir = tmp_path / "delivery"
    valid_lines = [HEADER, *(ROW_PREFIX + suffix for suffix in ACCEPTED)]
    input_dir.mkdir()
    (input_dir / "good.csv").write_bytes("\r\n".join(valid_lines).encode("utf-8-sig"))
    (input_dir / "mixed.csv.gz").write_bytes(
        gzip.compress("\n".join([*valid_lines, "", *REJECTED]).encode())
    )
    return str(input_dir)


def test_import_loads_valid_lines_and_quarantines_invalid_lines(spark, lake, delivery):
    import_csv(lake, delivery)
    rejected_df = import_csv(lake, delivery).quarantined()

    assert_rows(
        Sources(spark, f"{lake.root}/source").table("chartevents"), EXPECTED * 2
    )
    assert_rows(rejected_df.select("raw_line", "reject_reason"), REJECTED.items())
    assert {Path(name).name for name in values(rejected_df, "file_name")} == {
        "mixed.csv.gz"
    }


def test_strict_import_commits_nothing_on_invalid_line(lake, delivery):
    table = import_csv(lake, f"{delivery}/good.csv", strict=True)
    with pytest.raises(RefusedRowsError, match="mixed.csv.gz"):
        import_csv(lake, delivery, strict=True)
    assert_rows(table.read(), EXPECTED)


def test_import_accepts_different_columns_and_column_order(lake, tmp_path):
    header = ["label", "category", "itemid"]
    (tmp_path / "items.csv").write_text(",".join(header) + "\nPulse,Vitals,7\n")
    table = import_csv(
        lake, str(tmp_path / "items.csv"), "d_items", header=header, strict=True
    )
    assert_rows(table.read(), [(7, "Pulse", None)])


def test_each_file_is_parsed_with_its_own_header(lake, tmp_path, settings):
    record = "1,2,3,2024-03-10 02:30:00,,7,,,"
    swapped_header = HEADER.replace("hadm_id,stay_id", "stay_id,hadm_id")
    files = {
        "repeated.csv": [HEADER, record, HEADER, *[record] * 9],
        "swapped.csv": [f"{swapped_header.upper()},note", f"{record},x"],
        "unnamed.csv": ["a,b", record],
        "contradictory.csv": [swapped_header.replace("valuenum", "number"), record],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines))
    settings({"spark.sql.files.maxPartitionBytes": "150"})
    table = import_csv(lake, str(tmp_path / "in"))

    assert_rows(table.read().select("hadm_id", "stay_id"), [(2, 3)] * 11 + [(3, 2)])
    header_errors = [
        (line, "unusable header") for line in ("a,b", *files["contradictory.csv"])
    ]
    rejected_df = table.quarantined().select("raw_line", "reject_reason")
    assert_rows(rejected_df, [(HEADER, "invalid subject_id"), *header_errors])


def test_single_gzip_file_is_parsed_by_multiple_tasks(lake, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "LINES_PER_PART", 100)
    lines = [HEADER, *(f"{ROW_PREFIX},{number}," for number in range(999))]
    (tmp_path / "all.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    table = import_csv(lake, str(tmp_path / "all.csv.gz"), strict=True)
    assert values(table.read(), "valuenum", "valuenum") == list(range(999))
    assert len(table.read().inputFiles()) > 1


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    schema = "id bigint, time timestamp_ntz, x double, note string"
    rows = [
        (2**62, at(2.5), 0.1 + 0.2, ' a, "b" '),
        (-1, None, None, None),
        (0, at(0), 1e-300, "é"),
    ]
    export_csv(create_local_df(spark, rows[:1], schema), str(tmp_path))
    export_dir = export_csv(create_local_df(spark, rows, schema), str(tmp_path))

    assert_rows(read_export(spark, str(tmp_path), schema), rows)
    lines_per_file = [
        file.read_text().splitlines() for file in Path(export_dir).glob("*.csv")
    ]
    assert {lines[0] for lines in lines_per_file} == {"id,time,x,note"}
    assert "-1,,," in [line for lines in lines_per_file for line in lines]


def test_failed_export_preserves_previous_export(spark, tmp_path):
    export_csv(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        export_csv(
            spark.range(9).where("assert_true(id < 8, 'stopped') IS NULL"),
            str(tmp_path),
        )
    assert_rows(read_export(spark, str(tmp_path), "id bigint"), [(0,), (1,)])
