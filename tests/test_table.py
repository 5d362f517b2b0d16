from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.rows import assert_rows, at, values
from wardlake.operators.frames import create_local_df
from wardlake.operators.merge import incoming, stored
from wardlake.sources import table as tables
from wardlake.sources.files import Folder
from wardlake.sources.table import (
    BatchMarker,
    NoSuchTableError,
    RefusedRowsError,
    TableExistsError,
    TableSpec,
)

COLUMNS = "patient bigint, time timestamp_ntz, name string, value double"
UNKEYED_SPEC = TableSpec("gold.plain", COLUMNS, time="time", row_ids=True)
KEYED_SPEC = replace(
    UNKEYED_SPEC, name="gold.keyed", key=("patient", "time"), required=("name",)
)

A = (1, at(2.5), "a", 1.0)
B = (2, at(2000), "b", 2.0)
C = (3, at(-2000), "c", None)


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_df(spark, records, COLUMNS)


def test_save_modes(lake, rows):
    table = lake.table(UNKEYED_SPEC)
    with pytest.raises(NoSuchTableError):
        table.read()
    table.save(rows(), "fail")
    with pytest.raises(TableExistsError):
        table.save(rows(A), "fail")
    assert_rows(table.read(), [])

    table.save(rows(A, B), "append")
    table.save(rows(A), "append")
    snapshot_df = table.read()
    table.save(rows(C), "replace")
    assert_rows(snapshot_df, [A, A, B])
    assert_rows(table.read(), [C])


def test_ids_are_unique_across_appends_including_empty_batches(lake, rows):
    table = lake.table(UNKEYED_SPEC)
    for batch_df in (rows(A, B, C), rows(), rows(A, A), rows(C)):
        table.append(batch_df)
    assert len(set(values(table.read(lineage=True), "id"))) == 6
    assert values(table.read(lineage=True), "load_no", "id") == [1, 1, 1, 2, 2, 3]


def test_upsert_changes_only_updatable_columns(lake, rows):
    table = lake.table(replace(KEYED_SPEC, updatable=["value"]))
    table.upsert(rows(A, B))
    original_ids = values(table.read(lineage=True), "id", "patient")
    table.upsert(rows((*A[:2], "renamed", None)))
    table.upsert(rows(C))

    assert_rows(table.read(), [(*A[:3], None), B, C])
    *existing_ids, new_id = values(table.read(lineage=True), "id", "patient")
    assert existing_ids == original_ids and new_id not in original_ids
    assert values(table.read(lineage=True), "load_no", "patient") == [1, 1, 3]


def test_upsert_writes_only_changed_rows(spark, lake, rows):
    table = lake.table(KEYED_SPEC)
    table.upsert(rows(A, B, C))
    table.upsert(rows(A, B, C))
    assert (len(table.live_folders()), table.last_change()) == (1, 1)
    table.upsert(rows(A, B, (*C[:3], 5)))
    assert spark.read.parquet(table.live_folders()[-1]).count() == 1


@pytest.mark.parametrize(
    ("bad", "reason"),
    [
        ([A, A], "repeated patient, time"),
        ([(None, *B[1:])], "null patient"),
        ([(*B[:2], None, 1)], "null name"),
    ],
)
def test_constraint_violation_leaves_table_unchanged(lake, rows, bad, reason):
    table = lake.table(KEYED_SPEC)
    table.upsert(rows(A))
    with pytest.raises(RefusedRowsError, match=reason):
        table.upsert(rows(C, *bad))
    assert_rows(table.read(), [A])


def test_append_rejects_schema_mismatch(spark, lake):
    table = lake.table("gold.free")
    table.append(spark.range(1))
    with pytest.raises(RefusedRowsError, match="extra"):
        table.append(spark.range(1).withColumn("extra", F.lit(1)))


def test_append_is_atomic_and_idempotent_on_retry(lake, rows, crash_before_publishing):
    table = lake.table(UNKEYED_SPEC)
    table.append(rows(A), BatchMarker("feed", 0))
    crash_before_publishing(UNKEYED_SPEC.name)
    with pytest.raises(InterruptedError):
        table.append(rows(B), BatchMarker("feed", 1))
    assert_rows(table.read(), [A])

    for batch_id in (1, 1, 0):
        table.append(rows(B), BatchMarker("feed", batch_id))
    assert_rows(table.read(), [A, B])


def test_version_cannot_be_committed_twice(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_accumulate_skips_replayed_batches(lake, rows):
    table = lake.table(KEYED_SPEC)
    merge_exprs = {"value": stored("value") + incoming("value")}
    for batch_id, batch_df in [
        (0, rows(A)),
        (1, rows(A, B)),
        (1, rows(A, B)),
        (2, rows(A)),
    ]:
        table.accumulate(batch_df, merge_exprs, BatchMarker("feed", batch_id))
    assert_rows(table.read(), [(*A[:3], 3), B])


@pytest.mark.parametrize(("recent", "folders"), [(None, 1), (2, 2)])
def test_compaction_preserves_rows_ids_and_deletions(lake, rows, recent, folders):
    table = lake.table(KEYED_SPEC)
    table.upsert(rows(A, B, C))
    table.put(rows(B, C), delete=F.lit(True))
    table.upsert(rows(C))
    original_rows = table.read(lineage=True).collect()
    last_change = table.last_change()
    lake.table(KEYED_SPEC.name).compact(recent)

    assert_rows(table.read(), [A, C])
    assert_rows(table.read(lineage=True), original_rows)
    assert (len(table.live_folders()), table.last_change()) == (folders, last_change)


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_read_near_prunes_month_partitions(lake, rows, monkeypatch, broadcast_limit):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", broadcast_limit)
    table = lake.table(UNKEYED_SPEC)
    null_time_row = (4, None, "d", 4.0)
    table.append(rows(A, B, C, null_time_row, (9, *A[1:])))
    for file in Path(table.live_folders()[0]).glob("lake_month=2024-06-01/*.parquet"):
        file.write_text("made-up junk that fails any scan")
    matched_df = table.read_near(
        rows(A, null_time_row), ["patient", "time"], exact=True
    )
    assert_rows(matched_df.drop("id", "load_no"), [A, null_time_row])


def test_upsert_and_incremental_read_skip_unrelated_files(lake, rows):
    keyed_table = lake.table(KEYED_SPEC)
    unkeyed_table = lake.table(UNKEYED_SPEC)
    for batch_df in (rows(A, B), rows(C)):
        keyed_table.upsert(batch_df)
        unkeyed_table.append(batch_df)
    for table in (keyed_table, unkeyed_table):
        for file in Path(table.live_folders()[0]).glob(
            "lake_month=2024-06-01/*.parquet"
        ):
            file.write_text("made-up junk that fails any scan")

    keyed_table.upsert(rows((*A[:3], 7)))
    assert values(keyed_table.read_near(rows(A), KEYED_SPEC.key), "value") == [7]
    assert values(unkeyed_table.read_loads(1, 2), "name") == ["c"]


def test_synchronize_deletes_missing_rows_and_preserves_remaining_ids(
    spark, lake, rows
):
    table = lake.table(replace(KEYED_SPEC, updatable=["value"]))
    table.synchronize(rows(A, B, C))
    original_ids = values(table.read(lineage=True), "id", "patient")
    table.synchronize(rows(A, (*B[:2], "renamed", 2)))

    assert_rows(table.read(), [A, (*B[:2], "renamed", 2)])
    assert values(table.read(lineage=True), "id", "patient") == original_ids[:2]
    assert spark.read.parquet(table.live_folders()[-1]).count() == 2


def test_latest_version_is_readable_after_pruning_old_manifests(lake, rows):
    for record in (A, B, C):
        lake.table(UNKEYED_SPEC).append(rows(record))
    Path(lake.root, "gold/plain/_versions/1.json").unlink()
    assert_rows(lake.table(UNKEYED_SPEC).read(), [A, B, C])
    assert lake.table_names() == [UNKEYED_SPEC.name]


def test_writes_one_file_per_month_partition(lake, rows):
    table = lake.table(UNKEYED_SPEC)
    table.replace(rows(*[A, B, C] * 20).repartition(8))
    assert len(list(Path(table.live_folders()[0]).glob("*/*.parquet"))) == 3


def test_sql_resolves_tables_and_views_by_name(spark, lake, rows):
    lake.table(UNKEYED_SPEC).append(rows(A, B))
    query = "WITH w AS (SELECT * FROM ids) SELECT '{' || name FROM plain JOIN w ON id = patient;"
    assert_rows(lake.sql(query, {"ids": spark.range(2)}), [("{a",)])
    assert lake.table_names() == [UNKEYED_SPEC.name]


def test_rejects_path_traversal_in_table_name(lake):
    with pytest.raises(ValueError, match="table name"):
        lake.table("../elsewhere")
