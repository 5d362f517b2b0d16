"""Tests that rows per task depend on the configured task size rather than the table size."""

import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import hospital
from tests.hospital import ITEM_IDS, make_event
from wardlake import Sources, session
from wardlake.plans import bronze, gold_wide, presets, silver
from wardlake.streaming import feeds, landing

EVENT_COUNT = 12_000


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write one synthetic blood pressure reading per patient and day, in many small row groups."""
    random_pressure = random.Random(0).uniform
    events = [
        make_event("sbp", 24 * (i % 4), random_pressure(60, 200), subject_id=i // 4)
        for i in range(EVENT_COUNT)
    ]
    source_dir = hospital.write(tmp_path_factory.mktemp("busy"), chartevents=events)
    path = f"{source_dir}/chartevents.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=500)
    return source_dir


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, settings):
    """Lower the target task size, with Spark settings that would otherwise use a single task."""
    monkeypatch.setattr(session, "BYTES_PER_TASK", 32 << 10, raising=False)
    settings(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.files.openCostInBytes": "4m"}
    )


def assert_not_skewed(df, task_col):
    row_counts = [
        row["count"]
        for row in df.select(task_col.alias("t")).groupBy("t").count().collect()
    ]
    assert sum(row_counts) == EVENT_COUNT
    assert max(row_counts) < EVENT_COUNT / 2


def assert_written_by_many_tasks(df):
    """Check for write skew. The upper bits of an ID's offset within its load identify the task."""
    min_id = df.agg(F.min("id")).first()[0]
    assert_not_skewed(df, F.shiftright(F.col("id") - min_id, 33))


def test_silver_write_is_parallelized_from_single_bronze_file(spark, lake, busy_dir):
    sources = Sources(spark, busy_dir)
    bronze_table = lake.table(bronze.BRONZE)
    bronze.load_bronze(
        bronze_table, bronze.validate_sources(sources, ["chartevents"]).coalesce(1)
    )
    silver.update_silver(bronze_table, lake.table(silver.SILVER), sources.vocabulary)
    assert_written_by_many_tasks(lake.table(silver.SILVER).read(lineage=True))
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "4m"


def test_bronze_load_is_parallelized(spark, lake, busy_dir):
    bronze.bronze_load(spark, busy_dir, lake.root)
    assert_written_by_many_tasks(lake.table(bronze.BRONZE).read(lineage=True))


def test_large_batch_deduplication_is_parallelized(
    spark, lake, busy_dir, tmp_path_factory
):
    feed_dir = tmp_path_factory.mktemp("feed")
    for name in ("sent", "resent"):
        shutil.copy(f"{busy_dir}/chartevents.parquet", feed_dir / f"{name}.parquet")
    events_df = feeds.read_event_stream(
        spark, str(feed_dir), "chartevents", files_per_batch=1
    )
    landing.start_event_deduplication(events_df, lake).awaitTermination()
    assert_not_skewed(lake.table(landing.DISTINCT_EVENTS).read(), F.input_file_name())
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_large_csv_append_is_parallelized(spark, lake, odd_dir, tmp_path_factory):
    sources = Sources(spark, odd_dir)
    bronze_table = lake.table(bronze.BRONZE)
    bronze.load_bronze(bronze_table, bronze.validate_sources(sources, ["chartevents"]))
    feed_dir = tmp_path_factory.mktemp("feed")
    random_value = random.Random(0).random
    header = ",".join(sources.table("chartevents").columns)
    records = (
        f"{n},,,2031-01-01 00:00:00,,{ITEM_IDS['sbp']},,{random_value()},"
        for n in range(EVENT_COUNT)
    )
    (feed_dir / "delivery.csv").write_text("\n".join([header, *records]))

    lines_df = feeds.read_line_stream(spark, str(feed_dir))
    landing.start_csv_to_bronze(
        lines_df, sources.dictionary("d_items"), lake
    ).awaitTermination()
    assert_written_by_many_tasks(bronze_table.read(lineage=True).where("load_no = 2"))


def test_default_gold_build_is_parallelized(spark, lake, busy_dir):
    assert_not_skewed(
        presets.preset_default(spark, busy_dir, lake.root), F.input_file_name()
    )
    assert_written_by_many_tasks(lake.table(silver.SILVER).read(lineage=True))


def test_parallelized_gold_run_reports_on_all_rows(spark, lake, busy_dir):
    report_df = presets.gold_run_warnings(spark, busy_dir, lake.root)
    assert report_df.where("check_name = 'sofa_score'").first().n_values == EVENT_COUNT
    assert_not_skewed(
        lake.table(presets.TWO_HOURLY_DRAFT.output_table).read(), F.input_file_name()
    )


def test_pivot_is_parallelized_from_single_large_row_group(
    spark, lake, busy_dir, tmp_path, monkeypatch
):
    expected = presets.gold_run_warnings(spark, busy_dir, lake.root).collect()
    source_dir = shutil.copytree(busy_dir, tmp_path / "unsplit")
    pq.write_table(
        pq.read_table(f"{busy_dir}/chartevents.parquet"),
        source_dir / "chartevents.parquet",
    )
    pivot, pivot_inputs = gold_wide.pivot, []

    def spy_on_pivot(df, *args, **kwargs):
        pivot_inputs.append(df)
        return pivot(df, *args, **kwargs)

    monkeypatch.setattr(gold_wide, "pivot", spy_on_pivot)
    assert (
        presets.gold_run_warnings(spark, str(source_dir), lake.root).collect()
        == expected
    )
    assert_not_skewed(pivot_inputs[0], F.spark_partition_id())


def test_incremental_bronze_load_is_parallelized(spark, lake, busy_dir):
    bronze_table = lake.table(bronze.BRONZE)
    late_df = bronze.validate_sources(Sources(spark, busy_dir), ["chartevents"])
    initial_df = late_df.withColumn("itemid", F.col("itemid") + 1)
    bronze.load_bronze(bronze_table, initial_df)
    bronze.load_bronze(bronze_table, initial_df.union(late_df))
    assert_written_by_many_tasks(bronze_table.read(lineage=True).where("load_no = 2"))
