"""Streaming tests covering restarts between batches and recovery from a mid-batch failure."""

import gzip
import math
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import hospital
from tests.compare import assert_matches_sql
from tests.hospital import FAHRENHEIT_ITEM, ITEM_IDS, make_event
from tests.rows import assert_rows, at, values
from tests.test_csv import HEADER
from wardlake import Sources
from wardlake.plans.bronze import BRONZE, load_bronze, validate_sources
from wardlake.plans.refresh import LIVE_SOFA, read_current_scores
from wardlake.plans.sofa_sql import HOURLY_SOFA
from wardlake.sources.files import Folder
from wardlake.streaming import boards, detectors, feeds, landing
from wardlake.streaming.feeds import read_event_stream, read_line_stream


@pytest.fixture(autouse=True)
def compact_often(monkeypatch):
    monkeypatch.setattr(feeds, "BATCHES_PER_COMPACTION", 2)


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Fail a stream right after its first write commits, then restart it to replay the batch."""

    def run(start_query):
        create_text = Folder.create_text

        def commit_then_fail(*args):
            create_text(*args)
            raise InterruptedError("the job was stopped")

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "create_text", commit_then_fail)
            with pytest.raises(StreamingQueryException, match="the job was stopped"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def feed(spark, lake, empty_dir, tmp_path, run_with_a_crash):
    """Stream each list of events as one micro-batch, with decreasing file modification times."""

    def run_batches(start_stream, *batches):
        def start_query():
            events_df = read_event_stream(spark, str(tmp_path / "feed"), "chartevents")
            return start_stream(events_df, Sources(spark, empty_dir).vocabulary, lake)

        for batch_id, events in enumerate(batches):
            file = tmp_path / "feed" / f"{batch_id}.parquet"
            mtime = at(-1000 * batch_id).timestamp()
            hospital.write_table(file, "chartevents", events)
            os.utime(file, (mtime, mtime))
            if batch_id == 1:
                run_with_a_crash(start_query)
            else:
                start_query().awaitTermination()

    return run_batches


def test_silver_ingest(feed, lake):
    fever = make_event("temperature", 0, 104, itemid=FAHRENHEIT_ITEM, valueuom="°F")
    second_batch = [fever, make_event("sbp", -9000, 20), make_event("sbp", 0, math.inf)]
    feed(landing.start_silver_ingest, [fever], second_batch)
    silver_df = lake.table(landing.LIVE_SILVER).read(lineage=True)
    assert_rows(
        silver_df.select("value", "is_outlier"), [(40, False), (40, False), (20, True)]
    )
    assert len(set(values(silver_df, "id"))) == 3


def test_deduplicates_resent_events(feed, lake):
    null_event = make_event("sbp", 2.5, None)
    empty_event = make_event("sbp", 2.5, None, value="")
    feed(
        lambda events_df, _, lake: landing.start_event_deduplication(events_df, lake),
        [null_event, null_event],
        [make_event("sbp", 2.5, math.nan), empty_event, make_event("sbp", 9000, 1)],
        [null_event, empty_event, make_event("sbp", 2.5, 2)],
    )
    deduplicated_df = (
        lake.table(landing.DISTINCT_EVENTS).read().select("value", "valuenum")
    )
    assert_rows(deduplicated_df, [(None, None), ("", None), (None, 1), (None, 2)])


def test_late_reading_updates_hourly_aggregate(feed, lake):
    feed(
        boards.start_hourly_vitals,
        [
            make_event("sbp", 2, 100),
            make_event("sbp", 2.5, 120),
            make_event("sbp", 2.5, 999),
        ],
        [make_event("sbp", 2, 100), make_event("sbp", 9000, 80)],
        [],
        [make_event("sbp", 2.9, 60)],
    )
    expected = [(1, at(2), "sbp", 4, 60, 120, 95), (1, at(9000), "sbp", 1, 80, 80, 80)]
    assert_rows(boards.hourly_vitals(lake), expected)
    assert len(lake.table(boards.HOURLY_VITALS).live_folders()) == 1


def test_latest_values_use_event_time_not_arrival_order(feed, lake):
    feed(
        boards.start_latest_values,
        [
            make_event("sbp", 5, 100),
            make_event("sbp", 4, 200),
            make_event("dbp", 5, 50),
        ],
        [
            make_event("sbp", 5, 130),
            make_event("sbp", 5, 130),
            make_event("dbp", 6, 60),
        ],
        [make_event("sbp", 1, 70), make_event("sbp", 9, 999)],
    )
    assert_rows(
        boards.latest_values(lake), [(1, "sbp", at(5), 120), (1, "dbp", at(6), 60)]
    )


def test_streaming_scores_match_batch_scores(feed, lake, tmp_path):
    events = hospital.generate_edge_case_tables()["chartevents"]
    feed(boards.start_sofa_hourly, events[::3], events[1::3], [], events[2::3])
    source_dir = hospital.write(tmp_path / "all", chartevents=events)
    scores_df = read_current_scores(lake.table(LIVE_SOFA)).drop("score_category")
    assert_matches_sql(scores_df, source_dir, HOURLY_SOFA)


def test_emits_one_shock_alert_per_distinct_reading_pair(feed, lake):
    feed(
        detectors.start_shock_alerts,
        [
            make_event("heart_rate", 0, 120),
            make_event("sbp", 1, 60),
            make_event("sbp", 0, 60, patient=2),
        ],
        [
            make_event("sbp", 0, 120),
            make_event("sbp", 0, 120),
            make_event("sbp", 0, 121),
        ],
        [make_event("heart_rate", 0, 120), make_event("sbp", 0, 80)],
    )
    alerts_df = lake.table(detectors.SHOCK_ALERTS).read()
    assert_rows(alerts_df, [(1, at(0), 120, 120, 1), (1, at(0), 120, 80, 1.5)])


def test_late_events_extend_and_merge_ventilation_episodes(feed, lake):
    feed(
        detectors.start_ventilation_episodes,
        [
            *(make_event("vent_mode", hour, 0) for hour in (0, 24, 24, 36.5)),
            make_event("vent_mode", 0, 1, 2),
        ],
        [make_event("vent_status", -3, 1), make_event("vent_status", 30, 0)],
        [make_event("vent_status", 12, 1)],
    )
    assert_rows(
        lake.table(detectors.VENTILATION_EPISODES).read(),
        [(1, at(-3), at(24), 5), (1, at(36.5), at(36.5), 1), (2, at(0), at(0), 1)],
    )


@pytest.mark.parametrize(
    ("start_stream", "spec"),
    [
        (boards.start_sofa_hourly, LIVE_SOFA),
        (boards.start_latest_values, boards.LATEST_VALUES),
        (detectors.start_ventilation_episodes, detectors.VENTILATION_EPISODES),
    ],
)
def test_single_patient_batch_skips_unrelated_files(
    spark, lake, empty_dir, tmp_path, start_stream, spec
):
    def run_batch(filename, patients, hours):
        concepts = ("sbp", "vent_mode")
        events = [
            make_event(c, hour, 100, p)
            for c in concepts
            for p in patients
            for hour in hours
        ]
        hospital.write_table(tmp_path / "feed" / filename, "chartevents", events)
        events_df = read_event_stream(spark, str(tmp_path / "feed"), "chartevents")
        start_stream(
            events_df, Sources(spark, empty_dir).vocabulary, lake
        ).awaitTermination()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(feeds, "BATCHES_PER_COMPACTION", 32)
        run_batch("history.parquet", range(200), range(0, 9000, 900))
        files = list(Path(lake.table(spec).live_folders()[0]).glob("*/*.parquet"))
        unrelated_files = [
            f for f in files if 7 not in pq.read_table(f)["subject_id"].to_pylist()
        ]
        for file in unrelated_files:
            file.write_text("made-up junk that fails any scan")
        run_batch("late.parquet", [7], [1, 9000])
    assert (
        len(unrelated_files) > 0.9 * len(files) and lake.table(spec).last_change() == 2
    )


def test_csv_stream_skips_rows_preloaded_in_bronze(
    spark, lake, tmp_path, run_with_a_crash
):
    sources = Sources(
        spark, hospital.write(tmp_path / "in", chartevents=[make_event("sbp", 1, 100)])
    )
    bronze_table = lake.table(BRONZE)
    feed_dir = tmp_path / "feed"
    load_bronze(bronze_table, validate_sources(sources))

    def make_line(hour, value, unit=""):
        return f"1,,,{at(hour)},,{ITEM_IDS['sbp']},,{value},{unit}\n"

    def start_query():
        lines_df = read_line_stream(spark, str(feed_dir), 1)
        return landing.start_csv_to_bronze(
            lines_df, sources.dictionary("d_items"), lake
        )

    # Synthetic CSV data, including one truncated line.
    feed_dir.mkdir()
    (feed_dir / "a.csv").write_text(
        f"{HEADER}\n{make_line(1, 105)}{make_line(2, 110)}1,,,2024-03\n"
    )
    run_with_a_crash(start_query)
    second_csv = f"{HEADER}\n{make_line(2, 110)}{make_line(3, 1, 'u' * 51)}"
    (feed_dir / "b.csv.gz").write_bytes(gzip.compress(second_csv.encode()))
    start_query().awaitTermination()

    assert values(bronze_table.read(), "valuenum", "id") == [100, 110, 110]
    assert_rows(
        bronze_table.quarantined().select("reject_reason", "raw_line"),
        [("wrong number of fields", "1,,,2024-03"), ("unit too long", None)],
    )
