"""Test loads, corrections and resumed runs for the persisted lake layers."""

import math

import pyarrow.parquet as pq
import pytest

from tests import hospital
from tests.hospital import FAHRENHEIT_ITEM, ITEM_IDS, make_event
from tests.rows import assert_rows, at, values
from wardlake import Selection, Sources
from wardlake.operators.report import UnusableSetting
from wardlake.plans.bronze import BRONZE, load_bronze, validate_sources
from wardlake.plans.intake import CURRENT_CHART, merge_corrections
from wardlake.plans.silver import SILVER, build_silver_from_sources
from wardlake.sources.selection import Concept


@pytest.fixture
def deliver(spark, tmp_path_factory):
    return lambda **tables: Sources(
        spark, hospital.write(tmp_path_factory.mktemp("in"), **tables)
    )


def test_bronze_keeps_duplicates_within_load_and_skips_existing_keys(lake, deliver):
    bronze = lake.table(BRONZE)
    initial_events = [make_event("sbp", 1, 100), make_event("sbp", 1, 100)]
    load_bronze(bronze, validate_sources(deliver(chartevents=initial_events)))
    next_batch = deliver(
        chartevents=[make_event("sbp", 1, 105), make_event("sbp", 0, 90)],
        labevents=initial_events[:1],
    )
    load_bronze(bronze, validate_sources(next_batch))

    assert_rows(
        bronze.read(lineage=True).select("source_table", "valuenum", "load_no"),
        [("chartevents", 100, 1)] * 2 + [("chartevents", 90, 2), ("labevents", 100, 2)],
    )


def test_rejected_row_is_quarantined_once_and_does_not_block_correction(lake, deliver):
    bronze = lake.table(BRONZE)
    invalid_events = [
        make_event("sodium", 1, 140, valueuom="u" * 51),
        make_event("sodium", 2, 141, charttime=None),
    ]
    for batch in (
        invalid_events,
        [*invalid_events, make_event("sodium", 1, 140, valueuom="u" * 50)],
    ):
        load_bronze(bronze, validate_sources(deliver(labevents=batch)))

    reasons = values(bronze.quarantined(), "reject_reason", "valuenum")
    assert reasons == ["unit too long", "missing charttime"]
    assert values(bronze.read(), "valuenum") == [140]


def test_each_rejected_row_is_quarantined_once_across_loads(lake, deliver):
    bronze = lake.table(BRONZE)
    event_a, event_b = (
        make_event("sodium", 0, value, charttime=None) for value in (140, 141)
    )
    for batch in (
        [event_a],
        [event_a],
        [event_a, event_a, event_b],
        [event_a, event_a, event_b],
    ):
        load_bronze(bronze, validate_sources(deliver(labevents=batch), ["labevents"]))
    assert_rows(
        bronze.quarantined().select("valuenum", "load_no"),
        [(140, 1), (140, 2), (141, 2)],
    )


def test_silver_converts_only_exact_fahrenheit_matches_and_uses_inclusive_limits(
    deliver,
):
    events = [
        make_event("temperature", 0, 104, itemid=FAHRENHEIT_ITEM, valueuom="°F"),
        make_event("temperature", 0, 104, itemid=FAHRENHEIT_ITEM, valueuom="°f"),
        make_event("temperature", 0, 104, valueuom="°F"),
        *(make_event("sbp", 0, value) for value in (49, 50, 250, 251, math.nan)),
        make_event("dopamine", 0, 9999),
    ]
    assert_rows(
        build_silver_from_sources(deliver(chartevents=events)).select(
            "value", "unit", "is_outlier"
        ),
        [(40, "°C", False), (104, "°f", True), (104, "°F", True), (9999, None, False)]
        + [(49, None, True), (50, None, False), (250, None, False), (251, None, True)],
    )


@pytest.mark.parametrize(
    ("second", "fault"),
    [
        (Concept(2, "b", [7]), "mapped twice"),
        (Concept(1, "a", [8], (0, 2)), "limits twice"),
    ],
)
def test_selection_with_conflicting_concepts_raises(second, fault):
    with pytest.raises(UnusableSetting, match=fault):
        Selection({}, [Concept(1, "a", [7], (0, 1)), second])


@pytest.mark.parametrize("order", ["abb", "bab"])
def test_merge_corrections_is_independent_of_batch_order(lake, deliver, order):
    batches = {
        "a": [
            make_event("sbp", 0, 100, storetime=at(1)),
            make_event("dbp", 0, 60, storetime=at(1)),
        ]
        * 2,
        "b": [
            make_event("sbp", 0, math.nan, storetime=at(2)),
            make_event("dbp", 0, 70, storetime=at(1)),
            make_event("dbp", 0, 99, storetime=None),
        ],
    }
    current_chart = lake.table(CURRENT_CHART)
    for batch_id in order:
        merge_corrections(
            current_chart,
            deliver(chartevents=batches[batch_id]).table("chartevents"),
            batch_id,
        )
    assert_rows(
        current_chart.read(),
        [
            (1, at(0), ITEM_IDS["sbp"], at(2), None, 3),
            (1, at(0), ITEM_IDS["dbp"], at(1), 70, 4),
        ],
    )
