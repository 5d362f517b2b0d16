"""Test the physical plan properties that jobs rely on for large and skewed data."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.hospital import ITEM_IDS
from tests.rows import assert_rows
from wardlake import Sources
from wardlake.clinical import bedside, organ_failure, stays
from wardlake.operators.frames import union_all
from wardlake.operators.lookup import Lookup
from wardlake.plans import gap_filling, scoring, silver, sofa
from wardlake.plans.bronze import (
    BRONZE,
    EXTRACT_SPECS,
    load_bronze,
    validate_events,
    validate_sources,
    filter_new_rows,
)
from wardlake.reports import layer_checks, methods, score_checks
from wardlake.session import materialize, get_checkpoint_dir


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )


@pytest.mark.parametrize(
    "job",
    [
        bedside.drug_pressure_response,
        bedside.hypotension_episodes,
        bedside.pf_ratio_asof,
        gap_filling.impute_global_stat,
        gap_filling.impute_last,
        methods.score_density,
        organ_failure.sofa_daily_full,
        score_checks.audit_high_scores,
        scoring.score_valid_range,
        stays.labs_to_stays,
        stays.mortality_by_risk,
    ],
)
def test_plan_has_no_cartesian_products_nested_loop_joins_or_python_udfs(
    spark, odd_dir, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", get_physical_plan(job(spark, odd_dir))
    )


def test_silver_needs_no_shuffle(spark, odd_dir):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        silver.silver_clean(spark, odd_dir)
    )


def test_hourly_scores_prune_columns_and_aggregate_before_patient_shuffle(
    spark, odd_dir
):
    plan = get_physical_plan(sofa.compute_hourly_scores(Sources(spark, odd_dir)))
    scans = re.findall(r"PushedFilters: (.*), ReadSchema: struct<(.*)>", plan)
    assert len(scans) == 2
    assert all(
        "In(itemid" in filters and schema.count(":") == 4 for filters, schema in scans
    )

    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    assert shuffle_keys == [
        "subject_id",
        "subject_id, time_window",
        "subject_id, charttime",
    ]


def test_first_rows_per_item_applies_group_limit_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(layer_checks.first_rows_per_item(spark, odd_dir))
    assert re.search("WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize(("limit", "broadcast"), [(3, True), (2, False)])
def test_lookup_is_broadcast_only_within_row_limit(spark, limit, broadcast):
    lookup = Lookup.load(
        spark.range(3).withColumn("twice", F.col("id") * 2), "id", limit
    )
    matched_df = lookup.match(spark.range(2, 4))
    annotated_df = lookup.annotate(spark.range(2, 4))
    assert [
        "Broadcast" in get_physical_plan(df) for df in (matched_df, annotated_df)
    ] == [broadcast] * 2
    assert_rows(lookup.keep(spark.range(2, 4)), [(2,)])
    assert_rows(matched_df, [(2, 4)])
    assert_rows(annotated_df, [(2, 4), (3, None)])


def test_assign_to_stays_is_not_quadratic_in_open_stays_per_patient(spark):
    num_stays = 100_000
    events_df = spark.range(num_stays).selectExpr(
        "id",
        "1L AS subject_id",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 MINUTE AS charttime",
    )
    open_stays_df = events_df.selectExpr(
        "id AS stay_id",
        "subject_id",
        "charttime AS intime",
        "CAST(NULL AS timestamp_ntz) AS outtime",
    )
    assigned_df = stays.assign_to_stays(events_df, open_stays_df)
    assert (
        assigned_df.where("stay_id = id AND matching_stays = id + 1").count()
        == num_stays
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_path = (
        materialize(spark.range(3))._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    assert get_checkpoint_dir(spark) in checkpoint_path


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_reload_joins_each_source_only_to_its_own_existing_keys(spark, lake, odd_dir):
    bronze = lake.table(BRONZE)
    validated_df = validate_sources(Sources(spark, odd_dir))
    load_bronze(bronze, validated_df)
    plan = re.sub(
        r"#\d+L?", "", get_physical_plan(filter_new_rows(bronze, validated_df))
    )
    assert re.findall(r"EqualTo\(source_table,(\w+)\)", plan) == list(EXTRACT_SPECS)
    assert plan.count("SortMergeJoin [charttime, subject_id, itemid]") == len(
        EXTRACT_SPECS
    )


def test_reload_uses_skew_join_for_hot_key(spark, lake, empty_dir, settings):
    sources = Sources(spark, empty_dir)
    bronze = lake.table(BRONZE)
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS subject_id",
        "TIMESTAMP_NTZ '2024-01-01' AS charttime",
        f"{ITEM_IDS['sbp']}L AS itemid",
        "md5(string(id)) AS value",
    )
    events_df = materialize(union_all([sources.table("chartevents"), skewed_df]))
    validated_df = validate_events(
        events_df, "chartevents", sources.dictionary("d_items")
    )
    load_bronze(bronze, validated_df)

    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    new_rows_df = filter_new_rows(bronze, validated_df)
    assert new_rows_df.collect() == []
    assert "skew=true" in get_physical_plan(new_rows_df)
    assert re.search(
        "PartitionFilters: .*lake_month.*GreaterThanOrEqual.charttime",
        get_physical_plan(new_rows_df),
    )
