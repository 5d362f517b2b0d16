"""Bronze layer: allow-listed events from all four source tables in one labelled long table."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.columns import first_matching_condition
from wardlake.functions.numbers import finite_or_null
from wardlake.functions.times import to_calendar_date
from wardlake.operators.frames import never_broadcast, union_all
from wardlake.operators.lookup import Lookup
from wardlake.operators.sieve import BitmapFilter, hash_slot
from wardlake.sources.hospital import Sources
from wardlake.sources.lake import Lake
from wardlake.sources.table import REJECT_REASON, BatchMarker, Table, TableSpec

MAX_LABEL_LENGTH, MAX_UNIT_LENGTH = 255, 50
LOADER = "loader"

# charttime comes first so that joining on this key leaves new rows sorted by time for the write.
EVENT_KEY = ("charttime", "subject_id", "itemid")

BRONZE = TableSpec(
    "bronze.clinical_parameters",
    f"""subject_id bigint, hadm_id bigint, stay_id bigint, charttime timestamp_ntz,
    storetime timestamp_ntz, itemid bigint, parameter_name string, value string, valuenum double,
    valueuom string, warning boolean, error boolean, source_table string, {LOADER} string""",
    required=(*EVENT_KEY, "source_table", "parameter_name"),
    time="charttime",
    row_ids=True,
    quarantine=True,
    in_arrival_order=True,
)

# Reject reasons and their SQL predicates, for a single conformed event or all events of an item.
_EVENT_REJECT_RULES = {
    "missing subject_id": "subject_id IS NULL",
    "missing charttime": "charttime IS NULL",
    "unit too long": f"length(valueuom) > {MAX_UNIT_LENGTH}",
}
_LABEL_REJECT_RULES = {
    "missing label": "label IS NULL",
    "label too long": f"length(label) > {MAX_LABEL_LENGTH}",
}
REJECT_RULES = _EVENT_REJECT_RULES | _LABEL_REJECT_RULES


@dataclass(frozen=True)
class ExtractSpec:
    """Mapping from a source table to the bronze schema.

    ``columns`` holds Spark SQL expressions for bronze columns the source lacks or names differently.
    ``typed`` marks sources with manually entered text; the rest cast their numeric value to string.
    """

    dictionary: str
    columns: Mapping[str, str] = field(default_factory=dict)
    typed: bool = True


EXTRACT_SPECS = {
    "chartevents": ExtractSpec("d_items"),
    "labevents": ExtractSpec(
        "d_labitems", {"stay_id": "CAST(NULL AS bigint)", "error": "flag = 'abnormal'"}
    ),
    "inputevents": ExtractSpec(
        "d_items",
        {
            "charttime": "starttime",
            "storetime": "CAST(NULL AS timestamp_ntz)",
            "valuenum": "amount",
            "valueuom": "amountuom",
            "error": "statusdescription = 'Rewritten'",
        },
        typed=False,
    ),
    "outputevents": ExtractSpec("d_items", {"valuenum": "value"}, typed=False),
}


def conform_to_bronze_schema(events_df: DataFrame, source_table: str) -> DataFrame:
    """Map the events of a source table to the bronze schema, without the item label."""
    spec = EXTRACT_SPECS[source_table]
    numeric_value = finite_or_null(F.expr(spec.columns.get("valuenum", "valuenum")))
    mapped_columns = (
        "subject_id",
        "hadm_id",
        "stay_id",
        "charttime",
        "storetime",
        "itemid",
        "valueuom",
    )
    return events_df.select(
        *(
            F.expr(f"{spec.columns.get(name, name)} AS {name}")
            for name in mapped_columns
        ),
        "value" if spec.typed else numeric_value.cast("string").alias("value"),
        numeric_value.alias("valuenum"),
        F.expr("false AS warning"),
        F.expr(f"{spec.columns.get('error', 'false')} AS error"),
        F.expr(f"'{source_table}' AS source_table"),
    )


def validate_events(
    events_df: DataFrame, source_table: str, item_lookup: Lookup
) -> DataFrame:
    """Return the allow-listed events as bronze rows, with a ``reject_reason`` for invalid ones."""
    conformed_df = conform_to_bronze_schema(events_df, source_table)
    allowlisted_df = item_lookup.where(F.col("in_extract")).match(conformed_df)
    return allowlisted_df.select(
        *conformed_df.columns,
        F.col("label").alias("parameter_name"),
        first_matching_condition(REJECT_RULES).alias(REJECT_REASON),
    )


def validate_sources(
    sources: Sources, tables: Collection[str] = EXTRACT_SPECS
) -> DataFrame:
    """Validate and union the events of the source ``tables`` without deduplicating them."""
    sources.check(*tables, *{EXTRACT_SPECS[name].dictionary for name in tables})
    return union_all(
        validate_events(
            sources.table(name),
            name,
            sources.dictionary(EXTRACT_SPECS[name].dictionary),
        )
        for name in tables
    )


def read_valid_events(sources: Sources) -> DataFrame:
    """Return the rows an initial load would write to bronze, without labels or any join."""
    is_valid_item = (
        F.col("in_extract") & first_matching_condition(_LABEL_REJECT_RULES).isNull()
    )
    events_df = union_all(
        conform_to_bronze_schema(
            sources.dictionary(spec.dictionary)
            .where(is_valid_item)
            .keep(sources.table(name)),
            name,
        )
        for name, spec in EXTRACT_SPECS.items()
    )
    return events_df.where(first_matching_condition(_EVENT_REJECT_RULES).isNull())


def filter_new_rows(
    bronze: Table,
    validated_df: DataFrame,
    feed: str | None = None,
    *,
    by_day: bool = False,
) -> DataFrame:
    """Return the validated rows whose key (patient, time, item, source) is not yet in bronze.

    Duplicates within the input are kept, while duplicates or corrections of an existing key are
    dropped. Rejected rows have no reliable key, so they are compared with the quarantine as whole
    rows, respecting duplicate counts. Rows from a ``feed`` are delivered only once and are not
    deduplicated against each other, so the result does not depend on batch boundaries.

    Use ``by_day`` when most rows may already be loaded. It compares checksums per patient-day first,
    so only events from days that differ are shuffled and compared individually.
    """
    if not bronze.exists():
        return validated_df
    accepted_df, rejected_df = (
        validated_df.where(predicate(REJECT_REASON))
        for predicate in (F.isnull, F.isnotnull)
    )
    existing_df = bronze.read_period(validated_df)
    if feed:
        existing_df = existing_df.where(F.col(LOADER) != feed)
    else:
        rejected_df = rejected_df.exceptAll(
            bronze.quarantined().select(rejected_df.columns)
        )
    if by_day:
        changed_days_filter = _build_changed_days_filter(accepted_df, existing_df)
        accepted_df, existing_df = (
            changed_days_filter.keep(df, _day_slot())
            for df in (accepted_df, existing_df)
        )

    def get_new_rows_for_source(source_table: str) -> DataFrame:
        is_from_source = F.col("source_table") == source_table
        join_keys = list(EVENT_KEY)
        # distinct() collapses hot keys on the existing side. Including source_table stops it from
        # sharing the join's shuffle, so adaptive query execution can still split skewed input keys.
        existing_keys_df = (
            existing_df.where(is_from_source)
            .select(*join_keys, "source_table")
            .distinct()
        )
        return accepted_df.where(is_from_source).join(
            never_broadcast(existing_keys_df), join_keys, "left_anti"
        )

    return union_all([rejected_df, *map(get_new_rows_for_source, EXTRACT_SPECS)])


def load_bronze(
    bronze: Table, validated_df: DataFrame, batch_marker: BatchMarker | None = None
) -> None:
    """Append the validated rows that are not already stored, quarantining rejected ones."""
    if not bronze.has(batch_marker):
        new_df = filter_new_rows(bronze, validated_df, by_day=True)
        bronze.append(new_df.withColumn(LOADER, F.lit("batch")), batch_marker)


def bronze_load(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load bronze from the four event tables and return the stored rows.

    The load runs twice. The second run finds every key already stored and appends nothing; this
    idempotency makes the load safe to schedule and retry.
    """
    sources = Sources(spark, source_dir)
    bronze = Lake.at(spark, lake_dir).table(BRONZE)
    validated_df = validate_sources(sources)
    load_bronze(bronze, validated_df)
    load_bronze(bronze, validated_df)
    return bronze.read().drop(LOADER)


def _day_slot() -> Column:
    return hash_slot(
        "source_table",
        F.col("subject_id").cast("bigint"),
        to_calendar_date("charttime"),
    )


def _build_changed_days_filter(
    incoming_df: DataFrame, existing_df: DataFrame
) -> BitmapFilter:
    """Build a filter for incoming (source, patient, day) groups whose keys differ from those stored.

    A day is unchanged if both sides have the same key count and the same sum of 64-bit key hashes.
    The upper and lower 32 bits are summed separately to avoid overflow.
    """
    digest = F.xxhash64(*EVENT_KEY, "source_table").alias("digest")
    digests_df = union_all(
        df.select(_day_slot().alias("slot"), digest, F.lit(sign).alias("sign"))
        for df, sign in ((incoming_df, 1), (existing_df, -1))
    )
    checksum_terms = (
        "1",
        "shiftright(digest, 32)",
        "shiftright(shiftleft(digest, 32), 32)",
    )
    mismatch_sql = " OR ".join(f"sum(sign * {term}) != 0" for term in checksum_terms)
    days_df = digests_df.groupBy("slot").agg(
        F.expr(f"max(sign) = 1 AND ({mismatch_sql}) AS changed")
    )
    return BitmapFilter.of(days_df.where("changed"), F.col("slot"))
