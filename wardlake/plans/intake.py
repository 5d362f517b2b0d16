"""Ingestion jobs: load CSV files, parse numeric strings and merge corrections to earlier records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.columns import quoted
from wardlake.functions.numbers import finite_or_null, parse_decimal
from wardlake.operators.merge import incoming, raise_rejection_error, stored
from wardlake.plans.readings import read_measurement_events
from wardlake.sources.csv_files import parse_records, read_lines
from wardlake.sources.hospital import REQUIRED_COLUMNS, SCHEMAS, Sources, column_types
from wardlake.sources.lake import Lake
from wardlake.sources.table import REJECT_REASON, BatchMarker, Table, TableSpec

CURRENT_CHART = TableSpec(
    "bronze.current_chart_values",
    """subject_id bigint, charttime timestamp_ntz, itemid bigint, storetime timestamp_ntz,
    valuenum double, versions bigint""",
    key=("subject_id", "charttime", "itemid"),
    time="charttime",
)


def import_csv(
    lake: Lake,
    input_dir: str,
    table_name: str = "chartevents",
    *,
    header: Sequence[str] | None = None,
    strict: bool = False,
) -> Table:
    """Load plain and gzipped CSV files from ``input_dir`` into the typed table ``source.<table_name>``.

    Each file is parsed using its own header. If the files omit some of the table's columns,
    ``header`` must list the columns present, and the missing ones are set to null. Invalid records
    are quarantined with their file name and rejection reason.

    With ``strict``, the first invalid record fails the load instead, and nothing is published. A
    rerun overwrites the table.
    """
    col_types = column_types(table_name)
    header = header or list(col_types)
    schema_ddl = ", ".join(
        f"{quoted(name)} {col_types.get(name, 'string')}" for name in header
    )
    records = parse_records(
        read_lines(lake.spark, input_dir), schema_ddl, REQUIRED_COLUMNS[table_name]
    ).withColumns({name: F.lit(None) for name in col_types if name not in header})
    if strict:
        error_message = F.concat_ws(" in ", REJECT_REASON, "file_name")
        records = records.withColumn(
            REJECT_REASON,
            F.when(
                F.isnotnull(REJECT_REASON), raise_rejection_error(error_message)
            ).cast("string"),
        )
    table = lake.table(
        TableSpec(f"source.{table_name}", SCHEMAS[table_name], quarantine=True)
    )
    table.replace(records)
    return table


def merge_corrections(target: Table, events: DataFrame, batch_id: str) -> None:
    """Upsert a batch of bedside ``events`` into the ``target`` table of current values.

    For each patient, timestamp and item, keep the record with the latest ``storetime``, breaking
    ties by the largest ``valuenum``. Nulls sort lowest. ``versions`` counts all records received
    for the key. Batches may arrive in any order, and an already merged ``batch_id`` is skipped.
    """
    version = F.struct("storetime", finite_or_null("valuenum").alias("valuenum"))
    latest_df = (
        events.groupBy(*target.spec.key)
        .agg(F.max(version).alias("winner"), F.count("*").alias("versions"))
        .select(*target.spec.key, "winner.*", "versions")
    )
    latest_version = F.greatest(
        *(
            F.struct(
                side("storetime").alias("storetime"), side("valuenum").alias("valuenum")
            )
            for side in (stored, incoming)
        )
    )
    update_exprs = {
        "storetime": latest_version["storetime"],
        "valuenum": latest_version["valuenum"],
        "versions": stored("versions") + incoming("versions"),
    }
    target.accumulate(latest_df, update_exprs, BatchMarker(batch_id))


def coerce_value_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each event's ``value`` string as a number to recover missing numeric values.

    ``outcome`` is ``not_numeric`` if parsing fails, ``recovered`` if there is no finite
    ``valuenum``, and otherwise ``agrees`` or ``differs`` depending on whether the two match.
    Malformed strings never fail the job.
    """
    events = read_measurement_events(Sources(spark, source_dir))
    parsed_value = F.col("parsed")
    stored_value = finite_or_null("valuenum")
    outcome = (
        F.when(parsed_value.isNull(), "not_numeric")
        .when(stored_value.isNull(), "recovered")
        .when(parsed_value == stored_value, "agrees")
        .otherwise("differs")
    )
    return events.withColumn("parsed", parse_decimal(F.trim("value"))).select(
        "source_table",
        "subject_id",
        "charttime",
        "itemid",
        parsed_value,
        outcome.alias("outcome"),
    )
