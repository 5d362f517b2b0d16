"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from wardlake.session import rebind_to_session, with_small_splits
from wardlake.sources.csv_files import with_file_metadata
from wardlake.sources.hospital import SCHEMAS
from wardlake.sources.table import BatchMarker, Table

FILES_PER_BATCH = 1_000
BATCHES_PER_COMPACTION = 32


def read_event_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files under ``folder`` using the schema of the source ``table``."""
    reader = _create_stream_reader(with_small_splits(spark), files_per_batch)
    return rebind_to_session(spark, reader.schema(SCHEMAS[table]).parquet(folder))


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from the plain or gzipped text files under ``folder``."""
    return with_file_metadata(
        _create_stream_reader(spark, files_per_batch).text(folder)
    )


def start_stream(
    rows: DataFrame,
    name: str,
    tables: Sequence[Table],
    write_batch: Callable[[DataFrame, BatchMarker], None],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes each micro-batch of ``rows`` to ``tables`` via ``write_batch``.

    The query resumes from the checkpoint for ``name``. With a trigger interval ``every``, such as
    ``'1 minute'``, it keeps running; otherwise it processes the available data and stops. To limit
    small files, compaction is tiered: every 32 batches are compacted into one write, every 32 of
    those into one again, and so on.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, BatchMarker(name, batch_id))
        versions_to_compact = 1
        while (batch_id + 1) % (versions_to_compact * BATCHES_PER_COMPACTION) == 0:
            versions_to_compact *= BATCHES_PER_COMPACTION
        if versions_to_compact > 1:
            for table in tables:
                table.compact(recent=versions_to_compact)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        rows.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", tables[0].checkpoint_path(name))
        .trigger(**trigger)
        .start()
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a recursive file stream reader with an effectively unlimited ``maxFileAge``.

    By default, Spark ignores files that are more than a week older than the newest one.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )
