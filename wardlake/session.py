"""Spark session helpers and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# An event takes about 6 bytes on disk and 250 in a sort or hash table, so Spark's default 128 MB
# split would need gigabytes of memory.
BYTES_PER_TASK = 8 << 20
_FILES_PER_TASK = 16
_MIN_BYTES_PER_ROW = 4
_SHUFFLE_EXPANSION_FACTOR = 4
_UNKNOWN_SIZE = 2**63 - 1

Result = TypeVar("Result")

# Performance tuning only: no job depends on these for correctness.
_TUNING_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # An event compresses to a few bytes, so even a small file or partition is worth its own task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Keep per-item sketches in a hash table instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Micro-batches and repeated model fits reuse the same plans, and there are over a hundred.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression is slow for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for these jobs. Under ``spark-submit``, leave ``master`` unset."""
    builder = SparkSession.builder.appName("wardlake").config(
        map={**_TUNING_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` without affecting other threads or streams."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Bind the resolved plan of ``rows`` to ``spark`` so later operations use its config."""
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, rows._jdf.logicalPlan()), spark
    )


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with input splits capped at ``BYTES_PER_TASK``, or one row group.

    A scan keeps these splits when ``rebind_to_session`` binds it to another session.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": BYTES_PER_TASK,
        "spark.sql.files.openCostInBytes": BYTES_PER_TASK // _FILES_PER_TASK,
    }
    return clone_session(spark, _cap_size_settings(spark, limits))


def read_compressed_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet files of highly compressed rows, such as events, in small splits."""
    reader = with_small_splits(spark).read.schema(schema).options(**options)
    return rebind_to_session(spark, reader.parquet(*paths))


def get_splittable_parquet_options() -> dict[str, str]:
    """Return options for writing Parquet files that ``read_compressed_parquet`` can split."""
    return {"compression": "zstd", "parquet.block.size": str(BYTES_PER_TASK)}


def scale_shuffle_partitions(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with the shuffle partition count scaled to the input size.

    AQE coalesces the partitions up to ``BYTES_PER_TASK``. The caller's config is unchanged.
    """
    spark = rows.sparkSession
    input_bytes = _estimate_input_bytes(rows)
    if input_bytes <= BYTES_PER_TASK:
        return rows
    limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": BYTES_PER_TASK,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": BYTES_PER_TASK // 8,
    }
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    configured_partitions = int(
        spark.conf.get(config_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        configured_partitions, _SHUFFLE_EXPANSION_FACTOR * input_bytes // BYTES_PER_TASK
    )
    settings = {**_cap_size_settings(spark, limits), config_key: str(num_partitions)}
    return rebind_to_session(clone_session(spark, settings), rows)


@contextmanager
def active(spark: SparkSession) -> Iterator[None]:
    """Temporarily make ``spark`` this thread's active session so new expressions use its config."""
    session_class = spark._jvm.org.apache.spark.sql.classic.SparkSession
    previous_session = session_class.active()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        session_class.setActiveSession(previous_session)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, shared by all executors.

    ``spark.checkpoint.dir`` is optional only in local mode, which falls back to a temp directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wardlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def store(
    rows: DataFrame, path: str | None = None, rows_per_file: int = 0
) -> DataFrame:
    """Materialize ``rows`` as Parquet, enabling column pruning and accurate size statistics.

    Column names must be simple and unique. ``path`` must not exist; it defaults to a scratch path.
    """
    spark = rows.sparkSession
    path = path or make_scratch_path(spark, "rows")
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def store_dense(rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Like ``store``, but compute and read back highly compressed rows in small partitions."""
    spark = rows.sparkSession
    path = make_scratch_path(spark, "rows")
    writer = scale_shuffle_partitions(rows).write.options(
        **get_splittable_parquet_options()
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return read_compressed_parquet(spark, rows.schema, path)


def split_oversized_partitions(
    rows: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Rewrite ``required_columns`` to small files if a partition is too big, else return ``rows``.

    Spark cannot split a Parquet row group, and an aggregation and its shuffle hold the task's
    entire input in memory. Counting and rewriting the rows does not buffer them.
    """
    if _estimate_input_bytes(rows) <= BYTES_PER_TASK:
        return rows
    max_rows = BYTES_PER_TASK // _MIN_BYTES_PER_ROW
    partition_counts_df = (
        rows.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    if partition_counts_df.where(F.col("count") > max_rows).isEmpty():
        return rows
    return store_dense(rows.select(*required_columns), max_rows // _FILES_PER_TASK)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a block that runs several actions on them.

    Use this for rows that come straight from a scan. After a shuffle, use ``materialize``: caching
    would preserve every shuffle partition, however small, and each would become an output file.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent ``steps`` in a thread pool to make use of idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _cap_size_settings(
    spark: SparkSession, limits: Mapping[str, int]
) -> dict[str, str]:
    """Return the session's byte-size settings, capped at ``limits``."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        key: str(min(parse_bytes(spark.conf.get(key)), limit))
        for key, limit in limits.items()
    }


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the input size of ``rows`` from plan statistics, without running a job."""
    leaves = rows._jdf.logicalPlan().collectLeaves()
    total_bytes = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        size = int(str(leaf.stats().sizeInBytes()))
        if leaf.nodeName() == "LogicalRDD":
            # Micro-batch and checkpoint sizes are estimates, which joins can inflate without bound.
            size = min(size, leaf.rdd().getNumPartitions() * BYTES_PER_TASK)
        if size < _UNKNOWN_SIZE:
            total_bytes += size
    return total_bytes
