"""Incremental exact deduplication of documents with Structured Streaming.

State is stored on disk in RocksDB and never expires. It maps each text digest to the id and locator
(file path and row index) of the first document with that digest, the ``owner``. Texts are not
stored in the state. When a digest matches, both texts are fetched by locator and compared in full,
so a hash collision cannot drop a document.

A streaming aggregation maintains the state, so duplicates are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.llm.workspace import Workspace
from wardlake.session import clone_session, store
from wardlake.sources.lake import Lake
from wardlake.sources.table import BatchMarker, TableSpec
from wardlake.streaming.feeds import start_stream

DEDUP_RESULTS_TABLE = TableSpec("corpus.duplicate_verdicts")
BATCH_BYTES_PER_CORE = 64 * 1024 * 1024
MAX_BROADCAST_LOCATORS = 200_000

_DOCUMENT_SCHEMA = "doc_id long, text string"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise every partition preallocates megabytes of disk, regardless of its state size.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def start_deduplication(
    lake: Lake,
    source_path: str,
    trigger_interval: str | None = None,
    batch_bytes: int | None = None,
    digest_bytes: int = 16,
) -> StreamingQuery:
    """Start a stream that records in ``DEDUP_RESULTS_TABLE``, exactly once per document, whether it
    duplicates an earlier one.

    ``source_path`` is a directory or glob of Parquet files with ``doc_id`` and ``text``; other
    columns are ignored. The files must stay in place because locators reference them. Texts are
    compared after collapsing each run of ASCII whitespace to one space; null is treated as empty.
    Within a batch, documents are ordered by id, nulls last. Identical rows count as duplicates.

    Without ``trigger_interval``, the stream processes the available files and stops; a restart
    resumes from its state. Each batch reads about ``batch_bytes``, which defaults to
    ``BATCH_BYTES_PER_CORE`` per core. The state key is the first ``digest_bytes`` bytes of the
    SHA-256 digest; its length affects cost but not results.
    """
    spark = clone_session(lake.spark, _ROCKSDB_STATE_CONFIG)
    results_table = Lake(spark, lake.root).table(DEDUP_RESULTS_TABLE)
    batch_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    new_docs = (
        spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
        .schema(_DOCUMENT_SCHEMA)
        .parquet(source_path)
        .select(
            F.struct("doc_id", _row_locator()).alias("document"),
            F.sha2(_normalize_whitespace(F.col("text")), 256).alias("text_sha256"),
        )
        .withColumn("digest", F.unhex(F.substring("text_sha256", 1, 2 * digest_bytes)))
    )
    # Order by the batch timestamp so a later document never replaces the first one seen.
    first_seen = new_docs.withColumn("arrived", F.current_timestamp()).groupBy("digest")
    first_seen = first_seen.agg(_first_document(F.col("arrived")).alias("owner"))

    def write_batch(batch: DataFrame, marker: BatchMarker) -> None:
        with Workspace(batch.sparkSession) as workspace:
            batch = workspace.store(batch)
            prior_results = results_table.read() if results_table.exists() else None
            results_table.append(
                _resolve_originals(batch, prior_results, source_path, workspace), marker
            )

    stream = new_docs.unionByName(first_seen, allowMissingColumns=True)
    return start_stream(
        stream,
        "deduplication",
        [results_table],
        write_batch,
        trigger_interval,
        mode="update",
    )


def duplicate_groups(lake: Lake) -> DataFrame:
    """Map every processed document to the smallest id in its duplicate group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, independent of
    arrival order. Exactly one row per group is marked ``kept``, even among identical rows.
    """
    table = lake.table(DEDUP_RESULTS_TABLE)
    if not table.exists():
        schema = "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string"
        return lake.spark.createDataFrame([], schema)
    results = table.read()
    groups = results.groupBy("original").agg(
        _first_document().alias("keeper"), F.count("*").alias("size")
    )
    canonical_doc = F.coalesce("keeper", "document")
    return results.join(store(groups.where("size > 1")), "original", "left").select(
        "document.doc_id",
        canonical_doc["doc_id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (canonical_doc == F.col("document")).alias("kept"),
        "text_sha256",
    )


def _resolve_originals(
    batch: DataFrame,
    prior_results: DataFrame | None,
    source_path: str,
    workspace: Workspace,
) -> DataFrame:
    """Map each new ``document`` to the ``original`` with the same text, which may be itself."""
    first_seen = batch.where("document IS NULL").select("digest", "owner")
    new_docs = batch.where("document IS NOT NULL").drop("owner")
    new_docs = workspace.store(new_docs.join(first_seen, "digest").drop("digest"))
    digest_matches = new_docs.where("document != owner")
    texts = workspace.store(
        _fetch_texts(
            source_path,
            digest_matches.select(F.explode(F.array("document", "owner"))),
            workspace,
        )
    )
    collisions = workspace.store(
        digest_matches.join(texts, "document")
        .join(texts.toDF("owner", "owner_text"), "owner")
        .where("text != owner_text")
        .select("document", "text")
    )
    if collisions.isEmpty():
        resolved = new_docs.withColumn("twin", F.when(F.lit(False), F.col("owner")))
    else:
        resolved = new_docs.join(
            _resolve_hash_collisions(collisions, prior_results, source_path, workspace),
            "document",
            "left",
        )
    original = F.coalesce("twin", "owner")
    return resolved.select(
        "document",
        "text_sha256",
        original.alias("original"),
        (original != F.col("document")).alias("is_duplicate"),
        F.isnotnull("twin").alias("collided"),
    )


def _resolve_hash_collisions(
    collisions: DataFrame,
    prior_results: DataFrame | None,
    source_path: str,
    workspace: Workspace,
) -> DataFrame:
    """Map each document with a digest collision to the first document with the same text."""
    candidates = collisions.withColumn("is_new", F.lit(True))
    if prior_results is not None:
        originals = prior_results.where("collided AND NOT is_duplicate").select(
            "document"
        )
        original_texts = _fetch_texts(source_path, originals, workspace)
        candidates = candidates.union(original_texts.withColumn("is_new", F.lit(False)))
    first_by_text = workspace.store(
        candidates.groupBy("text").agg(_first_document(F.col("is_new")).alias("twin"))
    )
    return collisions.join(first_by_text, "text").drop("text")


def _fetch_texts(
    source_path: str, doc_keys: DataFrame, workspace: Workspace
) -> DataFrame:
    """Fetch the normalized ``text`` for ``doc_keys``, reading only the files they reference."""
    doc_keys = workspace.store(doc_keys.toDF("document").distinct())
    counts_by_file = dict(doc_keys.groupBy("document.locator.file").count().collect())
    if sum(counts_by_file.values()) <= MAX_BROADCAST_LOCATORS:
        doc_keys = F.broadcast(doc_keys)
    source_docs = workspace.spark.read.schema(_DOCUMENT_SCHEMA).parquet(source_path)
    rows = source_docs.where(F.col("_metadata.file_path").isin(*counts_by_file)).select(
        _row_locator(), "text"
    )
    matched = rows.join(doc_keys, F.col("locator") == F.col("document.locator"))
    return matched.select(
        "document", _normalize_whitespace(F.col("text")).alias("text")
    )


def _first_document(*leading_sort_cols: Column) -> Column:
    return F.min(F.struct(*leading_sort_cols, F.isnull("document.doc_id"), "document"))[
        "document"
    ]


def _row_locator() -> Column:
    return F.expr(
        "(_metadata.file_path AS file, _metadata.row_index AS row) AS locator"
    )


def _normalize_whitespace(text: Column) -> Column:
    # The pattern skips single spaces, which are the common case and need no replacement.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
