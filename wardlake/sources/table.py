"""Parquet-backed tables with atomic commits through a small manifest.

Spark's built-in save modes expose partial data when a job fails, and cannot upsert. Here every
write goes to a new directory and becomes visible once a manifest referencing it is committed::

    gold/clinical_scores/_versions/2.json
    gold/clinical_scores/lake_write=00000001-1-5f0c.../lake_month=2024-01-01/part-....parquet
    gold/clinical_scores/lake_write=00000002-2-9ab1.../lake_month=2024-02-01/part-....parquet

Files are never modified or deleted, so readers are isolated from writes and a failed run leaves the
previous version intact. Upserts are merge-on-read: only changed rows are written, and reads select
the latest row per key. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.functions.columns import (
    null_safe_equal,
    quote_identifiers,
    column,
    is_in_ids,
    quoted,
)
from wardlake.functions.times import to_calendar_date
from wardlake.operators import merge
from wardlake.operators.frames import never_broadcast, null_safe_anti_join, union_all
from wardlake.operators.sieve import BitmapFilter, hash_slot
from wardlake.session import (
    get_splittable_parquet_options,
    scale_shuffle_partitions,
    materialize,
    rebind_to_session,
    read_compressed_parquet,
    clone_session,
    store_dense,
)
from wardlake.sources.files import Folder

ID = "id"
LOAD_NO = "load_no"
REJECT_REASON = "reject_reason"
SAVE_MODES = ("fail", "append", "replace")
MAX_BROADCAST_KEYS = 200_000
MAX_PUSHDOWN_IDS = 1_000
NUM_BUCKETS = 16
MANIFEST_GLOB = "_versions/*.json"

METADATA_COLUMNS = (
    "lake_write",
    "lake_month",
    "lake_bucket",
    "lake_rejected",
    "lake_deleted",
)
_WRITE, _MONTH, _BUCKET, _REJECTED, _DELETED = METADATA_COLUMNS
_QUARANTINE_COLUMNS = (REJECT_REASON, "file_name", "raw_line")

# Parquet v2 delta-encodes consecutive ids, which reduces the size of bronze by a third.
_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    f"parquet.enable.dictionary#{ID}": "false",
}

# Avoid a shuffle when rows are already partitioned by a subset of the join key, such as patient id.
_COPARTITIONED_JOIN_CONFIG = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class TableExistsError(RuntimeError):
    """Raised when saving to an existing table in mode ``fail``."""


class NoSuchTableError(LookupError):
    """Raised when reading a table that has never been written."""


class RefusedRowsError(ValueError):
    """Raised when a write violates a table constraint. Nothing is committed."""


class BatchMarker(NamedTuple):
    """Identifies batch ``number`` of a ``source``. A table commits each batch once, in order."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class TableSpec:
    """Schema, constraints and storage layout of a table named ``layer.name``.

    ``columns`` defines the schema; if omitted, it is inferred from the rows written. ``key`` is the
    upsert key, and a key conflict updates the ``updatable`` columns (all by default). Key and
    ``required`` columns must not be null. With ``row_ids``, each row gets a unique ``id`` and the
    ``load_no`` that first inserted it; only loads that change rows are counted. With
    ``quarantine``, rows that have a ``reject_reason`` are quarantined in the same write that stores
    the valid rows.

    Files are partitioned by the month of ``time``. A table queried by an id, such as patient id,
    can instead be ``clustered_by`` it: bucketed by its hash and sorted by its value. Rows are
    rebalanced by the partition column before a write, unless they are ``in_arrival_order`` and so
    mostly grouped already. ``file_order`` also skips the rebalance: each task sorts its rows by
    these columns and writes one file per table partition, producing more files but no shuffle.
    """

    name: str
    columns: str | None = None
    key: Sequence[str] = ()
    updatable: Sequence[str] = ()
    required: Sequence[str] = ()
    time: str | None = None
    row_ids: bool = False
    quarantine: bool = False
    clustered_by: str | None = None
    in_arrival_order: bool = False
    file_order: Sequence[str] = ()


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    spec: dict | None = None
    schema: dict | None = None
    writes: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    first_id: int = 1
    changed_in: int = 0
    replaced_in: int = 1

    def has(self, marker: BatchMarker | None) -> bool:
        return marker is not None and self.marks.get(marker.source, -1) >= marker.number


class Table:
    """A lake table. An incremental write is skipped if its ``marker`` is already committed."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        if not re.fullmatch(r"\w+\.\w+", spec.name):
            raise ValueError(
                f"{spec.name!r} is not a table name of the form layer.name"
            )
        self.spec = spec
        self._spark = spark
        self._folder = Folder(spark, f"{root}/{spec.name.replace('.', '/')}")
        self._seen = _Manifest()

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self._manifest().version > 0

    def last_change(self) -> int:
        """Return the number of the latest load that changed rows, or 0 if there is none."""
        return self._manifest().changed_in

    def last_replacement(self) -> int:
        """Return the number of the load that last overwrote the table."""
        return self._manifest().replaced_in

    def progress(self, source: str) -> int | None:
        """Return the latest committed batch number for ``source``, if any."""
        return self._manifest().marks.get(source)

    def has(self, marker: BatchMarker | None) -> bool:
        """Return whether the batch identified by ``marker`` is already committed."""
        return self._manifest().has(marker)

    def stored_spec(self) -> TableSpec | None:
        """Return the spec the table was last written with."""
        spec = self._manifest().spec
        return spec and TableSpec(**spec)

    def read(self, lineage: bool = False) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes.

        With ``lineage``, include the ``id`` and ``load_no`` columns.
        """
        rows = self._accepted(self._current(self._published()))
        return rows if lineage or not self.spec.row_ids else rows.drop(ID, LOAD_NO)

    def read_loads(self, after: int, up_to: int) -> DataFrame:
        """Return the rows appended by loads with ``after < load_no <= up_to``.

        Directories of earlier loads are pruned before file listing.
        """
        manifest = self._published()
        newer_writes = [
            name for name in manifest.writes if int(name.split("-")[-2]) > after
        ]
        rows = self._scan(manifest, newer_writes).where(
            F.col(LOAD_NO).between(after + 1, up_to)
        )
        return self._accepted(rows)

    def quarantined(self) -> DataFrame:
        """Return rejected rows with their reason and, for text input, their file and raw line."""
        manifest = self._published()
        return _drop_metadata_columns(
            self._scan(manifest, manifest.writes).where(_REJECTED)
        )

    def read_period(self, rows: DataFrame) -> DataFrame:
        """Return the appended rows within the time range that ``rows`` cover in each month."""
        return self._accepted(self._scan_around(rows, [self.spec.time])[0])

    def read_near(
        self, rows: DataFrame, on: Sequence[str], exact: bool = False
    ) -> DataFrame:
        """Return stored rows, including quarantined ones, that match ``rows`` on columns ``on``.

        Files are pruned if ``on`` includes the table's time or clustering column. Stored rows are
        filtered before any shuffle: by a broadcast semi join if ``rows`` is small, otherwise by a
        bitmap filter. Unless ``exact`` is set, the bitmap filter may leave false positives for the
        caller's join to drop. ``rows`` is counted first, so cache it if it is expensive to compute.
        """
        (matches, row_count), lookup_keys = self._scan_around(rows, on), rows.select(
            *quote_identifiers(on)
        )
        can_broadcast = row_count <= MAX_BROADCAST_KEYS
        if on and not can_broadcast:
            slot = self._slot(matches, on)
            matches = BitmapFilter.of(lookup_keys, slot).keep(matches, slot)
        candidates = matches
        writes = self._published().writes
        if can_broadcast or exact:
            lookup_keys = (
                F.broadcast(lookup_keys) if can_broadcast else lookup_keys.distinct()
            ).alias("wanted")
            matches = matches.alias("near").join(
                lookup_keys, null_safe_equal("near", "wanted", on), "left_semi"
            )
        if self.spec.key:
            overlap_filter = (
                self._shared_days(candidates)
                if self._has_days() and len(writes) > 1
                else None
            )
            matches = self._latest(matches, writes, overlap_filter).where(
                ~F.col(_DELETED)
            )
        return _drop_metadata_columns(matches)

    def save(
        self, rows: DataFrame, mode: str = "replace", known_unique: bool = False
    ) -> None:
        """Write ``rows`` in mode ``fail``, ``append`` or ``replace``.

        On a keyed table, ``append`` performs an upsert. Set ``known_unique`` to skip the uniqueness
        check for rows that are already grouped by the key.
        """
        if mode not in SAVE_MODES:
            raise ValueError(
                f"Unknown save mode {mode!r}; choose from {', '.join(SAVE_MODES)}"
            )
        if mode == "fail" and self.exists():
            raise TableExistsError(f"The table {self.spec.name} exists already")
        if mode == "append":
            (self.upsert if self.spec.key else self.append)(rows)
        else:
            self.replace(rows if known_unique else self._unique(rows))

    def replace(self, rows: DataFrame, marker: BatchMarker | None = None) -> None:
        """Overwrite the table with ``rows`` (one per key, if keyed) and clear earlier markers."""
        previous = self._manifest()
        reset_manifest = replace(previous, schema=None, writes=[], marks={})
        self._write(
            rows, marker, replace(reset_manifest, replaced_in=previous.changed_in + 1)
        )

    def append(self, rows: DataFrame, marker: BatchMarker | None = None) -> None:
        """Append ``rows``, creating the table if it does not exist."""
        if self.spec.key:
            raise ValueError(
                f"{self.spec.name} has a key; upsert into it instead of appending"
            )
        self._write(rows, marker, self._manifest())

    def upsert(
        self,
        rows: DataFrame,
        marker: BatchMarker | None = None,
        lookup_keys: DataFrame | None = None,
    ) -> None:
        """Insert new keys and update existing ones. Duplicate keys in ``rows`` fail the write.

        Incoming nulls overwrite stored values. Only stored rows that may match are compared. To
        avoid materializing ``rows``, pass ``lookup_keys`` with their values for a subset of the key
        columns, such as patient id.
        """
        key = self._key()
        if not self.exists():
            self.put(self._unique(rows), marker)
            return
        use_copartitioned_join = lookup_keys is not None
        if lookup_keys is None:
            rows = store_dense(rows)
            lookup_keys = rows.select(*quote_identifiers(key))
        update_columns = self.spec.updatable or [
            name for name in rows.columns if name not in key
        ]
        existing = self.read_near(lookup_keys, lookup_keys.columns)
        update_exprs = {name: merge.incoming(name) for name in update_columns}
        changes = merge.compute_upsert_changes(
            existing, self._unique(rows), key, update_exprs
        )
        if use_copartitioned_join:
            changes = rebind_to_session(
                clone_session(rows.sparkSession, _COPARTITIONED_JOIN_CONFIG), changes
            )
        self.put(changes, marker)

    def synchronize(self, rows: DataFrame, marker: BatchMarker | None = None) -> None:
        """Make the table match ``rows`` (one per key) exactly, writing only the differences.

        Unlike ``replace``, this preserves the ids of retained keys. The table is overwritten if its
        key or schema has changed.
        """
        key, stored_spec = self._key(), self.stored_spec()
        if (
            not stored_spec
            or list(stored_spec.key) != key
            or dict(self.read().dtypes) != dict(rows.dtypes)
        ):
            self.replace(rows, marker)
            return
        self.put(
            merge.compute_table_diff(self.read(lineage=True), rows, key, _DELETED),
            marker,
        )

    def accumulate(
        self, batch: DataFrame, merge_exprs: Mapping[str, Column], marker: BatchMarker
    ) -> None:
        """Merge a ``batch`` that is pre-aggregated by key into the table.

        ``merge_exprs`` defines each column's new value for an existing key, as an expression over
        ``merge.stored`` and ``merge.incoming``. Only stored rows that may match the batch are read.
        """
        key = self._key()
        if self.has(marker) or not self.exists():
            self.put(batch, marker)
            return
        batch = materialize(batch)
        self.put(
            merge.compute_upsert_changes(
                self.read_near(batch, key), batch, key, merge_exprs
            ),
            marker,
        )

    def put(
        self,
        rows: DataFrame,
        marker: BatchMarker | None = None,
        delete: Column | None = None,
    ) -> None:
        """Write ``rows`` (one per key) as the latest version of each key without reading the table.

        Rows matching ``delete`` are written as tombstones, which remove their keys.
        """
        self._key()
        rows = rows if delete is None else rows.withColumn(_DELETED, delete)
        self._write(rows, marker, self._manifest())

    def compact(self, recent: int | None = None) -> None:
        """Compact all writes, or those of the last ``recent`` versions, into a single write.

        The data is unchanged; reads open fewer files and benefit from better data skipping.
        """
        previous = self._published()
        cutoff_version = 0 if recent is None else previous.version - recent
        retained = [
            name
            for name in previous.writes
            if int(name.partition("-")[0]) <= cutoff_version
        ]
        to_compact = previous.writes[len(retained) :]
        rows = (
            self._latest(self._scan(previous, to_compact), to_compact)
            if retained
            else self._current(previous)
        )
        if self.spec.time and self.spec.in_arrival_order:
            # Salt with a row hash to avoid skew when many rows share a timestamp.
            salt = F.xxhash64(*quote_identifiers(rows.columns))
            rows = rows.repartitionByRange(column(self.spec.time), salt)
        elif self.spec.time and self.spec.file_order:
            rows = rows.hint("rebalance", _MONTH)
        self._write(
            rows.drop(_WRITE), None, replace(previous, writes=retained), is_change=False
        )

    def live_folders(self) -> list[str]:
        """Return the current version's data directories. Others can be deleted once not in use."""
        return [self._path(name) for name in self._manifest().writes]

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept under the table so the two stay in sync."""
        return f"{self._folder.path}/_streams/{stream_name}"

    def _manifest(self) -> _Manifest:
        """Return the latest manifest, listing manifest files only if the cached one is stale."""
        cached, exists = self._seen, self._folder.has
        if exists(_manifest_name(cached.version)) and not exists(
            _manifest_name(cached.version + 1)
        ):
            return cached
        versions = [
            int(re.search(r"\d+", name)[0]) for name in self._folder.find(MANIFEST_GLOB)
        ]
        if not versions:
            return _Manifest()
        self._seen = _Manifest(
            **json.loads(self._folder.read_text(_manifest_name(max(versions))))
        )
        return self._seen

    def _published(self) -> _Manifest:
        manifest = self._manifest()
        if manifest.version == 0:
            raise NoSuchTableError(f"No table {self.spec.name} in {self._folder.path}")
        return manifest

    def _path(self, write_name: str) -> str:
        return f"{self._folder.path}/{_WRITE}={write_name}"

    def _key(self) -> list[str]:
        if not self.spec.key:
            raise ValueError(f"{self.spec.name} has no key to upsert by")
        return list(self.spec.key)

    def _unique(self, rows: DataFrame) -> DataFrame:
        return merge.require_unique(rows, self.spec.key) if self.spec.key else rows

    def _scan(self, manifest: _Manifest, writes: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(_WRITE, "string")
        return read_compressed_parquet(
            self._spark, schema, *map(self._path, writes), basePath=self._folder.path
        )

    def _current(self, manifest: _Manifest) -> DataFrame:
        """Return all current rows, avoiding a shuffle of the base write where possible."""
        base_writes = manifest.writes[:1]
        delta_writes = manifest.writes[1:]
        if not self.spec.key:
            return self._scan(manifest, manifest.writes)
        rows = self._scan(manifest, base_writes)
        if delta_writes:
            changes = self._scan(manifest, delta_writes)
            can_broadcast = changes.count() <= MAX_BROADCAST_KEYS
            if can_broadcast or not self._has_days():
                join_hint = F.broadcast if can_broadcast else never_broadcast
                unchanged = null_safe_anti_join(rows, join_hint(changes), self.spec.key)
                rows = union_all([unchanged, self._latest(changes, delta_writes)])
            else:
                rows = self._scan(manifest, manifest.writes)
                rows = self._latest(rows, manifest.writes, self._shared_days(rows))
        return rows.where(~F.col(_DELETED))

    def _accepted(self, rows: DataFrame) -> DataFrame:
        if self.spec.quarantine:
            rows = rows.where(~F.col(_REJECTED)).drop(*_QUARANTINE_COLUMNS)
        return _drop_metadata_columns(rows)

    def _has_days(self) -> bool:
        """Return whether files hold sorted runs that can be aggregated by day before a shuffle."""
        return bool(self.spec.file_order) and self.spec.time in self.spec.key

    def _shared_days(self, rows: DataFrame) -> BitmapFilter:
        """Build a bitmap filter of the (first key column, day) pairs found in multiple writes."""
        by_slot = rows.groupBy(self._slot(rows, self.spec.key).alias("slot"))
        version = F.substring_index(_WRITE, "-", 1).cast("bigint")
        overlaps = by_slot.agg(
            (F.min(version) != F.max(version)).alias("shared")
        ).where("shared")
        return BitmapFilter.of(overlaps, F.col("slot"))

    def _latest(
        self,
        rows: DataFrame,
        writes: Sequence[str],
        overlap_filter: BitmapFilter | None = None,
    ) -> DataFrame:
        """Return the latest row per key. With ``overlap_filter``, shuffle only matching rows."""
        if len(writes) < 2 or not self.spec.key:
            return rows
        if overlap_filter:
            slot = self._slot(rows, self.spec.key)
            return overlap_filter.drop(rows, slot).union(
                self._latest(overlap_filter.keep(rows, slot), writes)
            )
        newest_first = Window.partitionBy(*quote_identifiers(self.spec.key)).orderBy(
            F.desc(_WRITE)
        )
        ranked = rows.withColumn("_age", F.row_number().over(newest_first))
        return ranked.where("_age = 1").drop("_age")

    def _month(self) -> Column:
        return F.trunc(to_calendar_date(self.spec.time), "month")

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(column(self.spec.clustered_by).cast("bigint")),
            F.lit(NUM_BUCKETS),
        )

    def _scan_around(self, rows: DataFrame, on: Sequence[str]) -> tuple[DataFrame, int]:
        """Return a scan pruned to the data that may match ``rows``, and the input row count."""
        manifest = self._published()
        stored = self._scan(manifest, manifest.writes)
        if self.spec.time in on:
            time_filter, row_count = self._period_of(rows)
            return stored.where(time_filter), row_count
        if self.spec.clustered_by in on:
            id_counts = (
                rows.groupBy(quoted(self.spec.clustered_by), self._bucket())
                .count()
                .dropna()
            )
            id_rows = id_counts.take(MAX_PUSHDOWN_IDS + 1)
            if len(id_rows) <= MAX_PUSHDOWN_IDS:
                ids, buckets, counts = ([row[i] for row in id_rows] for i in range(3))
                id_filter = is_in_ids(_BUCKET, set(buckets)) & is_in_ids(
                    self.spec.clustered_by, ids
                )
                return stored.where(id_filter), sum(counts)
        return stored, rows.count()

    def _slot(self, stored: DataFrame, columns: Sequence[str]) -> Column:
        """Hash the first of ``columns`` to a bitmap slot, along with the day if time is included."""
        time_column = self.spec.time

        def to_hash_input(name: str) -> Column:
            value = column(name).try_cast(stored.schema[name].dataType)
            return to_calendar_date(value) if name == time_column else value

        return hash_slot(
            *(
                to_hash_input(name)
                for name in columns
                if name in (columns[0], time_column)
            )
        )

    def _period_of(self, rows: DataFrame) -> tuple[Column, int]:
        """Return a time range filter for ``rows`` and their count. Collects one row per month."""
        time = column(self.spec.time)
        monthly_stats = (
            rows.groupBy(self._month().alias("month"))
            .agg(
                F.min(time).alias("low"),
                F.max(time).alias("high"),
                F.count("*").alias("size"),
            )
            .selectExpr("string(month)", "string(low)", "string(high)", "size")
            .collect()
        )
        name = quoted(self.spec.time)
        predicates = [
            (
                f"{_MONTH} = '{month}' AND {name} >= '{low}' AND {name} <= '{high}'"
                if month
                else f"{_MONTH} IS NULL AND {name} IS NULL"
            )
            for month, low, high, _ in monthly_stats
        ]
        return F.expr(" OR ".join(predicates) or "false"), sum(
            stats.size for stats in monthly_stats
        )

    def _write(
        self,
        rows: DataFrame,
        marker: BatchMarker | None,
        base: _Manifest,
        is_change: bool = True,
    ) -> None:
        """Write ``rows`` to a new directory and commit a manifest that adds it to ``base``."""
        if base.has(marker):
            return
        version = base.version + 1
        load_no = base.changed_in + is_change
        first_id = self._next_id()
        rows = self._as_stored(self._laid_out(rows), load_no, first_id)
        if base.schema:
            rows = self._like_earlier_rows(rows, StructType.fromJson(base.schema))
        write_name = f"{version:08d}-{load_no}-{uuid.uuid4().hex}"
        has_rows = self._write_files(rows, write_name)

        new_manifest = replace(
            base,
            version=version,
            spec=asdict(self.spec),
            schema=rows.schema.jsonValue(),
            writes=[*base.writes, write_name] if has_rows else base.writes,
            marks=(
                {**base.marks, marker.source: marker.number} if marker else base.marks
            ),
            first_id=first_id,
            changed_in=load_no if has_rows or not base.schema else base.changed_in,
        )
        self._folder.create_text(
            _manifest_name(version), json.dumps(asdict(new_manifest))
        )
        self._seen = new_manifest

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Add the partition column, then rebalance and sort per the spec to limit small files."""
        spec = self.spec
        if not (spec.time or spec.clustered_by):
            return rows
        partition_column, value = (
            (_MONTH, self._month()) if spec.time else (_BUCKET, self._bucket())
        )
        rows = rows.withColumn(partition_column, value)
        if spec.in_arrival_order:
            return rows
        if spec.file_order:
            return rows.sortWithinPartitions(
                partition_column, *quote_identifiers(spec.file_order)
            )
        rebalanced = rows.hint("rebalance", partition_column)
        return rebalanced.sortWithinPartitions(
            partition_column, quoted(spec.time or spec.clustered_by)
        )

    def _write_files(self, rows: DataFrame, name: str) -> bool:
        """Write ``rows`` to the directory for ``name`` and return whether it contains any data."""
        partition_columns = [
            c for c in (_REJECTED, _MONTH, _BUCKET) if c in rows.columns
        ]
        writer = scale_shuffle_partitions(rows).write.options(
            **_PARQUET_OPTIONS, **get_splittable_parquet_options()
        )
        try:
            writer.partitionBy(*partition_columns).parquet(self._path(name))
        except (PySparkException, Py4JJavaError) as error:
            violation = re.search(rf"{merge.REJECTION_PREFIX}(.*?)\.(\s|$)", str(error))
            if violation is None:
                raise
            raise RefusedRowsError(f"{self.spec.name}: {violation[1]}") from error
        return self._folder.count(f"{_WRITE}={name}/[^_.]*") > 0

    def _next_id(self) -> int:
        """Return an id above all assigned ids. Only the latest write can exceed ``first_id``."""
        manifest = self._manifest()
        if not self.spec.row_ids or not manifest.writes:
            return manifest.first_id
        max_id = self._scan(manifest, manifest.writes[-1:]).agg(F.max(ID)).first()[0]
        return max(manifest.first_id, (max_id or 0) + 1)

    def _as_stored(self, rows: DataFrame, load_no: int, first_id: int) -> DataFrame:
        """Cast ``rows`` to the table schema, add not-null checks and append metadata columns."""
        spec, input_columns = self.spec, rows.columns

        def column_or_default(name: str, default: Column) -> Column:
            return F.coalesce(name, default) if name in input_columns else default

        metadata, is_rejected = {}, F.lit(False)
        if spec.row_ids:
            metadata[ID] = column_or_default(
                ID, F.monotonically_increasing_id() + first_id
            )
            metadata[LOAD_NO] = column_or_default(LOAD_NO, F.lit(load_no))
        if spec.quarantine:
            metadata |= {
                name: column_or_default(name, F.expr("string(null)"))
                for name in _QUARANTINE_COLUMNS
            }
            metadata[_REJECTED] = is_rejected = F.isnotnull(metadata[REJECT_REASON])
        if spec.key:
            metadata[_DELETED] = column_or_default(_DELETED, F.lit(False))
        metadata |= {
            name: F.col(name) for name in (_MONTH, _BUCKET) if name in input_columns
        }

        schema = StructType.fromDDL(spec.columns) if spec.columns else rows.schema
        input_types = {f.name: f.dataType for f in rows.schema}
        select_exprs = []
        for target_field in schema:
            if target_field.name in metadata:
                continue
            expr = column(target_field.name)
            if input_types.get(target_field.name) != target_field.dataType:
                expr = expr.cast(target_field.dataType)
            if target_field.name in (*spec.key, *spec.required):
                null_error = F.when(
                    ~is_rejected,
                    merge.raise_rejection_error(f"null {target_field.name}"),
                )
                expr = F.coalesce(expr, null_error).alias(target_field.name)
            select_exprs.append(expr)
        return rows.select(
            *select_exprs, *(value.alias(name) for name, value in metadata.items())
        )

    def _like_earlier_rows(self, rows: DataFrame, schema: StructType) -> DataFrame:
        stored_types = {f.name: f.dataType.simpleString() for f in schema}
        mismatched = sorted(
            {name for name, _ in stored_types.items() ^ dict(rows.dtypes).items()}
        )
        if mismatched:
            raise RefusedRowsError(
                f"{self.spec.name}: the columns {mismatched} do not match"
            )
        return rows.select(*quote_identifiers(stored_types))


def _manifest_name(version: int) -> str:
    return MANIFEST_GLOB.replace("*", str(version))


def _drop_metadata_columns(rows: DataFrame) -> DataFrame:
    return rows.drop(*METADATA_COLUMNS)
