"""Helpers for running this package's NumPy code inside Spark tasks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.ragged import lengths_to_offsets
from wardlake.session import make_scratch_path
from wardlake.sources.files import Folder

BATCH_BYTES = 2 * 1024 * 1024
BLOCK_BYTES = 256 * 1024
_ROW_BYTES = 256

_initialized_sessions = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES`` and ship the package to executors.

    With Spark's default of 64 MB, a batch of texts and its result use several hundred megabytes of
    off-heap memory per worker. The limit must remain set because it is read at execution time.
    """
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc in _initialized_sessions or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in sorted([*package_dir.rglob("*.py"), *package_dir.rglob("*.json")]):
            archive.writestr(
                str(file.relative_to(package_dir.parent)), file.read_bytes()
            )
    folder = Folder(spark, make_scratch_path(spark, package_dir.name))
    archive_name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.create_file(archive_name, buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{archive_name}")
    _initialized_sessions.add(sc)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, treating nulls as empty strings.

    ``func`` is called on blocks of about ``block_bytes``, so its memory usage depends on the block
    size and the longest text rather than on the partition size.
    """
    prepare_workers(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(func, iter_text_blocks(texts.fill_null(""), block_bytes)))
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again inside a filter.
    return F.arrow_udf(apply, result_type).asNondeterministic()("text")


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts`` of about ``block_bytes``, never splitting a text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    block_ids = offsets[:-1] * max(1, offsets[-1] // block_bytes) // max(1, offsets[-1])
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))
