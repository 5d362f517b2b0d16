"""Corpus-wide deduplication of line windows, using only built-in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.documents import join_annotations, document_key, with_result_columns
from wardlake.llm.spans import (
    total_span_length,
    cuts_or_empty,
    complement_spans,
    merge_spans,
)
from wardlake.llm.workspace import Workspace

_WHITESPACE = " \t\x0b\x0c\r"


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove all but the first occurrence of each window of ``window_size`` consecutive lines.

    Lines are split on line feeds and compared exactly, using a 128-bit hash of the window.
    Occurrences are ordered by ``doc_id`` (nulls first), then by position. A line is removed if any
    duplicate window covers it, including duplicates within the same document.

    Returns every row with its other columns, the deduplicated ``text``, the original ``n_lines``
    and ``n_removed``; these replace input columns of the same name. A null text stays null and has
    no lines. Empty texts and those with fewer than ``window_size`` lines are unchanged, and an
    all-blank window never counts as a duplicate. Rows with equal id and text get the same result.
    """
    with Workspace(docs.sparkSession) as workspace:
        windows = workspace.store(_hash_line_windows(docs, window_size))
        position = F.struct("document", "start")
        repeated_hashes = workspace.store(
            windows.groupBy("high", "low")
            .agg(F.min(position).alias("first"), F.count("*").alias("occurrences"))
            .where("occurrences > 1")
        )
        duplicates = windows.join(repeated_hashes, ["high", "low"]).where(
            position != F.col("first")
        )
        duplicate_spans = workspace.keep(
            merge_spans(duplicates.withColumn("end", F.col("start") + window_size))
        )

    annotated = join_annotations(docs, duplicate_spans).select(
        "row",
        cuts_or_empty().alias("cuts"),
        _split_lines(F.col("row.text")).alias("lines"),
    )
    kept_lines = F.zip_with(
        "lines", _line_keep_mask(), lambda line, keep: F.when(keep, line)
    )
    deduped_text = F.when(F.size("cuts") > 0, F.array_join(kept_lines, "\n"))
    results = {
        "text": deduped_text.otherwise(F.col("row.text")),
        "n_lines": F.coalesce(F.array_size("lines"), F.lit(0)).cast("long"),
        "n_removed": total_span_length(F.col("cuts")).cast("long"),
    }
    return with_result_columns(annotated, results)


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_keep_mask() -> Column:
    """Build a boolean mask of lines to keep. Slicing per span would copy all lines each time."""

    def repeat_flag(span: Column, keep: bool) -> Column:
        return F.array_repeat(
            F.lit(keep), F.coalesce(span["end"] - span["start"], F.lit(0))
        )

    kept_spans = complement_spans(F.col("cuts"), F.array_size("lines"))
    return F.flatten(
        F.zip_with(
            kept_spans,
            "cuts",
            lambda kept, removed: F.concat(
                repeat_flag(kept, True), repeat_flag(removed, False)
            ),
        )
    )


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return one narrow row per non-blank window: ``document``, start line and both hash halves."""
    doc_lines = docs.select(document_key(), _split_lines(F.col("text")).alias("lines"))
    n_windows = F.greatest(F.size("lines") - window_size + 1, F.lit(0))
    offsets = range(window_size)
    windows = F.arrays_zip(
        *(F.slice("lines", n + 1, n_windows).alias(f"line_{n}") for n in offsets)
    )
    line_cols = [F.col(f"run.line_{n}") for n in offsets]
    return (
        doc_lines.select("document", F.posexplode(windows).alias("start", "run"))
        .where(F.trim(F.concat(*line_cols), F.lit(_WHITESPACE)) != "")
        .select(
            "document",
            "start",
            F.xxhash64(*line_cols).alias("high"),
            F.xxhash64(F.lit(window_size), *line_cols).alias("low"),
        )
    )
