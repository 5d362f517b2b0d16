"""Operations on half-open ranges of lines or characters to remove from documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``cuts`` array per ``document``.

    ``spans`` has ``document``, ``start`` and ``end``. Group size is bounded by document length.
    """
    window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_group_start = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    return (
        spans.withColumn("opening", F.when(is_group_start, F.col("start")))
        .select("document", F.max("opening").over(window).alias("start"), "end")
        .groupBy("document", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    )


def cuts_or_empty() -> Column:
    """Return the ``cuts`` column, replacing nulls from an outer join with an empty array."""
    return F.coalesce("cuts", F.array().cast("array<struct<start: int, end: int>>"))


def complement_spans(cuts: Column, length: Column) -> Column:
    """Return the spans of ``[0, length)`` before, between and after the sorted ``cuts``."""
    starts = F.array_prepend(cuts["end"], 0)
    ends = F.array_append(cuts["start"], length)
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )


def total_span_length(cuts: Column) -> Column:
    """Return the total length of the spans in ``cuts``."""
    return F.aggregate(
        cuts, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
