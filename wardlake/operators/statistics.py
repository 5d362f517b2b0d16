"""Exact statistics for groups of any size.

Spark's exact ``percentile`` keeps every distinct value of a group in the memory of one task. This
module first aggregates to value counts, which distributes the work and reduces the data, since
clinical values repeat. If a group still has too many distinct values, its histogram is compressed:
each bucket that contains no target rank is collapsed to one row, leaving the quantiles unchanged.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.columns import quote_identifiers, column, quoted
from wardlake.functions.numbers import snap_to_zero
from wardlake.operators.frames import create_local_df, union_with_labels
from wardlake.session import materialize, store

MAX_DISTINCT_PER_TASK = 500_000
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Buckets per power of two, coarse to fine. The coarsest gives about a million buckets over all
# doubles; at the finest, a bucket holds at most a few thousand doubles.
_RESOLUTIONS = (2.0**8, 2.0**24, 2.0**40)
_BELOW_SMALLEST_EXPONENT = -1100


class Distribution:
    """Frequency distribution of non-null values per group. The constructor scans the input once.

    ``tallies`` maps output column names to conditions whose matches are counted in the same pass.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        value: str = "value",
        tallies: Mapping[str, Column] | None = None,
    ):
        self._tallies = dict(tallies or {})
        counts_df = (
            rows.where(F.isnotnull(quoted(value)))
            .groupBy(
                *quote_identifiers(keys), column(value).cast("double").alias("value")
            )
            .agg(
                F.count("*").alias("weight"),
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in self._tallies.items()
                ),
            )
        )
        group_key = F.struct(*quote_identifiers(keys)).alias("group")
        self._counts = store(
            counts_df.select(group_key, "value", "weight", *self._tallies)
        )

    def totals(self) -> DataFrame:
        """Return the count ``n``, conditional counts, min, median and max of each group."""
        totals_df = self._counts.groupBy("group").agg(
            F.sum("weight").alias("n"),
            *(F.sum(name).alias(name) for name in self._tallies),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        medians_df = self._quantiles({"median_value": 0.5}, MAX_DISTINCT_PER_TASK)
        return totals_df.join(medians_df, "group").select(
            "group.*", "n", *self._tallies, "min_value", "median_value", "max_value"
        )

    def quantiles(
        self,
        probabilities: Mapping[str, float],
        max_distinct: int = MAX_DISTINCT_PER_TASK,
    ) -> DataFrame:
        """Return each group's keys and quantiles, interpolated at rank ``p * (n - 1)``."""
        return self._quantiles(probabilities, max_distinct).select(
            "group.*", *probabilities
        )

    def summary(self) -> DataFrame:
        """Return each group's count, mean, sample standard deviation, min, quartiles and max."""
        value, weight = F.col("value"), F.col("weight")
        means_df = self._counts.groupBy("group").agg(
            (F.sum(value * weight) / F.sum(weight)).alias("mean_value")
        )
        sum_of_squares = F.sum(weight * (value - F.col("mean_value")) ** 2)
        moments_df = (
            self._counts.join(means_df, "group")
            .groupBy("group")
            .agg(
                F.sum(weight).alias("n"),
                F.max("mean_value").alias("mean_value"),
                snap_to_zero(
                    F.sqrt(F.try_divide(sum_of_squares, F.sum(weight) - 1))
                ).alias("std_dev"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
            )
        )
        return moments_df.join(
            self._quantiles(QUARTILES, MAX_DISTINCT_PER_TASK), "group"
        ).select(
            "group.*",
            "n",
            "mean_value",
            "std_dev",
            "min_value",
            *QUARTILES,
            "max_value",
        )

    def _quantiles(
        self, probabilities: Mapping[str, float], max_distinct: int
    ) -> DataFrame:
        counts_df = self._counts
        for resolution in _RESOLUTIONS:
            if (
                counts_df.groupBy("group")
                .count()
                .where(F.col("count") > max_distinct)
                .isEmpty()
            ):
                break
            counts_df = store(
                _compress_histogram(counts_df, probabilities.values(), resolution)
            )
        percentiles = F.percentile(
            "value", list(probabilities.values()), F.col("weight")
        )
        return counts_df.groupBy("group").agg(
            *(percentiles[i].alias(name) for i, name in enumerate(probabilities))
        )


def rank_correlation(rows: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Compute the exact medians of ``x`` and ``y`` and Spearman's ``rank_correlation`` per ``key``.

    Ties get their average rank, and the correlation is null if either column is constant. ``key``,
    ``x`` and ``y`` must not contain nulls. ``rows`` is scanned several times.
    """
    ranked_df = rows.join(_compute_average_ranks(rows, key, x), [key, x]).join(
        _compute_average_ranks(rows, key, y), [key, y]
    )
    ranks = [F.col(f"place_{name}.rank") for name in (x, y)]
    middle_values = {
        name: F.when(F.col(f"place_{name}.is_middle"), F.col(name)) for name in (x, y)
    }
    stddev_product = F.stddev_pop(ranks[0]) * F.stddev_pop(ranks[1])
    return ranked_df.groupBy(key).agg(
        *(
            ((F.min(value) + F.max(value)) / 2).alias(f"median_{name}")
            for name, value in middle_values.items()
        ),
        snap_to_zero(F.try_divide(F.covar_pop(*ranks), stddev_product)).alias(
            "rank_correlation"
        ),
    )


def _compute_average_ranks(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Compute each distinct value's average rank and flag the middle values used for the median.

    Values are range-partitioned, and ranks are offset by the row count of preceding partitions.
    """
    counts_df = rows.groupBy(key, name).count().repartitionByRange(key, name)
    counts_df = materialize(counts_df.withColumn("share", F.spark_partition_id()))
    offsets_df = (
        counts_df.groupBy(key, "share")
        .agg(F.sum("count").alias("size"))
        .selectExpr(
            key,
            "share",
            f"sum(size) OVER (PARTITION BY {key} ORDER BY share) - size AS before",
            f"sum(size) OVER (PARTITION BY {key}) AS total",
        )
    )
    max_rank = F.expr(
        f"before + sum(count) OVER (PARTITION BY {key}, share ORDER BY {name})"
    )
    rank_struct_sql = "(last - (count - 1) / 2 AS rank, total / 2 BETWEEN last - count AND last AS is_middle)"
    ranked_df = counts_df.join(offsets_df, [key, "share"]).withColumn("last", max_rank)
    return ranked_df.selectExpr(key, name, f"{rank_struct_sql} AS place_{name}")


def melt(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_name`` and ``value``."""
    return rows.unpivot([], quote_identifiers(columns), "column_name", "value")


def describe(tables: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """Return summary statistics per column of the numeric ``tables``; empty columns get ``n`` 0."""
    long_df = union_with_labels(
        {name: melt(df, df.columns) for name, df in tables.items()}, label
    )
    all_columns_df = create_local_df(
        long_df.sparkSession,
        [(name, col_name) for name, df in tables.items() for col_name in df.columns],
        f"{label} string, column_name string",
    )
    summary_df = Distribution(long_df, all_columns_df.columns).summary()
    return all_columns_df.join(summary_df, all_columns_df.columns, "left").fillna(
        {"n": 0}
    )


def column_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column, omitting all-null columns."""
    medians_df = Distribution(melt(rows, columns), ["column_name"]).quantiles(
        {"median": 0.5}
    )
    return dict(medians_df.collect())


def column_means(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column, omitting all-null columns."""
    means = rows.agg(*(F.avg(name) for name in quote_identifiers(columns))).first()
    return {
        name: mean
        for name, mean in zip(columns, means, strict=True)
        if mean is not None
    }


def _compress_histogram(
    counts_df: DataFrame, probabilities: Collection[float], resolution: float
) -> DataFrame:
    """Collapse each bucket to its minimum value, unless it contains a target quantile rank."""
    bucketed_df = counts_df.withColumn(
        "range", _value_bucket(F.col("value"), resolution)
    )
    bucket_totals_df = bucketed_df.groupBy("group", "range").agg(
        F.min("value").alias("value"), F.sum("weight").alias("weight")
    )
    group_window = Window.partitionBy("group")
    bucket_ranks_df = bucket_totals_df.select(
        "*",
        F.sum("weight").over(group_window.orderBy("range")).alias("end"),
        F.sum("weight").over(group_window).alias("total"),
    )

    def contains_quantile(probability: Column) -> Column:
        rank = probability * (F.col("total") - 1)
        return (F.ceil(rank) >= F.col("end") - F.col("weight")) & (
            F.floor(rank) < F.col("end")
        )

    has_target_rank = F.exists(F.lit(list(probabilities)), contains_quantile)
    uncompressed_df = bucketed_df.join(
        bucket_ranks_df.where(has_target_rank), ["group", "range"], "left_semi"
    )
    return uncompressed_df.select(counts_df.columns).union(
        bucket_ranks_df.where(~has_target_rank).select(counts_df.columns)
    )


def _value_bucket(value: Column, resolution: float) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in ``value``."""
    magnitude = F.floor((F.log2(F.abs(value)) - _BELOW_SMALLEST_EXPONENT) * resolution)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
