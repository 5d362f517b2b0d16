"""Top-N queries over a whole table or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.columns import quote_identifiers, column


def top_n_rows(df: DataFrame, n: int, row_number_col: str = "row_no") -> DataFrame:
    """Return the first ``n`` rows ordered by all columns, numbered from 1.

    Each task emits only its local top ``n`` rows, which avoids a global sort.
    """
    columns = quote_identifiers(df.columns)
    sorted_rows = F.sort_array(F.collect_list(F.struct(*columns)))
    top_df = df.orderBy(*columns).limit(n).agg(sorted_rows.alias("rows"))
    return top_df.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias(row_number_col), "col.*"
    )


def top_n_rows_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    row_number_col: str = "rn",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with nulls last, numbered from 1.

    Spark applies a limit of up to 1,000 before the shuffle, so a skewed group cannot overload a task.
    """
    window = Window.partitionBy(*quote_identifiers(keys)).orderBy(
        *(F.asc_nulls_last(name) for name in quote_identifiers(order_by))
    )
    numbered_df = df.withColumn(row_number_col, F.row_number().over(window))
    return numbered_df.where(column(row_number_col) <= n)


def get_most_frequent_key(df: DataFrame, key: str) -> DataFrame:
    """Return the most frequent ``key`` and its ``row_count``, breaking ties by smallest key."""
    counts_df = df.groupBy(column(key)).agg(F.count("*").alias("row_count"))
    return counts_df.orderBy(F.desc("row_count"), column(key)).limit(1)
