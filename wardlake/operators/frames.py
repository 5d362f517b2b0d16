"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.functions.columns import null_safe_equal, quote_identifiers


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that Spark knows its size.

    Converting through Arrow produces a local relation; a plain list would be sent to Python workers.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union ``dfs``, adding each DataFrame's name as the leading column ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Prevent broadcasting stored events: Spark estimates by file size, and they compress 20x."""
    return rows.hint("merge")


def null_safe_anti_join(
    rows: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` with no match in ``existing_df`` on ``join_keys``; nulls compare equal."""
    existing_keys_df = existing_df.select(*quote_identifiers(join_keys)).alias("known")
    return rows.alias("candidate").join(
        existing_keys_df, null_safe_equal("candidate", "known", join_keys), "left_anti"
    )


def flag_new_rows(rows: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Return the distinct rows of both inputs, with ``is_new`` true if not in ``existing_df``.

    A single aggregation needs only one shuffle, and duplicates are combined map-side before it.
    """
    flagged_df = rows.withColumn("is_new", F.lit(True))
    if existing_df is not None:
        flagged_df = flagged_df.union(
            existing_df.select(*quote_identifiers(rows.columns), F.lit(False))
        )
    return flagged_df.groupBy(quote_identifiers(rows.columns)).agg(
        F.every("is_new").alias("is_new")
    )
