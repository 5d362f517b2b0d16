"""Change detection for table upserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.columns import quote_identifiers, quoted
from wardlake.operators.frames import never_broadcast

REJECTION_PREFIX = "Rows refused: "


def stored(name: str) -> Column:
    """Reference a column of the existing target row in an update expression."""
    return F.expr(f"_stored.{quoted(name)}")


def incoming(name: str) -> Column:
    """Reference a column of the incoming source row in an update expression."""
    return F.expr(quoted(name))


def raise_rejection_error(reason: Column | str) -> Column:
    """Return an expression that fails the job, aborting the write that evaluates it."""
    return F.raise_error(F.concat(F.lit(REJECTION_PREFIX), F.lit(reason), F.lit(".")))


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with a lazy check that fails the job on duplicate ``keys``."""
    key_count = F.count("*").over(Window.partitionBy(*quote_identifiers(keys)))
    unique_check = F.when(
        F.col("_copies") > 1, raise_rejection_error(f"repeated {', '.join(keys)}")
    ).otherwise(True)
    return df.withColumn("_copies", key_count).where(unique_check).drop("_copies")


def compute_upsert_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    updates: Mapping[str, Column],
) -> DataFrame:
    """Return the rows inserted or updated by upserting ``source_df``, with their new values.

    Unmatched source rows are inserted. Matched target rows are set to the ``updates`` expressions,
    even if null, and retain their other columns. Unchanged rows are omitted.
    """
    non_key_cols = [name for name in target_df.columns if name not in keys]
    stored_df = target_df.select(
        *quote_identifiers(keys),
        F.struct(*quote_identifiers(non_key_cols)).alias("_stored"),
    )
    is_new = F.isnull("_stored")
    is_unchanged = F.struct(*updates.values()) == F.struct(*map(stored, updates))

    def merge_column(name: str) -> Column:
        insert_value = incoming(name) if name in source_df.columns else F.lit(None)
        return (
            F.when(is_new, insert_value)
            .otherwise(updates.get(name, stored(name)))
            .alias(name)
        )

    return (
        source_df.join(never_broadcast(stored_df), list(keys), "left")
        .where(is_new | ~is_unchanged)
        .select(*quote_identifiers(keys), *map(merge_column, non_key_cols))
    )


def compute_table_diff(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str], deleted_col: str
) -> DataFrame:
    """Return the inserts, updates and deletes that make ``target_df`` match ``source_df``.

    Deletes are flagged in ``deleted_col``. Target-only columns, such as an id, retain their values.
    """
    non_key_cols = [name for name in target_df.columns if name not in keys]
    shared_cols = [name for name in non_key_cols if name in source_df.columns]
    stored_df = target_df.select(
        *quote_identifiers(keys),
        F.struct(*quote_identifiers(non_key_cols)).alias("_stored"),
    )
    is_deleted = F.isnull("_arrived")
    is_unchanged = F.struct(*map(incoming, shared_cols)) == F.struct(
        *map(stored, shared_cols)
    )

    def merge_column(name: str) -> Column:
        new_value = incoming(name) if name in shared_cols else stored(name)
        return F.when(is_deleted, stored(name)).otherwise(new_value).alias(name)

    return (
        source_df.withColumn("_arrived", F.lit(True))
        .join(stored_df, list(keys), "full")
        .where(is_deleted | F.isnull("_stored") | ~is_unchanged)
        .select(
            *quote_identifiers(keys),
            *map(merge_column, non_key_cols),
            is_deleted.alias(deleted_col),
        )
    )
