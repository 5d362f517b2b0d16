"""Bitmap pre-filtering to reduce the large side of a join before the shuffle."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.session import store_dense

BITMAP_WORDS = 1 << 19


def hash_slot(*key_columns: Column | str) -> Column:
    """Hash ``key_columns`` to a bitmap slot. The result depends on data types as well as values."""
    return F.pmod(F.xxhash64(*key_columns), F.lit(64 * BITMAP_WORDS)).cast("int")


@dataclass(frozen=True)
class BitmapFilter:
    """A single-hash Bloom filter stored in at most ``BITMAP_WORDS`` rows, regardless of key count.

    There are no false negatives. Hash collisions cause false positives, increasingly so beyond a
    few million keys, so the filter must be followed by an exact join.
    """

    words: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        slot: Column,
        persist: Callable[[DataFrame], DataFrame] = store_dense,
    ) -> BitmapFilter:
        """Build a filter with the ``slot`` bit set for each row of ``df``."""
        bits = F.bit_or(_bit_mask(slot)).alias("_bits")
        return cls(persist(df.groupBy(_word(slot).alias("_word")).agg(bits)))

    def keep(self, df: DataFrame, slot: Column) -> DataFrame:
        """Return the rows whose ``slot`` bit is set, without a shuffle."""
        return self._join(df, slot, "left_semi")

    def drop(self, df: DataFrame, slot: Column) -> DataFrame:
        """Return the rows whose ``slot`` bit is not set, the complement of ``keep``."""
        return self._join(df, slot, "left_anti")

    def _join(self, df: DataFrame, slot: Column, how: str) -> DataFrame:
        is_bit_set = (_word(slot) == F.col("_word")) & (
            _bit_mask(slot).bitwiseAND(F.col("_bits")) != 0
        )
        return df.join(F.broadcast(self.words), is_bit_set, how)


def _word(slot: Column) -> Column:
    return F.shiftright(slot, 6)


def _bit_mask(slot: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), slot % 64)
