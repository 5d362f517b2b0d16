"""Joins between events and lookup tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.columns import is_in_ids
from wardlake.operators.frames import create_local_df

MAX_BROADCAST_ROWS = 20_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table for events, with one row per integer ``key``.

    Events are heavily skewed by item, so shuffling by item is best avoided. A lookup verified to
    be small is broadcast, and its keys are pushed down to the event scan. A larger one uses a
    regular join and relies on adaptive query execution to split skewed partitions.
    """

    rows: DataFrame
    key: str
    small: bool = False

    @classmethod
    def load(cls, df: DataFrame, key: str, limit: int = MAX_BROADCAST_ROWS) -> Lookup:
        """Create a lookup, reading at most ``limit + 1`` rows to check whether it is small."""
        head_rows = df.take(limit + 1)
        if len(head_rows) > limit:
            return cls(df, key)
        return cls(
            create_local_df(df.sparkSession, head_rows, df.schema), key, small=True
        )

    def fingerprint(self) -> str:
        """Return an order-independent hash of the lookup's rows."""
        hashes_df = self.rows.selectExpr(
            "CAST(xxhash64(to_json(struct(*))) AS decimal(28)) AS hash"
        )
        if self.small:
            return str(sum(row.hash for row in hashes_df.collect()))
        return str(hashes_df.agg(F.sum("hash")).first()[0] or 0)

    def where(self, condition: Column) -> Lookup:
        """Return a copy of the lookup filtered by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def keep(self, events_df: DataFrame) -> DataFrame:
        """Semi-join ``events_df`` to the lookup, using a plain filter if the lookup is small."""
        if not self.small:
            return events_df.join(self.rows, self.key, "left_semi")
        keys = sorted({row[self.key] for row in self.rows.collect()} - {None})
        return events_df.where(is_in_ids(self.key, keys))

    def match(self, events_df: DataFrame) -> DataFrame:
        """Inner-join ``events_df`` to the lookup, adding the lookup's columns."""
        if not self.small:
            return events_df.join(self.rows, self.key)
        return self.keep(events_df).join(F.broadcast(self.rows), self.key)

    def annotate(self, events_df: DataFrame) -> DataFrame:
        """Left-join ``events_df`` to the lookup; lookup columns are null for unmatched events."""
        return events_df.join(
            F.broadcast(self.rows) if self.small else self.rows, self.key, "left"
        )
