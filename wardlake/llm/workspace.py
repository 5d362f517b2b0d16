"""Intermediate tables materialized in shared storage so that they survive executor loss."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.session import rebind_to_session, make_scratch_path, clone_session, store
from wardlake.sources.files import Folder

MAX_BROADCAST_ENTRIES = 500_000

_SPARK_CONF = {
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A step's shuffle files are never read again once it is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if rows plus array elements total at most ``MAX_BROADCAST_ENTRIES``.

    Assumes individual values are small. Broadcasting avoids shuffling the corpus; larger tables
    are returned unchanged for a regular join.
    """
    array_sizes = [
        F.size(name)
        for name, dtype in materialized_df.dtypes
        if dtype.startswith("array")
    ]
    num_entries = materialized_df.agg(F.sum(sum(array_sizes, F.lit(1)))).first()[0] or 0
    return (
        F.broadcast(materialized_df)
        if num_entries <= MAX_BROADCAST_ENTRIES
        else materialized_df
    )


class Workspace:
    """A scratch directory for one operator's steps, deleted when the ``with`` block exits.

    Steps run in a cloned session, so their settings do not affect other threads or streams.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._tuned = clone_session(spark, _SPARK_CONF)
        self._folder = Folder(spark, make_scratch_path(spark, "work"))
        self._steps = count(1)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *error) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in the workspace and read them back to truncate their lineage."""
        return self.keep(rows, f"{self._folder.path}/step-{next(self._steps)}")

    def keep(self, rows: DataFrame, path: str | None = None) -> DataFrame:
        """Materialize a result that must outlive the workspace, by default at a new scratch path."""
        return rebind_to_session(
            self.spark, store(rebind_to_session(self._tuned, rows), path)
        )
