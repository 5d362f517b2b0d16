"""Access to the data lake's layers and tables."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wardlake.session import make_scratch_path
from wardlake.sources.files import Folder
from wardlake.sources.table import MANIFEST_GLOB, Table, TableSpec


class Lake:
    """A directory of tables, with one subdirectory per layer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Lake:
        """Open the lake at ``root``, defaulting to a new, empty lake at a shared scratch path."""
        return cls(spark, root or make_scratch_path(spark, "lake"))

    def table(self, spec: TableSpec | str) -> Table:
        """Return a table by spec, or by name using its stored spec if it has one."""
        if isinstance(spec, str):
            spec = self.table(TableSpec(spec)).stored_spec() or TableSpec(spec)
        return Table(self.spark, self.root, spec)

    def table_names(self) -> list[str]:
        """List all table names in ``layer.table`` form."""
        root = Folder(self.spark, self.root)
        table_dirs = [
            path for path in root.find("*/*") if re.fullmatch(r"\w+/\w+", path)
        ]
        return [
            path.replace("/", ".")
            for path in table_dirs
            if root.count(f"{path}/{MANIFEST_GLOB}")
        ]

    def sql(
        self, query: str, views: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Run a SQL query against ``views`` and the lake's tables, named without a layer prefix."""
        tokens = set(re.findall(r"\w+", query.lower()))
        tables = {name.partition(".")[2]: name for name in self.table_names()}
        view_dfs = {
            view: self.table(tables[view]).read()
            for view in tables
            if view.lower() in tokens
        }
        view_dfs.update(views or {})
        if not view_dfs:
            return self.spark.sql(query)
        ctes = ", ".join(f"{view} AS (SELECT * FROM {{{view}}})" for view in view_dfs)
        escaped_query = (
            query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        )
        return self.spark.sql(f"WITH {ctes} ({escaped_query}\n)", **view_dfs)

    def export_path(self, name: str) -> str:
        """Return the directory for the CSV export ``name``."""
        return f"{self.root}/exports/{name}"
