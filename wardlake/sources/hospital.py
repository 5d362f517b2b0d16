"""Readers for hospital source tables stored as Parquet or in a database."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.functions.columns import is_in_ids
from wardlake.operators.frames import create_local_df
from wardlake.operators.lookup import Lookup
from wardlake.session import read_compressed_parquet, run_concurrently
from wardlake.sources.database import Database
from wardlake.sources.files import Folder
from wardlake.sources.lake import Lake
from wardlake.sources.selection import Selection

SCHEMAS = {
    "patients": "subject_id bigint, gender string, anchor_age int, anchor_year int",
    "admissions": """
        hadm_id bigint, subject_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz,
        hospital_expire_flag int""",
    "icustays": """
        stay_id bigint, subject_id bigint, hadm_id bigint, first_careunit string,
        intime timestamp_ntz, outtime timestamp_ntz""",
    "chartevents": """
        subject_id bigint, hadm_id bigint, stay_id bigint, charttime timestamp_ntz,
        storetime timestamp_ntz, itemid bigint, value string, valuenum double, valueuom string""",
    "labevents": """
        labevent_id bigint, subject_id bigint, hadm_id bigint, charttime timestamp_ntz,
        storetime timestamp_ntz, itemid bigint, value string, valuenum double, valueuom string,
        flag string""",
    "inputevents": """
        subject_id bigint, hadm_id bigint, stay_id bigint, starttime timestamp_ntz,
        endtime timestamp_ntz, itemid bigint, amount double, amountuom string, rate double,
        rateuom string, statusdescription string""",
    "outputevents": """
        subject_id bigint, hadm_id bigint, stay_id bigint, charttime timestamp_ntz,
        storetime timestamp_ntz, itemid bigint, value double, valueuom string""",
    "d_items": "itemid bigint, label string, in_extract boolean",
    "d_labitems": "itemid bigint, label string, in_extract boolean",
    "parameter_mapping": """
        source_itemid bigint, source_parameter_name string, target_concept_id bigint,
        target_concept_name string, target_domain_id string, target_vocabulary_id string""",
    "physiological_limits": """
        concept_id bigint, concept_name string, min_value double, max_value double""",
}

# Optional tables, read only by the suspected infection jobs.
ORDER_SCHEMAS = {
    "antibiotic_doses": "subject_id bigint, charttime timestamp_ntz",
    "culture_orders": "subject_id bigint, charttime timestamp_ntz",
}

# An incoming record is rejected if any of these columns is null.
REQUIRED_COLUMNS = {
    "patients": ("subject_id",),
    "admissions": ("hadm_id", "subject_id", "admittime"),
    "icustays": ("stay_id", "subject_id", "hadm_id"),
    "chartevents": ("subject_id", "charttime", "itemid"),
    "labevents": ("labevent_id", "subject_id", "itemid"),
    "inputevents": ("subject_id", "starttime", "itemid"),
    "outputevents": ("subject_id", "charttime", "itemid"),
    "d_items": ("itemid",),
    "d_labitems": ("itemid",),
    "parameter_mapping": ("source_itemid", "target_concept_id", "target_concept_name"),
    "physiological_limits": ("concept_id", "min_value", "max_value"),
}

DICTIONARIES = ("d_items", "d_labitems")

# Stored types that Spark widens to the declared type on read.
_UPCASTABLE_TYPES = {
    "bigint": ("int", "smallint"),
    "int": ("smallint",),
    "double": ("float", "int"),
}


class SourceSchemaError(ValueError):
    """Raised when a source table or column is missing, or a column has an incompatible type."""


class Sources:
    """Reader for ``<folder>/<name>.parquet`` tables that validates each schema on first use.

    ``folder`` may also be a lake's ``source`` layer, populated by CSV imports. A table's files are
    listed once, so all steps of a job see the same snapshot. A ``selection`` replaces the
    ``in_extract`` flags and both lookup tables, which a raw export does not include.
    """

    def __init__(
        self, spark: SparkSession, folder: str, selection: Selection | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.selection = selection
        self._tables: dict[str, DataFrame] = {}
        self._dictionaries: dict[str, Lookup] = {}

    def table(self, name: str) -> DataFrame:
        """Return the table ``name``, filtering events to the allow-list if a selection is set."""
        if name not in self._tables:
            read = self._selected if self.selection else self._read
            self._tables[name] = read(name, column_types(name))
        return self._tables[name]

    def dictionary(self, name: str) -> Lookup:
        """Return the ``label`` and ``in_extract`` lookup for ``d_items`` or ``d_labitems``."""
        if name not in self._dictionaries:
            items_df = self.table(name).withColumn("listed", F.lit(True))
            self._dictionaries[name] = Lookup.load(items_df, "itemid")
        return self._dictionaries[name]

    @cached_property
    def vocabulary(self) -> Lookup:
        """The concept and plausible range of each mapped item."""
        return vocabulary(*self.check("parameter_mapping", "physiological_limits"))

    def load_lookups(self, *tables: str) -> None:
        """Concurrently load the vocabulary and both dictionaries, and validate ``tables``."""
        steps = [partial(self.dictionary, name) for name in DICTIONARIES]
        run_concurrently(
            self.spark, [lambda: self.vocabulary, partial(self.check, *tables), *steps]
        )

    def check(self, *names: str) -> list[DataFrame]:
        """Load and validate tables concurrently so that a job fails before writing any output."""
        return run_concurrently(
            self.spark, [partial(self.table, name) for name in names]
        )

    def _selected(self, name: str, expected_types: dict[str, str]) -> DataFrame:
        lookups = self.selection.lookup_rows()
        allow_list = self.selection.allow_list
        if name in lookups:
            return create_local_df(self.spark, lookups[name], SCHEMAS[name])
        if name in DICTIONARIES:
            del expected_types["in_extract"]
            is_allowed = is_in_ids(
                "itemid", {item for items in allow_list.values() for item in items}
            )
            return self._read(name, expected_types).withColumn("in_extract", is_allowed)
        df = self._read(name, expected_types)
        return (
            df.where(is_in_ids("itemid", allow_list.get(name, ())))
            if "itemid" in expected_types
            else df
        )

    def _read(self, name: str, expected_types: Mapping[str, str]) -> DataFrame:
        folder = Folder(self.spark, self.folder)
        if folder.has(f"{name}/_versions"):
            root, _, layer = self.folder.rpartition("/")
            return (
                Lake(self.spark, root or ".")
                .table(f"{layer}.{name}")
                .read()
                .select(*expected_types)
            )
        path = f"{self.folder}/{name}.parquet"
        try:
            source_df = self.spark.read.parquet(path)
        except AnalysisException as error:
            raise SourceSchemaError(f"no table {name} in {self.folder}") from error
        actual_types = dict(source_df.dtypes)
        schema_errors = [
            f"{name}.{column} is {actual_types.get(column, 'absent')}, not {dtype}"
            for column, dtype in expected_types.items()
            if actual_types.get(column)
            not in (dtype, *_UPCASTABLE_TYPES.get(dtype, ()))
        ]
        if schema_errors:
            raise SourceSchemaError("; ".join(schema_errors))
        return read_compressed_parquet(
            self.spark, ", ".join(map(" ".join, expected_types.items())), path
        )


class DatabaseSources(Sources):
    """Reader for source tables in a relational ``database``, using parallel partitioned reads.

    ``tables`` maps source names to schema-qualified names, such as ``{"labevents": "hosp.lab"}``.
    Other tables come from ``folder`` or ``selection``. Columns are cast to their declared types.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        tables: Mapping[str, str],
        folder: str = "",
        selection: Selection | None = None,
    ):
        super().__init__(spark, folder, selection)
        self._database = database
        self._names = tables

    def _read(self, name: str, expected_types: Mapping[str, str]) -> DataFrame:
        if name not in self._names:
            if not self.folder:
                raise SourceSchemaError(f"no database table is named for {name}")
            return super()._read(name, expected_types)
        source_df = self._database.read(self.spark, self._names[name])
        actual_columns = {column.lower() for column in source_df.columns}
        schema_errors = [
            f"{name}.{column} is absent"
            for column in expected_types
            if column not in actual_columns
        ]
        if schema_errors:
            raise SourceSchemaError("; ".join(schema_errors))
        return source_df.selectExpr(
            *(
                f"CAST({column} AS {expected_types[column]}) AS {column}"
                for column in expected_types
            )
        )


def column_types(name: str) -> dict[str, str]:
    """Return the declared type of each column in the source table ``name``."""
    schema = StructType.fromDDL((SCHEMAS | ORDER_SCHEMAS)[name])
    return {field.name: field.dataType.simpleString() for field in schema}


def vocabulary(mapping_df: DataFrame, limits_df: DataFrame) -> Lookup:
    """Build a lookup from ``itemid`` to ``concept_id``, ``concept_name`` and optional limits."""
    concepts_df = mapping_df.selectExpr(
        "source_itemid AS itemid",
        "target_concept_id AS concept_id",
        "target_concept_name AS concept_name",
    )
    ranges_df = limits_df.select("concept_id", "min_value", "max_value")
    return Lookup.load(concepts_df.join(ranges_df, "concept_id", "left"), "itemid")
