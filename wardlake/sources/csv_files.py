"""CSV ingestion and export.

Spark's CSV reader is permissive: it closes open quotes, reads ``12d`` as a number and pads short
lines. A clinical import must reject such lines with a reason, so input files are read as text and
parsed with column expressions. Each record is one line. Gzip files are not splittable, so lines
are first staged in a splittable format and then parsed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardlake.functions.columns import (
    quote_identifiers,
    first_matching_condition,
    quoted,
)
from wardlake.functions.numbers import parse_decimal, parse_integer
from wardlake.functions.times import parse_wall_clock
from wardlake.session import store, store_dense
from wardlake.sources.files import Folder
from wardlake.sources.table import REJECT_REASON

LINES_PER_PART = 250_000

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_PARSERS = {
    "bigint": parse_integer,
    "int": lambda text: parse_integer(text).try_cast("int"),
    "double": parse_decimal,
    "timestamp_ntz": parse_wall_clock,
}
_EXPORTS, _COMPLETE = "export-[0-9]*", "_COMPLETE"
_EXPORT_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files under ``folder`` as text lines for ``parse_records``."""
    return with_file_metadata(spark.read.text(folder, recursiveFileLookup=True))


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Select ``file_name``, ``split_start`` and ``raw_line`` from a batch or streaming text source.

    ``split_start`` is the byte offset of the input split that contains the line.
    """
    return text.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS raw_line",
    )


def parse_records(
    lines_df: DataFrame, columns: str, required: Sequence[str] = ()
) -> DataFrame:
    """Parse ``lines_df``, which must be in read order, using the DDL schema ``columns``.

    The first line of each file is its header. If it contains all columns (in any order, extras
    allowed), fields are matched by name. Otherwise they are matched by position and the header is
    rejected. The whole file is rejected if a header name then conflicts with the declared order.

    A field may be wrapped in double quotes, with inner quotes doubled. Empty fields are null,
    nothing is trimmed, and empty lines are skipped. An invalid line gets a ``reject_reason`` and
    keeps its ``file_name`` and ``raw_line``; these columns are null for valid lines.
    """
    schema = StructType.fromDDL(columns)
    if not set(required) <= set(schema.names):
        raise ValueError(f"The columns must include {', '.join(required)}")
    line_position = F.struct(
        "split_start", F.monotonically_increasing_id().alias("line")
    ).alias("_place")
    lines_df = store_dense(
        lines_df.select("file_name", "raw_line", line_position),
        rows_per_file=LINES_PER_PART,
    )
    line = F.col("raw_line")
    is_header = "_place = _header_place"
    records_df = lines_df.join(
        store(_parse_headers(lines_df, schema.names)), "file_name"
    )
    records_df = records_df.where(line != "").where(
        f"NOT ({is_header} AND _is_complete)"
    )

    raw_cols = {name: f"_text_{i}" for i, name in enumerate(schema.names)}
    field_exprs = (
        f"nullif(get(_fields, _positions[{i}] - 1), '') AS {raw_col}"
        for i, raw_col in enumerate(raw_cols.values())
    )
    typed_df = (
        records_df.withColumn("_fields", _split_fields(line))
        .selectExpr("*", *field_exprs)
        .withColumns(
            {
                field.name: _cast_field(F.col(raw_cols[field.name]), field)
                for field in schema
            }
        )
    )

    reject_conditions = {
        "unusable header": f"{is_header} OR _positions IS NULL",
        "broken quoting": "_fields IS NULL",
        "wrong number of fields": "size(_fields) <> _width",
        **{f"missing {name}": f"{raw_cols[name]} IS NULL" for name in required},
        **{
            f"invalid {field.name}": f"isnull({quoted(field.name)}) AND isnotnull({raw_cols[field.name]})"
            for field in schema
            if field.dataType != StringType()
        },
    }
    is_rejected = F.isnotnull(REJECT_REASON)
    return typed_df.withColumn(
        REJECT_REASON, first_matching_condition(reject_conditions)
    ).select(
        *quote_identifiers(schema.names),
        REJECT_REASON,
        F.when(is_rejected, F.col("file_name")).alias("file_name"),
        F.when(is_rejected, line).alias("raw_line"),
    )


def export_csv(rows: DataFrame, folder: str) -> str:
    """Write ``rows`` as UTF-8 CSV files with headers and return the output path.

    Nulls are empty fields, timestamps have second precision, and numbers keep full precision. Each
    export goes to the next numbered subdirectory and supersedes the previous one once complete,
    so readers of the previous export are not interrupted.
    """
    export_dir = Folder(rows.sparkSession, folder)
    last_version = max(
        (int(name.removeprefix("export-")) for name in export_dir.find(_EXPORTS)),
        default=0,
    )
    path = f"{export_dir.path}/export-{last_version + 1:06d}"
    rows.write.options(**_EXPORT_FORMAT).csv(path)
    export_dir.create_text(f"export-{last_version + 1:06d}/{_COMPLETE}", "")
    return path


def get_latest_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete export under ``folder``."""
    export_dir = Folder(spark, folder)
    markers = export_dir.find(f"{_EXPORTS}/{_COMPLETE}")
    if not markers:
        raise FileNotFoundError(f"No complete export in {folder}")
    return f"{export_dir.path}/{markers[-1].removesuffix('/' + _COMPLETE)}"


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the latest export, failing on a header or value that does not match ``schema``."""
    reader = spark.read.schema(schema).options(**_EXPORT_FORMAT)
    return reader.csv(
        get_latest_export_path(spark, folder), mode="FAILFAST", enforceSchema=False
    )


def _parse_headers(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return each file's header position, field count and the positions of ``column_names``."""
    headers_df = lines_df.groupBy("file_name").agg(
        F.min(F.struct("_place", "raw_line")).alias("first")
    )
    header_names = F.coalesce(_split_fields(F.lower("first.raw_line")), F.array())
    expected_names = F.lit([name.lower() for name in column_names])
    header_positions = F.transform(
        expected_names, lambda name: F.array_position("titles", name)
    )
    schema_positions = f"sequence(1, {len(column_names)})"
    matches_schema_order = f"forall(zip_with(found, {schema_positions}, (here, due) -> here IN (0, due)), ok -> ok)"
    return (
        headers_df.withColumn("titles", header_names)
        .withColumn("found", header_positions.cast("array<int>"))
        .selectExpr(
            "file_name",
            "first._place AS _header_place",
            "array_min(found) > 0 AS _is_complete",
            f"if(_is_complete, found, if({matches_schema_order}, {schema_positions}, NULL)) AS _positions",
            f"if(_is_complete, size(titles), {len(column_names)}) AS _width",
        )
    )


def _split_fields(line: Column) -> Column:
    """Split ``line`` into unquoted fields, or return null if the quoting is malformed."""

    def unquote(text: Column) -> Column:
        inner = text.substr(F.lit(2), F.length(text) - 2)
        return F.when(
            text.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(text)

    terminated_line = F.concat(line, F.lit(","))
    fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),")), unquote
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"), fields
    )


def _cast_field(text: Column, field: StructField) -> Column:
    parser = _PARSERS.get(field.dataType.simpleString())
    return parser(text) if parser else text.try_cast(field.dataType)
