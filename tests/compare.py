"""Helpers for comparing job output against a DuckDB reference query."""

from __future__ import annotations

import json
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Register each Parquet table in ``data_dir`` as a DuckDB view and run ``query``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that schema and rows match ``query``, ignoring row order and within float tolerance."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual_pdf = _to_sorted_pandas(actual)
    expected_pdf = _to_sorted_pandas(expected)
    for name, values in actual_pdf.items():
        if values.dtype == float:
            np.testing.assert_allclose(
                values, expected_pdf[name], rtol=1e-9, atol=2e-9, err_msg=name
            )
        else:
            assert values.equals(expected_pdf[name]), values.compare(expected_pdf[name])
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
    if "score_components" in pdf:
        pdf = pdf.join(pd.json_normalize(pdf.pop("score_components").map(json.loads)))
    if "parameter_name" in pdf and "value" in pdf:
        # Normalize amount strings, since the same number can be formatted in different ways.
        is_amount = (
            pdf.source_table.isin(["inputevents", "outputevents"]) & pdf.value.notna()
        )
        pdf.loc[is_amount, "value"] = pdf.value[is_amount].map(
            lambda text: repr(float(text))
        )
    float_cols = list(pdf.select_dtypes("float"))
    sorted_pdf = pdf.round(6).sort_values(
        [name for name in pdf if name not in float_cols] + float_cols
    )
    return pdf.loc[sorted_pdf.index].reset_index(drop=True)
