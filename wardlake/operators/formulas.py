"""Derived columns computed from user-defined formulas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.columns import quoted
from wardlake.functions.numbers import parse_decimal
from wardlake.operators.report import RunReport
from wardlake.session import active, rebind_to_session, clone_session


@dataclass(frozen=True)
class Formula:
    """A numeric column ``name``, defined by a Spark SQL ``expression`` over ``requires``."""

    name: str
    expression: str
    requires: tuple[str, ...] = ()


def apply_formulas(
    df: DataFrame, formulas: Iterable[Formula], report: RunReport | None = None
) -> DataFrame:
    """Apply ``formulas`` in order; each can reference earlier results and overwrite a column.

    Required string columns are parsed as numbers first. A null operand or division by zero
    returns null. A formula that is missing a required column, or that Spark cannot resolve, is
    skipped and recorded in ``report``.
    """
    report = report or RunReport()
    for formula in formulas:
        dtypes = dict(df.dtypes)
        missing_cols = [name for name in formula.requires if name not in dtypes]
        if missing_cols:
            report.skip(formula.name, f"no column {', '.join(missing_cols)}")
            continue
        string_cols = [name for name in formula.requires if dtypes[name] == "string"]
        if string_cols:
            df = df.withColumns(
                {name: parse_decimal(F.trim(quoted(name))) for name in string_cols}
            )
        try:
            df = _apply_formula_non_ansi(df, formula)
        except AnalysisException as error:
            report.skip(formula.name, str(error).strip().splitlines()[0])
    return df


def _apply_formula_non_ansi(df: DataFrame, formula: Formula) -> DataFrame:
    """Resolve ``formula`` with ANSI mode disabled so that division by zero does not fail the job.

    An operator retains the mode it was resolved in, so the plan is bound to a cloned session for
    this step only. Other users of the caller's session are unaffected.
    """
    spark = df.sparkSession
    non_ansi_session = clone_session(spark, {"spark.sql.ansi.enabled": "false"})
    with active(non_ansi_session):
        value = F.expr(formula.expression).cast("double")
        derived_df = rebind_to_session(non_ansi_session, df).withColumn(
            formula.name, value
        )
    return rebind_to_session(spark, derived_df)
