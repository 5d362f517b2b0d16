"""Data quality constraints, validated by a job that counts their violations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.columns import quote_identifiers, column
from wardlake.operators.frames import create_local_df, union_all

Reader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Rule:
    """A named constraint that the rows of ``table`` should satisfy."""

    table: str
    name: str


@dataclass(frozen=True)
class RowRule(Rule):
    """Violated by each row for which the Spark SQL condition ``violated`` is true."""

    violated: str


@dataclass(frozen=True)
class UniqueKey(Rule):
    """Violated by each duplicate on ``columns`` after the first row; nulls compare equal."""

    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey(Rule):
    """Violated by each row whose non-null ``key`` is missing from that column of ``parent``."""

    key: str
    parent: str


def count_violations(read_table: Reader, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its ``checked_rows`` and ``violations`` counts.

    ``read_table`` loads a table by name. Each rule scans only the columns it needs.
    """
    results_df = union_all(
        [
            *_check_row_rules(read_table, rules),
            *(
                _check_unique_key(read_table, rule)
                for rule in rules
                if isinstance(rule, UniqueKey)
            ),
            *_check_foreign_keys(
                read_table, [rule for rule in rules if isinstance(rule, ForeignKey)]
            ),
        ]
    )
    return results_df.groupBy("table_name", "rule_name").agg(
        F.sum("checked_rows").alias("checked_rows"),
        F.sum("violations").alias("violations"),
    )


def count_rows(read_table: Reader, tables: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each table, including empty tables."""
    combined_df = union_all(
        read_table(name).select(F.lit(name).alias("table_name")) for name in tables
    )
    counts_df = combined_df.groupBy("table_name").agg(F.count("*").alias("row_count"))
    names_df = create_local_df(
        combined_df.sparkSession, [(name,) for name in tables], "table_name string"
    )
    return names_df.join(counts_df, "table_name", "left").fillna(0)


def _names(rule: Rule) -> list[Column]:
    return [F.lit(rule.table).alias("table_name"), F.lit(rule.name).alias("rule_name")]


def _check_row_rules(read_table: Reader, rules: Sequence[Rule]) -> Iterator[DataFrame]:
    """Scan each table once to evaluate its row rules and get the row count for all its rules."""
    for table in dict.fromkeys(rule.table for rule in rules):
        rule_metrics = [
            F.struct(
                *_names(rule),
                F.count("*").alias("checked_rows"),
                F.count_if(
                    F.expr(rule.violated if isinstance(rule, RowRule) else "false")
                ).alias("violations"),
            )
            for rule in rules
            if rule.table == table
        ]
        yield read_table(table).agg(F.array(*rule_metrics).alias("findings")).select(
            F.inline("findings")
        )


def _check_unique_key(read_table: Reader, rule: UniqueKey) -> DataFrame:
    counts_df = (
        read_table(rule.table)
        .groupBy(*quote_identifiers(rule.columns))
        .agg(F.count("*").alias("_rows"))
    )
    duplicates_df = counts_df.where(F.col("_rows") > 1)
    return duplicates_df.select(*_names(rule), (F.col("_rows") - 1).alias("violations"))


def _check_foreign_keys(
    read_table: Reader, rules: Sequence[ForeignKey]
) -> Iterator[DataFrame]:
    """Count orphan rows with one join per parent table, pre-aggregating by key to avoid skew."""
    rules_by_parent = defaultdict(list)
    for rule in rules:
        rules_by_parent[rule.parent, rule.key].append(rule)
    for (parent, key), child_rules in rules_by_parent.items():
        child_keys_df = union_all(
            read_table(rule.table).select(*_names(rule), column(key))
            for rule in child_rules
        )
        grouped = child_keys_df.dropna().groupBy(
            *quote_identifiers(child_keys_df.columns)
        )
        orphans_df = grouped.agg(F.count("*").alias("violations")).join(
            read_table(parent), key, "left_anti"
        )
        yield orphans_df.drop(key)
