"""Pivoting between long and wide formats, and resampling irregular time series into windows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.columns import quote_identifiers, column, quoted
from wardlake.functions.numbers import is_finite
from wardlake.functions.times import NO_OFFSET, window_start
from wardlake.sources.table import METADATA_COLUMNS

WINDOW = "time_window"
MAX_FILTERED_CELLS = 32
AGGREGATES = {
    "mean": F.avg,
    "median": F.median,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
}

_LABEL_METADATA = "label"


def aggregate(method: str, values: Column | str) -> Column:
    """Apply the aggregate function named ``method`` to ``values``. The median is exact."""
    return AGGREGATES[_validate_method(method)](column(values))


def pivot(
    rows: DataFrame,
    index: Sequence[str],
    labels: Sequence | None = None,
    *,
    by: str = "concept_name",
    value: str = "value",
    methods: Mapping[str, str] | None = None,
) -> DataFrame:
    """Pivot to one row per ``index`` and one column per label in the ``by`` column.

    Values are averaged unless ``methods`` specifies another aggregate for the label. Rows with a
    null index column, a null label or no finite value are dropped. If ``labels`` is omitted, the
    distinct labels are collected first, which costs an extra scan.

    A small number of labels is pivoted with filtered aggregates. Unlike ``GroupedData.pivot``,
    these need a single shuffle, and map-side aggregation reduces duplicate events to one row per
    task. Each filter is evaluated on every row, so with many labels the data is instead aggregated
    in long format and expanded into columns last.
    """
    not_null_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in quote_identifiers([*index, by])
    )
    valid_df = rows.where(F.expr(not_null_sql) & is_finite(value))
    if labels is None:
        labels = sorted(
            row[0] for row in valid_df.select(quoted(by)).distinct().collect()
        )
    long_df = valid_df.select(
        *quote_identifiers(index),
        column(by).alias("_label"),
        column(value).cast("double").alias("_value"),
    )
    keys = quote_identifiers(index)
    names = dict(zip(labels, _make_unique_column_names(labels, index), strict=True))
    method_by_label = {
        label: _validate_method((methods or {}).get(label, "mean")) for label in labels
    }

    def build_filtered_agg(method: str, selected_labels: Iterable) -> Column:
        return F.expr(
            f"{method}(_value) FILTER (WHERE {_label_filter_sql(selected_labels)})"
        )

    if len(labels) <= MAX_FILTERED_CELLS:
        label_aggs = [
            _alias_with_label(
                build_filtered_agg(method_by_label[label], [label]), names[label], label
            )
            for label in labels
        ]
        return _aggregate_by_keys(long_df, keys, label_aggs)

    method_aggs = [
        build_filtered_agg(
            method, (label for label in labels if method_by_label[label] == method)
        )
        for method in sorted(set(method_by_label.values()))
    ]
    pivot_exprs = (
        F.expr(f"_cells[string({_to_sql_literal(label)})]") for label in labels
    )
    return (
        long_df.groupBy(*keys, "_label")
        .agg(F.coalesce(*method_aggs).alias("_value"))
        .groupBy(keys)
        .agg(
            F.expr("map_from_entries(collect_list((string(_label), _value))) AS _cells")
        )
        .select(
            *keys,
            *(
                _alias_with_label(value, names[label], label)
                for value, label in zip(pivot_exprs, labels)
            ),
        )
    )


def get_column_labels(wide_df: DataFrame, index: Sequence[str]) -> dict[str, str]:
    """Map each pivoted column to its original label, even after a write/read round trip."""
    return {
        field.name: field.metadata.get(_LABEL_METADATA, field.name)
        for field in wide_df.schema
        if field.name not in index
    }


def unpivot(
    wide_df: DataFrame, index: Sequence[str], labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Reverse ``pivot``, returning a ``concept_name`` and ``value`` row for each non-null cell.

    ``labels`` maps columns to concept names and defaults to the original pivot labels.
    """
    labels = labels or get_column_labels(wide_df, index)
    values = F.array(*quote_identifiers(labels)).cast("array<double>")
    names = F.expr(f"array({', '.join(map(_to_sql_literal, labels.values()))})").cast(
        "array<string>"
    )
    long_df = wide_df.select(
        *quote_identifiers(index), F.posexplode(values).alias("_slot", "value")
    )
    return long_df.where(F.isnotnull("value")).select(
        *quote_identifiers(index), F.get(names, "_slot").alias("concept_name"), "value"
    )


def resample(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Sequence[str],
    length: timedelta,
    method: str = "mean",
    offset: timedelta = NO_OFFSET,
) -> DataFrame:
    """Aggregate ``measures`` per key and tumbling window, omitting empty windows."""
    windowed_df = rows.select(
        *quote_identifiers(keys),
        window_start(time, length, offset).alias(WINDOW),
        *quote_identifiers(measures),
    )
    if method == "median":
        # Partial median buffers hold every value and cost more to shuffle than the raw rows.
        windowed_df = windowed_df.repartition(*quote_identifiers([*keys, WINDOW]))
    labels = get_column_labels(rows, keys)
    agg_exprs = [
        _alias_with_label(aggregate(method, name), name, labels[name])
        for name in measures
    ]
    return _aggregate_by_keys(
        windowed_df, quote_identifiers([*keys, WINDOW]), agg_exprs
    )


def _validate_method(method: str) -> str:
    if method not in AGGREGATES:
        raise ValueError(
            f"Unknown aggregate {method!r}; choose from {', '.join(AGGREGATES)}"
        )
    return method


def _to_sql_literal(label: object) -> str:
    """Render ``label`` as a Spark SQL literal. Strings are hex-encoded to prevent SQL injection."""
    return (
        str(label)
        if isinstance(label, int)
        else f"string(X'{str(label).encode().hex()}')"
    )


def _label_filter_sql(labels: Iterable) -> str:
    return f"_label IN ({', '.join(map(_to_sql_literal, labels))})"


def _alias_with_label(expr: Column, name: str, label: object) -> Column:
    """Alias ``expr`` as ``name``, storing ``label`` in the column metadata if it differs."""
    return expr.alias(
        name, metadata={} if name == str(label) else {_LABEL_METADATA: label}
    )


def _aggregate_by_keys(
    rows: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    return (
        rows.groupBy(*keys).agg(*agg_exprs)
        if agg_exprs
        else rows.select(*keys).distinct()
    )


def _make_unique_column_names(labels: Sequence, index: Sequence[str]) -> list[str]:
    """Convert labels to column names, adding a numeric suffix on collision (Spark ignores case)."""
    used_names = {"", WINDOW, *METADATA_COLUMNS, *(name.casefold() for name in index)}
    names = []
    for label in labels:
        candidates = chain([str(label)], (f"{label} ({suffix})" for suffix in count(2)))
        name = next(
            candidate
            for candidate in candidates
            if candidate.casefold() not in used_names
        )
        used_names.add(name.casefold())
        names.append(name)
    return names
