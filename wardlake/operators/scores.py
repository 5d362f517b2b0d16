"""Configurable threshold-based scores over wide tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.concepts import HIGH_SOFA_THRESHOLD, PLAUSIBLE_RANGES
from wardlake.functions import bands
from wardlake.functions.columns import quote_identifiers, column, quoted, sum_of
from wardlake.operators.report import CheckResult, RunReport

HIGH_TOTAL_EXAMPLES = 5

_COMPARISONS = {
    ("ascending", False): bands.above,
    ("ascending", True): bands.at_least,
    ("descending", False): bands.below,
    ("descending", True): bands.at_most,
}


@dataclass(frozen=True)
class Component:
    """The scoring rule for one ``parameter``: a column name, a substring of one, or a concept id.

    The default is the first entry of ``scores``. Crossing ``thresholds[i]`` (upward if
    ``direction`` is ascending, otherwise downward) assigns ``scores[i + 1]``; the last match wins.
    With ``inclusive``, a value equal to a threshold also crosses it. A missing value gets the
    default score, whereas a value outside ``valid_range`` makes the component null.
    """

    name: str
    parameter: str | int
    thresholds: tuple[float, ...]
    scores: tuple[float, ...] = (0, 1, 2, 3, 4)
    direction: str = "descending"
    inclusive: bool = False
    valid_range: tuple[float, float] | None = None

    def __post_init__(self) -> None:
        if (self.direction, self.inclusive) not in _COMPARISONS:
            raise ValueError(
                f"{self.name}: the direction is either ascending or descending"
            )

    def points(self, value: Column) -> Column:
        """Return the points assigned to ``value``."""
        value = F.nanvl(value, F.lit(None))
        comparator = _COMPARISONS[self.direction, self.inclusive]
        points = bands.score_by_thresholds(
            value, comparator, self.thresholds, self.scores
        )
        if self.valid_range is None:
            return points
        return F.when(bands.is_out_of_range(value, *self.valid_range), None).otherwise(
            points
        )


@dataclass(frozen=True)
class Score:
    """A sum of components, capped at ``cap`` and null if any component is null.

    ``aliases`` lists alternative column names for a parameter. With ``ignore_empty``, a component
    with all-null input is skipped, and one with all-null points is excluded from the sum; this
    check scans the data. ``prefixed`` prefixes component column names with the score name.
    """

    name: str
    components: tuple[Component, ...]
    cap: float | None = 24
    aliases: Mapping[str, Sequence[str]] = field(default_factory=dict)
    ignore_empty: bool = False
    prefixed: bool = True

    def column_of(self, component: Component) -> str:
        """Return the name of the column that holds a component's points."""
        return f"{self.name}_{component.name}" if self.prefixed else component.name

    @property
    def component_columns(self) -> list[str]:
        """The output column names of all components."""
        return [self.column_of(component) for component in self.components]


def add_scores(
    df: DataFrame, scores: Iterable[Score], report: RunReport | None = None
) -> DataFrame:
    """Add the component columns and the total for each score.

    A component is skipped and recorded in ``report`` if it has no input column or does not have
    exactly one more score than thresholds.
    """
    report = report or RunReport()
    for score in scores:
        df = _add_score(df, score, report)
    return df


def audit_scores(
    scored_df: DataFrame, scores: Iterable[Score], report: RunReport
) -> None:
    """Range-check each component's input and each total, recording the results in ``report``.

    An input is flagged if it is outside the component's valid range, which defaults to the
    plausible range for the component's name. ``scored_df`` is scanned once per score and again for
    examples, so materialize it first.
    """
    for score in scores:
        check_specs = {
            component.name: (
                report.used.get(score.column_of(component)),
                component.valid_range
                or PLAUSIBLE_RANGES.get(component.name, (-math.inf, math.inf)),
            )
            for component in score.components
        } | {score.name: (score.name, (-math.inf, HIGH_SOFA_THRESHOLD))}
        applicable_specs = {
            name: spec
            for name, spec in check_specs.items()
            if spec[0] in scored_df.columns
        }
        [stats_row] = scored_df.agg(
            *(_build_check_stats(*spec) for spec in applicable_specs.values())
        ).collect()
        stats_by_name = {
            name: stats
            for name, stats in zip(applicable_specs, stats_row)
            if stats.n_values
        }
        for name in check_specs:
            report.note(CheckResult(name, *stats_by_name.get(name, ())))
        if report.checks[-1].n_flagged:
            example_cols = [
                name
                for name, dtype in scored_df.dtypes
                if dtype != "double" or name == score.name
            ]
            high_totals_df = scored_df.where(
                bands.above(score.name, HIGH_SOFA_THRESHOLD)
            ).select(quote_identifiers(example_cols))
            examples = high_totals_df.sort(quote_identifiers(example_cols)).take(
                HIGH_TOTAL_EXAMPLES
            )
            report.show_high_totals(score.name, examples)


def resolve_input_column(
    parameter: str | int,
    columns: Sequence[str],
    aliases: Mapping[str, Sequence[str]],
    strict: bool = False,
) -> str | None:
    """Resolve ``parameter`` to a column by exact name, then first substring match, then alias.

    A concept id requires an exact match. Matching is case-sensitive. ``strict`` disables substring
    matching, which could resolve epinephrine to norepinephrine.
    """
    name = str(parameter)
    candidates = [name]
    if not name.isdigit():
        candidates += [
            col_name for col_name in columns if name in col_name and not strict
        ]
        candidates += aliases.get(name, ())
    return next((candidate for candidate in candidates if candidate in columns), None)


def _add_score(df: DataFrame, score: Score, report: RunReport) -> DataFrame:
    input_cols, points = {}, {}
    for component in score.components:
        name = score.column_of(component)
        input_col = resolve_input_column(
            component.parameter, df.columns, score.aliases, report.strict
        )
        expected_count = len(component.thresholds) + 1
        if input_col is None:
            report.skip(name, f"no column for {component.parameter!r}")
        elif len(component.scores) != expected_count:
            report.skip(
                name, f"has {len(component.scores)} scores but needs {expected_count}"
            )
        else:
            input_cols[name], points[name] = input_col, component.points(
                column(input_col)
            )

    excluded_cols = []
    if score.ignore_empty and points:
        count_exprs = (
            F.array(F.count(quoted(input_cols[name])), F.count(points[name]))
            for name in points
        )
        for name, (input_count, valid_count) in zip(
            input_cols, df.agg(*count_exprs).first()
        ):
            if not input_count:
                report.skip(name, f"{input_cols[name]} has no value")
                del points[name]
            elif not valid_count:
                report.leave_out(name)
                excluded_cols.append(name)
    for name in points:
        report.use(name, input_cols[name])
    total = sum_of(name for name in points if name not in excluded_cols)
    if score.cap is not None:
        total = F.when(total > score.cap, score.cap).otherwise(total)
    return df.withColumns(points).withColumn(score.name, total)


def _build_check_stats(name: str, bounds: Sequence[float]) -> Column:
    value = column(name).cast("double")
    flagged_count = F.count_if(bands.is_out_of_range(name, *bounds))
    status = F.when(flagged_count > 0, "warning").otherwise("ok")
    return F.struct(
        F.count(value).alias("n_values"),
        F.min(value),
        F.max(value),
        flagged_count,
        status,
    )
