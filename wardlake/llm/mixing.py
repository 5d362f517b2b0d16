"""Resample a corpus to target shares of source, language and topic by raking.

Spark sums the tokens in each cell (one combination of categories). Iterative proportional fitting
(Deming and Stephan, 1940) then finds a factor per category so that the products of the factors,
used as sampling rates, meet all the target shares at once. If the cell count is small, the fit runs
in NumPy on the driver; otherwise the cells stay distributed and Spark computes the same fit.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wardlake.functions.columns import column
from wardlake.llm.documents import with_result_columns
from wardlake.llm.sampling import uniform
from wardlake.llm.shingles import encode_utf8
from wardlake.llm.workers import apply_text_udf
from wardlake.llm.workspace import Workspace, broadcast_if_small
from wardlake.operators.frames import create_local_df

MAX_LOCAL_CELLS = 250_000
MAX_ITERATIONS = 2_000
TOLERANCE = 1e-9
_KEYWORD_BYTES = 6
_UNMET_TARGETS_WARNING = "The target shares cannot all be met; one is off by %.2f%%"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Marginal:
    """Target token shares for the values of one ``column``, which are compared as strings.

    ``shares`` maps values to weights; unlisted values get weight 0. If it is omitted, a value's
    share is proportional to its token count raised to ``exponent``: 1 preserves the distribution
    and 0 makes it uniform. Every value, including null, then has its own target, regardless of
    cardinality.
    """

    column: str
    shares: Mapping[str, float] | None = None
    exponent: float = 1.0


def profile_texts(docs: DataFrame, num_topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` columns to a corpus that lacks them.

    Tokens are whitespace-separated words. A text's keyword is its most frequent word of at least
    six bytes, with ties going to the earliest, and keywords are hashed into ``num_topics`` buckets.
    A null or empty text has 0 tokens. Existing columns with either name are replaced.
    """
    arrow_type = pa.struct([("n_tokens", pa.int64()), ("topic", pa.int32())])

    def profile_text(text: bytes) -> tuple[int, int]:
        words = text.lower().split()
        counts = Counter([word for word in words if len(word) >= _KEYWORD_BYTES])
        return (
            len(words),
            xxh3_64_intdigest(max(counts, key=counts.get, default=b"")) % num_topics,
        )

    profile_col = apply_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(map(profile_text, encode_utf8(texts)), arrow_type),
        "struct<n_tokens: long, topic: int>",
    )
    profiled = docs.select(F.struct("*").alias("row"), profile_col.alias("found"))
    return with_result_columns(
        profiled, {name: F.col("found")[name] for name in ("n_tokens", "topic")}
    )


def mix_documents(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    token_share: float,
    max_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Sample ``token_share`` of the tokens in ``docs`` to match all ``marginals``.

    ``docs`` must have ``doc_id``, ``n_tokens`` and the marginals' columns. Every row is returned,
    without a shuffle, with its cell's sampling ``rate`` and its number of sampled ``copies``. The
    expected number of copies equals the rate, which is capped at ``max_copies``. Existing columns
    with either name are replaced.

    A category too small for its target is included in full, and the others cover the shortfall.
    Conflicting targets are met as closely as possible, prioritizing the last marginal, and a
    warning is logged. Null or negative token counts are treated as 0, and a cell with no tokens has
    rate 0. The random draw depends only on ``doc_id`` and ``seed``, so duplicate rows get the same
    result.
    """
    cell_key = F.array(
        *(column(marginal.column).cast("string") for marginal in marginals)
    )
    token_sum = F.sum(F.greatest("n_tokens", F.lit(0))).alias("tokens")
    with Workspace(docs.sparkSession) as workspace:
        cells = workspace.store(
            docs.groupBy(cell_key.alias("cell")).agg(token_sum).where("tokens > 0")
        )
        if cells.count() <= MAX_LOCAL_CELLS:
            cell_rates = workspace.keep(
                _fit_locally(cells, marginals, token_share, max_copies)
            )
        else:
            cell_rates = workspace.keep(
                _rake_distributed(cells, marginals, token_share, max_copies, workspace)
            )

    keyed_docs = docs.select(F.struct("*").alias("row"), cell_key.alias("cell"))
    keyed_docs = keyed_docs.join(broadcast_if_small(cell_rates), "cell", "left")
    rate = F.coalesce("rate", F.lit(0.0))
    copies = F.ceil(rate - uniform("row.doc_id", seed=seed)).cast("int")
    return with_result_columns(keyed_docs, {"rate": rate, "copies": copies})


def rake(
    codes: np.ndarray,
    token_counts: np.ndarray,
    weights: Sequence[np.ndarray],
    budget: float,
    max_rate: float,
) -> np.ndarray:
    """Fit per-cell rates that sample ``budget`` tokens in proportion to ``weights``.

    Cell ``i`` has ``token_counts[i]`` tokens and belongs to category ``codes[axis, i]`` on each
    axis. Its rate is the product of its categories' factors, capped at ``max_rate``.
    """
    is_eligible = np.all(
        [weight[axis_codes] > 0 for axis_codes, weight in zip(codes, weights)], axis=0
    )
    supply = max_rate * token_counts * is_eligible
    budget = min(budget, supply.sum())
    if budget <= 0 or budget == supply.sum():
        return max_rate * is_eligible * float(budget > 0)
    targets = [
        _allocate_budget(budget, weight, np.bincount(axis_codes, supply, len(weight)))
        for axis_codes, weight in zip(codes, weights)
    ]
    raw_rates = is_eligible * max_rate * budget / supply.sum()
    for _ in range(MAX_ITERATIONS):
        max_error = 0.0
        for axis_codes, target in zip(codes, targets):
            expected = np.bincount(
                axis_codes, token_counts * np.minimum(raw_rates, max_rate), len(target)
            )
            max_error = max(max_error, np.abs(expected - target).max() / budget)
            factors = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            # Without this cap, conflicting targets would make some raw rates overflow.
            raw_rates = np.minimum(
                raw_rates * factors[axis_codes], max_rate / TOLERANCE
            )
        if max_error < TOLERANCE:
            break
    else:
        log.warning(_UNMET_TARGETS_WARNING, 100 * max_error)
    return np.minimum(raw_rates, max_rate)


def _allocate_budget(
    budget: float, weights: np.ndarray, supply: np.ndarray
) -> np.ndarray:
    """Allocate ``budget`` by ``weights``, redistributing any excess over a category's ``supply``."""
    saturated = supply == 0
    while not saturated.all():
        allocations = (
            (budget - supply[saturated].sum()) * weights / weights[~saturated].sum()
        )
        if not (allocations > supply)[~saturated].any():
            return np.where(saturated, supply, allocations)
        saturated |= allocations > supply
    return supply


def _fit_locally(
    cells: DataFrame, marginals: Sequence[Marginal], token_share: float, max_rate: float
) -> DataFrame:
    """Fit the ``rate`` of each ``cell`` on the driver using ``rake``."""
    rows = cells.orderBy("cell").collect()
    token_counts = np.array([row.tokens for row in rows], float)
    codes = np.zeros((len(marginals), len(rows)), int)
    weights = []
    for axis, marginal in enumerate(marginals):
        label_codes = {}
        codes[axis] = [
            label_codes.setdefault(row.cell[axis], len(label_codes)) for row in rows
        ]
        if marginal.shares is None:
            weights.append(np.bincount(codes[axis], token_counts) ** marginal.exponent)
        else:
            weights.append(
                np.array(
                    [marginal.shares.get(label, 0) for label in label_codes], float
                )
            )
    rates = rake(
        codes, token_counts, weights, token_share * token_counts.sum(), max_rate
    )
    cell_rates = zip((row.cell for row in rows), rates.tolist())
    return create_local_df(
        cells.sparkSession, cell_rates, "cell array<string>, rate double"
    )


def _rake_distributed(
    cells: DataFrame,
    marginals: Sequence[Marginal],
    token_share: float,
    max_rate: float,
    workspace: Workspace,
) -> DataFrame:
    """Fit the ``rate`` of each ``cell`` as in ``rake``, using Spark aggregations and joins."""
    is_eligible = F.lit(True)
    for axis, marginal in enumerate(marginals):
        is_eligible &= _category_weight(marginal, F.col("cell")[axis]) > 0
    cells = cells.withColumn(
        "supply", F.col("tokens") * is_eligible.cast("double") * max_rate
    )
    total_tokens, supply = cells.agg(F.sum("tokens"), F.sum("supply")).first()
    budget = min(token_share * total_tokens, supply)
    fitted = cells.where("supply > 0").drop("supply")
    if budget <= 0 or budget == supply:
        return fitted.select("cell", F.lit(max_rate * float(budget > 0)).alias("rate"))

    targets = [
        _compute_targets(cells, axis, marginal, budget, workspace)
        for axis, marginal in enumerate(marginals)
    ]
    fitted = fitted.withColumn("product", F.lit(max_rate * budget / supply))
    rate = F.least("product", F.lit(max_rate))
    expected_tokens = F.sum(rate * F.col("tokens")).alias("drawn")
    factor = F.expr("IF(drawn > 0, target / drawn, 1)")
    scaled = F.least(F.col("product") * factor, F.lit(max_rate / TOLERANCE))
    for _ in range(MAX_ITERATIONS):
        max_error = 0.0
        fitted = fitted.withColumn("before", F.col("product"))
        for axis, target in enumerate(targets):
            keyed_cells = fitted.select("*", _category_join_key(axis))
            totals = workspace.store(
                keyed_cells.groupBy("category")
                .agg(expected_tokens)
                .join(target, "category")
            )
            max_error = max(
                max_error,
                totals.selectExpr("max(abs(drawn - target))").first()[0] / budget,
            )
            keyed_cells = keyed_cells.join(totals, "category").withColumn(
                "product", scaled
            )
            fitted = workspace.store(keyed_cells.select(fitted.columns))
        if (
            max_error < TOLERANCE
            or _convergence_delta(fitted, max_rate) * MAX_ITERATIONS
            < TOLERANCE * budget
        ):
            break
    if max_error >= TOLERANCE:
        log.warning(_UNMET_TARGETS_WARNING, 100 * max_error)
    return fitted.select("cell", rate.alias("rate"))


def _convergence_delta(fitted: DataFrame, max_rate: float) -> float:
    """Return the last iteration's token-weighted change, which tends to 0 even if targets conflict.

    Growth beyond ``max_rate`` is ignored. Other changes are measured relative to the product, so a
    product that is still falling toward ``max_rate`` or rising from near zero is not missed.
    """
    before, after = F.col("before"), F.col("product")
    decrease = F.when(
        after < before, (1 - after / before) * F.least(before, F.lit(max_rate))
    )
    change = decrease.when(
        (after > before) & (before < max_rate), 1 - before / after
    ).otherwise(0)
    return fitted.agg(F.sum(change * F.col("tokens"))).first()[0]


def _compute_targets(
    cells: DataFrame, axis: int, marginal: Marginal, budget: float, workspace: Workspace
) -> DataFrame:
    """Compute the ``target`` of each ``category`` with nonzero supply, as in ``_allocate_budget``."""
    totals = cells.groupBy(_category_join_key(axis)).agg(
        *(F.sum(c).alias(c) for c in ("tokens", "supply"))
    )
    weight = _category_weight(marginal, F.col("category")[0]).alias("weight")
    totals = workspace.store(
        totals.where("supply > 0").select("category", "supply", weight)
    )
    scale = 0.0
    while True:
        saturated = F.col("weight") * scale > F.col("supply")
        sum_cols = F.when(saturated, F.col("supply")).otherwise(0), F.when(
            ~saturated, F.col("weight")
        )
        allocated, remaining_weight = totals.agg(*map(F.sum, sum_cols)).first()
        if not remaining_weight or (budget - allocated) / remaining_weight <= scale:
            break
        scale = (budget - allocated) / remaining_weight
    return totals.select(
        "category", F.least(F.col("weight") * scale, "supply").alias("target")
    )


def _category_weight(marginal: Marginal, label: Column) -> Column:
    if marginal.shares is None:
        return F.pow("tokens", F.lit(marginal.exponent))
    labels = F.lit(list(marginal.shares)).cast("array<string>")
    shares = F.lit([float(share) for share in marginal.shares.values()]).cast(
        "array<double>"
    )
    return F.coalesce(
        F.try_element_at(F.map_from_arrays(labels, shares), label), F.lit(0.0)
    )


def _category_join_key(axis: int) -> Column:
    """Return a cell's label on ``axis`` as a one-element array, which is a null-safe join key."""
    return F.slice("cell", axis + 1, 1).alias("category")
