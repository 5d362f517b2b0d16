"""Linear models that are fitted by MLlib, stored as a table and applied as a column expression."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.columns import sum_of
from wardlake.operators.frames import create_local_df
from wardlake.operators.statistics import column_means
from wardlake.sources.lake import Lake
from wardlake.sources.table import TableSpec

logger = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"

_INTERCEPT = "(intercept)"


class Term(NamedTuple):
    """A ``feature``, its ``weight``, and the ``fill`` value used to impute its nulls."""

    feature: str
    weight: float
    fill: float = 0.0


@dataclass(frozen=True)
class LinearModel:
    """An intercept plus weighted features. For a logistic model, the output is the log-odds."""

    intercept: float
    terms: Sequence[Term] = ()

    @classmethod
    def fit(
        cls, estimator: Estimator, df: DataFrame, features: Sequence[str], label: str
    ) -> LinearModel:
        """Fit ``estimator`` on ``df``, using the feature means as fill values for nulls."""
        fill_values = dict.fromkeys(features, 0.0) | column_means(df, features)
        feature_array = F.array(
            *(F.coalesce(name, F.lit(fill)) for name, fill in fill_values.items())
        )
        model = estimator.fit(
            df.select(
                array_to_vector(feature_array).alias("features"),
                F.col(label).alias("label"),
            )
        )
        terms = zip(
            fill_values,
            model.coefficients.toArray().tolist(),
            fill_values.values(),
            strict=True,
        )
        return cls(model.intercept, [Term(*term) for term in terms])

    @classmethod
    def load(cls, lake: Lake, name: str) -> LinearModel:
        """Load the model from the table ``models.<name>``."""
        terms = {
            row.feature: Term(*row)
            for row in lake.table(f"models.{name}").read().collect()
        }
        return cls(terms.pop(_INTERCEPT).weight, list(terms.values()))

    def save(self, lake: Lake, name: str) -> None:
        """Save the model to the table ``models.<name>``, with one row per term."""
        terms = [Term(_INTERCEPT, self.intercept), *self.terms]
        terms_df = create_local_df(
            lake.spark, terms, "feature string, weight double, fill double"
        )
        lake.table(TableSpec(f"models.{name}")).replace(terms_df.coalesce(1))

    def response(self) -> Column:
        """Return the linear predictor as a column expression."""
        terms = (
            F.coalesce(name, F.lit(fill)) * weight for name, weight, fill in self.terms
        )
        return sum_of(terms) + self.intercept


def patient_split() -> Column:
    """Split by patient to avoid leakage: ``test`` for IDs divisible by 5, otherwise ``train``."""
    return F.when(F.col("subject_id") % 5 == 0, TEST).otherwise(TRAIN)


def save_evaluation(lake: Lake, name: str, metrics: Mapping[str, float | None]) -> None:
    """Log a model's metrics on held-out patients and save them to ``models.<name>_evaluation``."""
    logger.info("%s on held-out patients: %s", name, dict(metrics))
    metrics_df = create_local_df(
        lake.spark, metrics.items(), "metric string, value double"
    )
    lake.table(TableSpec(f"models.{name}_evaluation")).replace(metrics_df.coalesce(1))
