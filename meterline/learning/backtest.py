"""Backtesting for per-key event prediction, using only historical data.

The last hours before the cutoff form the training window: features are computed as of the start of that window,
and a logistic regression is fitted to the outcomes within it. The same features, computed as of the cutoff, are
then scored. Data from partitions at or after the cutoff therefore cannot leak into a predicted probability.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.hours import parse_hour_label, shift
from meterline.operators.prepare import filter_valid_labels
from meterline.scratch import materialize

# Keeps the weights finite when a feature separates the outcomes perfectly.
_RIDGE_PENALTY = 1e-3

# The last digits of floating-point sums depend on task order; rounding makes reruns reproducible.
_DECIMALS = 6


@dataclass(frozen=True)
class Backtest:
    """A backtest defined by the entity `keys`, the `cutoff` hour label where history ends, and the prediction horizon."""

    keys: Sequence[str]
    cutoff: str
    horizon_hours: int

    def history(self, df: DataFrame) -> DataFrame:
        """Return distinct pre-cutoff rows, once for each `as_of` hour they precede, with their `age` in hours."""
        history_df = filter_valid_labels(
            df.filter(F.col("event_date_hour") < self.cutoff).distinct()
        )
        snapshots = history_df.withColumn(
            "as_of", F.explode(F.lit([self._rehearsal_hour, self._cutoff_hour]))
        )
        return snapshots.withColumn("age", F.col("as_of") - F.col("hour")).filter(
            F.col("age") > 0
        )

    def predict(
        self,
        features_df: DataFrame,
        features: Mapping[str, Column],
        occurrences: DataFrame,
    ) -> DataFrame:
        """Return each key's row as of the cutoff, with the predicted `probability` and the actual outcome, `happened`.

        `features_df` has one row per key and `as_of`, derived from `history`; the features must be non-null in it.
        """
        examples = features_df.join(
            self._outcomes(occurrences), [*self.keys, "as_of"], "left"
        ).fillna(False, "happened")
        examples = materialize(
            examples.withColumns(
                {name: value.cast("double") for name, value in features.items()}
            )
        )
        log_odds = _fit_logistic_regression(
            examples.filter(F.col("as_of") == self._rehearsal_hour), list(features)
        )
        probability = F.round(1 / (1 + F.exp(-log_odds)), _DECIMALS)
        return examples.filter(F.col("as_of") == self._cutoff_hour).withColumn(
            "probability", probability
        )

    def _outcomes(self, occurrences: DataFrame) -> DataFrame:
        recent = occurrences.filter(
            F.col("event_date_hour") >= shift(self.cutoff, -self.horizon_hours)
        )
        as_of = F.when(
            F.col("hour") < self._cutoff_hour, self._rehearsal_hour
        ).otherwise(self._cutoff_hour)
        positives = (
            filter_valid_labels(recent)
            .select(*self.keys, as_of.alias("as_of"))
            .distinct()
        )
        return positives.withColumn("happened", F.lit(True))

    @property
    def _cutoff_hour(self) -> int:
        return parse_hour_label(self.cutoff)

    @property
    def _rehearsal_hour(self) -> int:
        return self._cutoff_hour - self.horizon_hours


def _fit_logistic_regression(examples: DataFrame, features: Sequence[str]) -> Column:
    """Fit a model and return the log odds of `happened`. Use the smoothed base rate if the label or all features are constant."""
    variation_checks = F.array(*(F.min(name) < F.max(name) for name in features))
    num_examples, num_positives, variation_flags = examples.agg(
        F.count("*"), F.count_if("happened"), variation_checks
    ).first()
    varying_features = [
        name for name, varies in zip(features, variation_flags, strict=True) if varies
    ]
    if not varying_features or num_positives in (0, num_examples):
        return F.lit(math.log((num_positives + 1) / (num_examples - num_positives + 1)))

    training_df = examples.select(
        array_to_vector(F.array(*varying_features)).alias("features"),
        F.col("happened").cast("double").alias("label"),
    )
    # Iteratively reweighted least squares (IRLS) converges in a few passes, whereas gradient methods take dozens.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
    ).fit(training_df)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(varying_features, model.coefficients, strict=True)
    )
    return sum(terms, F.lit(model.intercept))
