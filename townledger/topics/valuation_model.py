"""Regression model that estimates valuations for permits with no declared value.

Cost factors are multiplicative: floor area, type of work and inflation each scale the price, so the
model is a linear regression in log space. To mirror production use, the train/test split is
time-based: the model is trained on earlier permits and evaluated on later ones.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townledger.functions.dates import epoch_millis, valid_millis_or_null
from townledger.functions.numbers import number
from townledger.operators.frames import with_computed_once
from townledger.run import Run
from townledger.settings import DEFAULTS, Settings
from townledger.storage.scratch import materialize

log = logging.getLogger(__name__)

TEST_PERIOD_START = datetime(2020, 1, 1)

_RIDGE_PENALTY = 1e-4
# Slopes are fitted within (work, structure) groups. Between-group covariance is down-weighted so
# that it only determines slopes that within-group variation cannot identify.
_BETWEEN_GROUP_WEIGHT = 0.01
# Pseudo-count of zero-effect permits added to each category to shrink its effect toward zero.
_SHRINKAGE = 1.0
_NUM_ITERATIONS = 2
_MILLIS_PER_DECADE = 3652.5 * 86_400_000
# Values outside these ranges are data entry errors and are treated as missing. Otherwise, a single
# permit dated year 1 would outweigh thousands of valid ones in a least-squares fit.
_PLAUSIBLE_SQFT = (10, 10_000_000)
_PLAUSIBLE_UNITS = (1, 10_000)
_PLAUSIBLE_DECADES = (-4.5, 4.5)
# Keeps predictions positive and finite for extreme inputs.
_MAX_LOG_VALUE = 700.0
_NUMERIC_FEATURES = (
    "log_sqft",
    "no_sqft",
    "log_units",
    "no_units",
    "decades",
    "no_date",
)
_CATEGORICAL_FEATURES = ("work", "structure")


@dataclass(frozen=True)
class ValuationModel:
    """Log-linear model: ln(value) = intercept + dot(weights, numeric features) + category effects.

    ``effects`` maps each categorical feature to a table with one row per category seen in training.
    """

    weights: tuple[float, ...] = (0.0,) * len(_NUMERIC_FEATURES)
    intercept: float = 0.0
    mean_log_value: float = 0.0
    effects: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def fit(cls, examples: DataFrame) -> "ValuationModel":
        """Fit on the ``train`` split only. If that split is empty, the model predicts 1."""
        train = examples.filter(F.col("split") == "train").withColumn(
            "log_value", F.ln("valuation")
        )
        terms = (*_NUMERIC_FEATURES, "log_value")
        within_cov_sql = ", ".join(
            f"covar_pop({left}, {right})" for left, right in _term_pairs()
        )
        group_stats = materialize(
            train.groupBy(*_CATEGORICAL_FEATURES).agg(
                F.count("*").alias("n"),
                *(F.avg(term).alias(term) for term in terms),
                F.expr(f"array({within_cov_sql})").alias("within"),
            )
        )
        model = cls(*_fit_linear_model(group_stats))
        effects = {}
        for feature in _CATEGORICAL_FEATURES * _NUM_ITERATIONS:
            effects.pop(feature, None)
            partial_estimates = replace(model, effects=effects)._with_estimate(
                group_stats
            )
            regularized_effect = F.expr(
                f"sum(n * (log_value - estimate)) / (sum(n) + {_SHRINKAGE}D)"
            )
            effects[feature] = materialize(
                partial_estimates.groupBy(feature).agg(
                    regularized_effect.alias(f"{feature}_effect")
                )
            )
        return replace(model, effects=effects)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return the ``predicted_valuation`` for each example."""
        log_value = F.col("estimate")
        clipped = F.greatest(
            F.least(log_value, F.lit(_MAX_LOG_VALUE)), F.lit(-_MAX_LOG_VALUE)
        )
        return self._with_estimate(examples).select(
            "objectid",
            "split",
            "valuation",
            F.exp(clipped).alias("predicted_valuation"),
        )

    def test_error(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the test RMSLE of the model and of a geometric mean baseline."""

        def compute_rmsle(log_estimate: Column) -> Column:
            return F.sqrt(F.avg((log_estimate - F.ln("valuation")) ** 2))

        return predictions.filter(F.col("split") == "test").agg(
            F.count("*").alias("test_rows"),
            compute_rmsle(F.ln("predicted_valuation")).alias("model_error"),
            compute_rmsle(F.lit(self.mean_log_value)).alias("baseline_error"),
            F.lit(math.exp(self.mean_log_value)).alias("baseline_valuation"),
        )

    def _with_estimate(self, df: DataFrame) -> DataFrame:
        terms = [
            F.col(name) * weight
            for name, weight in zip(_NUMERIC_FEATURES, self.weights, strict=True)
        ]
        for feature, effects in self.effects.items():
            df = df.join(effects, feature, "left")
            terms.append(F.coalesce(f"{feature}_effect", F.lit(0.0)))
        return df.withColumn("estimate", sum(terms, F.lit(self.intercept)))


def build_features(
    permits: DataFrame, test_period_start: datetime = TEST_PERIOD_START
) -> DataFrame:
    """Build non-null model features from raw permits and assign each row a ``split``."""
    cutoff_millis = epoch_millis(test_period_start)
    issued_millis = valid_millis_or_null(F.col("issuedate"))
    value = F.col("value")
    area = F.col("area")
    units = F.col("units")
    split = F.when(issued_millis < cutoff_millis, "train").when(
        issued_millis >= cutoff_millis, "test"
    )
    decades = (issued_millis - cutoff_millis) / _MILLIS_PER_DECADE
    has_area = area.between(*_PLAUSIBLE_SQFT)
    has_units = units.between(*_PLAUSIBLE_UNITS)
    parsed = with_computed_once(
        permits,
        value=number(F.col("valuation")),
        area=number(F.col("sqft")),
        units=number(F.col("new_units")),
    )
    return parsed.select(
        "objectid",
        F.coalesce(F.when(value > 0, split), F.lit("unlabelled")).alias("split"),
        value.alias("valuation"),
        F.concat_ws("=", F.lit("work"), "newclass").alias("work"),
        F.concat_ws("=", F.lit("structure"), "newtype").alias("structure"),
        F.when(has_area, F.ln(area / 1000)).otherwise(0.0).alias("log_sqft"),
        F.when(has_area, 0.0).otherwise(1.0).alias("no_sqft"),
        F.when(has_units, F.ln(units)).otherwise(0.0).alias("log_units"),
        F.when(has_units, 0.0).otherwise(1.0).alias("no_units"),
        F.when(decades.between(*_PLAUSIBLE_DECADES), decades)
        .otherwise(0.0)
        .alias("decades"),
        F.when(decades.between(*_PLAUSIBLE_DECADES), 0.0)
        .otherwise(1.0)
        .alias("no_date"),
    )


def _term_pairs() -> list[tuple[str, str]]:
    return list(combinations_with_replacement((*_NUMERIC_FEATURES, "log_value"), 2))


def _fit_linear_model(group_stats: DataFrame) -> tuple[tuple[float, ...], float, float]:
    """Fit a ridge regression from group moments and return (weights, intercept, mean log value)."""
    products = [f"{left} * {right}" for left, right in _term_pairs()]
    covariances = [f"within[{i}]" for i in range(len(products))]
    moments = [*_NUMERIC_FEATURES, "log_value", *products, *covariances]
    weighted_mean_exprs = [
        f"coalesce(sum(n * {moment}) / sum(n), 0D)" for moment in moments
    ]
    pooled_moments = group_stats.selectExpr(*weighted_mean_exprs).first()
    num_terms = len(_NUMERIC_FEATURES) + 1
    means, between_moments, within_cov = np.split(
        np.array(pooled_moments), [num_terms, num_terms + len(products)]
    )
    row_idx, col_idx = np.triu_indices(num_terms)
    covariance = np.zeros((num_terms, num_terms))
    blended_cov = within_cov + _BETWEEN_GROUP_WEIGHT * (
        between_moments - means[row_idx] * means[col_idx]
    )
    covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = blended_cov
    ridge = _RIDGE_PENALTY * np.eye(num_terms - 1)
    weights = np.linalg.solve(covariance[:-1, :-1] + ridge, covariance[:-1, -1])
    return (
        tuple(weights.tolist()),
        float(means[-1] - weights @ means[:-1]),
        float(means[-1]),
    )


def permit_valuation_model(
    spark: SparkSession, landing: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each permit's valuation and publish the model and baseline test errors."""
    run = Run(spark, landing, settings)
    features = materialize(build_features(run.feed("building_permits")))
    model = ValuationModel.fit(features)
    predictions = model.predict(features)
    metrics = run.publish("permit_valuation_error", model.test_error(predictions))
    log.info("permit valuation model: %s", metrics.first().asDict())
    return predictions
