"""Predict ratings and helpfulness as a global mean plus additive effects (product, customer, ...).

Each effect is the mean residual left by the previous effects, shrunk towards zero for groups with
little data (the baseline predictor of Koren, KDD 2008). Fitting an effect takes one grouped
aggregation, and the model is stored as DataFrames, so it never has to fit on a single machine.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.operators.joins import skew_join
from shelfmark.scratch import save

SPLIT_DATE = date(2024, 1, 1)

# Shrinkage per factor, in fitting order: the total sample weight at which an effect is halved.
RATING_FACTORS = {"id_product": 4.0, "customer": 3.0}
HELPFULNESS_FACTORS = {"rating": 2.0, "customer": 2.0}


@dataclass(frozen=True)
class EffectsModel:
    """A global mean and one ``(<factor>, <factor>_effect)`` table per factor column."""

    mean: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, df: DataFrame, factors: Mapping[str, float], fallback: float
    ) -> EffectsModel:
        """Fit ``target`` weighted by ``weight``. If ``df`` is empty, the mean is ``fallback``."""
        mean = df.selectExpr("sum(weight * target) / sum(weight)").first()[0]
        model = cls(fallback if mean is None else mean, {})
        for factor, shrinkage in factors.items():
            effect_expr = (
                f"sum(weight * (target - predicted)) / (sum(weight) + {shrinkage!r}D)"
            )
            effects = (
                model.predict(df)
                .groupBy(factor)
                .agg(expr(f"{effect_expr} AS {factor}_effect"))
            )
            model = cls(model.mean, {**model.effects, factor: save(effects)})
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Null or unseen factor values contribute zero."""
        joined, terms = df, [f"{self.mean!r}D"]
        for factor, effects in self.effects.items():
            joined = skew_join(joined, effects, [factor], "left")
            terms.append(f"coalesce({factor}_effect, 0)")
        return joined.selectExpr(*df.columns, f"{' + '.join(terms)} AS predicted")


def predict_ratings(review: DataFrame, split_date: date = SPLIT_DATE) -> DataFrame:
    """Train on ratings before ``split_date`` and predict those on or after it."""
    rated_reviews = review.filter(
        "customer IS NOT NULL AND id_product IS NOT NULL AND rating BETWEEN 1 AND 5"
    ).selectExpr("*", "rating AS target", "1D AS weight")
    return _fit_and_predict_holdout(
        rated_reviews, split_date, RATING_FACTORS, fallback=3.0
    ).selectExpr("id_review", "rating", "greatest(1, least(5, predicted)) AS predicted")


def predict_helpfulness(review: DataFrame, split_date: date = SPLIT_DATE) -> DataFrame:
    """Train on reviews before ``split_date`` and predict the helpful-vote share from then on.

    Reviews with few votes have a noisy share, so they get a lower training weight.
    """
    voted_reviews = review.filter(
        "votes >= 1 AND helpful BETWEEN 0 AND votes"
    ).selectExpr("*", "helpful / votes AS target", "votes / (votes + 4D) AS weight")
    return _fit_and_predict_holdout(
        voted_reviews, split_date, HELPFULNESS_FACTORS, fallback=0.5
    ).selectExpr(
        "id_review",
        "target AS helpful_share",
        "greatest(0, least(1, predicted)) AS predicted",
    )


def _fit_and_predict_holdout(
    df: DataFrame, split_date: date, factors: Mapping[str, float], fallback: float
) -> DataFrame:
    train_filter = f"data_review < DATE '{split_date.isoformat()}'"
    return EffectsModel.fit(df.filter(train_filter), factors, fallback).predict(
        df.filter(f"NOT {train_filter}")
    )
