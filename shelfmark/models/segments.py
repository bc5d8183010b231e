"""Customer segmentation by review count, mean rating and helpful votes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shelfmark.functions.sql import exprs
from shelfmark.scratch import save

FEATURES = ("ln(reviews)", "mean_rating", "ln(1 + helpful_votes)")


def segment_reviewers(review: DataFrame, segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each customer's metrics and k-means ``segment``, fitted on standardized features."""
    customers_df = save(
        review.filter("customer IS NOT NULL AND rating BETWEEN 1 AND 5")
        .groupBy("customer")
        .agg(
            *exprs(
                "count(*) AS reviews",
                "avg(rating) AS mean_rating",
                "sum(greatest(helpful, 0)) AS helpful_votes",
            )
        )
    )
    customer_count, *feature_stats = customers_df.selectExpr(
        "count(*)",
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in FEATURES),
    ).first()
    if customer_count == 0:
        return customers_df.withColumn("segment", lit(0))
    scaled_exprs = (
        f"({feature} - {mean!r}D) / {stddev or 1.0!r}D"
        for feature, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    features_df = customers_df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(scaled_exprs)})"))
    )
    model = KMeans(
        k=segments, seed=seed, tol=0.01, maxIter=50, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
