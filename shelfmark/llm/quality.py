"""Text quality classifier: a small calibrated network over pooled random-indexing word vectors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from shelfmark.llm.network import Network, fit_network
from shelfmark.llm.random_indexing import (
    POOLED_FEATURE_WIDTHS,
    build_context_vectors,
    pool,
)
from shelfmark.llm.tasks import map_texts, to_matrix
from shelfmark.scratch import save

MAX_TRAINING_ROWS = 20_000
# Pseudo-count, in words, for shrinking features toward the median so short texts aren't outliers.
PRIOR_WORDS = 6
# Prior probability that a document is high quality.
PRIOR_SHARE = 0.75


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Its size is about 6 MB regardless of the training data."""

    contexts: np.ndarray
    typical: np.ndarray
    network: Network

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability of label 1, using only the full text. Null is treated as empty."""
        return map_texts(spark, self.score_text, text, "DOUBLE")

    def score_text(self, text: bytes) -> float:
        return float(
            self.network.probabilities(
                _shrink_to_prior(pool(self.contexts, text), self.typical)
            )
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit word vectors on all of ``docs`` and train the network on the labelled documents.

    Training uses at most ``max_training_rows`` documents, sampled by id hash. Labels other than 0
    and 1 are ignored, as are ids that are null, have conflicting labels or match no document.
    Duplicate labels are deduplicated; duplicate documents are not. If there are no labels or no
    documents, every text scores ``PRIOR_SHARE``.
    """
    texts = docs.select(col(id_col).alias("doc_id"), col(text_col).alias("text"))
    context_vectors = build_context_vectors(texts)
    sampled_labels = (
        labels.select(
            col(id_col).alias("doc_id"), col(label_col).cast("double").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_training_rows)
    )
    features_col = map_texts(
        docs.sparkSession, partial(pool, context_vectors), "text", "ARRAY<FLOAT>"
    )
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    examples = save(
        labelled.select(
            xxhash64("doc_id").alias("turn"), "label", features_col.alias("x")
        )
    )
    sample = examples.orderBy("turn", "x").limit(max_training_rows).toArrow()
    features = to_matrix(sample["x"], sum(POOLED_FEATURE_WIDTHS))
    feature_medians = (
        np.median(features, axis=0)
        if len(features)
        else np.zeros(sum(POOLED_FEATURE_WIDTHS))
    )
    targets = sample["label"].to_numpy()
    network = fit_network(
        _shrink_to_prior(features, feature_medians),
        targets,
        POOLED_FEATURE_WIDTHS,
        PRIOR_SHARE,
    )
    return QualityModel(context_vectors, feature_medians, network)


def _shrink_to_prior(features: np.ndarray, prior: np.ndarray) -> np.ndarray:
    num_words = np.expm1(features[..., -1:])
    return prior + (features - prior) * num_words / (num_words + PRIOR_WORDS)
