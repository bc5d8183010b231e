"""PII detection with weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Labelers vote on candidate spans. Expectation-maximisation estimates each labeler's reliability from
their agreement across the corpus, without manual labels. The resulting soft labels train a span
classifier, which also uses features that the labelers do not cover.

A candidate's votes and features are encoded as an integer *profile*. There are fewer than 10,000
possible profiles, and their counts are sufficient statistics for training at any corpus size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring, transform

from shelfmark.llm.network import sigmoid
from shelfmark.llm.pii_labelers import (
    LABELERS,
    FEATURE_CARDINALITIES,
    find_candidates,
    extract_span_features,
)
from shelfmark.llm.tasks import map_texts
from shelfmark.scratch import save

DEFAULT_THRESHOLD = 0.7
# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITIES = np.array([0.95, 0.8, 0.8, 0.8])
PRIOR_VOTES = 50

_PROFILE_SHAPE = (3,) * len(LABELERS) + FEATURE_CARDINALITIES
_CANDIDATES_TYPE = (
    "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, is_base: BOOLEAN, profile: INT>>"
)
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class SpanModel:
    """The labelers' ``reliabilities``, and the ``weights`` of the logistic span classifier."""

    reliabilities: np.ndarray
    weights: np.ndarray

    def accepted_profiles(self, threshold: float) -> np.ndarray:
        """Return a boolean mask over all profiles, true where the probability is at least ``threshold``."""
        return (
            sigmoid(
                _encode_features(np.arange(math.prod(_PROFILE_SHAPE))) @ self.weights
            )
            >= threshold
        )


def detect_pii(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    threshold: float = DEFAULT_THRESHOLD,
) -> tuple[DataFrame, SpanModel]:
    """Return ``(doc_id, spans)`` for every row, and the model fitted on the whole corpus.

    Spans are ``(kind, start, end, is_base)`` with code point offsets, ordered by start and kind. Base
    spans (well-formed emails, IPv4 addresses, card numbers and international phone numbers) are
    always kept; the classifier decides on the rest. Null or empty text has no spans. Duplicate rows
    and null ids are preserved, and empty input returns no rows.
    """
    candidates_col = map_texts(
        docs.sparkSession, profiled_candidates, text_col, _CANDIDATES_TYPE
    )
    candidates = save(
        docs.select(col(id_col).alias("doc_id"), candidates_col.alias("spans"))
    )
    profile_counts = (
        candidates.selectExpr("explode(spans.profile) AS profile")
        .groupBy("profile")
        .count()
    )
    profiles, counts = profile_counts.toArrow().sort_by("profile").columns
    model = fit_span_model(profiles.to_numpy(), counts.to_numpy())

    accepted_mask = lit(model.accepted_profiles(threshold).tobytes())
    spans = F.filter(
        "spans",
        lambda span: span.is_base
        | (substring(accepted_mask, span.profile + 1, 1) == b"\1"),
    )
    output_spans = transform(spans, lambda span: span.dropFields("profile"))
    return candidates.select("doc_id", output_spans.alias("spans")), model


def redact(
    spark: SparkSession,
    text: Column | str,
    model: SpanModel,
    threshold: float = DEFAULT_THRESHOLD,
) -> Column:
    """Replace each PII span with a placeholder such as ``<email>``. Null becomes an empty string."""
    return map_texts(
        spark,
        partial(_redact_spans, model.accepted_profiles(threshold)),
        text,
        "STRING",
    )


def profiled_candidates(content: bytes) -> list[tuple[str, int, int, bool, int]]:
    """Return ``(kind, start, end, is_base, profile)`` for every candidate, regardless of its votes."""
    text = content.decode(errors="replace")
    candidates = []
    for span in find_candidates(text):
        votes = [labeler(text, span) for labeler in LABELERS]
        multi_index = (
            *(vote + 1 for vote in votes),
            *extract_span_features(text, span),
        )
        profile = int(np.ravel_multi_index(multi_index, _PROFILE_SHAPE))
        candidates.append((span.kind, span.start, span.end, span.is_base, profile))
    return candidates


def fit_span_model(profiles: np.ndarray, counts: np.ndarray) -> SpanModel:
    """Fit labeler reliabilities and the span classifier from the candidate count of each profile."""
    features = _encode_features(profiles)
    votes = features[:, : len(LABELERS)]
    reliabilities = estimate_reliabilities(votes, counts)
    vote_weights = _log_odds(reliabilities)
    soft_labels = sigmoid(votes @ vote_weights)
    # Augment the training data by masking one labeler at a time. This forces the classifier to
    # learn from the span features, so it generalises to spans on which a labeler abstains.
    dropout_masks = 1 - np.eye(len(LABELERS), features.shape[1])
    views = [features, *(features * mask for mask in dropout_masks)]
    sample_weights = np.concatenate(
        [counts / 2, np.tile(counts / 2 / len(LABELERS), len(LABELERS))]
    )
    prior_weights = np.pad(vote_weights, (0, sum(FEATURE_CARDINALITIES)))
    weights = _fit_logistic(
        np.vstack(views),
        np.tile(soft_labels, len(views)),
        sample_weights,
        prior_weights,
    )
    return SpanModel(reliabilities, weights)


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy with EM, given rows of votes and the count of each row."""
    reliabilities = PRIOR_RELIABILITIES
    num_votes = counts @ (votes != 0)
    for _ in range(1_000):
        pii_probs = sigmoid(votes @ _log_odds(reliabilities))[:, None]
        expected_correct = counts @ (
            (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        )
        prev_reliabilities = reliabilities
        reliabilities = (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITIES) / (
            num_votes + PRIOR_VOTES
        )
        if np.abs(reliabilities - prev_reliabilities).max() < 1e-9:
            break
    return reliabilities


def _encode_features(profiles: np.ndarray) -> np.ndarray:
    """Convert profiles to a matrix of labeler votes followed by one-hot encoded span features."""
    multi_index = np.unravel_index(profiles, _PROFILE_SHAPE)
    votes = np.stack(multi_index[: len(LABELERS)], axis=1) - 1.0
    one_hot = (
        np.eye(cardinality)[codes]
        for cardinality, codes in zip(
            FEATURE_CARDINALITIES, multi_index[len(LABELERS) :]
        )
    )
    return np.hstack([votes, *one_hot])


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit a weighted logistic regression by damped Newton steps, L2-regularised towards ``prior``."""
    weights = prior
    for _ in range(200):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (
            sample_weights * (predicted - labels)
        ) + _L2_PENALTY * (weights - prior)
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights = weights - step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _redact_spans(accepted_mask: np.ndarray, content: bytes) -> str:
    text = content.decode(errors="replace")
    parts = []
    cursor = 0
    for kind, start, end, is_base, profile in profiled_candidates(content):
        if is_base or accepted_mask[profile]:
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind}>"]
            cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
