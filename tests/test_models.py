"""Tests for model quality on held-out data and for the absence of label leakage."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr
from shelfmark.models import effects, product_groups
from shelfmark.models.segments import segment_reviewers
from shelfmark.sources.tables import read_catalog
from tests.helpers import assert_same_rows, connect_duckdb, make_df, collect_sorted_rows

RECENT_REVIEW_FILTER = "data_review >= DATE '2024-01-01'"
VALID_RATING_FILTER = (
    "customer IS NOT NULL AND id_product IS NOT NULL AND rating BETWEEN 1 AND 5"
)
VALID_VOTES_FILTER = "votes >= 1 AND helpful BETWEEN 0 AND votes"


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return read_catalog(spark, sample_dir)


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return read_catalog(spark, odd_dir)


@pytest.mark.parametrize(
    "predict, usable, target, column, bound",
    [
        (effects.predict_ratings, VALID_RATING_FILTER, "rating", "rating", 0.87),
        (
            effects.predict_helpfulness,
            VALID_VOTES_FILTER,
            "helpful / votes",
            "helpful_share",
            0.95,
        ),
    ],
)
def test_predictions_beat_mean_baseline(sample, predict, usable, target, column, bound):
    review_df = sample["review"]
    train_mean = (
        review_df.filter(f"{usable} AND NOT {RECENT_REVIEW_FILTER}")
        .selectExpr(f"avg({target})")
        .first()[0]
    )
    actual, predicted = np.array(
        collect_sorted_rows(predict(review_df), column, "predicted")
    ).T

    assert (
        len(actual) == review_df.filter(f"{usable} AND {RECENT_REVIEW_FILTER}").count()
    )
    assert np.linalg.norm(actual - predicted) < bound * np.linalg.norm(
        actual - train_mean
    )


@pytest.mark.parametrize(
    "predict, usable, answer, lowest, highest",
    [
        (effects.predict_ratings, VALID_RATING_FILTER, "rating", 1, 5),
        (effects.predict_helpfulness, VALID_VOTES_FILTER, "helpful", 0, 1),
    ],
)
def test_predictions_ignore_held_out_labels(
    odd, predict, usable, answer, lowest, highest
):
    review_df = odd["review"]
    relabelled_df = review_df.withColumn(
        answer, expr(f"IF({usable} AND {RECENT_REVIEW_FILTER}, 1, {answer})")
    )
    predictions = collect_sorted_rows(predict(review_df), "id_review", "predicted")
    cold_start_predictions = collect_sorted_rows(
        predict(review_df.filter(RECENT_REVIEW_FILTER)), "id_review", "predicted"
    )

    assert_same_rows(
        collect_sorted_rows(predict(relabelled_df), "id_review", "predicted"),
        predictions,
    )
    assert len(cold_start_predictions) == len(predictions) > 0
    assert all(
        lowest <= value <= highest for _, value in predictions + cold_start_predictions
    )


def test_classifier_beats_majority_class_baseline(sample):
    rows = collect_sorted_rows(product_groups.classify_product_group(sample["product"]))
    labelled_rows = [
        (group, predicted) for _, group, predicted in rows if group is not None
    ]

    assert len(rows) == sample["product"].filter("title IS NOT NULL").count()
    assert all(predicted is not None for *_, predicted in rows)
    majority_count = Counter(group for group, _ in labelled_rows).most_common(1)[0][1]
    assert sum(
        group == predicted for group, predicted in labelled_rows
    ) - majority_count > 0.12 * len(labelled_rows)


def test_classifier_matches_leave_one_out_naive_bayes(spark):
    titles = [
        "Red river",
        "red HILL",
        "hill road",
        "",
        "blue song",
        "Blue tune",
        "song é",
        "river song",
        "?",
        "tune",
    ]
    groups = [
        "Book",
        "Book",
        "Book",
        "Book",
        "Music",
        "Music",
        "music",
        None,
        None,
        "Book",
    ]
    words = [set(re.findall(r"\w+", title.lower())) for title in titles]
    smoothing = product_groups.SMOOTHING
    vocab_size = len(set().union(*words)) + 1

    def score(held_out_idx, group):
        train_titles = [
            words[n]
            for n in range(len(titles))
            if n != held_out_idx and groups[n] == group
        ]
        counts = Counter(word for title in train_titles for word in title)
        total = counts.total() + smoothing * vocab_size
        return len(train_titles) * math.prod(
            (counts[word] + smoothing) / total for word in words[held_out_idx]
        )

    product_df = make_df(
        spark, "product", [(n, None, *row) for n, row in enumerate(zip(titles, groups))]
    )
    expected = [
        (n, max(["Book", "Music", "music"], key=lambda g: score(n, g)))
        for n in range(len(titles))
    ]
    assert (
        collect_sorted_rows(
            product_groups.classify_product_group(product_df),
            "id_product",
            "predicted_group",
        )
        == expected
    )


def test_prediction_is_independent_of_own_label(spark):
    long_title = " ".join("abcdefghij")
    train_rows = [(long_title, "A")] * 3 + [(long_title, "B")] * 2 + [("k", "C")] * 2

    def predict_group(own_group: str | None) -> str:
        rows = [
            (n, None, *row) for n, row in enumerate([("x y z", own_group), *train_rows])
        ]
        return collect_sorted_rows(
            product_groups.classify_product_group(make_df(spark, "product", rows))
        )[0][2]

    assert {predict_group(group) for group in ("A", "B", "C", "D", None)} == {"C"}


def test_single_labelled_example_is_used_only_for_other_products(spark):
    product_df = make_df(
        spark,
        "product",
        [(1, None, "one", "Book"), (2, None, "two"), (3, None, None, "Toy")],
    )
    assert collect_sorted_rows(product_groups.classify_product_group(product_df)) == [
        (1, "Book", None),
        (2, None, "Book"),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_are_compact(spark, data_root, scale):
    rows = segment_reviewers(
        read_catalog(spark, str(data_root / scale))["review"]
    ).collect()
    features = np.array(
        [
            (math.log(r.reviews), r.mean_rating, math.log1p(r.helpful_votes))
            for r in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])

    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() > 0.95
    assert ((features - centroids[segments]) ** 2).sum() < 0.4 * (features**2).sum()


def test_segmentation_handles_edge_cases_and_identical_customers(spark, odd, odd_dir):
    sql = """SELECT customer, count(*), avg(rating), sum(if(helpful > 0, helpful, 0))
             FROM review WHERE customer IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY ALL"""
    rows = segment_reviewers(odd["review"]).collect()
    with connect_duckdb(odd_dir) as conn:
        assert_same_rows([row[:4] for row in rows], conn.sql(sql).fetchall())
    assert all(0 <= row.segment <= 4 for row in rows)

    identical_df = make_df(
        spark, "review", [(n, 1, None, f"C{n}", 5) for n in range(3)]
    )
    assert len({row.segment for row in segment_reviewers(identical_df).collect()}) == 1
