"""Product group models: title-based classification and sales rank regression on review count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmark.functions.sql import exprs
from shelfmark.operators.conflicts import deduplicate_by_key
from shelfmark.operators.frames import repartition_for_fanout, with_child_counts
from shelfmark.operators.joins import skew_join
from shelfmark.reports.products import HAS_SALESRANK
from shelfmark.scratch import save

# Laplace smoothing, so that an unseen word does not give a group zero probability.
SMOOTHING = 1.0

_TITLE_TOKENS_SQL = (
    r"array_distinct(regexp_extract_all(lower(title), r'[\p{L}\p{N}]+', 0))"
)


def classify_product_group(product: DataFrame) -> DataFrame:
    """Predict each titled product's group from its title tokens using multinomial naive Bayes.

    The model consists only of counts, so each product's own contribution is subtracted before
    scoring. This gives leave-one-out validation with a single fit. Every group is scored.
    """
    titled_df = product.filter("title IS NOT NULL")
    # Add an empty sentinel token to every title, so that its count is the size of the group.
    tokens_df = (
        repartition_for_fanout(titled_df, "id_product")
        .selectExpr("id_product", "prod_group", f"{_TITLE_TOKENS_SQL} AS words")
        .selectExpr(
            "id_product",
            "prod_group",
            "size(words) AS length",
            "explode(words || array('')) AS word",
        )
    )
    token_counts_df = save(
        tokens_df.groupBy(*exprs("word", "prod_group AS candidate")).agg(
            *exprs("count(*) AS titles", "sum(length) AS words")
        )
    )
    group_totals_df = token_counts_df.filter("word = ''")
    model_df = skew_join(
        token_counts_df.drop("words"),
        group_totals_df.selectExpr(
            "candidate", "titles AS group_titles", "words AS group_words"
        ),
        ["candidate"],
    )
    vocab_size = token_counts_df.select("word").distinct().count()

    is_own_group = "INT(candidate <=> prod_group)"
    log_prior = f"ln(group_titles - {is_own_group})"
    log_denominator = (
        f"ln(group_words - {is_own_group} * length + {SMOOTHING * vocab_size})"
    )
    scores_df = (
        skew_join(tokens_df, save(model_df), ["word"])
        .filter(f"titles > {is_own_group}")
        .groupBy("id_product", "candidate")
        .agg(
            expr(
                f"""max({log_prior} - length * {log_denominator})
                    + sum(IF(word = '', 0, log1p((titles - {is_own_group}) / {SMOOTHING}D))) AS score"""
            )
        )
    )
    predictions_df = deduplicate_by_key(
        scores_df, ["id_product"], "round(score, 9) DESC, candidate"
    )
    return titled_df.join(predictions_df, "id_product", "left").selectExpr(
        "id_product", "prod_group", "candidate AS predicted_group"
    )


def fit_salesrank(product: DataFrame, review: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(sales rank) on ln(1 + loaded reviews) per group.

    Groups in which either variable is constant are excluded.
    """
    ranked_df = product.filter(f"prod_group IS NOT NULL AND {HAS_SALESRANK}")
    return (
        with_child_counts(ranked_df, "id_product", {"reviews": review})
        .selectExpr("prod_group", "ln(1 + reviews) AS x", "ln(salesrank) AS y")
        .groupBy("prod_group")
        .agg(
            *exprs(
                "count(*) AS products",
                "regr_slope(y, x) AS slope",
                "regr_intercept(y, x) AS intercept",
                "regr_r2(y, x) AS r_squared",
                "min(x) < max(x) AND min(y) < max(y) AS varies",
            )
        )
        .filter("varies")
        .drop("varies")
    )
