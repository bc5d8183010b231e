"""URL allowlists and blocklists, matched with an equi-join using only built-in expressions.

Each URL is expanded into host-suffix and path-prefix expressions, such as ``example.org/fr/``.
These are joined to the rules on the first four bytes of their SHA-256. The full digest confirms a
match, and the longest matching rule applies. The cost per URL is independent of the rule count.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    regexp_extract,
    sha2,
    substring,
    transform,
    translate,
    unhex,
)

from shelfmark.functions.sql import exprs
from shelfmark.operators.joins import broadcast_if_small, skew_join
from shelfmark.scratch import save

PREFIX_BYTES = 4

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    *,
    default: str = "allow",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Apply ``(host, path, verdict)`` rules, returning ``(page_id, host, path, rule, verdict)``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``. A
    rule matches its host and all subdomains if the URL path starts with the rule's path. The
    longest rule takes precedence, with ties broken by longer host, then by ``block``. Rules without
    a host or verdict are ignored, and a null rule path matches every path.

    A null URL, or one without ``://``, has an empty host and path. If no rule matches, ``rule`` is
    null and the verdict is ``default``. Each input row yields one output row, including duplicates
    and rows with null ids. Empty input returns no rows.
    """
    url = coalesce(col(url_col).cast("string"), lit(""))
    urls = pages.select(
        col(id_col).alias("page_id"),
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    hashed_rules = save(
        rules.filter("host != '' AND verdict IS NOT NULL")
        .select(_lower_ascii(col("host")).alias("host"), "path", "verdict")
        .fillna({"path": ""})
        .distinct()
        .withColumns(_build_digest_columns("host", "path", prefix_bytes))
    )
    expressions = _build_lookup_expressions(
        urls.select("host", "path"), hashed_rules
    ).withColumns(_build_digest_columns("host_suffix", "path_prefix", prefix_bytes))
    hash_prefixes = broadcast_if_small(hashed_rules.select("hash_prefix"))
    candidates = skew_join(expressions, hash_prefixes, ["hash_prefix"], "left_semi")
    precedence = (
        "struct(length(host || path), length(host), verdict = 'block', verdict, "
        "host || path AS rule) AS winner"
    )
    matches = skew_join(
        candidates, hashed_rules.selectExpr("digest", precedence), ["digest"]
    )
    best_matches = matches.groupBy("host", "path").agg(F.max("winner").alias("winner"))
    return skew_join(urls, best_matches, ["host", "path"], "left").select(
        *urls.columns,
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _build_lookup_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode URLs into host suffixes and path prefixes, only at lengths that occur in the rules.

    This bounds the cost of very long URLs. Each list collected to the driver has at most one entry
    per character of the longest rule.
    """
    label_counts, dir_lengths, other_lengths = (
        lit(sorted(values)).cast("array<int>")
        for values in rules.agg(
            *exprs(
                "collect_set(size(split(host, '[.]')))",
                "collect_set(length(path)) FILTER (WHERE endswith(path, '/'))",
                "collect_set(length(path)) FILTER (WHERE NOT endswith(path, '/'))",
            )
        ).first()
    )
    host, path = col("host"), col("path")
    suffixes = transform(
        label_counts,
        lambda count: call_function("substring_index", host, lit("."), -count),
    )
    prefix_lengths = concat(
        F.filter(dir_lengths, lambda n: substring(path, n, 1) == "/"), other_lengths
    )
    prefixes = transform(prefix_lengths, lambda n: left(path, n))
    return urls.withColumn("host_suffix", explode(array_distinct(suffixes))).withColumn(
        "path_prefix", explode(array_distinct(prefixes))
    )


def _build_digest_columns(
    host_col: str, path_col: str, prefix_bytes: int
) -> dict[str, Column]:
    # "#" is a safe delimiter because it never appears in a host or path.
    digest = unhex(sha2(concat(host_col, lit("#"), path_col), 256))
    return {"digest": digest, "hash_prefix": substring(digest, 1, prefix_bytes)}


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
