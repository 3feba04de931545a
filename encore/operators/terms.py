"""Vocabulary-wide statistics over all posts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import whitespace_tokens
from encore.operators.params import check_k
from encore.operators.similarity import term_counts, tokens

MAX_TRACKED = 1_000_000  # the most items that approx_top_k can track


def term_user_counts(posts: DataFrame) -> DataFrame:
    """(term, n_users, n, pair_count) over single-space tokens.

    ``pair_count`` is the number of unordered user pairs sharing the term: the
    number of pairs a naive self-join on ``term`` would emit for it, the work
    that the block-pair grouping in :mod:`encore.operators.all_pairs` spreads.
    """
    per_term = term_counts(posts, "space").groupBy("term").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n")
    )
    return per_term.select(
        "term",
        "n_users",
        "n",
        (F.col("n_users") * (F.col("n_users") - 1) / 2).cast("bigint").alias("pair_count"),
    )


def top_terms(posts: DataFrame, k: int = 100) -> DataFrame:
    """The k most used white-space tokens, with the number of users of each."""
    check_k(k)
    return (
        term_counts(posts, "whitespace")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_users"))
        .orderBy(F.desc("n"), F.asc("term"))
        .limit(k)
    )


def approx_distinct_terms(posts: DataFrame, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog estimate of the vocabulary size.

    Repeated posts add no new term, so no de-duplication (and no shuffle of
    text) is needed: the sketch is merged map-side.
    """
    words = posts.select(F.explode(whitespace_tokens("text")).alias("term"))
    return words.agg(F.approx_count_distinct("term", rsd).alias("distinct_terms"))


def approx_distinct_users(posts: DataFrame, rsd: float = 0.05) -> DataFrame:
    return posts.agg(F.approx_count_distinct("user_name", rsd).alias("distinct_users"))


def approx_top_terms(posts: DataFrame, k: int = 100, epsilon: float = 0.001) -> DataFrame:
    """(term, n_est): the k most used white-space tokens, each count within epsilon * N.

    Spark's frequent-items sketch is merged map-side; tracking m items, it is off by
    at most 3.5 / m of all tokens. Any term whose exact count exceeds the k-th largest
    by more than 2 * epsilon * N is in the result. When nearly every term is rare the
    sketch reports fewer than k; terms are then counted exactly.
    """
    check_k(k)
    if not 0 < epsilon < 1:
        raise ValueError("epsilon must lie in (0, 1)")
    tracked = max(math.ceil(7 / epsilon), 4 * k)  # half the allowed error, and room for k terms
    if tracked <= MAX_TRACKED:
        words = tokens(posts, "whitespace").select("term")
        found = words.agg(F.expr(f"approx_top_k(term, {k}, {tracked})").alias("top")).first()["top"] or []
        if len(found) == k:  # k rows, so small enough to pass through the driver
            return posts.sparkSession.createDataFrame(
                [(r["item"], r["count"]) for r in found], "term string, n_est bigint"
            ).orderBy(F.desc("n_est"), F.asc("term"))
    return top_terms(posts, k).select("term", F.col("n").alias("n_est"))
