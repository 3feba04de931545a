"""Who writes like this user? Word-overlap similarity between accounts.

Let n(u, w) be how often user u wrote token w over their posts (each post
id once). The similarity of x and y is the size of the multiset intersection

    score(x, y) = sum over w of min(n(x, w), n(y, w))

It is symmetric, unnormalised, and score(x, x) is x's token count. All
operators work on the long table (user_name, term, n) built by
:func:`term_counts`, so similarity is an equi-join on ``term`` followed by a
grouped sum, never a nested loop over users.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import tokenizer, whitespace_tokens
from encore.operators.params import check_k
from encore.operators.posts import by_account, dedup_posts, in_shares


def tokens(posts: DataFrame, split: str = "whitespace") -> DataFrame:
    """(user_name, term) per token occurrence, over de-duplicated posts."""
    tok = tokenizer(split)
    return dedup_posts(in_shares(posts, "post_id"), "user_name", "text").select(
        "user_name", F.explode(tok("text")).alias("term")
    )


def account_tokens(posts: DataFrame, split: str = "space", n_shares: int | None = None) -> list[DataFrame]:
    """(share, user_name, term) per token occurrence, in the tables that :func:`by_account` makes."""
    tok = tokenizer(split)
    return [dedup_posts(p, "share", "user_name", "text").select("share", "user_name", F.explode(tok("text")).alias("term"))
            for p in by_account(posts, n_shares)]


def account_counts(posts: DataFrame, split: str = "space", n_shares: int | None = None) -> list[DataFrame]:
    """(share, user_name, term, n): occurrences of each token per user, in the tables that :func:`by_account` makes."""
    return [words.groupBy("share", "user_name", "term").agg(F.count(F.lit(1)).alias("n")) for words in account_tokens(posts, split, n_shares)]


def united(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def term_counts(posts: DataFrame, split: str = "space") -> DataFrame:
    """(user_name, term, n): occurrences of each token per user.

    ``split='space'`` splits at every U+0020 (empty tokens count, as in the
    recommender's first stage); ``split='whitespace'`` at runs of white space.
    Texts are shuffled once, by user, and counted where they arrive. Only prolific
    accounts are counted in parts, which send one row per distinct word, not per post.
    """
    return united(account_counts(posts, split)).drop("share")


def _require_user(posts: DataFrame, user: str) -> DataFrame:
    mine = posts.where(F.col("user_name") == F.lit(user))
    if mine.isEmpty():
        raise ValueError(f"user {user!r} has no posts")
    return mine


def user_tokens(posts: DataFrame, user: str) -> DataFrame:
    """Every white-space token of one user, repeats kept; error if no posts.

    The user filter is pushed into the Parquet scan; only that user's posts
    are de-duplicated and split.
    """
    mine = _require_user(posts, user)
    return dedup_posts(mine, "text").select(F.explode(whitespace_tokens("text")).alias("term"))


def user_term_frequency(posts: DataFrame, user: str, term: str) -> DataFrame:
    """(n): how often ``user`` wrote exactly ``term``; 0 when never."""
    mine = posts.where(F.col("user_name") == F.lit(user))
    words = dedup_posts(mine, "text").select(F.explode(whitespace_tokens("text")).alias("term"))
    return words.agg(F.count_if(F.col("term") == F.lit(term)).alias("n"))


def _user_counts(posts: DataFrame, user: str, split: str, n_name: str) -> DataFrame:
    mine = posts.where(F.col("user_name") == F.lit(user))
    return (
        term_counts(mine, split)
        .select("term", F.col("n").alias(n_name))
    )


def user_pair_similarity(posts: DataFrame, user_x: str, user_y: str) -> DataFrame:
    """(score) of two users on white-space tokens; 0 when nothing is shared."""
    cx = _user_counts(posts, user_x, "whitespace", "nx")
    cy = _user_counts(posts, user_y, "whitespace", "ny")
    return cx.join(cy, "term", "inner").agg(
        F.coalesce(F.sum(F.least("nx", "ny")), F.lit(0).cast("bigint")).alias("score")
    )


# Above this many distinct target words the target side is not broadcast.
BROADCAST_TERMS = 1_000_000


def overlap_scores(
    words: DataFrame | list[DataFrame], target: DataFrame, broadcast_terms: int = BROADCAST_TERMS
) -> DataFrame:
    """(user_name, score) from other users' token rows and the target's counts.

    ``words`` holds one (user_name, term) row per token occurrence of every
    other user, or is what :func:`account_tokens` gives; ``target`` holds (term, n_target). The target side is
    materialised once (in the session's checkpoint folder when one is set) and
    counted. Up to ``broadcast_terms`` words it is broadcast and the tokens
    are joined with it map-side before aggregating, so only shared words reach
    the (user, term) aggregation and its shuffle. Beyond that, the tokens are
    aggregated first and joined by a shuffle join on ``term``, whose skewed
    (very common) terms adaptive execution splits.
    """
    if target.sparkSession.sparkContext.getCheckpointDir():
        target = target.checkpoint(eager=True)
    few = target.count() <= broadcast_terms

    def scores(words: DataFrame) -> DataFrame:
        user = [c for c in words.columns if c != "term"]
        if few:
            counts = (
                words.join(F.broadcast(target), "term")
                .groupBy(*user, "term")
                .agg(F.count(F.lit(1)).alias("n"), F.max("n_target").alias("n_target"))
            )
        else:
            counts = (
                words.groupBy(*user, "term")
                .agg(F.count(F.lit(1)).alias("n"))
                .join(target, "term")
            )
        return counts.groupBy(*user).agg(F.sum(F.least("n", "n_target")).alias("score")).select("user_name", "score")

    return united([scores(w) for w in (words if isinstance(words, list) else [words])])


def similarity_scores(
    posts: DataFrame, user: str, split: str = "space", broadcast_terms: int = BROADCAST_TERMS
) -> DataFrame:
    """(user_name, score) for every other user sharing at least one token.

    The target's counts are read through a pushed-down filter; scoring is
    :func:`overlap_scores` (broadcast below a checked size, shuffle join above).
    """
    target = _user_counts(posts, user, split, "n_target")
    words = account_tokens(posts.where(F.col("user_name") != F.lit(user)), split)
    return overlap_scores(words, target, broadcast_terms)


def similar_users(posts: DataFrame, user: str, k: int = 10, split: str = "space") -> DataFrame:
    """Top k users sharing a token with ``user``; an unknown user gives no rows."""
    return (
        similarity_scores(posts, user, split)
        .orderBy(F.desc("score"), F.asc("user_name"))
        .limit(check_k(k))
    )


def top_overlaps(counts: DataFrame, user: str, k: int = 10, broadcast_terms: int = BROADCAST_TERMS) -> DataFrame:
    """Top k users by overlap with ``user``, from a stored (user_name, term, n) table.

    Up to ``broadcast_terms`` words of the user are broadcast, so that the table is
    not shuffled. Beyond that, Spark splits very common words of the shuffle join.
    """
    is_user = F.col("user_name") == F.lit(user)
    mine = counts.where(is_user).select("term", F.col("n").alias("n_target"))
    if mine.count() <= broadcast_terms:
        mine = F.broadcast(mine)
    return (
        counts.where(~is_user).join(mine, "term").groupBy("user_name").agg(F.sum(F.least("n", "n_target")).alias("score"))
        .orderBy(F.desc("score"), F.asc("user_name")).limit(check_k(k))
    )


def similar_users_with_zeros(posts: DataFrame, user: str, k: int = 10) -> DataFrame:
    """Top k among all other users on white-space tokens, zero scores included.

    Raises ValueError when ``user`` has no posts.
    """
    check_k(k)
    _require_user(posts, user)
    candidates = posts.where(F.col("user_name") != F.lit(user)).select("user_name").distinct()
    scores = similarity_scores(posts, user, "whitespace")
    return (
        candidates.join(scores, "user_name", "left")
        .select("user_name", F.coalesce("score", F.lit(0).cast("bigint")).alias("score"))
        .orderBy(F.desc("score"), F.asc("user_name"))
        .limit(k)
    )


def user_token_totals(posts: DataFrame) -> DataFrame:
    """(user_name, n_tokens): white-space tokens per user, 0 for blank writers.

    Counts tokens per post with ``size`` (no explode) before copies are removed,
    so that no text is shuffled, then sums per user.
    """
    counted = posts.select(
        "post_id",
        "user_name",
        F.when(F.col("text").isNull(), F.lit(0))
        .otherwise(F.size(whitespace_tokens("text")))
        .cast("bigint")
        .alias("k"),
    )
    return dedup_posts(counted, "user_name", "k").groupBy("user_name").agg(F.sum("k").alias("n_tokens"))


def user_vocabulary_size(posts: DataFrame) -> DataFrame:
    """(user_name, n_terms): distinct white-space tokens per user, 0 if none."""
    words = dedup_posts(posts, "user_name", "text").select(
        "user_name", F.explode_outer(whitespace_tokens("text")).alias("term")
    )
    return words.groupBy("user_name").agg(F.countDistinct("term").alias("n_terms"))
