"""Words that suddenly spread from one week to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.scores import share_difference
from encore.functions.text import whitespace_tokens
from encore.operators.params import check_k
from encore.operators.posts import in_shares


def _week_start(time: str) -> Column:
    """The Monday on or before a time; times with a zone are read in the session's."""
    return F.date_sub(F.next_day(F.col(time).cast("date"), "Mon"), 7)


def trending_terms(posts: DataFrame, k: int = 10) -> DataFrame:
    """(week_start, rank, term, n_users, n_users_before, score): each week's k fastest spreading words.

    The score compares the shares of active accounts that use a word in two
    neighbouring weeks (two-proportion z statistic), so it does not matter how
    often an account repeats a word or a post was delivered. A week without
    active accounts in the week before has no rows.
    """
    check_k(k)
    dated = in_shares(posts.select(_week_start("posted_at").alias("week_start"), "user_name", "text"), "week_start", "user_name")
    words = dated.select("week_start", "user_name", F.explode(whitespace_tokens("text")).alias("term")).distinct()
    used = words.groupBy("week_start", "term").agg(F.count(F.lit(1)).alias("n_users"))
    active = (
        posts.where(F.size(whitespace_tokens("text")) > 0).select(_week_start("posted_at").alias("week_start"), "user_name").distinct()
        .groupBy("week_start").agg(F.count(F.lit(1)).alias("a"))
    )
    weeks = active.join(active.select(F.date_add("week_start", 7).alias("week_start"), F.col("a").alias("b")), "week_start")

    by_term = Window.partitionBy("term").orderBy("week_start")
    follows = F.lag("week_start").over(by_term) == F.date_sub("week_start", 7)
    used = used.withColumn("n_users_before", F.when(follows, F.lag("n_users").over(by_term)).otherwise(F.lit(0)))

    n, before, a, b = (F.col(c) for c in ("n_users", "n_users_before", "a", "b"))
    # One row a week, so the weeks can always be broadcast.
    scored = used.join(F.broadcast(weeks), "week_start").withColumn("score", F.when(n * b > before * a, F.round(share_difference(n, a, before, b), 6)).otherwise(F.lit(0.0)))
    best = Window.partitionBy("week_start").orderBy(F.desc("score"), F.asc("term"))
    return (
        scored.where("score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("week_start", "rank", "term", "n_users", "n_users_before", "score")
    )
