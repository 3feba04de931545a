"""Post-level operators: de-duplication and activity per account."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Posts whose words a task counts in memory at once, whatever the size of the table and its files.
POSTS_PER_TASK = 100_000


def in_shares(posts: DataFrame, *keys: str) -> DataFrame:
    """The same posts, those with equal ``keys`` together, in shares of about ``POSTS_PER_TASK``.

    Grouping by these keys and more then needs no further shuffle. A table that
    fits one share stays as it is.
    """
    shares = math.ceil(posts.count() / POSTS_PER_TASK)
    if shares <= 1:
        return posts
    return posts.repartition(max(shares, posts.sparkSession.sparkContext.defaultParallelism), *keys)


def by_account(posts: DataFrame, n_shares: int | None = None) -> list[DataFrame]:
    """The same posts with a column ``share``, as tables of different accounts; all posts of an account are in one share.

    Each share of the first table is also in one task, so that grouping by ``share``
    and more needs no further shuffle. Accounts with more than ``POSTS_PER_TASK``
    posts would keep such a task busy for long: they are in a second table, if
    there are any, spread by ``post_id``. Without ``n_shares`` a share has about
    ``POSTS_PER_TASK`` posts.
    """
    tasks = posts.sparkSession.sparkContext.defaultParallelism
    n, busy, n_busy = posts.groupBy("user_name").agg(F.count(F.lit(1)).alias("n")).withColumn("busy", F.col("n") > POSTS_PER_TASK).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.collect_list(F.when(F.col("busy"), F.col("user_name"))), F.sum(F.when(F.col("busy"), F.col("n")))).first()
    if n_shares is None:
        n_shares = math.ceil(n / POSTS_PER_TASK)
        if n_shares <= 1:
            return [posts.withColumn("share", F.lit(0))]
        n_shares = max(n_shares, tasks)
    share = F.pmod(F.xxhash64("user_name"), F.lit(n_shares)).cast("int")
    is_busy = F.coalesce(F.col("user_name").isin(busy), F.lit(False))
    if not busy:
        return [posts.withColumn("share", share).repartitionById(n_shares, "share")]
    spread = posts.where(is_busy).withColumn("share", share + n_shares)
    return [posts.where(~is_busy).withColumn("share", share).repartitionById(n_shares, "share"),
            spread.repartition(max(math.ceil(n_busy / POSTS_PER_TASK), tasks), "post_id")]


def dedup_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """One row per post_id, with ``post_id`` and the given columns (all five by default).

    Redelivered rows are exact copies, so ``distinct`` over the needed
    columns removes them with a hash aggregate whose shuffle carries only
    those columns; post ids are uniformly spread, so no task is hot.
    """
    from encore.schemas import POST_COLUMNS

    wanted = ["post_id"] + [c for c in (columns or POST_COLUMNS) if c != "post_id"]
    return posts.select(*wanted).distinct()


def posts_per_user(posts: DataFrame) -> DataFrame:
    """(user_name, n_posts, first_posted_at, last_posted_at) per account.

    Counting distinct post ids makes copies count once without first
    shuffling the text column.
    """
    return posts.groupBy("user_name").agg(
        F.countDistinct("post_id").alias("n_posts"),
        F.min("posted_at").alias("first_posted_at"),
        F.max("posted_at").alias("last_posted_at"),
    )
