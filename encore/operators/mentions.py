"""Who and what posts mention: artists by stage name, accounts by their handle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import whitespace_tokens
from encore.sources.tables import new_version

DAMPING = 0.85
STEPS_PER_JOB = 8
_CLOSING = ".,:;!?"


def normal_words(text: str) -> Column:
    """Lower-case text whose runs of anything but letters, marks and digits are single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))


def artist_name_mentions(artists: DataFrame, albums: DataFrame, posts: DataFrame) -> DataFrame:
    """(name, n_artists, n_posts, n_users, total_sales) per distinct normalised stage name.

    Posts are cut into phrases as long as the names are, and joined to the names
    by equality; only ids of matching posts are shuffled further. Names that
    nobody mentions have zeros, those without sales a null total.
    """
    named = artists.select("id", normal_words("art_name").alias("name")).where("name <> ''").distinct()
    sales = albums.select("id", "artist_id", "num_of_sales").distinct().groupBy("artist_id").agg(F.sum("num_of_sales").alias("sales"))
    names = named.join(sales, named["id"] == sales["artist_id"], "left").groupBy("name").agg(
        F.countDistinct(named["id"]).alias("n_artists"), F.sum("sales").alias("total_sales"))

    lengths = [r["n"] for r in named.select(F.size(F.split("name", " ")).alias("n")).distinct().collect()]
    words = posts.select("post_id", "user_name", F.split(normal_words("text"), " ").alias("words")).where("words is not null")
    phrases = lambda n: F.when(F.size("words") >= n, F.transform(
        F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: F.array_join(F.slice("words", i, n), " "))).otherwise(F.array().cast("array<string>"))
    if lengths:
        found = words.select("post_id", "user_name", F.explode(F.array_distinct(F.flatten(F.array(*map(phrases, lengths))))).alias("name"))
    else:
        found = words.select("post_id", "user_name", F.lit("").alias("name"))
    # Each step combines before it shuffles, so a name that a third of all posts holds does not load one task.
    mentioned = (
        found.join(named.select("name").distinct(), "name").distinct()
        .groupBy("name", "user_name").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("name").agg(F.sum("n").alias("n_posts"), F.count(F.lit(1)).alias("n_users"))
    )
    zero = F.lit(0).cast("long")
    return names.join(mentioned, "name", "left").select(
        "name", "n_artists", F.coalesce("n_posts", zero).alias("n_posts"), F.coalesce("n_users", zero).alias("n_users"), "total_sales")


def account_mentions(posts: DataFrame) -> DataFrame:
    """(user_name, mentioned, n_posts): how many of an account's posts mention another account.

    A mention is a token of '@', an exact account name, and perhaps closing
    punctuation. As names may end in punctuation themselves, the longest name
    that fits counts. Accounts that mention themselves are left out.
    """
    accounts = posts.select(F.col("user_name").alias("mentioned")).distinct()
    longest = accounts.agg(F.max(F.length("mentioned"))).first()[0] or 0
    handles = (
        posts.where(F.col("text").contains("@"))
        .select("post_id", "user_name", F.explode(whitespace_tokens("text")).alias("token"))
        .where(F.col("token").startswith("@"))
        .select("post_id", "user_name", F.expr("substring(token, 2)").alias("handle")).distinct()
        .withColumn("least", F.length(F.rtrim("handle", F.lit(_CLOSING)))).where(F.col("least") <= longest)
    )
    fits = handles.withColumn("n", F.explode(F.sequence("least", F.least(F.length("handle"), F.lit(longest)))))
    return (
        fits.withColumn("mentioned", F.expr("substring(handle, 1, n)")).join(accounts, "mentioned")
        .groupBy("post_id", "user_name", "handle").agg(F.max_by("mentioned", "n").alias("mentioned"))
        .where("mentioned <> user_name").select("post_id", "user_name", "mentioned").distinct()
        .groupBy("user_name", "mentioned").agg(F.count(F.lit(1)).alias("n_posts"))
    )


def account_influence(posts: DataFrame, folder: str, tolerance: float = 5e-5) -> DataFrame:
    """(user_name, n_posts, n_users, influence): accounts weighed by who mentions them.

    Influence is the share of time that a reader spends on an account who follows
    mentions with probability 0.85 and otherwise goes anywhere. All jumps
    land evenly, so the shares are proportional to the sum of what one unit for
    each account becomes after 0, 1, 2, ... followed mentions. ``flow`` is the
    newest term of that sum and ``total`` the sum so far. If no flow exceeds the
    part r of its total, t terms leave out at most r * t of any result, which ends
    the loop below ``tolerance``. Every few steps are written to ``folder``, so that a
    lost executor costs only those.
    """
    spark, run = posts.sparkSession, new_version(folder)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    accounts = posts.select("user_name").distinct()
    mentions = written(account_mentions(posts), "mentions")
    all_of = mentions.groupBy("user_name").agg(F.sum("n_posts").alias("all_posts"))
    followed = mentions.join(all_of, "user_name").select(
        "user_name", F.col("mentioned").alias("to"), (DAMPING * F.col("n_posts") / F.col("all_posts")).alias("share"), F.lit(0).alias("own"))
    # An edge of each account to itself hands on its total.
    edges = written(followed.unionByName(accounts.select("user_name", F.col("user_name").alias("to"), F.lit(0.0).alias("share"), F.lit(1).alias("own"))), "edges")

    state, steps, left = accounts.select("user_name", F.lit(1.0).alias("flow"), F.lit(1.0).alias("total")), 0, 1.0
    while left * (steps + 1) > tolerance:
        for _ in range(STEPS_PER_JOB):
            state = state.join(edges, "user_name").groupBy(F.col("to").alias("user_name")).agg(
                F.sum(F.col("flow") * F.col("share")).alias("flow"), F.sum(F.col("total") * F.col("own")).alias("total"),
            ).withColumn("total", F.col("total") + F.col("flow"))
        steps += STEPS_PER_JOB
        state = written(state, f"step-{steps}")
        left = state.agg(F.max(F.col("flow") / F.col("total"))).first()[0] or 0.0

    whole = state.agg(F.sum("total")).first()[0]
    received = mentions.groupBy("mentioned").agg(F.sum("n_posts").alias("n_posts"), F.count(F.lit(1)).alias("n_users"))
    zero = F.lit(0).cast("long")
    return state.join(received, state["user_name"] == received["mentioned"], "left").select(
        "user_name", F.coalesce("n_posts", zero).alias("n_posts"), F.coalesce("n_users", zero).alias("n_users"), (F.col("total") / F.lit(whole)).alias("influence"))
