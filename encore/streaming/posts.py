"""Streaming jobs over arriving posts.

Files may arrive in any order, so every post id read is kept, in the stream's
state (on disk with the RocksDB provider) or beside the word counts, and a copy
is recognised at any age.
Late posts (posted days before they are ingested) are ordinary input here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import job_path
from encore.operators.params import check_k
from encore.operators.similarity import term_counts, top_overlaps
from encore.sources.tables import list_version, new_version, newest_version
from encore.streaming import common

LATENESS = "31 days"


def utc_instant(col: str):
    """Event time for a UTC wall-clock timestamp, whatever its type or the session time zone.

    Watermarks need a TIMESTAMP; the tables store UTC wall-clock values
    (possibly TIMESTAMP_NTZ), so the value is read as text with an explicit
    'Z' offset.
    """
    return F.concat(F.col(col).cast("timestamp_ntz").cast("string"), F.lit("Z")).cast("timestamp")


def utc_hour(col: str):
    """Start of the clock hour of a UTC wall-clock timestamp, whatever the session time zone."""
    text = F.col(col).cast("timestamp_ntz").cast("string")
    return F.concat(F.substring(text, 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def distinct_posts(posts: DataFrame) -> DataFrame:
    """Streaming posts with copies removed, however late a post or its copy arrives."""
    return posts.dropDuplicates(["post_id"])


def start_post_ingest(posts: DataFrame, state_dir: str, **trigger):
    """Append each distinct post once to ``<state_dir>/posts`` (exactly-once file sink)."""
    out = (
        distinct_posts(posts)
        .select("post_id", "user_name", "text", "posted_at", "ingested_at")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{state_dir}/_checkpoints/posts")
        .trigger(**common.trigger(**trigger))
        .start(f"{state_dir}/posts")
    )
    return [out]


TERM_KEYS = ["user_name", "term"]
HOUR_KEYS = ["user_name", "window_start"]


def start_counts(counts: DataFrame, keys: list[str], state_dir: str, reports=None, **trigger):
    """Publish counts by ``keys`` as a table below ``<state_dir>/published`` after every batch.

    ``counts`` is what :func:`term_count_stream` gives, with ``TERM_KEYS``, or any
    streaming aggregation. ``reports`` are derived from the table and published
    with it, see :func:`publish_terms` and :func:`encore.streaming.common.publish_batch`.
    """
    folder = f"{state_dir}/published"
    if keys == TERM_KEYS:
        publish = lambda batch, _: publish_terms(batch, folder, reports)
    else:
        publish = lambda batch, _: common.publish_batch(batch, folder, keys, reports=reports)
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{state_dir}/_checkpoints/counts")
        .trigger(**common.trigger(**trigger))
        .start()
    )
    return [query]


def term_count_stream(posts: DataFrame) -> DataFrame:
    """Streaming posts with what :func:`publish_terms` needs to count their words."""
    return posts.select("post_id", "user_name", "text")


def publish_terms(batch: DataFrame, folder: str, reports=None) -> None:
    """Add the single-space tokens of one micro-batch of posts to (user_name, term, n) and publish the next version.

    Each version also holds the ids of all posts counted in it, so copies are left
    out at any age, and a batch that runs again after a failure adds nothing. Words
    are counted as in a batch job: state kept for each word would cost far more.
    """
    spark = batch.sparkSession
    current, version = newest_version(spark, folder), new_version(folder)
    ids, table = None, None
    if current is not None:
        ids, table = (spark.read.parquet(f"{current}/{name}") for name in ("posts", "table"))
        batch = batch.join(ids, "post_id", "left_anti")
        if batch.isEmpty():
            return
    new_ids, counts = batch.select("post_id").distinct(), term_counts(batch, "space")
    if current is not None:
        new_ids = ids.unionByName(new_ids)
        counts = table.unionByName(counts).groupBy(*TERM_KEYS).agg(F.sum("n").alias("n"))
    new_ids.write.parquet(f"{version}/posts")
    counts.write.parquet(f"{version}/table")
    common.write_reports(spark, version, reports)
    list_version(spark, version)


def start_similar_users(posts: DataFrame, user: str, k: int, state_dir: str, **trigger):
    """Keep the word counts and, with them, the k users most similar to ``user`` current."""
    check_k(k)
    recommend = lambda counts: top_overlaps(counts, user, k)
    return start_counts(term_count_stream(posts), TERM_KEYS, state_dir, {"recommendations": recommend}, **trigger)


def hourly_counts_stream(posts: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming (user_name, window_start, n_posts) per UTC hour of posted_at."""
    # One watermark, on posting time: copies share posted_at, so de-duplicating
    # on (post_id, posting time) under it keeps each post once, and both the
    # duplicate state and the hourly windows are dropped after ``lateness``.
    return (
        posts.withColumn("_posted", utc_instant("posted_at"))
        .withWatermark("_posted", lateness)
        .dropDuplicates(["post_id", "_posted"])
        .groupBy(
            "user_name",
            F.window("_posted", "1 hour").alias("w"),
            utc_hour("posted_at").alias("window_start"),
        )
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .select("user_name", "window_start", "n_posts")
    )


# Runnable queries: stream the posts table of ``root`` to completion.


def post_stream_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The post table built by streaming ``posts``: each post id once."""
    state = out_dir or job_path(spark, "post_stream_ingest", root, common.table_version(spark, root, "posts"))
    common.run(start_post_ingest(common.table_stream(spark, root, "posts"), state))
    return spark.read.parquet(f"{state}/posts")


def stream_user_term_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-user single-space word counts kept current while posts stream in."""
    state = out_dir or job_path(spark, "stream_user_term_counts", root, common.table_version(spark, root, "posts"))
    stream = common.table_stream(spark, root, "posts")
    common.run(start_counts(term_count_stream(stream), TERM_KEYS, state))
    return common.latest(spark, f"{state}/published")


def stream_similar_users(
    spark: SparkSession, root: str, user: str, k: int = 10, out_dir: str | None = None
) -> DataFrame:
    """``user``'s top k recommendations kept current while posts stream in."""
    state = out_dir or job_path(spark, "stream_similar_users", root, common.table_version(spark, root, "posts"), user, k)
    common.run(start_similar_users(common.table_stream(spark, root, "posts"), user, k, state))
    return common.latest(spark, f"{state}/published", "recommendations").orderBy(F.desc("score"), F.asc("user_name"))


def stream_posts_per_user_hour(
    spark: SparkSession, root: str, out_dir: str | None = None
) -> DataFrame:
    """Hourly post counts per user by posting time, late posts included."""
    state = out_dir or job_path(spark, "stream_posts_per_user_hour", root, common.table_version(spark, root, "posts"))
    stream = common.table_stream(spark, root, "posts")
    common.run(start_counts(hourly_counts_stream(stream), HOUR_KEYS, state))
    return common.latest(spark, f"{state}/published")


# Reference SQL (DuckDB) for the hourly counts.
STREAM_POSTS_PER_USER_HOUR_SQL = """
SELECT user_name, date_trunc('hour', posted_at) AS window_start, count(DISTINCT post_id) AS n_posts
FROM posts GROUP BY user_name, date_trunc('hour', posted_at)
"""
