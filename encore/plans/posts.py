"""Post and recommender queries over ``posts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.config import job_path
from encore.operators import all_pairs, similarity as sim, terms
from encore.operators.posts import dedup_posts, posts_per_user as _posts_per_user
from encore.sources.tables import read_table


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def user_tokens(spark: SparkSession, root: str, user: str) -> DataFrame:
    """Every white-space token ``user`` wrote, repeats kept; error if no posts."""
    return sim.user_tokens(_posts(spark, root), user)


def user_term_frequency(spark: SparkSession, root: str, user: str, term: str) -> DataFrame:
    """How often ``user`` wrote ``term`` exactly."""
    return sim.user_term_frequency(_posts(spark, root), user, term)


def user_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """(user_name, term, n) over single-space tokens."""
    return sim.term_counts(_posts(spark, root), "space")


def user_term_counts_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """(user_name, term, n) over white-space tokens."""
    return sim.term_counts(_posts(spark, root), "whitespace")


def user_pair_similarity(spark: SparkSession, root: str, user_x: str, user_y: str) -> DataFrame:
    """Multiset-intersection size of two users' white-space tokens."""
    return sim.user_pair_similarity(_posts(spark, root), user_x, user_y)


def similar_users(spark: SparkSession, root: str, user: str, k: int = 10) -> DataFrame:
    """Top k users sharing a single-space token with ``user``."""
    return sim.similar_users(_posts(spark, root), user, k)


def similar_users_with_zeros(spark: SparkSession, root: str, user: str, k: int = 10) -> DataFrame:
    """Top k among all other users on white-space tokens, zero scores included."""
    return sim.similar_users_with_zeros(_posts(spark, root), user, k)


def user_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """White-space tokens written by each user; the self-similarity that bounds every score."""
    return sim.user_token_totals(_posts(spark, root))


def user_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Distinct white-space tokens of each user."""
    return sim.user_vocabulary_size(_posts(spark, root))


def posts_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts and first and last posting time of each account."""
    return _posts_per_user(_posts(spark, root))


def term_user_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per single-space token: users, occurrences and the user pairs that share it."""
    return terms.term_user_counts(_posts(spark, root))


def top_terms(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most used white-space tokens, with their number of users."""
    return terms.top_terms(_posts(spark, root), k)


def approx_top_terms(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most used white-space tokens, each count within 0.001 of all tokens."""
    return terms.approx_top_terms(_posts(spark, root), k)


def approx_distinct_terms(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct white-space tokens."""
    return terms.approx_distinct_terms(_posts(spark, root))


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of the number of posting accounts."""
    return terms.approx_distinct_users(_posts(spark, root))


def posts_dedup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated post table and return it read back."""
    out = out_dir or job_path(spark, "posts_dedup", root)
    dedup_posts(_posts(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def similar_users_all(
    spark: SparkSession, root: str, k: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Write every user's exact top k similar users and return the table read back."""
    out = out_dir or job_path(spark, "similar_users_all", root, k)
    all_pairs.similar_users_all(_posts(spark, root), k).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def similar_users_normalised(spark: SparkSession, root: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Write every user's top k by overlap as a share of the smaller user's words; return the table read back."""
    out = out_dir or job_path(spark, "similar_users_normalised", root, k)
    all_pairs.similar_users_normalised(_posts(spark, root), k).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def recommender_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How often users' later posts are matched to their own earlier ones, under three ways of scoring."""
    return all_pairs.recommender_backtest(_posts(spark, root))


def approx_similar_users_all(
    spark: SparkSession, root: str, k: int = 10, sample_rate: float = 0.1,
    out_dir: str | None = None,
) -> DataFrame:
    """Write every user's estimated top k similar users and return the table read back."""
    out = out_dir or job_path(spark, "approx_similar_users_all", root, k, sample_rate)
    all_pairs.approx_similar_users_all(_posts(spark, root), k, sample_rate).write.mode(
        "overwrite"
    ).parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB). Copies of a post are exact, so SELECT DISTINCT
# de-duplicates. White space is the class below (RE2 syntax); single-space
# tokens come from string_split.

WS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

_WS_TOKENS = f"""
  SELECT user_name, t AS term
  FROM (SELECT DISTINCT post_id, user_name, text FROM posts),
       unnest(regexp_split_to_array(text, '{WS}')) AS u(t)
  WHERE t <> ''
"""

_SPACE_TOKENS = """
  SELECT user_name, t AS term
  FROM (SELECT DISTINCT post_id, user_name, text FROM posts),
       unnest(string_split(text, ' ')) AS u(t)
"""

USER_TOKENS_SQL = f"SELECT term FROM ({_WS_TOKENS}) WHERE user_name = 'loopcast_daily'"

USER_TERM_COUNTS_SQL = f"""
SELECT user_name, term, count(*) AS n FROM ({_SPACE_TOKENS}) GROUP BY user_name, term
"""

USER_TERM_COUNTS_WHITESPACE_SQL = f"""
SELECT user_name, term, count(*) AS n FROM ({_WS_TOKENS}) GROUP BY user_name, term
"""

SIMILAR_USERS_SQL = f"""
WITH c AS (SELECT user_name, term, count(*) AS n FROM ({_SPACE_TOKENS}) GROUP BY user_name, term),
     t AS (SELECT term, n FROM c WHERE user_name = 'loopcast_daily')
SELECT c.user_name, CAST(sum(least(c.n, t.n)) AS BIGINT) AS score
FROM c JOIN t ON c.term = t.term
WHERE c.user_name <> 'loopcast_daily'
GROUP BY c.user_name ORDER BY score DESC, c.user_name LIMIT 10
"""

SIMILAR_USERS_WITH_ZEROS_SQL = f"""
WITH c AS (SELECT user_name, term, count(*) AS n FROM ({_WS_TOKENS}) GROUP BY user_name, term),
     t AS (SELECT term, n FROM c WHERE user_name = 'loopcast_daily'),
     s AS (SELECT c.user_name, sum(least(c.n, t.n)) AS score
           FROM c JOIN t ON c.term = t.term GROUP BY c.user_name),
     u AS (SELECT DISTINCT user_name FROM posts WHERE user_name <> 'loopcast_daily')
SELECT u.user_name, CAST(coalesce(s.score, 0) AS BIGINT) AS score
FROM u LEFT JOIN s ON s.user_name = u.user_name
ORDER BY score DESC, u.user_name LIMIT 10
"""

USER_TOKEN_TOTALS_SQL = f"""
SELECT u.user_name, CAST(coalesce(t.n_tokens, 0) AS BIGINT) AS n_tokens
FROM (SELECT DISTINCT user_name FROM posts) u
LEFT JOIN (SELECT user_name, count(*) AS n_tokens FROM ({_WS_TOKENS}) GROUP BY user_name) t
  ON t.user_name = u.user_name
"""

USER_VOCABULARY_SIZE_SQL = f"""
SELECT u.user_name, CAST(coalesce(t.n_terms, 0) AS BIGINT) AS n_terms
FROM (SELECT DISTINCT user_name FROM posts) u
LEFT JOIN (SELECT user_name, count(DISTINCT term) AS n_terms FROM ({_WS_TOKENS})
           GROUP BY user_name) t
  ON t.user_name = u.user_name
"""

POSTS_PER_USER_SQL = """
SELECT user_name, count(DISTINCT post_id) AS n_posts,
       min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
FROM posts GROUP BY user_name
"""

TERM_USER_COUNTS_SQL = f"""
SELECT term, count(*) AS n_users, CAST(sum(n) AS BIGINT) AS n,
       CAST(count(*) * (count(*) - 1) / 2 AS BIGINT) AS pair_count
FROM (SELECT user_name, term, count(*) AS n FROM ({_SPACE_TOKENS}) GROUP BY user_name, term)
GROUP BY term
"""

TOP_TERMS_SQL = f"""
SELECT term, count(*) AS n, count(DISTINCT user_name) AS n_users
FROM ({_WS_TOKENS}) GROUP BY term ORDER BY n DESC, term LIMIT 100
"""

POSTS_DEDUP_SQL = "SELECT DISTINCT post_id, user_name, text, posted_at, ingested_at FROM posts"

SIMILAR_USERS_NORMALISED_SQL = f"""
WITH c AS (SELECT user_name, term, count(*) AS n FROM ({_SPACE_TOKENS}) GROUP BY user_name, term),
     t AS (SELECT user_name, sum(n) AS total FROM c GROUP BY user_name),
     s AS (SELECT a.user_name, b.user_name AS other_user, sum(least(a.n, b.n)) AS overlap
           FROM c a JOIN c b ON a.term = b.term AND a.user_name <> b.user_name
           GROUP BY a.user_name, b.user_name),
     p AS (SELECT s.*, CAST(overlap AS DOUBLE) / least(x.total, y.total) AS score
           FROM s JOIN t x ON x.user_name = s.user_name JOIN t y ON y.user_name = s.other_user)
SELECT user_name, CAST(rank AS INTEGER) AS rank, other_user, CAST(overlap AS BIGINT) AS overlap, score
FROM (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY score DESC, overlap DESC, other_user) AS rank FROM p)
WHERE rank <= 10
"""

RECOMMENDER_BACKTEST_SQL = """
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY posted_at, post_id) AS r, count(*) OVER (PARTITION BY user_name) AS c
  FROM (SELECT DISTINCT post_id, user_name, text, posted_at FROM posts WHERE text IS NOT NULL)),
t AS (SELECT user_name, r > c // 2 AS later, unnest(string_split(text, ' ')) AS term FROM p WHERE c > 1),
n AS (SELECT user_name, later, term, count(*) AS n FROM t GROUP BY ALL),
total AS (SELECT user_name, later, sum(n) AS n FROM n GROUP BY ALL),
s AS (SELECT a.user_name, b.user_name AS other, sum(least(a.n, b.n)) AS overlap
      FROM n a JOIN n b ON a.term = b.term AND a.later AND NOT b.later GROUP BY ALL),
v AS (SELECT s.*, unnest(['overlap', 'smaller', 'larger']) AS scoring,
             unnest([overlap::DOUBLE, overlap::DOUBLE / least(x.n, y.n), overlap::DOUBLE / greatest(x.n, y.n)]) AS score
      FROM s JOIN total x ON x.user_name = s.user_name AND x.later JOIN total y ON y.user_name = other AND NOT y.later),
k AS (SELECT *, row_number() OVER (PARTITION BY scoring, user_name ORDER BY score DESC, overlap DESC, other) AS rank FROM v),
u AS (SELECT DISTINCT user_name, unnest(['overlap', 'smaller', 'larger']) AS scoring FROM p WHERE c > 1)
SELECT scoring, count(*) AS n_users, count(*) FILTER (rank = 1) AS n_first, count(*) FILTER (rank <= 10) AS n_top_10,
       avg(coalesce(1.0::DOUBLE / rank, 0)) AS mean_reciprocal_rank
FROM u LEFT JOIN (SELECT * FROM k WHERE other = user_name) USING (scoring, user_name) GROUP BY scoring
"""

SIMILAR_USERS_ALL_SQL = f"""
WITH c AS (SELECT user_name, term, count(*) AS n FROM ({_SPACE_TOKENS}) GROUP BY user_name, term),
     s AS (SELECT a.user_name, b.user_name AS other_user, sum(least(a.n, b.n)) AS score
           FROM c a JOIN c b ON a.term = b.term AND a.user_name <> b.user_name
           GROUP BY a.user_name, b.user_name)
SELECT user_name, CAST(rank AS INTEGER) AS rank, other_user, CAST(score AS BIGINT) AS score
FROM (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY score DESC, other_user) AS rank
      FROM s)
WHERE rank <= 10
"""
