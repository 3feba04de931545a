"""Groups of accounts that write about the same things."""

from __future__ import annotations

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.functions.scores import share_difference
from encore.functions.text import whitespace_tokens
from encore.sources.tables import new_version

# Words are filed under so many numbers, which bounds every profile and centre whatever the vocabulary.
BUCKETS = 1 << 15
SEED = 17
_EDGES = r"^[^\p{L}\p{N}@#]+|[^\p{L}\p{M}\p{N}]+$"


def account_words(posts: DataFrame) -> DataFrame:
    """(user_name, term): each account's distinct lower-case words, without the punctuation around them."""
    tokens = posts.select("user_name", F.explode(whitespace_tokens(F.lower("text"))).alias("token"))
    return tokens.select("user_name", F.regexp_replace("token", _EDGES, "").alias("term")).where("term <> ''").distinct()


def user_groups(posts: DataFrame, folder: str, groups: int = 8, n_terms: int = 10) -> DataFrame:
    """(user_name, group_id, n_users, terms): every account in one of at most ``groups`` groups.

    A word counts once for an account, and the more the fewer accounts use it, so
    neither busy accounts nor common words decide. The accounts are split in two by
    the angle between their words, then the larger groups again. Groups
    are numbered from 1, the largest first. ``terms`` are the words whose share of
    accounts is most clearly larger inside the group than outside. Accounts that share
    no telling word with another have no group: nulls. Every run writes
    its words, profiles and groups to a new version below ``folder``.
    """
    if groups < 2:
        raise ValueError(f"groups must be at least 2, got {groups}")
    spark, run = posts.sparkSession, new_version(folder)

    def written(df: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema(schema or df.schema).parquet(f"{run}/{name}")

    words = written(account_words(posts), "words")
    accounts = posts.select("user_name").distinct()
    n_accounts = accounts.count()

    # A word of one account links it to nobody, and one that all accounts use tells nothing.
    spread = words.groupBy("term").agg(F.count(F.lit(1)).alias("n_all")).where((F.col("n_all") > 1) & (F.col("n_all") < n_accounts))
    profiles = (
        words.join(spread, "term")
        .groupBy("user_name", F.pmod(F.xxhash64("term"), F.lit(BUCKETS)).cast("int").alias("bucket"))
        .agg(F.sum(F.log(F.lit(n_accounts) / F.col("n_all"))).alias("weight"))
        .groupBy("user_name").agg(F.sort_array(F.collect_list(F.struct("bucket", "weight"))).alias("entries"))
    )
    # Written in the stored form of sparse vectors and read as such, so that no row passes through Python.
    vectors = profiles.select("user_name", F.struct(
        F.lit(0).cast("byte").alias("type"), F.lit(BUCKETS).alias("size"),
        F.col("entries.bucket").alias("indices"), F.col("entries.weight").alias("values"),
    ).alias("profile"))
    vectors = written(vectors, "profiles", StructType([vectors.schema["user_name"]]).add("profile", VectorUDT()))
    if vectors.isEmpty():
        placed = accounts.select("user_name", F.lit(0).alias("cluster")).limit(0)
    else:
        split = BisectingKMeans(featuresCol="profile", predictionCol="cluster", k=groups, distanceMeasure="cosine", seed=SEED)
        placed = written(split.fit(vectors).transform(vectors).select("user_name", "cluster"), "placed")

    # At most ``groups`` rows, so this side can always be broadcast.
    sizes = placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_users")).withColumn(
        "group_id", F.row_number().over(Window.orderBy(F.desc("n_users"), "cluster")))
    inside, size = F.col("n_inside"), F.col("n_users")
    score = share_difference(inside, size, F.col("n_all") - inside, n_accounts - size)
    telling = (
        words.join(placed, "user_name").groupBy("cluster", "term").agg(F.count(F.lit(1)).alias("n_inside"))
        .join(spread, "term").join(F.broadcast(sizes), "cluster").where(size < n_accounts).withColumn("score", score).where("score > 0")
        .withColumn("rank", F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("score"), "term"))).where(F.col("rank") <= n_terms)
        .groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).getField("term").alias("terms"))
    )
    described = written(sizes.join(telling, "cluster", "left"), "groups")
    return accounts.join(placed, "user_name", "left").join(F.broadcast(described), "cluster", "left").select(
        "user_name", "group_id", "n_users", "terms")
