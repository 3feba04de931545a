"""Exact de-duplication of documents by full content, safe for very large groups.

Texts are compared in three steps: inside each task (Spark's map-side partial
aggregation), then inside salted shares of a digest, so that one text that
holds a third of all rows is spread over many tasks, and last between the few
winners of the shares. Every step groups by the text itself, never by the
digest alone. Only texts whose digest occurs more than once take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import documents, small_side, written

SALTS = 64
# A text on more rows than this is dealt out over all shares, others stay in one.
HEAVY_ROWS = 1_000


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS,
    heavy_rows: int = HEAVY_ROWS,
) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and the text's SHA-256.

    Of identical texts the row with the largest id is kept. A null text counts
    as empty, so null and empty texts form one group. Rows with a null id are
    counted but never kept; rows that repeat an id with the same text get the
    same answer. An empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("content")
    ).withColumn("digest", F.unhex(F.sha2("content", 256)))
    light = rows.select("doc_id", "digest")
    repeated = small_side(written(
        light.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        .select("digest", (F.col("n") > heavy_rows).alias("heavy")),
        "repeated-digests",
    ))

    share = F.when(F.col("heavy"), F.pmod(F.xxhash64("doc_id"), F.lit(salts))).otherwise(0).cast("long")
    suspects = rows.join(repeated, "digest").withColumn("salt", share)
    winners = (
        suspects.groupBy("digest", "heavy", "salt", "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
        .groupBy("digest", "heavy", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    )
    # Every share of a heavy text gets a copy of its winner, so that no task has to answer all rows.
    last = F.when(F.col("heavy"), F.lit(salts - 1)).otherwise(0).cast("long")
    answers = winners.select(
        "digest", "content", "keep_id", "group_size", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("salt"))
    grouped = suspects.join(answers, ["digest", "salt", "content"]).select(
        "doc_id", "keep_id", "group_size", "digest"
    )
    alone = light.join(repeated, "digest", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    return grouped.unionByName(alone).select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Which of all documents with identical text stays, for every document."""
    return exact_groups(documents(spark, root))
