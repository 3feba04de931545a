"""Find benchmark items inside training documents.

An item counts as leaked when a document contains at least 80 % of the item's
distinct five-word shingles. A short item is a tiny part of a long document, so
whole-set similarity is useless; instead the small side is sketched. Items are
partitioned by size, and each size class has its own number m of MinHash
values: the m smallest shingle hashes of an item, with m one more than the
shingles that an item of the class may miss. A document that contains the item
then holds at least one of them, so the search loses nothing. Candidates are
verified by counting the shingles themselves. An item of fewer than five words
is one shorter shingle, for which documents are also cut into shingles of its
length. All of it is built-in Spark functions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import documents, small_side, written

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def _with_words(df: DataFrame, text: str) -> DataFrame:
    """Adds ``words``: lower-cased runs of letters and digits."""
    spaced = F.trim(F.regexp_replace(F.lower(F.col(text)), r"[^\p{L}\p{N}]+", " "))
    return df.withColumn("words", F.split(spaced, " ")).where(spaced != "")


def _shingles(df: DataFrame, k: int, make, name: str, shorter: tuple[int, ...] = ()) -> DataFrame:
    """A row with ``make(k words)`` for each position, and with as many words as each of ``shorter`` says.

    At the end of a text, shingles hold the words that are left, so a text shorter
    than ``k`` words gives one at least. The words are combined after exploding the
    positions, which Spark compiles into one loop with the join that follows.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - min((k, *shorter)), F.lit(0)))
    shingle = lambda n: make(*(F.get(F.col("words"), F.col("_at") + j) for j in range(n)))
    made = F.explode(F.array(*map(shingle, (k, *shorter)))) if shorter else shingle(k)
    return df.select("*", F.explode(starts).alias("_at")).withColumn(name, made).drop("_at", "words", "body")


def find_leaks(
    docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, k: int = SHINGLE_WORDS,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Pairs (doc_id, item_id) with the share of the item's shingles the document holds.

    Case and punctuation are ignored. Items or documents with a null id, or
    without any letter or digit, match nothing; repeated rows of an id count as
    one document or item holding the text of all its rows. An item of fewer
    than ``k`` words is found wherever a document has just those words in a row.
    """
    # Both skip the nulls past the end of a short text.
    hashed = partial(_shingles, k=k, make=F.xxhash64, name="hash")
    spelled = partial(_shingles, k=k, make=partial(F.concat_ws, " "), name="shingle")
    entries = _with_words(items.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).alias("item_id"), F.col(item_text_col).alias("body")), "body")
    shorter = tuple(sorted(r[0] for r in entries.select(F.size("words")).where(F.size("words") < k).distinct().collect()))
    parts = written(spelled(entries).distinct(), "benchmark-shingles")
    sizes = parts.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_shingles"))

    # Size classes double; each is sketched for the largest item it may hold.
    hashes = hashed(entries).distinct()
    upper = F.pow(F.lit(2), F.ceil(F.log2("n_shingles")))
    needed = F.floor(upper * (1 - containment) + 1e-9) + 1
    sketches = (
        hashes.groupBy("item_id").agg(F.sort_array(F.collect_list("hash")).alias("sorted"))
        .join(sizes, "item_id")
        .select("item_id", F.explode(F.slice("sorted", F.lit(1), needed.cast("int"))).alias("hash"))
    )
    sketches = written(sketches, "benchmark-sketches")

    pages = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("body"))
    probes = hashed(_with_words(pages, "body"), shorter=shorter)
    candidates = written(
        probes.join(small_side(sketches), "hash").select("doc_id", "item_id").distinct(), "leak-candidates")

    suspects = pages.join(small_side(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    shared = (
        spelled(_with_words(suspects, "body"), shorter=shorter).join(small_side(parts), "shingle")
        .select("doc_id", "item_id", "shingle").distinct()
        .groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("n_shared"))
    )
    return (
        shared.join(candidates, ["doc_id", "item_id"], "left_semi").join(sizes, "item_id")
        .where(F.col("n_shared") >= F.col("n_shingles") * containment - 1e-9)
        .select("doc_id", "item_id", (F.col("n_shared") / F.col("n_shingles")).alias("containment"))
    )


def remove_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    leaked = written(find_leaks(docs, items).select(F.col("doc_id").alias("_leaked")).distinct(), "leaked")
    return docs.join(small_side(leaked), F.col("doc_id") == F.col("_leaked"), "left_anti")


def benchmark_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its containment."""
    return find_leaks(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
