"""Removal of boilerplate lines that many sites share.

For every distinct line, HyperLogLog sketches of the sites it occurs on are
built in salted shares and merged. A line whose estimate is clearly above the
threshold is boilerplate; one near the threshold gets an exact count of its
sites. Each boilerplate line stays once, in the document with the smallest id,
so that no text is lost from the corpus as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import documents, written

MIN_SITES = 10
SALTS = 32
# Sketches of 2**12 registers have a standard error of about 1.6 %; estimates
# within five of those of the threshold, and at least one site, are recounted.
LOG_REGISTERS = 12
NEAR = 0.08


def _lines(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    split = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("version"), F.col(site_col).cast("string").alias("site"),
        F.posexplode(F.split(F.col(text_col), "\n")).alias("pos", "line"),
    )
    trimmed = F.trim("line")
    return split.where(trimmed != "").select("doc_id", "version", "site", "pos", F.unhex(F.md5(trimmed)).alias("key"))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES, salts: int = SALTS) -> DataFrame:
    """Keys of the lines on at least ``min_sites`` sites, with the smallest id that has each.

    ``lines`` has the columns key, site and doc_id. Rows without a site are
    never evidence of spread.
    """
    shares = lines.groupBy("key", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")).agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("home")
    )
    # A line on min_sites sites has at least that many rows; all others need no sketch.
    frequent = written(
        shares.groupBy("key").agg(F.sum("n").alias("n"), F.min("home").alias("home"))
        .where(F.col("n") >= min_sites).select("key", "home"),
        "frequent-lines",
    )
    placed = written(lines.where("site is not null").join(frequent.select("key"), "key")
                     .select("key", "site", "doc_id"), "frequent-line-sites")
    sketched = (
        placed.groupBy("key", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
        .agg(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS)).alias("sketch"))
        .groupBy("key").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sites"))
    )
    margin = max(1.0, NEAR * min_sites)
    estimates = written(sketched.where(F.col("sites") >= min_sites - margin), "line-spread")
    near = estimates.where(F.col("sites") <= min_sites + margin).select("key")
    recounted = (
        placed.join(near, "key").select("key", "site").distinct()
        .groupBy("key").agg(F.count(F.lit(1)).alias("sites")).where(F.col("sites") >= min_sites)
    )
    widespread = estimates.where(F.col("sites") > min_sites + margin).select("key").unionByName(
        recounted.select("key")
    )
    return widespread.join(frequent, "key")


def remove_boilerplate(
    docs: DataFrame, min_sites: int = MIN_SITES, id_col: str = "doc_id",
    text_col: str = "text", site_col: str = "source", count_lines: bool = True,
) -> DataFrame:
    """``docs`` with boilerplate lines cut from the text; rows and other columns stay.

    Adds ``n_lines`` and ``n_removed`` if ``count_lines``. Rows without an id lose
    no lines, but count as evidence of their site. Lines are compared without surrounding
    spaces, blank lines stay, and null texts stay null with zero lines. Of
    several rows that repeat the smallest id, each keeps its line. A document
    whose lines are all boilerplate keeps an empty text.
    """
    lines = _lines(docs, id_col, text_col, site_col)
    spread = written(boilerplate_lines(lines, min_sites), "boilerplate")
    cuts = (
        lines.join(spread, "key").where(F.col("doc_id") != F.col("home"))
        .groupBy(F.col("doc_id").alias("_cut_id"), F.col("version").alias("_cut_version")).agg(F.collect_set("pos").alias("_cut"))
    )
    parts = F.split(F.col(text_col), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_cut"))
    # Rows may repeat an id with another text, where other lines are to be cut.
    same_text = (F.col(id_col) == F.col("_cut_id")) & (F.xxhash64(text_col) == F.col("_cut_version"))
    joined = docs.join(cuts, same_text, "left")
    cleaned = F.when(F.col("_cut").isNull(), F.col(text_col)).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("_parts"), i)), "\n")
    )
    counts = {
        "n_lines": F.coalesce(F.size("_parts"), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.size("_cut"), F.lit(0)).cast("long"),
    }
    return (
        joined.withColumn("_parts", parts)
        .withColumns({text_col: cleaned} | (counts if count_lines else {}))
        .drop("_cut_id", "_cut_version", "_cut", "_parts")
    )


def with_length(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with the stored text length brought up to date, where there is such a column."""
    if length_col not in docs.columns:
        return docs
    return docs.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that many sources share."""
    docs = documents(spark, root).select("doc_id", "source", "text")
    return remove_boilerplate(docs).select("doc_id", "n_lines", "n_removed", "text")
