"""Corpus preparation: filter, de-duplicate, decontaminate and tokenise documents.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept, and the folder of the other tables. All but the last
return documents with their original columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm import decontamination, line_dedup, sentencepiece_codec, simhash, toxicity
from encore.llm.common import documents, written


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    return toxicity.remove_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def cut_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that many sources share; ``n_chars`` follows the new text."""
    return line_dedup.with_length(line_dedup.remove_boilerplate(docs, count_lines=False)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return decontamination.remove_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """SentencePiece ids of every document in parts, with the text they decode to."""
    return sentencepiece_codec.round_trip(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_boilerplate),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("SentencePiece", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing the result of each."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.lower().replace(" ", "-"))
    return docs
