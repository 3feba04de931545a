"""Helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import shared_root

# Rows a side may have to be broadcast; larger sides take a shuffle join.
BROADCAST_ROWS = 500_000
Model = TypeVar("Model")


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{root}/documents.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the cluster's shared folder that nothing else uses."""
    return f"{shared_root(spark)}/encore/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    Cuts the lineage: later steps read files that survive a lost executor
    instead of computing the input again. Every call writes to a new folder.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def short_batches(batches: Iterator[pa.RecordBatch], column: int = 1, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text; a longer text comes alone.

    Words and ids take far more memory as Python objects than the text does in Arrow.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first, done = 0, 0
        while first < batch.num_rows:
            stop = max(first + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(first, stop - first)
            first, done = stop, int(ends[stop - 1])
    pa.default_memory_pool().release_unused()  # workers live on for other tasks


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow, written table for broadcast if it has at most ``limit`` rows."""
    return F.broadcast(df) if df.count() <= limit else df


def sample_by_id(docs: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows of ``docs``, always the same ones; rows without an id are never taken.

    Only ids are sorted; other columns are read for the chosen rows alone.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = docs.select("doc_id").where("doc_id is not null").orderBy(*order).limit(limit).distinct()
    return docs.join(F.broadcast(chosen), "doc_id").orderBy(*order).limit(limit)


def fit_in_task(sample: DataFrame, fit: Callable[[list[dict]], Model]) -> Model:
    """``fit`` of the rows of a bounded sample, run in a single task.

    The driver receives the fitted model only. A task that is lost is run again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(rows))], pa.binary())], ["model"])

    found = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(found["model"]) if found else fit([])
