"""Removal of long passages that an earlier document already holds.

A passage is a window of 50 consecutive words. Comparing every window of every
document would shuffle the whole corpus many times over, so the search seeds
and extends:

* Winnowing picks one anchor for each window, the ten words in it with the
  smallest hash. Equal windows pick the same anchor at the same place, so only
  documents that share an anchor can share a window. Neighbouring windows mostly
  have the same anchor and travel as one run.
* Documents are joined on their anchors. Where the run around an anchor is the
  same in both directions, all its windows repeat at once, whatever the number
  of copies. Where runs differ on one side, the first document of each version
  is extended window by window to find how far the texts agree.
* Overlapping windows of a document merge into maximal repeats, which are cut.

A word is a run of characters other than ASCII white space, taken unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import documents, written

WINDOW_WORDS = 50
ANCHOR_WORDS = 10
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Sequence:
    """Hashes of any stretch of a text's words in constant time."""

    def __init__(self, text: str | None):
        words = (text or "").encode().split()
        self.n = len(words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, self.n)
        power = np.full(self.n + 1, _BASE, np.uint64)
        power[0] = 1
        self._back = np.full(self.n + 1, _INVERSE, np.uint64)
        self._back[0] = 1
        np.cumprod(power, out=power)
        np.cumprod(self._back, out=self._back)
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * power[:-1], dtype=np.uint64)))

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        span = (self._sums[stops] - self._sums[starts]) * self._back[starts]
        return _mixed(span + (stops - starts).astype(np.uint64))

    def runs(self, window: int, anchor: int) -> tuple[np.ndarray, ...]:
        """Anchor hash, hash of all words covered, first window and number of windows of each run."""
        if self.n < window:
            return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
        at = np.arange(self.n - anchor + 1)
        seeds = self.hashes(at, at + anchor)
        width, best = 1, at  # best: the first smallest seed among ``width`` neighbours
        while width < window - anchor + 1:
            step = min(width, window - anchor + 1 - width)
            left, right = best[:-step], best[step:]
            best = np.where(seeds[right] < seeds[left], right, left)
            width += step
        first = np.flatnonzero(np.concatenate(([True], best[1:] != best[:-1])))
        count = np.diff(np.concatenate((first, [len(best)])))
        return seeds[best[first]], self.hashes(first, first + count - 1 + window), first, count


def _columns(names: list[str], parts: list[list[np.ndarray]], ids: list, sizes: list[int], kind: pa.DataType):
    """One batch of the ids, each repeated as often as it has rows, and the joined columns."""
    of = pa.array(np.repeat(np.arange(len(ids)), sizes))
    columns = [pa.array(ids, kind).take(of)]
    for values in zip(*parts):
        joined = np.concatenate(values)
        columns.append(pa.array(joined.view(np.int64) if joined.dtype == np.uint64 else joined))
    return pa.RecordBatch.from_arrays(columns, names)


def _find_runs(window: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [_Sequence(t.as_py()).runs(window, anchor) for t in batch.column(1)]
                yield _columns(["doc_id", "anchor", "body", "start", "n"], found, batch.column(0).to_pylist(),
                               [len(f[0]) for f in found], batch.column(0).type)
    return run


def _find_windows(window: int):
    """Hashes of the windows in the listed runs; a run is packed as start * 2**32 + number of windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, packed, anchors in zip(*(batch.column(i) for i in (1, 2, 3))):
                runs = np.asarray(packed.values)
                count = runs & 0xFFFFFFFF
                starts = np.repeat(runs >> 32, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                words = _Sequence(text.as_py())
                found.append((np.repeat(np.asarray(anchors.values), count), words.hashes(starts, starts + window), starts))
            if found:
                yield _columns(["doc_id", "anchor", "body", "start"], found, batch.column(0).to_pylist(),
                               [len(f[0]) for f in found], batch.column(0).type)
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of the listed ranges, packed as start * 2**32 + end."""
    for batch in batches:
        n_words, n_removed, texts, digests = [], [], [], []
        for text, ranges in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or "").encode().split()
            kept = words
            if ranges.is_valid:
                packed = np.asarray(ranges.values)
                edge = np.bincount(packed >> 32, minlength=len(words) + 1)
                edge = edge - np.bincount(packed & 0xFFFFFFFF, minlength=len(words) + 1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edge)[: len(words)] == 0).tolist()]
            joined = b" ".join(kept)
            n_words.append(len(words))
            n_removed.append(len(words) - len(kept))
            digests.append(hashlib.sha256(joined).hexdigest())
            texts.append(joined)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(digests, pa.string()), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
        )


def repeated_ranges(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """(doc_id, ranges): word ranges, packed as start * 2**32 + end, that a smaller doc_id also holds."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = written(docs.select("doc_id", "text").mapInArrow(
        _find_runs(window, anchor), f"doc_id {kind}, anchor long, body long, start long, n long"), "anchor-runs")
    versions = runs.groupBy("anchor", "body").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    met = versions.groupBy("anchor").agg(
        F.min("first").alias("low"), F.max("last").alias("high"), F.count(F.lit(1)).alias("n_versions")
    ).where("low < high").select("anchor", "n_versions")
    shared = versions.join(met, "anchor").select("anchor", "body", "first", "n_versions")
    found = written(runs.join(shared, ["anchor", "body"]), "shared-runs")

    pack = lambda start, end: F.shiftleft(start, 32) + end
    whole = found.where(F.col("doc_id") > F.col("first")).select(
        "doc_id", pack(F.col("start"), F.col("start") + F.col("n") - 1 + window).alias("range"))

    # Versions that agree on one side only: their first documents meet window by window.
    partly = found.where((F.col("doc_id") == F.col("first")) & (F.col("n_versions") > 1))
    listed = partly.groupBy("doc_id").agg(F.collect_list(F.struct(pack(F.col("start"), F.col("n")).alias("r"), "anchor")).alias("l"))
    windows = written(
        docs.select("doc_id", "text").join(listed, "doc_id").select("doc_id", "text", "l.r", "l.anchor")
        .mapInArrow(_find_windows(window), f"doc_id {kind}, anchor long, body long, start long"), "partial-runs")
    firsts = windows.groupBy("anchor", "body").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    extended = windows.join(firsts.where("first < last"), ["anchor", "body"]).where("doc_id > first").select(
        "doc_id", pack(F.col("start"), F.col("start") + window).alias("range"))
    return whole.unionByName(extended).groupBy("doc_id").agg(F.collect_list("range").alias("ranges"))


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document: n_words, n_removed, kept_sha256 and kept_text.

    A word goes if a window of ``window`` words over it also occurs in a document
    with a smaller id; windows are judged on the input. Repeats inside one
    document stay. Kept words are joined by one space. A null text has no words.
    An id names one text: rows that repeat both get the same answer, and rows
    with a null id are left whole and make no other document lose words.
    """
    plain = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ranges = written(repeated_ranges(plain.where("doc_id is not null"), window, anchor), "repeated-ranges")
    kind = plain.schema["doc_id"].dataType.simpleString()
    return plain.join(ranges, "doc_id", "left").mapInArrow(
        _cut, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string, kept_text string")


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document after cutting passages of earlier documents."""
    return remove_repeats(documents(spark, root)).select("doc_id", "n_words", "n_removed", "kept_sha256")
