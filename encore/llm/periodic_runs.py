"""Stretches of text that repeat themselves, found exactly and cut to one copy.

A run is a stretch of words with a smallest period, repeated four times or
more, that can't be extended. Long texts are searched in near-linear time:

* Candidates lie on a harmonic grid. A run of period ``p`` keeps equalling
  itself ``p`` words later over at least ``3 * p`` words, so one of every
  ``3 * p`` places is tried for each period, about ``n * log(n) / 3`` in all.
* From a place that fits, the run reaches as far as the text agrees with itself
  ``p`` words later, in both directions. Such common extensions take constant
  time: only suffixes that start in a difference cover, 5 of every 21 places,
  are sorted. Any two places reach such suffixes together within 20 words, which
  are compared one by one; from there on, the smallest common prefix between the
  two in sorted order counts, which a sparse table gives.

A word is a run of characters other than ASCII white space, taken unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import short_batches

TIMES = 4
MIN_WORDS = 6
# Each distance modulo 21 is the difference of two members.
CYCLE, COVER = 21, (0, 1, 4, 14, 16)
_BLOCK = 1 << 21
_BATCH_BYTES = 1 << 19
_slot_in_cycle = np.full(CYCLE, -1)
_slot_in_cycle[list(COVER)] = range(len(COVER))
# By distance: a member that is so far before another one.
_meeting = np.array([next(x for x in COVER if (x + d) % CYCLE in COVER) for d in range(CYCLE)])


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Position of each key among the distinct ones."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.concatenate(([False], ordered[1:] != ordered[:-1])))
    return ranks


class CommonExtensions:
    """How far any two places of a sequence agree. Its last value must occur nowhere else."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        padded = np.concatenate((codes, np.zeros(CYCLE, codes.dtype)))
        places = (np.arange(0, len(codes), CYCLE)[:, None] + np.array(COVER)).ravel()
        places = places[places < len(codes)]
        bits = int(codes.max()).bit_length()
        together = max(1, 62 // bits)  # words that fit into one sorting key
        ranks = np.zeros(len(places), np.int64)
        for first in range(0, CYCLE, together):
            key = np.zeros(len(places), np.int64)
            for t in range(first, min(first + together, CYCLE)):
                key = key << bits | padded[places + t]
            ranks = _ranks(key) if first == 0 else _ranks(ranks * len(places) + _ranks(key))
        levels, step = [ranks], len(COVER)
        while ranks.max() < len(places) - 1:  # compare twice as many words, until all suffixes differ
            later = np.zeros(len(places), np.int64)
            later[:-step] = ranks[step:] + 1
            ranks = _ranks(ranks * (len(places) + 1) + later)
            levels.append(ranks)
            step *= 2
        self.ranks = ranks
        order = np.empty(len(places), np.int64)
        order[ranks] = np.arange(len(places))
        self.table = [self._neighbours(order[:-1], order[1:], levels, places)]
        while (width := 1 << len(self.table) - 1) * 2 <= len(order) - 1:
            self.table.append(np.minimum(self.table[-1][:-width], self.table[-1][width:]))

    def _neighbours(self, a: np.ndarray, b: np.ndarray, levels: list[np.ndarray], places: np.ndarray) -> np.ndarray:
        """Common prefix of sampled suffixes that are neighbours in sorted order."""
        a0 = a
        for level in range(len(levels) - 2, -1, -1):
            on = (levels[level][a] == levels[level][b]) * (len(COVER) << level)
            a, b = a + on, b + on
        done = places[a] - places[a0]
        return (done + self._direct(places[a], places[b], np.full(len(a), CYCLE))).astype(np.int32)

    def _direct(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Number of equal words from ``i`` and ``j`` on, up to a small limit for each."""
        same, left = np.zeros(len(i), np.int64), np.flatnonzero(limit > 0)
        for t in range(CYCLE):
            left = left[self.codes[i[left] + t] == self.codes[j[left] + t]]
            same[left] += 1
            left = left[limit[left] > t + 1]
            if not len(left):
                break
        return same

    def length(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words from each place ``i`` and another place ``j`` on."""
        near = (_meeting[(j - i) % CYCLE] - i) % CYCLE
        same = self._direct(i, j, near)
        met = np.flatnonzero(same == near)
        slot = lambda at: self.ranks[at // CYCLE * len(COVER) + _slot_in_cycle[at % CYCLE]]
        a, b = slot(i[met] + near[met]), slot(j[met] + near[met])
        a, b = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(b - a)[1] - 1
        for k in np.unique(level):
            at = level == k
            same[met[at]] += np.minimum(self.table[k][a[at]], self.table[k][b[at] - (1 << int(k))])
        return same


def _grid(starts: np.ndarray, sizes: np.ndarray, times: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places to try and their periods, in blocks; texts start at ``starts`` and have ``sizes`` words."""
    most = sizes // times
    of = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(of)) - np.repeat(np.cumsum(most) - most, most) + 1
    gap = (times - 1) * period
    n = -((period - sizes[of]) // gap)  # places below size - period
    ends = np.cumsum(n)
    first = 0
    while first < len(of):
        done = ends[first - 1] if first else 0
        stop = max(first + 1, int(np.searchsorted(ends, done + _BLOCK, side="right")))
        some = slice(first, stop)
        p, k = np.repeat(period[some], n[some]), np.arange(done, ends[stop - 1]) - np.repeat(ends[some] - n[some], n[some])
        yield np.repeat(starts[of[some]], n[some]) + k * (times - 1) * p, p
        first = stop


def find_runs(texts: list[list], times: int = TIMES, min_words: int = MIN_WORDS) -> list[np.ndarray]:
    """(start, length, period) of all runs of each text, a list of words, by start and period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes  # texts stand between separators, all different
    known = dict(zip(dict.fromkeys(chain.from_iterable(texts)), count()))
    words = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
    codes = np.empty(len(words) + len(texts) + 1, np.int64)
    is_word = np.ones(len(codes), bool)
    is_word[np.concatenate(([0], starts + sizes))] = False
    codes[is_word] = words
    codes[~is_word] = len(known) + np.arange(len(texts) + 1)

    found, ahead, back = [np.zeros((3, 0), np.int64)], None, None
    for i, p in _grid(starts, sizes, times):
        fits = codes[i] == codes[i + p]
        i, p = i[fits], p[fits]
        if not len(i):
            continue
        if ahead is None:
            ahead, back = CommonExtensions(codes), CommonExtensions(codes[::-1].copy())
        after, before = ahead.length(i, i + p), back.length(len(codes) - i, len(codes) - i - p)
        length = before + p + after
        runs = np.stack([i - before, length, p])
        found.append(runs[:, length >= np.maximum(min_words, times * p)])
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A stretch is found from several places, and with multiples of its smallest period.
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    runs = np.stack([start, length, period], axis=1)[new]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    of = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[of]
    return np.split(runs, np.searchsorted(of, np.arange(1, len(texts))))


def _longest(runs: np.ndarray) -> int | None:
    """Number of the run with most repeats, compared exactly; the first of equal ones."""
    if not len(runs):
        return None
    ratio = runs[:, 1] / runs[:, 2]
    near = np.flatnonzero(ratio >= ratio.max() * (1 - 1e-12)).tolist()
    return max(near, key=lambda r: (Fraction(int(runs[r, 1]), int(runs[r, 2])), -r))


def collapse_runs(
    docs: DataFrame, times: int = TIMES, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(doc_id, runs, longest, collapsed) for every row.

    ``runs`` are (start, length, period) in words, by start and period;
    ``longest`` is the one with the most repeats (ties: the first) or null.
    ``collapsed`` keeps the first period of every run and all words outside of
    runs, joined by one space. A null or empty text has no runs and collapses to
    an empty text. Null and repeated ids are treated like any other row.
    """
    if times < 2:
        raise ValueError("a run repeats at least twice")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches, size=_BATCH_BYTES):
            texts = [(t or "").encode().split() for t in batch.column(1).to_pylist()]
            found = find_runs(texts, times, min_words)
            longest, collapsed = [], []
            for words, runs in zip(texts, found):
                best = _longest(runs)
                longest.append(None if best is None else dict(zip(("start", "length", "period"), runs[best].tolist())))
                if len(runs):
                    edge = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(words) + 1)
                    edge = edge - np.bincount(runs[:, 0] + runs[:, 1], minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge)[: len(words)] == 0).tolist()]
                collapsed.append(b" ".join(words))
            flat = np.concatenate(found)
            runs = pa.StructArray.from_arrays([pa.array(flat[:, c]) for c in range(3)], fields=list(run_type))
            ends = np.cumsum([0, *map(len, found)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
                 pa.array(longest, run_type), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "longest", "collapsed"])

    struct = "struct<start: long, length: long, period: long>"
    return rows.mapInArrow(run, f"doc_id {kind}, runs array<{struct}>, longest {struct}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the one with most repeats, and digests of all runs and of the rest."""
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", lambda r: F.concat(line(r), F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
