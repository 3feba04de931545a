"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents are labelled, so token labels are derived first: a word of
a toxic document counts as toxic if the word or one of its beginnings is found
almost only in toxic documents. The field (two states, weights for words and
their beginnings, and transition weights) is fitted to these tokens with numpy
on a bounded sample of labelled documents. Inside Spark tasks, forward-backward
marginals tag every word of every document. They add up to the document score,
calibrated on labelled documents that the field was not fitted to.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import documents, fit_in_task, short_batches

# Labelled documents of either class that are fitted at most.
SAMPLE_DOCS = 1_000
# A beginning marks toxic words if this share of its rate is toxic and its
# log-likelihood ratio rules out chance among the many beginnings tested.
PURITY = 0.9
EVIDENCE = 25.0
SEGMENT = 128
THRESHOLD = 0.7
_BATCH_BYTES = 1 << 20
_WORD = re.compile(r"\w+")


def _beginnings(word: str) -> set[str]:
    word = word.lower()
    return {"=" + word, *(word[:n] for n in (3, 4, 5, 6) if len(word) >= n)}


def marginals(scores: np.ndarray, lengths: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward odds, backward odds and marginal probability of state 1 for each token.

    ``scores`` are the log-odds of all texts end to end, ``lengths`` the tokens of
    each and ``move`` the 2 x 2 transition factors. Texts advance side by side.
    """
    odds = np.exp(np.clip(scores, -30, 30))
    order = np.argsort(-lengths, kind="stable")
    firsts = (np.cumsum(lengths) - lengths)[order]
    n_left = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    ahead, back = odds.copy(), np.ones(len(odds))
    for t in range(1, len(n_left)):
        at = firsts[: n_left[t]] + t
        r = ahead[at - 1]
        ahead[at] *= (move[0, 1] + r * move[1, 1]) / (move[0, 0] + r * move[1, 0])
    for t in range(len(n_left) - 1, 0, -1):
        at = firsts[: n_left[t]] + t
        r = odds[at] * back[at]
        back[at - 1] = (move[1, 0] + r * move[1, 1]) / (move[0, 0] + r * move[0, 1])
    both = ahead * back
    return ahead, back, both / (1 + both)


@dataclass
class ToxicityModel:
    """Weights of word beginnings, a bias, transition factors and the calibration of document scores."""

    weights: dict[str, float]
    bias: float
    move: np.ndarray
    scale: np.ndarray

    def __post_init__(self):
        self.heads = {f.removeprefix("=")[:3] for f in self.weights}

    def tag(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Marginal probability of each word being toxic, and the number of words of each text."""
        heads, get = self.heads, self.weights.get
        lengths = np.array([len(t) for t in texts], np.int64)
        scores = np.full(lengths.sum(), self.bias)
        heard = [(i, w) for i, w in enumerate(chain.from_iterable(texts)) if w[:3].lower() in heads]
        known: dict[str, float] = {}
        for i, word in heard:  # other words have no weight
            if (extra := known.get(word)) is None:
                extra = known[word] = sum(get(f, 0.0) for f in _beginnings(word))
            scores[i] += extra
        return marginals(scores, lengths, self.move)[2], lengths

    def document_scores(self, tagged: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_evidence(tagged, lengths) @ self.scale, -30, 30)))


def _evidence(tagged: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: a constant, the log of its expected toxic words, and their share."""
    sums = np.concatenate(([0.0], np.cumsum(tagged)))
    ends = np.cumsum(lengths)
    total = np.maximum(sums[ends] - sums[ends - lengths], 0)
    return np.stack([np.ones(len(lengths)), np.log(total + 0.05), 10 * total / np.maximum(lengths, 20)], axis=1)


def fit(texts: list[str], toxic: list[int], share_toxic: float) -> ToxicityModel:
    """Fit the field and the calibration; ``share_toxic`` is the share of toxic documents in the corpus."""
    # Most words recur: one string for each keeps the sample small in memory.
    words, y = [list(map(sys.intern, _WORD.findall(t))) for t in texts], np.array(toxic, float)
    if not 0 < y.sum() < len(y):
        prior = float(np.clip(y.mean() if len(y) else 0.0, 1e-6, 1 - 1e-6))
        return ToxicityModel({}, -5.0, np.ones((2, 2)), np.array([np.log(prior / (1 - prior)), 0.0, 0.0]))
    # The calibration needs documents that the field has not seen; the final field uses all.
    rank = np.where(y == 1, np.cumsum(y == 1), np.cumsum(y == 0))
    rest = np.flatnonzero(rank % 3 == 0)
    rest = rest if 0 < y[rest].sum() < len(rest) else np.arange(len(y))
    trial = _fit_field(words, y, np.flatnonzero(rank % 3 != 0))
    scale = _calibrate(_evidence(*trial.tag([words[i] for i in rest])), y[rest], share_toxic)
    final = _fit_field(words, y, np.arange(len(y)))
    return ToxicityModel(final.weights, final.bias, final.move, scale)


def _fit_field(words: list[list[str]], y: np.ndarray, own: np.ndarray) -> ToxicityModel:
    """The field fitted to the documents numbered ``own``, not yet calibrated."""

    # A beginning counts once for each pair of neighbouring words that has it, so that copies of one text count once.
    seen: list[Counter[str]] = [Counter(), Counter()]
    for value in (0, 1):
        follows = defaultdict(set)
        for i in own[y[own] == value]:
            for before, word in zip(["", *words[i]], words[i]):
                follows[word].add(before)
        for word, befores in follows.items():
            for f in _beginnings(word):
                seen[value][f] += len(befores)
    n_clean, n_toxic = (sum(len(set(words[i])) for i in own if y[i] == c) or 1 for c in (0, 1))
    expected_share = n_toxic / (n_toxic + n_clean)
    strong: dict[str, float] = {}  # beginning -> toxic share of its rate
    for f, t in seen[1].items():
        c = seen[0][f]
        share = t / (t + c)
        if share > expected_share:
            chance = t * np.log(share / expected_share) + (c * np.log((1 - share) / (1 - expected_share)) if c else 0.0)
            if 2 * chance >= EVIDENCE:
                strong[f] = (t / n_toxic) / (t / n_toxic + c / n_clean)
    marks = {f for f, r in strong.items() if r >= PURITY}
    index = {f: i for i, f in enumerate(sorted(strong))}

    # Texts are fitted in segments, which advance side by side. Segments of equal
    # length without any weighted word are alike and fitted once, with their number.
    ids: dict[str, tuple[list[int], bool]] = {}
    token, feature, label, lengths, times, plain = [], [], [], [], [], Counter()
    for i in own:
        for j in range(0, len(words[i]), SEGMENT):
            segment = words[i][j: j + SEGMENT]
            for w in segment:
                if w not in ids:
                    fs = _beginnings(w)
                    ids[w] = [index[f] for f in fs if f in index], bool(fs & marks)
            if not any(ids[w][0] for w in segment):
                plain[len(segment)] += 1
                continue
            for w in segment:
                found, marked = ids[w]
                token += [len(label)] * len(found)
                feature += found
                label.append(float(marked and y[i]))
            lengths.append(len(segment))
            times.append(1)
    for length, n in plain.items():
        label += [0.0] * length
        lengths.append(length)
        times.append(n)
    token, feature, lengths = (np.array(x, np.int64) for x in (token, feature, lengths))
    label, times, at = np.array(label), np.repeat(np.array(times, float), lengths), len(label)
    last = np.zeros(at, bool)
    last[np.cumsum(lengths) - 1] = True
    inner = np.flatnonzero(~last[:-1]) if at else np.zeros(0, np.int64)  # tokens with a next one
    counted = np.bincount((2 * label[inner] + label[inner + 1]).astype(int), times[inner], 4).reshape(2, 2)

    weights, bias, log_move = np.zeros(len(index)), -3.0, np.zeros((2, 2))
    grown = [np.full(len(index), 1e-8), 1e-8, np.full((2, 2), 1e-8)]
    for _ in range(60):  # adaptive gradient ascent on the conditional likelihood
        scores = bias + np.bincount(token, weights[feature], minlength=at)
        move = np.exp(log_move)
        ahead, back, p = marginals(scores, lengths, move)
        step = (label - p) * times
        slope = np.bincount(feature, step[token], minlength=len(index)) - 0.1 * weights
        r, q = ahead[inner], np.exp(np.clip(scores[inner + 1], -30, 30)) * back[inner + 1]
        pair = np.stack([move[0, 0] + 0 * r, move[0, 1] * q, r * move[1, 0], r * q * move[1, 1]])
        expected = (pair / pair.sum(axis=0) * times[inner]).sum(axis=1).reshape(2, 2)
        slopes = [slope, step.sum(), counted - expected - 0.1 * log_move]
        grown = [g + s * s for g, s in zip(grown, slopes)]
        weights, bias, log_move = (v + 0.4 * s / np.sqrt(g) for v, s, g in zip((weights, bias, log_move), slopes, grown))

    kept = {f: float(weights[i]) for f, i in index.items() if abs(weights[i]) > 1e-3}
    return ToxicityModel(kept, float(bias), np.exp(log_move), np.zeros(3))


def _calibrate(x: np.ndarray, y: np.ndarray, share_toxic: float) -> np.ndarray:
    """Logistic regression by Newton steps, weighted to the corpus's share of toxic documents."""
    scale = np.zeros(x.shape[1])
    weight = np.where(y == 1, share_toxic / y.mean(), (1 - share_toxic) / (1 - y.mean()))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(scale))
        scale = scale + np.linalg.solve(bend, x.T @ (weight * (y - p)) - 0.05 * scale)
    return scale


def learn(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit a model on at most ``sample_docs`` toxic and as many clean labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; null rows
    are left out). The sample is taken by a hash of the id, so it never depends
    on the order of rows. Without labels of both classes all documents get the
    same score.
    """
    known = docs.select("doc_id").join(
        labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id")
    counts = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    one_class = lambda value: (
        known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))
    sample = F.broadcast(one_class(0).unionByName(one_class(1)))  # bounded by the parameter
    rows = docs.join(sample, "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic")
    share = counts.get(1, 0) / max(1, counts.get(0, 0) + counts.get(1, 0))

    def fit_rows(rows: list[dict]) -> ToxicityModel:
        rows.sort(key=lambda r: (r["doc_id"], r["text"], r["toxic"]))
        return fit([r["text"] for r in rows], [r["toxic"] for r in rows], share)

    return fit_in_task(rows, fit_rows)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, spans): toxicity from 0 to 1 and the toxic words as (start, end, probability).

    Offsets count code points, the end is exclusive. Null and empty texts have
    no spans and the score of a text without toxic words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches, size=_BATCH_BYTES):
            texts = [t.as_py() or "" for t in batch.column(1)]
            tagged, lengths = model.tag([_WORD.findall(t) for t in texts])
            spans, first = [], 0
            for text, n in zip(texts, lengths.tolist()):
                hot = set(np.flatnonzero(tagged[first: first + n] >= 0.5).tolist())
                spans.append([
                    {"start": m.start(), "end": m.end(), "probability": float(tagged[first + i])}
                    for i, m in enumerate(_WORD.finditer(text)) if i in hot
                ] if hot else [])
                first += n
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.document_scores(tagged, lengths)), pa.array(spans, kind)],
                ["doc_id", "score", "spans"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"doc_id {kind}, score double, spans array<struct<start: long, end: long, probability: double>>")


def held_out() -> Column:
    """A third of all ids, never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of the ids."""
    docs = documents(spark, root)
    model = learn(docs.where(~held_out()), spark.read.parquet(f"{root}/labels.parquet"))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"), "spans")


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more.

    Every row is judged by its own text, with or without an id, and nothing is
    shuffled. Null and empty texts score like texts without toxic words.
    """
    model, at = learn(docs, labels), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches, at, _BATCH_BYTES):
            tagged, lengths = model.tag([_WORD.findall(t.as_py() or "") for t in batch.column(at)])
            yield batch.filter(pa.array(model.document_scores(tagged, lengths) < threshold))

    return docs.mapInArrow(run, docs.schema)
