"""Phrases whose words belong together, found best first.

A phrase scores high if it is far more frequent than its parts would be by
chance. Its score for a cut is ``1000 * a * n / (l * r)``: ``a`` is the count of
the phrase, ``l`` and ``r`` are those of the part before and after the cut, and
``n`` is the number of all words; the lowest-scoring cut counts.

As a part is never rarer than the phrase, no phrase that starts or ends with a
word of count ``f`` scores more than ``1000 * n / f``. The search is a branch and
bound on this: phrases grow from the rarest frequent words first, whose bounds
are highest, and for each language the limit on ``f`` rises until the last place
of its list scores more than any phrase that was left out. Phrases of common
words, which make up most of a corpus, are never counted.

Tasks learn which words and pairs to grow from bit sets of a fixed size. A word
that shares its bit with another one is counted in vain, but nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.common import documents, short_batches, small_side, written

TOP = 2_000
MIN_COUNT = 100
MAX_WORDS = 5
FIRST_WORDS = 8_000
BITS = 26
_BATCH_BYTES = 8 << 20
_BREAK = b"\xff"  # occurs in no UTF-8 text
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def numbered_words(texts: list[str | None]) -> tuple[list[bytes], np.ndarray]:
    """Distinct words in lower case, and the number of each word of all texts. Number 0 is a break between pieces."""
    joined = b"\n".join([b"", *((t or "").encode() for t in texts)])
    spaced = joined.translate(_PLAIN).replace(_BREAK, b" " + _BREAK + b" ").strip()
    words = pc.ascii_split_whitespace(pa.array([spaced], pa.binary()).view(pa.string())).flatten().dictionary_encode()
    return words.dictionary.view(pa.binary()).to_pylist(), words.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _bits_of(first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
    """The bit of each word or pair of words."""
    x = first if second is None else first * _FACTOR + second
    return (((x ^ (x >> np.uint64(29))) * _FACTOR) >> np.uint64(64 - BITS)).astype(np.int64)


def _bit_set(phrases: DataFrame) -> np.ndarray:
    """The bits of all words and pairs in ``phrases`` (lang, phrase), whatever their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for lang, phrase in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = _word_hashes(lang, phrase.encode().split(b" "))
                found.append(_bits_of(hashes[:1], hashes[1:2] if len(hashes) > 1 else None))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found) + 1)], ["bit"])

    groups = (phrases.select("lang", "phrase").mapInArrow(run, "bit long")
              .groupBy(F.bitmap_bucket_number("bit").alias("g")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    whole = np.zeros((1 << BITS) // 8, np.uint8)
    for row in groups.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        whole[(row["g"] - 1) * len(part):][: len(part)] = part
    return whole


def _has(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _same(codes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each distinct phrase that starts at the places ``at``, and how often it does."""
    if size == 1:
        n, first = np.bincount(codes[at]), np.zeros(int(codes.max()) + 1, np.int64)
        first[codes[at[::-1]]] = at[::-1]
        return first[np.flatnonzero(n)], n[n > 0]
    key = codes[at]
    for t in range(1, size):
        _, key = np.unique(key, return_inverse=True)
        key = key * (int(codes.max()) + 1) + codes[at + t]
    _, first, n = np.unique(key, return_index=True, return_counts=True)
    return at[first], n


def _count(docs: DataFrame, sizes: range, frequent=None, near=None, pairs=None) -> DataFrame:
    """(lang, phrase, size, n): exact counts of phrases in ``docs`` (lang, text).

    Without bit sets, all phrases count. With them, these do: phrases of
    ``frequent`` words with a word in ``near`` at their start or end and, if they
    are longer than two words, the pair there in ``pairs``.
    """

    def chosen(codes: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
        n = len(codes) - size + 1
        if frequent is None:
            return np.ones(max(n, 0), bool) if size == 1 else np.zeros(0, bool)
        slots = _bits_of(hashes)
        good, end = _has(frequent, slots)[codes], _has(near, slots)[codes]
        if n <= 0:
            return np.zeros(0, bool)
        first, last = end[:n], end[size - 1:]
        if size > 2:
            grows = good[:-1] & good[1:] & (end[:-1] | end[1:])
            at = np.flatnonzero(grows)
            grows[at] = _has(pairs, _bits_of(hashes[codes[at]], hashes[codes[at + 1]]))
            first, last = first & grows[:n], last & grows[size - 2:]
        return reduce(np.logical_and, (good[t: t + n] for t in range(size)), first | last)

    def phrases(lang: str, texts: list[str | None]) -> Iterator[pa.RecordBatch]:
        words, codes = numbered_words(texts)
        hashes = None if frequent is None else _word_hashes(lang, words)
        for size in sizes:
            ok = chosen(codes, hashes, size)
            for t in range(size):
                ok &= codes[t: t + len(ok)] != 0
            if not ok.any():
                continue
            at, n = _same(codes, np.flatnonzero(ok), size)
            text = [b" ".join([words[c] for c in row]) for row in codes[at[:, None] + np.arange(size)].tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang]).take(pa.array(np.zeros(len(at), np.int64))), pa.array(text, pa.binary()).cast(pa.string()),
                 pa.array(np.full(len(at), size, np.int32)), pa.array(n.astype(np.int64))], ["lang", "phrase", "size", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches, size=_BATCH_BYTES):
            by_lang: dict[str, list] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                yield from phrases(lang, texts)

    found = docs.select("lang", "text").mapInArrow(run, "lang string, phrase string, size int, n long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def _scored(counts: DataFrame, langs: DataFrame, min_count: int) -> DataFrame:
    """(lang, rank columns): phrases not longer covered, whose end words are within their language's limit."""
    counts = counts.where(F.col("n") >= min_count)
    longer = counts.where("size > 1")
    # A phrase that only occurs inside a longer one has the same count as one that adds a word.
    inner = longer.select("lang", "n", F.explode(F.array(
        F.regexp_replace("phrase", " [^ ]*$", ""), F.regexp_replace("phrase", "^[^ ]* ", ""))).alias("phrase"))
    closed = longer.join(inner, ["lang", "phrase", "n"], "left_anti")

    words = F.split("phrase", " ", -1)
    cuts = closed.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("size")), " ").alias("right"))
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    exact = lambda name: F.col(name).cast("decimal(16,0)")
    whole = cuts.withColumnRenamed("n", "a").join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    whole = whole.join(small_side(langs.select("lang", "total", "limit")), "lang").withColumns({
        "above": F.lit(1000).cast("decimal(4,0)") * exact("a") * exact("total"), "below": exact("l") * exact("r")})
    return (whole.groupBy("lang", "phrase", "a", "size", "total", "limit")
            .agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("best"),
                 F.count(F.lit(1)).alias("cuts"), F.max("l").alias("first"), F.max("r").alias("last"))
            .where("cuts = size - 1 and first <= limit and last <= limit")
            .select("lang", "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score"))


def mine_collocations(
    docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
    first_words: int = FIRST_WORDS, text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Phrases have 2 to ``max_words`` words, stay within a piece of text between
    punctuation marks or line ends, and occur ``min_count`` times or more, overlaps
    included. Those that only occur inside one longer phrase are left out. Equal
    scores are ordered by count, then by the phrase's bytes. Repeated rows count
    each time. A null text has no words, a null language is ``und``, and a
    language without such phrases, like an empty table, gives no rows.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    words = written(_count(docs, range(1, 2)), "word-counts")
    frequent = words.where(F.col("n") >= min_count)
    rarer = frequent.groupBy("lang", "n").agg(F.count(F.lit(1)).alias("w")).withColumn(
        "w", F.sum("w").over(Window.partitionBy("lang").orderBy("n")))
    langs = written(
        words.groupBy("lang").agg(F.sum("n").alias("total"), F.max("n").alias("most")).where(F.col("most") >= min_count)
        .join(rarer.where(F.col("w") >= first_words).groupBy("lang").agg(F.min("n").alias("limit")), "lang", "left")
        .withColumn("limit", F.coalesce("limit", "most")), "phrase-limits")
    all_frequent, settled = _bit_set(frequent), []
    while langs.count():
        some = docs.join(small_side(langs), "lang", "left_semi")
        near = _bit_set(frequent.join(small_side(langs), "lang").where("n <= limit"))
        pairs = written(_count(some, range(2, 3), all_frequent, near).where(F.col("n") >= min_count), "pair-counts")
        longer = written(_count(some, range(3, max_words + 1), all_frequent, near, _bit_set(pairs)).where(
            F.col("n") >= min_count), "phrase-counts") if max_words > 2 else pairs.where("false")
        counts = reduce(DataFrame.unionByName, [frequent, pairs, longer])
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = written(_scored(counts, langs, min_count).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top), "phrases")

        # No phrase with an end word above this count reaches the last place.
        last = best.where(F.col("rank") == top).select("lang", F.expr("1000 * n div greatest(score, 1)").alias("enough"))
        langs = written(langs.join(small_side(last), "lang", "left").withColumn(
            "next", F.least("most", F.coalesce("enough", F.col("limit") * 16))), "phrase-limits")
        settled.append(best.join(small_side(langs.where("next <= limit")), "lang", "left_semi"))
        langs = langs.where("next > limit").select("lang", "total", "most", F.col("next").alias("limit"))
    columns = ["lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"]
    if not settled:
        return docs.sparkSession.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    return reduce(DataFrame.unionByName, settled).select(*columns)


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of two to five words of every language in the documents."""
    return mine_collocations(documents(spark, root))
