"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered index.

Fingerprints at most four bits apart are linked. The index has three levels:

1. The 64 bits are cut into six blocks. Two fingerprints at most four bits apart
   agree on at least two whole blocks, so each fingerprint is filed under its 15
   pairs of blocks; the shared bits of such a pair are the upper node.
2. Under an upper node, members are sorted by the Gray rank of their bits, which
   puts similar patterns side by side, and cut into runs. A run keeps the bits
   that all its members share.
3. A search adds up the differences to a run's shared bits and leaves out the
   whole run when they exceed four; only other runs are compared one by one.

Equal fingerprints are merged before, and a node reports the links that connect
its members, not every pair, so large groups of copies stay cheap. Nodes with
very many members are dealt out as pairs of shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import documents, short_batches, small_side, written
from encore.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
RUN = 64
SHARE = 8_192
_PIECE = 65_536
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, k: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's ``k``-word shingles; 0 without any word.

    Only A-Z are lower-cased; words end at ASCII white space. A bit is set if it
    is set in more than half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(k, len(words))
    starts, ends = starts[: len(words) - k + 1].tolist(), ends[k - 1:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), _PIECE):  # bounded memory for very long texts
        part = zip(starts[i: i + _PIECE], ends[i: i + _PIECE])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in part], np.dtype("<u8"))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * counts > len(starts)).tolist()))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): every row's fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            found = np.array([fingerprint(t.as_py(), k) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    ids = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    return ids.mapInArrow(run, f"doc_id {ids.schema[0].dataType.simpleString()}, fp long")


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in the reflected Gray sequence."""
    x = x.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        x ^= x >> np.uint64(shift)
    return x


def node_links(fps: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the members of one upper node: a spanning forest of all near pairs."""
    fps = fps[np.argsort(gray_rank(fps))]
    n = len(fps)
    firsts = np.arange(0, n, RUN)
    every, some = np.bitwise_and.reduceat(fps, firsts), np.bitwise_or.reduceat(fps, firsts)
    shared, pattern = ~(every ^ some), every  # bits on which a whole run agrees
    waiting = np.ones(n, bool)
    left = np.minimum(RUN, n - firsts)  # members of each run that no search has reached
    a, b = [], []
    for start in range(n):
        if not waiting[start]:
            continue
        waiting[start] = False
        left[start // RUN] -= 1
        queue = [start]
        while queue:
            x = queue.pop()
            near = np.flatnonzero((np.bitwise_count((pattern ^ fps[x]) & shared) <= max_bits) & (left > 0))
            if not len(near):
                continue
            members = (near[:, None] * RUN + np.arange(RUN)).ravel()
            members = members[members < n]
            members = members[waiting[members]]
            members = members[np.bitwise_count(fps[members] ^ fps[x]) <= max_bits]
            waiting[members] = False
            np.subtract.at(left, members // RUN, 1)
            a.append(np.full(len(members), fps[x]))
            b.append(fps[members])
            queue += members.tolist()
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *a]), np.concatenate([empty, *b])


def _search(max_bits: int):
    """Links within each run of equal (node, share) over sorted Arrow batches."""

    def links_of(keys: np.ndarray, fps: np.ndarray) -> Iterator[pa.RecordBatch]:
        cuts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1), [True])))
        sizes = np.diff(cuts)
        of = np.repeat(np.arange(len(sizes)), sizes)
        small = sizes[of] <= RUN  # one run: all distances at once, by offset
        a, b = [], []
        for step in range(1, int(sizes[sizes <= RUN].max(initial=1))):
            near = (of[step:] == of[:-step]) & small[step:] & (np.bitwise_count(fps[step:] ^ fps[:-step]) <= max_bits)
            a.append(fps[:-step][near])
            b.append(fps[step:][near])
        for i in np.flatnonzero(sizes > RUN):
            x, y = node_links(fps[cuts[i]: cuts[i + 1]], max_bits)
            a.append(x)
            b.append(y)
        if a:
            out = [pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)]
            yield pa.RecordBatch.from_arrays(out, ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            node, share, fp = (np.asarray(batch.column(i)) for i in range(3))
            keys = np.concatenate([keys, np.stack([node, share], axis=1)])
            fps = np.concatenate([fps, fp.view(np.uint64)])
            if not len(keys):
                continue
            open_from = int(np.flatnonzero((keys != keys[-1]).any(axis=1)).max(initial=-1)) + 1
            if open_from:  # the last group may go on in the next batch
                yield from links_of(keys[:open_from], fps[:open_from])
                keys, fps = keys[open_from:], fps[open_from:]
        if len(keys):
            yield from links_of(keys, fps)

    return run


def near_links(fps: DataFrame, max_bits: int = MAX_BITS, share: int = SHARE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column fp) at most ``max_bits`` apart."""
    if not 0 <= max_bits <= len(BLOCKS) - 2:
        raise ValueError(f"max_bits must lie between 0 and {len(BLOCKS) - 2}")
    bits = lambda block: F.shiftrightunsigned("fp", block[0]).bitwiseAND((1 << block[1]) - 1)
    nodes = [
        bits(x) * (1 << 11) + bits(y) + F.lit(i << 22).cast("long")
        for i, (x, y) in enumerate(combinations(BLOCKS, 2))
    ]
    filed = fps.select("fp", F.explode(F.array(*nodes)).alias("node"))
    crowded = (
        filed.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > share)
        .select("node", F.ceil(F.col("n") / share).cast("int").alias("shares"))
    )
    # A crowded node is searched as pairs of shares (i, j): every two members meet in one.
    own = F.pmod(F.xxhash64("fp"), F.col("shares")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("shares") - 1),
        lambda j: (F.least(own, j) * F.col("shares") + F.greatest(own, j)).cast("long"),
    )
    dealt = filed.join(crowded, "node", "left").select(
        "node", "fp", F.explode(F.when(F.col("shares").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs))
        .alias("share"),
    ).select("node", "share", "fp")
    return dealt.repartition("node", "share").sortWithinPartitions("node", "share").mapInArrow(
        _search(max_bits), "a long, b long")


def near_duplicates(
    docs: DataFrame, k: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every row's fingerprint (16 hex digits) and component_id, the smallest id it is linked to.

    Null and empty texts have fingerprint zero and link like any other. Rows
    with a null id get a component, but never name it unless all its ids are
    null. Repeated ids and an empty table are fine; other columns are ignored.
    """
    marked = written(fingerprints(docs, id_col, text_col, k), "fingerprints")
    distinct = written(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = written(connected_components(near_links(distinct, max_bits)), "fingerprint-groups")
    placed = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fp = placed.join(smallest, "component").select("fp", "component_id")
    return marked.join(by_fp, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, k: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group: the first of those with its smallest doc_id.

    Rows are told apart by their place in the table, so repeated ids are fine. A
    row with a null id stays unless it is a near copy of a row that goes before it.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("at"))
    placed = written(docs.withColumn("_row", row), "placed-documents")
    groups = near_duplicates(placed, k, max_bits, id_col="_row")
    copies = written(groups.where("doc_id.at != component_id.at").select(F.col("doc_id.at").alias("_copy")), "near-copies")
    return placed.join(small_side(copies), F.col("_row.at") == F.col("_copy"), "left_anti").drop("_row")


def simhash_near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(documents(spark, root))
