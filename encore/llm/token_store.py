"""Token ids of a corpus in compressed files that answer queries as they are.

Documents are encoded in ascending order of their ids and stored in shards. A
shard is a wavelet matrix: one plane holds the highest bit of all its tokens in
order, the next plane the second bit after the tokens whose first bit is 0 have
moved to the front, and so on. The planes take just the bits of the ids, and
counting the ones before a position (rank) or finding the k-th one (select)
gives access to any token, the number of times an id occurs in a stretch, and
all places where it occurs, without decoding the shard.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import documents, new_folder, short_batches

SHARD_TOKENS = 1 << 19
END = 0
_SEGMENT_CHARS = 4 << 20
_MEMO_BYTES = 256 << 20
# A tokenizer starts afresh at a space before another character, and at white space after one.
# The separators U+001C-001F are white space to Python only.
_STRETCHES = re.compile(r"(?= [\S\x1c-\x1f])")
_ODD_SPACE = re.compile(r" [^\S\x00- ]")
_CUT = re.compile(r"(?<=[\S\x1c-\x1f])[^\S\x1c-\x1f]")
_MARK = b"\xff"  # occurs in no UTF-8 text
_loaded: dict[str, "Encoder"] = {}


class WaveletMatrix:
    """An immutable row of ids below ``2 ** len(planes)``."""

    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n = n
        self.planes = planes  # 64-bit words, lowest bit first, highest bits of the ids first
        self._ones: list[np.ndarray] | None = None

    @classmethod
    def of(cls, ids: np.ndarray, n_planes: int) -> WaveletMatrix:
        planes = []
        for shift in range(n_planes - 1, -1, -1):
            bits = (ids & ids.dtype.type(1 << shift)) != 0
            packed = np.packbits(bits, bitorder="little")
            planes.append(np.pad(packed, (0, -len(packed) % 8)).view("<u8"))
            ids = np.concatenate((ids.take(np.flatnonzero(~bits)), ids.take(np.flatnonzero(bits))))
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        """The length and the planes; :meth:`from_bytes` reads them in place."""
        return b"".join([np.array([self.n, len(self.planes)], "<u8").tobytes(), *(p.tobytes() for p in self.planes)])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        words = np.frombuffer(data, "<u8")
        return cls(int(words[0]), list(words[2:].reshape(int(words[1]), -1)))

    def _bits(self, plane: np.ndarray) -> np.ndarray:
        return np.unpackbits(plane.view(np.uint8), count=self.n, bitorder="little").view(bool)

    def tokens(self) -> np.ndarray:
        """All ids in order, from the last plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.n, kind)
        for shift, plane in enumerate(reversed(self.planes)):
            bits, below = self._bits(plane), ids
            ones = np.flatnonzero(bits)
            ids = np.empty(self.n, kind)
            ids[np.flatnonzero(~bits)] = below[: self.n - len(ones)]
            ids[ones] = below[self.n - len(ones):] | kind(1 << shift)
        return ids

    def _directory(self) -> list[np.ndarray]:
        """Ones before each word of each plane, and in all of it."""
        if self._ones is None:
            self._ones = [np.concatenate(([0], np.cumsum(np.bitwise_count(p), dtype=np.int64))) for p in self.planes]
        return self._ones

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each position."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        padded = np.append(self.planes[level], np.uint64(0))
        return self._directory()[level][word] + np.bitwise_count(padded[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def _select(self, level: int, k: np.ndarray, value: int) -> np.ndarray:
        """Position of the k-th (from 0) bit of a plane that equals ``value``."""
        ones = self._directory()[level]
        before = ones if value else np.arange(len(ones)) * 64 - ones
        word = np.searchsorted(before, k, side="right") - 1
        bits = np.unpackbits(self.planes[level][word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == value
        return word * 64 + np.argmax(np.cumsum(bits, axis=1) > (k - before[word])[:, None], axis=1)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at the given positions."""
        at, ids = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for level in range(len(self.planes)):
            ones = self._rank(level, at)
            bit = self._rank(level, at + 1) - ones
            ids = 2 * ids + bit
            at = np.where(bit == 1, self.n - self._directory()[level][-1] + ones, at - ones)
        return ids

    def _interval(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of an id from ``start`` to ``stop`` stand after the last plane."""
        ends = np.array([start, stop])
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ones = self._rank(level, ends)
            one = token >> (len(self.planes) - 1 - level) & 1
            ends = self.n - self._directory()[level][-1] + ones if one else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs from ``start`` to before ``stop``."""
        first, last = self._interval(token, start, self.n if stop is None else stop)
        return last - first

    def find(self, token: int) -> np.ndarray:
        """All positions of an id, ascending."""
        at = np.arange(*self._interval(token, 0, self.n))
        for level in range(len(self.planes) - 1, -1, -1):
            one = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, at - (self.n - self._directory()[level][-1] if one else 0), one)
        return at


def _marked(text: str) -> bytes:
    """The text with a mark at each place where a tokenizer starts afresh before a space."""
    if _ODD_SPACE.search(text):
        return _MARK.join(part.encode() for part in _STRETCHES.split(text))
    data = text.encode().replace(b" ", _MARK + b" ")
    for space in b"\t\n\x0b\x0c\r":
        data = data.replace(b"\xff %c" % space, b" %c" % space)
    while b"\xff \xff" in data:  # only the last of several spaces keeps its mark
        data = data.replace(b"\xff \xff", b" \xff")
    return data.removesuffix(b"\xff ") + b" " * data.endswith(b"\xff ")


class Encoder:
    """Token ids by a tokenizer file of the ``tokenizers`` library; text is never read as a special token."""

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(model)
        self.model.encode_special_tokens = True
        self.n_planes = max(1, (self.model.get_vocab_size() - 1).bit_length())
        self.kind = np.uint16 if self.n_planes <= 16 else np.uint32
        self._forget()

    @classmethod
    def of(cls, model: str) -> Encoder:
        """One encoder for each worker process."""
        if model not in _loaded:
            _loaded[model] = cls(model)
        return _loaded[model]

    def _forget(self) -> None:
        """Start with an empty memory of stretches: their number, first id and number of ids."""
        self.memo: dict[bytes, int] = {}
        self.flat, self.sizes, self.room = np.zeros(0, self.kind), np.zeros(0, np.int64), _MEMO_BYTES

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of each. A repeated stretch of text is encoded once."""
        if self.room < 0:
            self._forget()
        found = pc.split_pattern(pa.array(map(_marked, texts), pa.binary()), pattern=_MARK)
        coded = found.flatten().dictionary_encode()
        stretches = coded.dictionary.to_pylist()
        new = [w for w in stretches if w not in self.memo]
        self.memo.update(zip(new, count(len(self.memo))))
        for i in range(0, len(new), 4096):
            some = [w.decode() for w in new[i: i + 4096]]
            ids = [e.ids for e in self.model.encode_batch_fast(some, add_special_tokens=False)]
            self.sizes = np.concatenate((self.sizes, np.fromiter(map(len, ids), np.int64, len(ids))))
            self.flat = np.concatenate((self.flat, np.fromiter(chain.from_iterable(ids), self.kind)))
        self.room -= sum(map(len, new)) * 4 + len(new) * 200
        known = np.fromiter(map(self.memo.__getitem__, stretches), np.int64, len(stretches))
        code = known[coded.indices.to_numpy(zero_copy_only=False)]
        n = self.sizes[code]
        ends = np.concatenate(([0], np.cumsum(n)))
        shift = (np.cumsum(self.sizes) - self.sizes)[code] - ends[:-1]
        stops = np.asarray(found.offsets)[1:]
        return self.flat[np.repeat(shift, n) + np.arange(ends[-1])], np.diff(ends[stops], prepend=0)

    def encode_long(self, text: str) -> np.ndarray:
        """Ids of one text, a few million characters at a time."""
        parts, at = [], 0
        while (cut := _CUT.search(text, at + _SEGMENT_CHARS)) is not None:
            parts.append(self.encode([text[at: cut.start()]])[0])
            at = cut.start()
        return np.concatenate([*parts, self.encode([text[at:]])[0]])


def default_model() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_shards(
    docs: DataFrame, path: str, model_path: str | None = None, shard_tokens: int = SHARD_TOKENS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encode ``docs`` into wavelet matrices below ``path`` and return the shards read back.

    Every document is followed by the id 0. Shards hold whole documents in
    ascending order of their ids (null first, rows that repeat an id by a hash
    of their text) and are closed at ``shard_tokens`` tokens, so only a document
    that is longer by itself makes a larger one. A null text counts as empty. An
    empty table gives no shards.

    Columns: part and before (tokens in earlier shards of the part), which order
    the shards, doc_ids, n_tokens of each document, and the matrix.
    """
    with open(model_path or default_model(), encoding="utf-8") as file:
        model = file.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    order = "doc_id", "tie"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, before = Encoder.of(model), TaskContext.get().partitionId(), 0
        ids, sizes, names, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(ids), encoder.n_planes)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (pa.concat_arrays(names), pa.array(np.concatenate(sizes)))]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()), *lists, pa.array([matrix.to_bytes()], pa.binary())],
                ["part", "before", "doc_ids", "n_tokens", "matrix"])

        for batch in short_batches(batches):
            texts = batch.column(1).to_pylist()
            if len(texts) == 1 and len(texts[0]) > _SEGMENT_CHARS:
                flat = encoder.encode_long(texts[0])
                n = np.array([len(flat)])
            else:
                flat, n = encoder.encode(texts)
            ids.append(np.insert(flat, np.cumsum(n), END))
            sizes.append(n + 1)
            names.append(batch.column(0))
            held += len(ids[-1])
            if held >= shard_tokens:
                yield shard()
                before += held
                ids, sizes, names, held = [], [], [], 0
        if names:
            yield shard()

    (rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(
        run, f"part int, before long, doc_ids array<{kind}>, n_tokens array<long>, matrix binary")
     .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


def _starts(shards: DataFrame) -> dict[int, int]:
    """Tokens before each part; a part is what one task wrote, so there are few."""
    last = shards.groupBy("part").agg(F.max(F.col("before") + F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    found, total = {}, 0
    for row in sorted(last.collect()):
        found[row["part"]], total = total, total + row["n"]
    return found


def _map_shards(shards: DataFrame, columns: str, read: Callable[[WaveletMatrix, pa.Array, np.ndarray, int], list]) -> DataFrame:
    """The rows that ``read`` makes of each shard's matrix, doc ids, lengths and first token number."""
    starts = _starts(shards)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, before, doc_ids, sizes, matrix = (batch.column(c)[i] for c in range(5))
                found = read(WaveletMatrix.from_bytes(matrix.as_py()), doc_ids.values, np.asarray(sizes.values), starts[part.as_py()] + before.as_py())
                yield pa.RecordBatch.from_arrays(found, ["doc_id", *names])

    return shards.select("part", "before", "doc_ids", "n_tokens", "matrix").mapInArrow(run, f"doc_id {kind}, {columns}")


def read_documents(shards: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document, read from the shards.

    ``start`` is the number of tokens of all documents before it and
    ``ids_crc32`` the checksum of its ids as little-endian 32-bit integers.
    """

    def read(matrix: WaveletMatrix, doc_ids: pa.Array, sizes: np.ndarray, start: int) -> list:
        ids = matrix.tokens().astype("<u4")
        ends = np.cumsum(sizes)
        sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(ids.view(np.int32)))
        return [doc_ids, pa.array(start + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64()), lists]

    return _map_shards(shards, "start long, n_tokens long, ids_crc32 long, ids array<int>", read)


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """(doc_id, position) of every occurrence of a token id, found by select alone."""

    def read(matrix: WaveletMatrix, doc_ids: pa.Array, sizes: np.ndarray, start: int) -> list:
        at, ends = matrix.find(token), np.cumsum(sizes)
        of = np.searchsorted(ends, at, side="right")
        return [doc_ids.take(pa.array(of)), pa.array(at - (ends - sizes)[of])]

    return _map_shards(shards, "position long", read)


def token_store(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in the written files, with their number and checksum."""
    shards = write_shards(documents(spark, root), new_folder(spark, "token-shards"))
    return read_documents(shards).drop("ids")
