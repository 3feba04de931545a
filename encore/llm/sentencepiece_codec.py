"""SentencePiece encoding and decoding of documents of any length.

Long texts are cut into chunks at fixed places, whatever stands there, and
encoded in parallel with the same ids as in one piece. A byte-pair encoding is
the only row of pieces in which every two neighbours are themselves encoded as
those two pieces. So the state at a cut is the piece over it, and a chunk is a
matrix in max-plus algebra: 0 where its text has a valid row of pieces between
an entry and an exit state, minus infinity elsewhere. Matrices are multiplied
in groups, level by level, which gives the states of all cuts; every chunk is
then traced back on its own between its two states.

No piece has a space after another character. Encoding therefore starts afresh
at every word, which keeps most matrices cheap and lets repeated words be
encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import documents, short_batches, written

CHUNK_CHARS = 32_768
FAN_IN = 64
_BATCH_BYTES = 1 << 20
_SEGMENT = re.compile(r" +[^ ]*|[^ ]+")
_WORD_START = re.compile(r"(?<=[^ ]) ")
# Repeated short stretches are encoded once; long ones are rarely repeated and would fill the memory.
_MEMO, _MEMO_CHARS = 60_000, 40
# Protobuf merges a repeated field into the first: this sets normalizer_spec.add_dummy_prefix to false.
_NO_PREFIX = bytes([0x1A, 2, 0x18, 0])
_loaded: dict[bytes, "Codec"] = {}


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 64) -> Iterator[pa.RecordBatch]:
    """Short batches: lists of ids take far more memory in Python than the text does in Arrow."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


class Codec:
    """Encoder and decoder for one byte-pair model file with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model + _NO_PREFIX)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        plain = lambda i: not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))
        self.ids = {p.replace("▁", " "): i for i, p in enumerate(pieces) if plain(i)}
        self.longest = max(map(len, self.ids))
        self.bytes = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() if plain(i) else b""
                      for i, p in enumerate(pieces)]
        self.memo: dict[str, list[int]] = {}

    @classmethod
    def of(cls, model: bytes) -> Codec:
        """One codec for each worker process."""
        if model not in _loaded:
            _loaded[model] = cls(model)
        return _loaded[model]

    def encode(self, text: str) -> list[int]:
        """Ids of a stretch of text as it stands, without the space put before a document."""
        segments = _SEGMENT.findall(text)
        if len(self.memo) > _MEMO:
            self.memo.clear()
        new = list({s for s in segments if s not in self.memo})
        self.memo.update(zip(new, self.model.encode(new, num_threads=1)))
        ids = list(chain.from_iterable(map(self.memo.__getitem__, segments)))
        for long in [s for s in new if len(s) > _MEMO_CHARS]:
            del self.memo[long]
        return ids

    def decode(self, ids) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")

    def states(self, left: str, right: str) -> list[tuple[int, int, list[int]]]:
        """Pieces that may lie over the first character of ``right``: characters before and after the cut, and ids."""
        found = []
        for a in range(min(self.longest - 1, len(left)) + 1):
            for b in range(1, min(self.longest - a, len(right)) + 1):
                piece = left[len(left) - a:] + right[:b]
                if a + b == 1 or piece in self.ids:
                    ids = self.encode(piece)
                    if a + b == 1 or ids == [self.ids[piece]]:
                        found.append((a, b, ids))
        return found


class Chunk:
    """Text between two cuts, with the characters around it that pieces over the cuts may reach."""

    def __init__(self, codec: Codec, before: str, body: str, after: str):
        self.codec, self.text = codec, before + body + after
        self.start, self.stop = len(before), len(before) + len(body)
        first, last = not before, not after
        self.entries = [(0, 0, [])] if first else codec.states(before, body + after)
        self.exits = [(0, 0, [])] if last else codec.states(before + body, after)
        words = [m.start() for m in _WORD_START.finditer(self.text, self.start, self.stop + 1) if self.start < m.start() <= self.stop]
        self.words = (words[0], words[-1]) if words else None

    def _head(self, entry, stop: int) -> list[int] | None:
        """Ids up to ``stop`` if they begin with the entry piece."""
        ids = self.codec.encode(self.text[self.start - entry[0]: stop])
        return ids if ids[: len(entry[2])] == entry[2] else None

    def _ends(self, ids: list[int] | None, leave) -> bool:
        return ids is not None and (not leave[2] or ids[-len(leave[2]):] == leave[2])

    def matrix(self) -> np.ndarray:
        """0 for each possible pair of entry and exit states, minus infinity for the others."""
        if self.words:
            head = [self._head(e, self.words[0]) is not None for e in self.entries]
            tail = [self._ends(self.codec.encode(self.text[self.words[1]: self.stop + x[1]]), x) for x in self.exits]
            valid = np.outer(head, tail)
        else:
            valid = np.array([[self._ends(self._head(e, self.stop + x[1]), x) for x in self.exits] for e in self.entries])
        return np.where(valid, 0, -np.inf).astype(np.float32)

    def trace(self, entry: int, leave: int) -> list[int]:
        """Ids of the pieces that start in this chunk, between two known states."""
        e, x = self.entries[entry], self.exits[leave]
        ids = self.codec.encode(self.text[self.start - e[0]: self.stop + x[1]])
        # A piece over the left cut belongs to the chunk before, one that starts at the right cut to the next.
        return ids[len(e[2]) if e[0] else 0: len(ids) - (len(x[2]) if x[2] and not x[0] else 0)]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, :, None] + b[None]).max(axis=1)


def _matrices(rows: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(m, np.float32).reshape(n, -1) for m, n in zip(rows["m"], rows["n_entries"])]


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """The matrix of a group of neighbouring chunks."""
    rows = rows.sort_values("part")
    total, *rest = _matrices(rows)
    for m in rest:
        total = _product(total, m)
    return pd.DataFrame({"key": rows["key"].iloc[:1], "part": rows["part"].iloc[:1] // FAN_IN,
                         "m": [total.tobytes()], "n_entries": [total.shape[0]]})


def _path(rows: pd.DataFrame) -> pd.DataFrame:
    """Entry and exit state of every chunk of a group whose outer states are known."""
    rows = rows.sort_values("part")
    matrices = _matrices(rows)
    best = [matrices[0][rows["entry"].iloc[0]]]
    for m in matrices[1:]:
        best.append((best[-1][:, None] + m).max(axis=0))
    leave = [int(rows["leave"].iloc[0])]
    for m, so_far in zip(matrices[:0:-1], best[-2::-1]):
        leave.append(int(np.argmax(so_far + m[:, leave[-1]])))
    leave.reverse()
    return pd.DataFrame({"key": rows["key"], "part": rows["part"], "entry": [rows["entry"].iloc[0], *leave[:-1]], "leave": leave})


def _states_of_cuts(matrices: DataFrame) -> DataFrame:
    """(key, part, entry, leave) for every chunk, from groups of at most FAN_IN matrices."""
    if (matrices.agg(F.max("part")).first()[0] or 0) < FAN_IN:
        outer = matrices.withColumns({"entry": F.lit(0), "leave": F.lit(0)})
    else:
        merged = matrices.groupBy("key", F.floor(F.col("part") / FAN_IN)).applyInPandas(
            _merge, "key long, part long, m binary, n_entries int")
        known = _states_of_cuts(written(merged, "merged-matrices")).withColumnRenamed("part", "block")
        outer = matrices.withColumn("block", F.floor(F.col("part") / FAN_IN)).join(known, ["key", "block"]).drop("block")
    return written(outer.groupBy("key", F.floor(F.col("part") / FAN_IN)).applyInPandas(
        _path, "key long, part long, entry int, leave int"), "cut-states")


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(
    docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False,
) -> DataFrame:
    """(doc_id, part, ids): the ids of every document in parts of about ``chunk_chars`` characters.

    All parts of a document in order give exactly the ids of the whole text. A
    null or empty text is one part without ids. ``with_text`` adds what :func:`decode`
    gives, in the same worker process, which needs half the memory. Repeated and null ids are
    encoded like any other row.
    """
    margin = Codec(model).longest
    if chunk_chars < 2 * margin:
        raise ValueError(f"chunk_chars must be at least {2 * margin}")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    out = f"doc_id {kind}, part long, ids array<int>" + ", text string" * with_text
    ended = (lambda make: lambda batches: _decoded(make(batches), model)) if with_text else (lambda make: make)
    is_long = F.length("text") >= chunk_chars

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(model)
        for batch in short_batches(batches, size=_BATCH_BYTES):
            ids = [codec.encode(" " + t) if t else [] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.zeros(len(ids), np.int64)), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "part", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = " " + batch.column(1)[i].as_py()
                cuts = [*range(0, len(text) - margin, chunk_chars), len(text)]
                parts = [(text[max(0, a - margin): a], text[a:b], text[b: b + margin]) for a, b in zip(cuts, cuts[1:])]
                for first in range(0, len(parts), 256):
                    some = parts[first: first + 256]
                    repeat = pa.array([i] * len(some))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(repeat), batch.column(2).take(repeat), pa.array(range(first, first + len(some)), pa.int64()),
                         *(pa.array(column, pa.string()) for column in zip(*some))],
                        ["doc_id", "key", "part", "before", "body", "after"])

    def to_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(model)
        for batch in batches:
            found = [Chunk(codec, *texts).matrix() for texts in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([m.tobytes() for m in found], pa.binary()),
                 pa.array([len(m) for m in found], pa.int32())], ["key", "part", "m", "n_entries"])

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(model)
        for batch in short_batches(batches, 3, _BATCH_BYTES):
            rows = zip(*(batch.column(i).to_pylist() for i in range(2, 7)))
            ids = [Chunk(codec, before, body, after).trace(e, x) for before, body, after, e, x in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "part", "ids"])

    short = rows.where(~is_long).mapInArrow(ended(whole), out)
    chunks = written(
        rows.where(is_long).withColumn("key", F.monotonically_increasing_id())
        .mapInArrow(cut, f"doc_id {kind}, key long, part long, before string, body string, after string")
        .repartition("key", "part"), "text-chunks")  # spreads a giant document over all tasks
    matrices = written(chunks.select("key", "part", "before", "body", "after").mapInArrow(
        to_matrices, "key long, part long, m binary, n_entries int"), "chunk-matrices")
    traced = chunks.join(_states_of_cuts(matrices), ["key", "part"]).select(
        "doc_id", "part", "before", "body", "after", "entry", "leave").mapInArrow(ended(back), out)
    return short.unionByName(traced)


def _decoded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    """Batches of doc_id, part and ids with the text of each part."""
    codec = Codec.of(model)
    for batch in _slices(batches):
        ids = batch.column(2)
        flat, ends = np.asarray(ids.flatten()), np.cumsum([len(x) if x.is_valid else 0 for x in ids]).tolist()
        texts = [codec.decode(flat[a:b].tolist()) for a, b in zip([0, *ends], ends)]
        texts = [t[1:] if part == 0 else t for t, part in zip(texts, batch.column(1).to_pylist())]  # the space put before
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.string())], ["doc_id", "part", "ids", "text"])


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the text of each part; all parts in order give the document's text.

    The character U+2581, which models use for a space, comes back as a space.
    """
    kind = encoded.schema["doc_id"].dataType.simpleString()

    return encoded.select("doc_id", "part", "ids").mapInArrow(
        lambda batches: _decoded(batches, model), f"doc_id {kind}, part long, ids array<int>, text string")


def round_trip(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, part, n_tokens, ids, text): the ids of every part and the text decoded from them."""
    model = read_model(model_path or default_model())
    return encode(docs, model, with_text=True).select("doc_id", "part", F.size("ids").cast("long").alias("n_tokens"), "ids", "text")


def sentencepiece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Ids of all documents in parts, and the text decoded from them."""
    return round_trip(documents(spark, root))
