"""Wavelet matrices against plain arrays, and stored ids against the tokenizer."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from encore.llm import token_store as store
from tests.llm.helpers import ODD, prose, table


@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 1000])
def test_wavelet_matrix_answers_like_the_plain_ids(n):
    ids = np.random.default_rng(n).integers(0, 19, n).astype(np.uint16)
    matrix = store.WaveletMatrix.from_bytes(store.WaveletMatrix.of(ids, 5).to_bytes())
    assert (matrix.tokens() == ids).all() and (matrix.access(np.arange(n)) == ids).all()
    for token in (0, 7, 18, 31, 40):
        assert matrix.find(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, n // 3, n) == np.count_nonzero(ids[n // 3:] == token)


ROWS = [
    *ODD, (-7, "first"), (9, "a   b \n\n  c  d　　e\t "), (10, "x\x1c y!\x1f\x1e  z \x1d"), (11, "it's <|endoftext|> 日本語🙂 é" * 50),
    (12, "z" * 5000), (13, " " * 300), *((i, prose(i, i)) for i in range(20, 60)),
]


@pytest.mark.parametrize("size", [50, store.SHARD_TOKENS])
def test_files_hold_the_ids_of_all_documents_in_order(spark, scratch_dir, monkeypatch, size):
    shards = store.write_shards(table(spark, ROWS), f"{scratch_dir}/{size}", shard_tokens=size)
    whole = Tokenizer.from_file(store.default_model())
    whole.encode_special_tokens = True
    found = sorted(store.read_documents(shards).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((i for i, _ in ROWS), key=lambda i: (i is not None, i))
    at, texts = 0, dict(ROWS)
    for r in found:
        ids = [*whole.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 0]
        assert (r["start"], r["n_tokens"], r["ids"]) == (at, len(ids), ids)
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    token = found[-1]["ids"][3]
    places = sorted((r["doc_id"], r["position"]) for r in store.find_token(shards, token).where("doc_id is not null").collect())
    assert places == sorted((r["doc_id"], i) for r in found if r["doc_id"] is not None for i, t in enumerate(r["ids"]) if t == token)


def test_long_texts_are_encoded_in_segments(monkeypatch):
    encoder = store.Encoder(open(store.default_model(), encoding="utf-8").read())
    text = " ".join(t or "" for _, t in ROWS)
    expected = encoder.model.encode(text, add_special_tokens=False).ids
    for size in (7, 1000):
        monkeypatch.setattr(store, "_SEGMENT_CHARS", size)
        assert encoder.encode_long(text).tolist() == expected


def test_an_empty_table_has_no_shards(spark, scratch_dir):
    shards = store.write_shards(table(spark, []), f"{scratch_dir}/none")
    assert store.read_documents(shards).count() == 0


def test_stretches_around_all_kinds_of_space_encode_like_the_whole():
    encoder, rng = store.Encoder(open(store.default_model(), encoding="utf-8").read()), random.Random(4)
    texts = ["".join(rng.choice("ab'1.   \t\n\r\x0b\x1c\x85\xa0 　é") for _ in range(rng.randrange(14))) for _ in range(4000)]
    flat, n = encoder.encode(texts)
    expected = [e.ids for e in encoder.model.encode_batch(texts, add_special_tokens=False)]
    assert n.tolist() == [len(ids) for ids in expected] and flat.tolist() == [i for ids in expected for i in ids]
