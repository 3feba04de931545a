"""Rows without ids, repeated rows, empty tables, clashing columns and very long texts; credentials are made up."""

import hashlib
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm import exact_dedup, line_dedup, pii, secrets, toxicity
from tests.llm.helpers import ODD, prose, table

KEY = "0af3" * 9


def base_spans(text):
    """Assignments, access keys and hexadecimal strings, as kind:start:end."""
    patterns = (("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 8),
                ("access", r"(AKIA[A-Z0-9]+)", 16), ("hex", r"([0-9a-f]+)", 32))
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p, least) in enumerate(patterns)
             for m in re.finditer(p, text or "") if len(m[1]) >= least]
    return [s for _, _, s in sorted(found)]


def test_secret_scan_counts_every_row_by_itself(spark, scratch_dir):
    texts = [f"token={KEY} é {KEY}", f'Api_Key: "AKIA{"Z9" * 8}" x', "password = short", None, "", f"{KEY}" * 2, prose(1, 50)]
    rows = [(i // 2 if i % 3 else None, t) for i, t in enumerate(texts * 2)]
    table(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    got = secrets.secret_scan(spark, scratch_dir).collect()
    expected = []
    for i, text in rows:
        spans = base_spans(text)
        n = [sum(s.startswith(kind) for s in spans) for kind in ("assign", "access", "hex")]
        expected.append((i, *n, hashlib.sha256(",".join(spans).encode()).hexdigest()))
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(expected, key=str)


def test_a_text_full_of_hashes_is_scanned_in_linear_time():
    text = " ".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(50_000))
    began = time.process_time()
    assert len(secrets.find_candidates(text)) == 50_000 and time.process_time() - began < 10
    assert [c[0] for c in secrets.find_candidates("QwErTyUiOp" * 5 + "Zx9")] == [3]  # a digit after 50 letters


def test_addresses_in_a_million_unbroken_characters(spark):
    rows = [(1, "a" * 1_000_000), (2, "x" * 300_000 + "@"), (3, "see a.b@mail.test,c@mail.test@d@mail.test")]
    began = time.time()
    got = {r["doc_id"]: r["n_entities"] for r in pii.replace_entities(table(spark, rows), "key").collect()}
    assert got == {1: 0, 2: 0, 3: 3} and time.time() - began < 60


@pytest.mark.parametrize("heavy", [1, 1000])
def test_copies_of_a_heavy_text_get_one_answer(spark, heavy):
    rows = [(i, "same text") for i in range(50)] + [(i, f"pair {i // 2}") for i in range(50, 60)] + ODD
    got = exact_dedup.exact_groups(table(spark, rows), salts=4, heavy_rows=heavy).collect()
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    of = {}
    for ids in groups.values():
        for i in ids:
            of.setdefault(i, set()).add((max((x for x in ids if x is not None), default=None), len(ids)))
    assert len(got) == len(rows) and all((r["keep_id"], r["group_size"]) in of[r["doc_id"]] for r in got)


def test_toxic_rows_go_with_or_without_an_id(spark):
    bad = "glorbish snarkelo"  # made-up slurs
    rows = [(i, prose(i, 60) + (f" {bad}" if i % 4 == 0 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    more = [(None, f"{prose(900, 60)} {bad}"), (None, prose(901, 60)), (1, f"{prose(902, 60)} {bad}"), (None, None)]
    docs = table(spark, rows + more)
    left = toxicity.remove_toxic(docs, labels)
    assert left.columns == docs.columns and sorted((r["doc_id"] or -1, r["text"] or "") for r in left.collect()) == sorted(
        (i or -1, t or "") for i, t in rows + more if bad not in (t or ""))


def test_boilerplate_lines_equal_a_direct_count(spark):
    lines = [f"line {i} of many" for i in range(8)]
    rows = [(i, "\n".join([prose(i, 5), *lines[: i % 9], ""]), f"site {i % 14}" if i % 5 else None) for i in range(60)]
    docs = table(spark, [*rows, (None, lines[0], "s"), (7, lines[0], "t"), (8, None, "s")]).withColumn("n_lines", F.lit("x"))
    sites, home = {}, {}
    for r in docs.collect():
        for line in {x.strip() for x in (r["text"] or "").split("\n") if x.strip()}:
            sites.setdefault(line, set()).add(r["source"])
            if r["doc_id"] is not None:
                home[line] = min(home.get(line, r["doc_id"]), r["doc_id"])
    common = {line for line, s in sites.items() if len(s - {None}) >= 10}
    assert common
    cut = lambda i, t: t if t is None or i is None else "\n".join(x for x in t.split("\n") if x.strip() not in common or home[x.strip()] == i)
    got = corpus_pipeline.cut_boilerplate(spark, docs, "")
    assert got.columns == docs.columns and {r["n_lines"] for r in got.collect()} == {"x"}
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in got.collect()) == sorted((str(r["doc_id"]), str(cut(r["doc_id"], r["text"]))) for r in docs.collect())


def test_an_empty_table_goes_through(spark, scratch_dir):
    none = table(spark, [])
    none.write.parquet(f"{scratch_dir}/documents.parquet")
    assert exact_dedup.exact_groups(none).count() == line_dedup.remove_boilerplate(none).count() == 0
    assert secrets.secret_scan(spark, scratch_dir).count() == pii.replace_entities(none, "key").count() == 0
    assert toxicity.remove_toxic(none, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
