"""De-duplication operators against brute force on small tables that hold odd rows."""

import hashlib
import random

import numpy as np
import xxhash

from encore.llm import exact_dedup, line_dedup, simhash, substring_dedup
from encore.llm.components import connected_components
from tests.llm.helpers import ODD, prose, table


def test_exact_groups_keep_the_largest_id(spark):
    rows = [*ODD, (10, "same"), (11, "same"), (12, "same"), (13, "Same")]
    got = exact_dedup.exact_groups(table(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        alike = [i for i, t in rows if hashlib.sha256((t or "").encode()).hexdigest() == r["text_sha256"]]
        assert r["group_size"] == len(alike)
        assert r["keep_id"] == max((i for i in alike if i is not None), default=None)
        assert r["kept"] == (r["doc_id"] is not None and r["doc_id"] == r["keep_id"])


def test_exact_groups_of_an_empty_table(spark):
    assert exact_dedup.exact_groups(table(spark, ODD).limit(0)).count() == 0


def test_boilerplate_lines_go_but_stay_once(spark):
    rows = [(i, f"own line {i}\nCommon  footer \n\nlocal", f"s{i % 6}" if i < 12 else None) for i in range(14)]
    rows += [(20, None, "s1"), (21, "", "s1"), (22, "Common  footer", "s1")]
    got = {r["doc_id"]: r for r in line_dedup.remove_boilerplate(table(spark, rows), min_sites=6).collect()}
    assert got[0]["text"] == rows[0][1] and got[0]["n_removed"] == 0
    assert got[5]["text"] == "own line 5\n" and (got[5]["n_lines"], got[5]["n_removed"]) == (4, 2)
    assert got[20]["text"] is None and got[21]["text"] == "" and got[22]["text"] == ""
    untouched = line_dedup.remove_boilerplate(table(spark, rows), min_sites=7).where("n_removed > 0")
    assert untouched.count() == 0


def test_rows_that_repeat_an_id_lose_only_their_own_lines(spark):
    rows = [(i, "Footer", f"s{i}") for i in range(6)] + [(9, "Footer\nmine", "s1"), (9, "first\nFooter", "s2")]
    got = line_dedup.remove_boilerplate(table(spark, rows), min_sites=6).where("doc_id = 9").collect()
    assert sorted(r["text"] for r in got) == ["first", "mine"]


def test_repeats_match_a_window_by_window_search(spark):
    shared, rng = prose(1, 40).split(), random.Random(5)
    rows = list(ODD)
    for i in range(10, 30):
        words = prose(i, 30).split()
        passage = shared[rng.randrange(15): 25 + rng.randrange(15)]
        at = rng.randrange(30)
        rows.append((i, " ".join(words[:at] + passage + words[at:] + (passage if i % 3 else []))))
    got = {r["doc_id"]: r for r in substring_dedup.remove_repeats(table(spark, rows), window=8, anchor=3).collect()}
    seen = set()
    for doc_id, text in sorted((r for r in set(rows) if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").split()
        windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 8)}
        seen.update(windows)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        r = got[doc_id]
        assert (r["n_words"], r["n_removed"], r["kept_text"]) == (len(words), len(gone), kept)
        assert r["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()


def test_fingerprint_follows_its_definition():
    text = "The CAT sat on\tthe mat É"
    words = "the cat sat on the mat É".split()
    hashes = [xxhash.xxh64(" ".join(words[i: i + 4]).encode(), seed=42).intdigest() for i in range(4)]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("one") == xxhash.xxh64(b"one", seed=42).intdigest()


def _groups(values, max_bits):
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= max_bits and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_near_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        base = rng.getrandbits(64)
        for _ in range(12):
            values.add(base)
            for _ in range(rng.randrange(5)):
                base ^= 1 << rng.randrange(64)
    values.update(5 ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a))  # one crowded node
    values = sorted(values)
    fps = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fp long")
    for share in (100_000, 50):
        found = {r["node"] % (1 << 64): r["component"] for r in connected_components(simhash.near_links(fps, 4, share)).collect()}
        expected = _groups(values, 4)
        pairs = {(e, found.get(v, v - (v >> 63 << 64))) for v, e in zip(values, expected)}
        assert len(pairs) == len(set(expected)) == len({c for _, c in pairs})


def test_near_duplicates_with_odd_rows(spark):
    text = prose(4, 400)
    rows = [*ODD, (30, text), (31, text + " end"), (32, text), (33, prose(6, 400))]
    got = simhash.near_duplicates(table(spark, rows)).collect()
    by_id = {r["doc_id"]: r["component_id"] for r in got}
    assert len(got) == len(rows)
    assert by_id[30] == by_id[31] == by_id[32] == 30 and by_id[33] == 33
    assert by_id[1] == by_id[2] == by_id[3] == 1
    kept = {r["doc_id"] for r in simhash.keep_one_of_each(table(spark, rows)).collect()}
    assert {1, 30, 33} <= kept and not {2, 31, 32} & kept


def test_each_group_of_near_copies_keeps_one_row(spark):
    text, others = prose(4, 400), [prose(i, 400) for i in range(6, 9)]
    rows = [(None, others[0]), (None, text), (None, others[1]), (30, text), (30, text + " end"), (30, others[2]), (31, text)]
    got = simhash.keep_one_of_each(table(spark, rows))
    assert got.columns == table(spark, rows).columns
    assert {(r["doc_id"], r["text"]) for r in got.collect()} == {(None, others[0]), (None, others[1]), (30, text), (30, others[2])}
    assert got.count() == 4


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {found[i] for i in range(301)} == {0} and found[901] == 900
