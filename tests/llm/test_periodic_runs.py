"""Runs against a search of all stretches, on short sequences over few words."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from encore.llm import periodic_runs as pr
from tests.llm.helpers import ODD, table


def brute_force(words, times=4, least=6):
    found, n = {}, len(words)
    for p in range(1, n // times + 1):
        i = 0
        while i < n - p:
            if words[i] != words[i + p]:
                i += 1
                continue
            j = i
            while j < n - p and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(least, times * p):
                found.setdefault((i, j - i + p), p)
            i = j
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


def odd_texts(seed):
    rng = random.Random(seed)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, list("ab" * 3), list("abcabcabcabcx")]
    for _ in range(60):
        base = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randrange(1, 60))]
        texts.append(base * rng.randrange(1, 7) + [rng.choice("abc") for _ in range(rng.randrange(9))] + base[: rng.randrange(20)] * 5)
    return texts


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_a_search_of_all_stretches(seed, monkeypatch):
    texts = odd_texts(seed)
    for block in (100, pr._BLOCK):
        monkeypatch.setattr(pr, "_BLOCK", block)
        for times in (2, 4):
            found = pr.find_runs(texts, times)
            assert [[tuple(r) for r in runs.tolist()] for runs in found] == [brute_force(t, times) for t in texts]


def test_common_extensions_equal_a_direct_comparison():
    rng = np.random.default_rng(3)
    codes = np.concatenate((np.tile(rng.integers(0, 3, 70), 6), rng.integers(0, 2, 90), [5]))
    i, j = rng.integers(0, len(codes), (2, 3000))
    i, j = i[i != j], j[i != j]
    expected = [next(t for t in range(len(codes)) if codes[a + t] != codes[b + t]) for a, b in zip(i, j)]
    assert pr.CommonExtensions(codes).length(i, j).tolist() == expected


def test_report_and_collapsed_texts(spark):
    rows = [*ODD, (-1, "x " + "p q r " * 5 + "p z"), *((i, " ".join(t)) for i, t in enumerate(odd_texts(9), 10))]
    docs = table(spark, rows)
    texts = {r["doc_id"]: r["collapsed"] for r in pr.collapse_runs(docs).collect()}
    report = pr.run_report(docs).collect()
    assert len(report) == len(rows) and texts[-1] == "x p q r z" and texts[5] == "word"
    for r in report:
        words = (dict(rows)[r["doc_id"]] or "").split()
        runs = brute_force(words)
        drop = {i for s, length, p in runs for i in range(s + p, s + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in drop)
        assert kept == texts[r["doc_id"]] and hashlib.sha256(kept.encode()).hexdigest() == r["collapsed_sha256"]
        assert hashlib.sha256("".join(f"{s},{length},{p}\n" for s, length, p in runs).encode()).hexdigest() == r["runs_sha256"]
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None, None, None))
        assert (r["n_runs"], r["start"], r["length"], r["period"]) == (len(runs), *best)
        assert r["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)


def test_empty_table(spark):
    assert pr.run_report(table(spark, [])).count() == 0
