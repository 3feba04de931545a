"""Best phrases against a count of all phrases."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.llm import collocations as co
from tests.llm.helpers import ODD


def brute_force(rows, top, least, most=5):
    counts, total, result = {}, Counter(), []
    for lang, text in rows:
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            c = counts.setdefault(lang or "und", Counter())
            c.update(tuple(words[i: i + k]) for k in range(1, most + 1) for i in range(len(words) - k + 1))
    for lang, c in counts.items():
        good = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        covered = {q[i: i + k] for q, a in good.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if a >= good[q[i: i + k]]}
        scored = []
        for p, a in good.items():
            if p not in covered:
                score, cut = min((1000 * a * total[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), c[p[:cut]], c[p[cut:]]))
        result += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def corpus(seed):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in "BKRTÄ" for b in ("a", "o", "im", "été", "\x00u")]
    rows = [(None, None), ("xx", ""), (None, "a b A B. " * 9), *(("en", t) for _, t in ODD)]
    for i in range(150):
        lang = rng.choice(["en", "en", "de", None])
        text = [words[min(int(rng.expovariate(0.2)), 24)] + rng.choice(["", "", "", ",", ".\n", "  ", "\t"]) for _ in range(rng.randrange(60))]
        if i % 4 == 0:
            text.insert(len(text) // 2, "the very same rare passage here again " * rng.randrange(1, 3))
        rows.append((lang, " ".join(text)))
    return rows


@pytest.mark.parametrize("top, first", [(5, 1), (40, 2), (1000, 1), (40, 1000)])
def test_best_phrases_equal_a_count_of_all(spark, top, first):
    rows = corpus(top)
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n long, phrase string")
    got = co.mine_collocations(docs, top=top, min_count=8, first_words=first).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, top, 8)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right, total = 10**12 + 7, 10**12 + 9, 3 * 10**12 + 1, 10**15 - 1
    counts = spark.createDataFrame([("x", "u v", 2, a), ("x", "u", 1, left), ("x", "v", 1, right)], "lang string, phrase string, size int, n long")
    langs = spark.createDataFrame([("x", total, total)], "lang string, total long, limit long")
    assert co._scored(counts, langs, 1).first()["score"] == 1000 * a * total // (left * right)


def test_nothing_frequent_gives_no_rows(spark):
    docs = spark.createDataFrame([("en", "a b"), (None, None)], "lang string, text string")
    assert co.mine_collocations(docs).count() == 0
    assert co.mine_collocations(docs.where(F.lit(False))).count() == 0
