"""Recommender operators on the hand-made posts, against brute force."""

import time
from collections import Counter
from itertools import permutations

import pytest
from encore.operators import posts as post_ops, similarity as sim, terms
from tests.fixtures import POST_TEXTS, posts


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module", params=[1, 3], ids=["plain", "redelivered"])
def p(request, spark):
    return posts(spark, copies=request.param)


def brute_counts(split):
    counts = {}
    for user, text in POST_TEXTS:
        words = text.split(" ") if split == "space" else text.split()
        counts.setdefault(user, Counter()).update(words)
    return counts


def brute_score(a, b):
    return sum(min(a[w], b[w]) for w in a.keys() & b.keys())


def test_user_tokens_keeps_repeats(p):
    assert sorted(r[0] for r in rows(sim.user_tokens(p, "ann"))) == ["a", "a", "b", "b", "c"]


def test_unknown_user_raises(p):
    with pytest.raises(ValueError):
        sim.user_tokens(p, "nobody")
    with pytest.raises(ValueError):
        sim.similar_users_with_zeros(p, "nobody")
    assert rows(sim.similar_users(p, "nobody")) == []


def test_user_term_frequency(p):
    assert rows(sim.user_term_frequency(p, "ann", "a")) == [(2,)]
    assert rows(sim.user_term_frequency(p, "ann", "z")) == [(0,)]
    assert rows(sim.user_term_frequency(p, "nobody", "a")) == [(0,)]


def test_space_term_counts_keep_empty_tokens(p):
    got = rows(sim.term_counts(p, "space"))
    assert len(got) == 12
    assert ("ann", "", 1) in got and ("cat", "", 1) in got


def test_pair_similarity_laws(p):
    assert rows(sim.user_pair_similarity(p, "ann", "bob")) == [(3,)]
    assert rows(sim.user_pair_similarity(p, "bob", "ann")) == [(3,)]
    assert rows(sim.user_pair_similarity(p, "ann", "dan")) == [(0,)]
    assert rows(sim.user_pair_similarity(p, "ann", "ann")) == [(5,)]


def test_similar_users_drops_zero_scores(p):
    assert rows(sim.similar_users(p, "ann", 10)) == [("bob", 3), ("cat", 3), ("eve", 1), ("fay g", 1)]


def test_similar_users_with_zeros(p):
    assert rows(sim.similar_users_with_zeros(p, "ann", 10)) == [
        ("bob", 3), ("cat", 2), ("eve", 1), ("fay g", 1), ("dan", 0)
    ]
    assert rows(sim.similar_users_with_zeros(p, "ann", 2)) == [("bob", 3), ("cat", 2)]


@pytest.mark.parametrize("query", [sim.similar_users, sim.similar_users_with_zeros])
def test_words_of_a_larger_table_are_counted_in_more_shares(p, query, monkeypatch):
    whole = rows(query(p, "ann"))
    monkeypatch.setattr(post_ops, "POSTS_PER_TASK", 2)
    shared = query(p, "ann")
    assert rows(shared) == whole
    assert "REPARTITION_BY_NUM" in shared._jdf.queryExecution().executedPlan().toString()


def test_token_totals_and_vocabulary(spark):
    df = posts(spark, POST_TEXTS + [("gus", None), ("hal", " 　 ")])
    totals = dict(rows(sim.user_token_totals(df)))
    vocab = dict(rows(sim.user_vocabulary_size(df)))
    assert totals == {"ann": 5, "bob": 4, "cat": 2, "dan": 1, "eve": 2, "fay g": 1, "gus": 0, "hal": 0}
    assert vocab == {"ann": 3, "bob": 2, "cat": 1, "dan": 1, "eve": 2, "fay g": 1, "gus": 0, "hal": 0}


def copies_counts(df):
    """Whether the plan repeats the word counts for each block of partners, so that what it shuffles grows with the pairs."""
    return "explode(sequence" in df._jdf.queryExecution().optimizedPlan().toString()


def shuffles_before_packing(df, query, monkeypatch):
    """How often posts or their words are shuffled, for each table that ``query`` keeps."""
    plans, checkpoint = [], type(df).checkpoint
    monkeypatch.setattr(type(df), "checkpoint", lambda self, *a, **k: plans.append(shuffles(self)) or checkpoint(self, *a, **k))
    query(df, n_blocks=4)
    return plans


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count(" Exchange ")


def test_words_are_counted_where_the_posts_of_an_account_are(p, monkeypatch):
    most = p.groupBy("user_name").count().agg({"count": "max"}).first()[0]
    monkeypatch.setattr(post_ops, "POSTS_PER_TASK", most)
    assert p.count() > most and shuffles(sim.similarity_scores(p, "ann", "whitespace")) == 1


def test_term_user_counts_pairs(p):
    got = {r[0]: r[1:] for r in rows(terms.term_user_counts(p))}
    assert got["a"] == (3, 5, 3)
    assert got[""] == (2, 2, 1)


def test_top_terms(p):
    assert rows(terms.top_terms(p, 2)) == [("b", 6, 3), ("a", 5, 3)]


def test_brute_force_pairs_agree_with_operator(p):
    counts = brute_counts("whitespace")
    for x, y in permutations(["ann", "bob", "cat"], 2):
        assert rows(sim.user_pair_similarity(p, x, y)) == [(brute_score(counts[x], counts[y]),)]


def test_large_target_vocabulary_takes_the_shuffle_join(p):
    small = rows(sim.similarity_scores(p, "ann", "space").orderBy("user_name"))
    large = rows(sim.similarity_scores(p, "ann", "space", broadcast_terms=0).orderBy("user_name"))
    assert small == large == [("bob", 3), ("cat", 3), ("eve", 1), ("fay g", 1)]
