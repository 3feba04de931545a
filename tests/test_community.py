"""Trends, mentions and erasure on hand-made posts; accounts and posts are made up for the tests."""

import datetime as dt
import os
import re

import numpy as np
import pytest

from encore.operators import mentions, posts as post_ops, trends
from encore.schemas import POSTS
from tests.fixtures import albums, artists, posts


def brute_influence(rows):
    """(n_posts, n_users, influence) by account, from the whole transition matrix."""
    users = sorted({u for _, u, _ in rows})
    w = np.zeros((len(users), len(users)))
    for _, user, text in set(rows):
        found = set()
        for token in (text or "").split():
            fits = [v for v in users if token[:1] == "@" and re.fullmatch(re.escape(v) + "[.,:;!?]*", token[1:])]
            found |= {max(fits, key=len)} if fits else set()
        for v in found - {user}:
            w[users.index(user), users.index(v)] += 1
    out = w.sum(axis=1, keepdims=True)
    step = np.where(out > 0, 0.85 * w / np.maximum(out, 1) + 0.15 / len(users), 1 / len(users))
    x = np.full(len(users), 1 / len(users))
    for _ in range(500):
        x = x @ step
    return {u: (w[:, i].sum(), (w[:, i] > 0).sum(), x[i]) for i, u in enumerate(users)}


def check_influence(df, folder):
    want = brute_influence([(r["post_id"], r["user_name"], r["text"]) for r in df.collect()])
    got = {r["user_name"]: r for r in mentions.account_influence(df, folder).collect()}
    assert set(got) == set(want)
    for user, (n_posts, n_users, influence) in want.items():
        assert (got[user]["n_posts"], got[user]["n_users"]) == (n_posts, n_users), user
        assert got[user]["influence"] == pytest.approx(influence, rel=1e-4)
    assert sum(r["influence"] for r in got.values()) == pytest.approx(1)


def test_influence_equals_the_transition_matrix(spark, scratch_dir):
    texts = [("bob", "@bob. hi @ann!?"), ("bob.", "@bob.: @bob, @bob"), ("ann", "@bob @bob. @nobody x@bob"), ("ann", "@bob"), ("cat", None),
             ("dan", "@Ann @ann" + "." * 3000), ("eve", "@ @@ @dan")]
    check_influence(posts(spark, texts, copies=2), scratch_dir)


def test_influence_on_a_cycle_and_without_mentions(spark, scratch_dir):
    check_influence(posts(spark, [("a", "@b"), ("b", "@c"), ("c", "@b"), ("d", "@a")]), scratch_dir)
    check_influence(posts(spark, [("a", "x"), ("b", None)]), scratch_dir)


def test_influence_of_all_accounts(spark, data_dir, scratch_dir):
    check_influence(spark.read.parquet(f"{data_dir}/sf0.01/posts.parquet"), scratch_dir)


def test_influence_of_nobody(spark, scratch_dir):
    assert mentions.account_influence(spark.createDataFrame([], POSTS), scratch_dir).collect() == []


def test_names_are_found_as_whole_words(spark):
    texts = [("ann", "NOVA, nova! echo"), ("bob", "supernova"), ("bob", "the quiet nova"), ("cat", None), ("cat", "")]
    got = mentions.artist_name_mentions(artists(spark), albums(spark, copies=2), posts(spark, texts, copies=2))
    assert {r["name"]: tuple(r)[1:] for r in got.collect()} == {
        "nova": (2, 2, 2, 3000000700), "quiet": (1, 1, 1, None), "echo": (1, 1, 1, 50), "zed": (1, 0, 0, 10)}


def test_no_artist_has_a_name(spark):
    nameless = artists(spark).where("art_name = ''")
    assert mentions.artist_name_mentions(nameless, albums(spark), posts(spark)).collect() == []


def week_posts(spark, repeat=1):
    monday = dt.datetime(2024, 1, 1)
    texts = [(0, "ann", "old"), (0, "bob", "old"), (6.99, "cat", "old"), (7, "ann", "new old " * repeat), (7, "bob", "new"), (13.9, "cat", "old"),
             (28, "ann", "new")]
    return spark.createDataFrame([(i, u, t, monday + dt.timedelta(days=d), monday) for i, (d, u, t) in enumerate(texts)], POSTS)


def test_trends_compare_neighbouring_weeks(spark):
    got = [tuple(r) for r in trends.trending_terms(week_posts(spark)).collect()]
    assert got == [(dt.date(2024, 1, 8), 1, "new", 2, 0, 1.732051)]  # the week of 29 January follows an empty one


def test_repeating_a_word_does_not_make_it_a_trend(spark):
    assert trends.trending_terms(week_posts(spark, 50)).collect() == trends.trending_terms(week_posts(spark)).collect()


def test_trends_of_a_larger_table_are_counted_in_more_shares(spark, data_dir, monkeypatch):
    df = spark.read.parquet(f"{data_dir}/sf0.001/posts.parquet")
    whole = trends.trending_terms(df).collect()
    monkeypatch.setattr(post_ops, "POSTS_PER_TASK", 200)
    shared = trends.trending_terms(df)
    assert sorted(shared.collect()) == sorted(whole) and whole
    assert "REPARTITION_BY_NUM" in shared._jdf.queryExecution().executedPlan().toString()
