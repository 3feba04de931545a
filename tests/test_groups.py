"""Groups of accounts by their words; accounts and posts are made up for the tests."""

import random

import pytest

from encore.operators.groups import user_groups
from tests.fixtures import posts

TOPICS = {t: [f"{t}{i}" for i in range(40)] for t in ("boat", "cake", "drum")}
SIZES = {"boat": 24, "cake": 16, "drum": 10}


def topic_posts():
    """Accounts that write about one of three topics among words that all use; one of them writes far more than others."""
    rng, common = random.Random(5), [f"the{i}" for i in range(30)]
    return [
        (f"{topic}-{i}", " ".join(rng.sample(words, 6) + rng.sample(common, 12)) + "!")
        for topic, words in TOPICS.items() for i in range(SIZES[topic]) for _ in range(40 if i == 0 else 4)
    ]


def test_accounts_are_grouped_by_topic(spark, scratch_dir):
    rows = user_groups(posts(spark, topic_posts(), copies=2), scratch_dir, groups=3, n_terms=5).collect()
    assert len(rows) == sum(SIZES.values())
    for r in rows:
        topic = r["user_name"].split("-")[0]
        assert (r["group_id"], r["n_users"]) == (list(SIZES).index(topic) + 1, SIZES[topic]), r
        assert len(r["terms"]) == 5 and set(r["terms"]) <= set(TOPICS[topic])


def test_accounts_without_shared_words_have_no_group(spark, scratch_dir):
    texts = [("a", "x y"), ("b", "X, y"), ("c", "z w"), ("d", "(z) w"), ("e", None), ("f", ""), ("g", "alone ... --")]
    rows = {r["user_name"]: r for r in user_groups(posts(spark, texts), scratch_dir, groups=2).collect()}
    assert set(rows) == set("abcdefg")
    assert rows["a"]["group_id"] == rows["b"]["group_id"] != rows["c"]["group_id"] == rows["d"]["group_id"]
    assert [sorted(rows[u]["terms"]) for u in "ac"] == [["x", "y"], ["w", "z"]]
    assert all(rows[u][1:] == (None, None, None) for u in "efg")


def test_tables_without_any_shared_word(spark, scratch_dir):
    assert user_groups(posts(spark, []), scratch_dir).count() == 0
    assert user_groups(posts(spark, [("a", "x"), ("b", None)]), scratch_dir).where("group_id is null").count() == 2
    with pytest.raises(ValueError, match="at least 2"):
        user_groups(posts(spark), scratch_dir, groups=1)
