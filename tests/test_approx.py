"""Estimates stay inside their stated error bounds."""

import pytest
from pyspark.sql import functions as F
from encore.operators import profile as prof
from encore.operators import similarity as sim
from encore.operators import terms
from encore.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    return {t: read_table(spark, root, t) for t in ("albums", "artists", "posts")}


def _within(estimate, exact, tol=0.15):
    return abs(estimate - exact) <= tol * exact


def test_profile_estimates(tables):
    est = prof.catalog_profile(tables["albums"], tables["artists"]).first()
    exact = prof.catalog_profile(tables["albums"], tables["artists"], exact=True).first()
    for c in ("distinct_artists", "distinct_albums", "distinct_genres", "distinct_countries"):
        assert _within(est[c], exact[c]), c
    for c in ("min_year_of_pub", "max_year_of_pub", "min_year_of_birth", "max_year_of_birth"):
        assert est[c] == exact[c]


def test_distinct_users_terms_and_countries(tables):
    posts = tables["posts"]
    assert _within(terms.approx_distinct_users(posts).first()[0],
                   posts.select("user_name").distinct().count())
    exact_terms = sim.term_counts(posts, "whitespace").select("term").distinct().count()
    assert _within(terms.approx_distinct_terms(posts).first()[0], exact_terms)
    est = {r[0]: r[1] for r in prof.approx_distinct_artists_per_country(tables["artists"]).collect()}
    exact = {r[0]: r[1] for r in tables["artists"].groupBy("country").agg(
        F.countDistinct("id")).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[c], exact[c]) for c in exact)


def test_approx_top_terms_error_bound(tables):
    posts = tables["posts"]
    exact = {r[0]: r[1] for r in sim.term_counts(posts, "whitespace").groupBy("term")
             .agg(F.sum("n")).collect()}
    total = sum(exact.values())
    k = 100
    got = terms.approx_top_terms(posts, k).collect()
    assert len(got) == min(k, len(exact))
    for term, n_est in got:
        assert abs(n_est - exact[term]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[k - 1]
    returned = {t for t, _ in got}
    assert all(t in returned for t, n in exact.items() if n > kth + 0.002 * total)


def test_distinct_count_queries(spark, data_dir):
    from encore.plans import profile

    root = f"{data_dir}/sf0.01"
    for query, table, column in (
        (profile.approx_distinct_artists, "artists", "id"), (profile.approx_distinct_albums, "albums", "id"),
        (profile.approx_distinct_genres, "albums", "genre"), (profile.approx_distinct_countries, "artists", "country"),
    ):
        exact = read_table(spark, root, table).agg(F.countDistinct(column)).first()[0]
        assert _within(query(spark, root).first()[0], exact), column


def test_approx_top_terms_falls_back_when_summaries_lose_terms(spark):
    from tests.fixtures import posts

    # Made-up posts in which every word occurs once: the summaries keep nothing.
    texts = [(f"u{i % 3}", " ".join(f"w{i}_{j}" for j in range(5))) for i in range(40)]
    df = posts(spark, texts).repartition(4)
    got = terms.approx_top_terms(df, k=3, epsilon=0.5).collect()
    assert [tuple(r) for r in got] == [("w0_0", 1), ("w0_1", 1), ("w0_2", 1)]
