"""Catalogue operators on the hand-made tables; row order is asserted."""

import pytest

from encore.operators import catalog as cat
from encore.operators import profile as prof
from tests.fixtures import albums, artists


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module", params=[1, 2], ids=["plain", "copies"])
def tables(request, spark):
    return albums(spark, request.param), artists(spark)


def test_distinct_genres(tables):
    al, _ = tables
    assert sorted(r[0] for r in rows(cat.distinct_genres(al))) == ["Folk", "Jazz", "Pop", "Rap", "Rock"]


def test_earliest_birth_year(tables):
    _, ar = tables
    assert rows(cat.earliest_birth_year(ar)) == [(1955,)]


def test_artists_per_country_order(tables):
    _, ar = tables
    assert rows(cat.artists_per_country(ar)) == [("Norway", 4), ("Zambia", 1), ("Åland Islands", 1)]


def test_album_id_sum_per_artist(tables):
    al, _ = tables
    assert rows(cat.album_id_sum_per_artist(al)) == [
        (1, 21), (6, 16), (5, 15), (99, 14), (3, 13), (2, 12)
    ]


def test_albums_per_artist(tables):
    al, _ = tables
    assert rows(cat.albums_per_artist(al)) == [(1, 2), (2, 1), (3, 1), (5, 1), (6, 1), (99, 1)]


def test_sales_per_genre_no_overflow(tables):
    al, _ = tables
    assert rows(cat.sales_per_genre(al)) == [
        ("Pop", 3000000000), ("Jazz", 700), ("Rock", 700), ("Folk", 75), ("Rap", 10)
    ]


def test_album_mean_score(tables):
    al, _ = tables
    got = dict(rows(cat.album_mean_score(al)))
    assert got == {
        10: 5.0, 11: 3.1666666666666665, 12: 4.0, 13: 2.1666666666666665,
        14: 5.0, 15: 5.0, 16: 3.0,
    }


def test_top_albums_ties_by_id(tables):
    al, _ = tables
    assert rows(cat.top_albums(al, 2)) == [(10, 5.0), (14, 5.0)]
    assert rows(cat.top_albums(al, 0)) == []
    with pytest.raises(ValueError):
        cat.top_albums(al, -1)


def test_top_albums_with_country_limits_before_join(tables):
    al, ar = tables
    assert rows(cat.top_albums_with_country(al, ar, 2)) == [(10, 5.0, "Norway")]


def test_artists_with_score_distinct_names(tables):
    al, ar = tables
    assert rows(cat.artists_with_score(al, ar)) == [("",), ("Echo",), ("Nova",)]


def test_artist_mean_score_in_country_keeps_namesakes(tables):
    al, ar = tables
    assert rows(cat.artist_mean_score_in_country(al, ar, "Norway")) == [
        ("", "Norway", 5.0), ("Nova", "Norway", 5.0), ("Nova", "Norway", 3.75)
    ]
    assert rows(cat.artist_mean_score_in_country(al, ar, "norway")) == []


def test_profile_exact_and_estimated(tables):
    al, ar = tables
    expected = (6, 7, 5, 3, 2000, 2019, 1955, 2000)
    assert rows(prof.catalog_profile(al, ar, exact=True)) == [expected]
    assert rows(prof.catalog_profile(al, ar)) == [expected]


def test_orphans_and_summaries(tables):
    al, ar = tables
    assert rows(cat.orphan_albums(al, ar)) == [(14, 99, "unknown_artist")]
    summary = {r[0]: r for r in rows(cat.artist_catalog_summary(al, ar))}
    assert summary[4][2] == 0 and summary[4][3] is None
    assert summary[1][2:4] == (2, 3000000000)


def test_duplicate_album_rows(spark):
    al = albums(spark, 2)
    got = sorted(rows(cat.duplicate_album_rows(al)))
    assert got == [(i, 2, 1) for i in range(10, 17)]
    assert rows(cat.duplicate_album_rows(albums(spark))) == []


def test_empty_tables_give_null_minimum(spark):
    empty = artists(spark).limit(0)
    assert rows(cat.earliest_birth_year(empty)) == [(None,)]
