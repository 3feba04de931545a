"""Laws that hold on the real tables, whatever their partitioning."""

import pytest
from pyspark.sql import functions as F

from encore.operators import catalog as cat, similarity as sim
from encore.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = f"{data_dir}/odd"
    return {t: read_table(spark, root, t) for t in ("albums", "artists", "posts")}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_country_counts_add_up(tables):
    total = cat.artists_per_country(tables["artists"]).agg(F.sum("n_artists")).first()[0]
    assert total == tables["artists"].count()


def test_genre_years_add_up_to_genres(tables):
    by_year = cat.sales_per_genre_per_year(tables["albums"]).groupBy("genre").agg(
        F.sum("total_sales").alias("total_sales")
    )
    assert _rows(by_year) == _rows(cat.sales_per_genre(tables["albums"]))


def test_user_counts_add_up_to_token_totals(tables):
    per_user = sim.term_counts(tables["posts"], "whitespace").groupBy("user_name").agg(
        F.sum("n").alias("n_tokens")
    )
    totals = sim.user_token_totals(tables["posts"]).where(F.col("n_tokens") > 0)
    assert _rows(per_user) == _rows(totals)
