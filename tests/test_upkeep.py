"""Catalogue upkeep on hand-made rows; titles, names and deliveries are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from encore.operators import history
from encore.plans import upkeep
from encore.schemas import ALBUM_COLUMNS, ALBUMS, ARTISTS, CATALOG_LINES
from encore.sources import lines as L
from encore.sources.tables import newest_version, published
from tests.fixtures import ARTIST_ROWS

DAY = dt.datetime(2024, 3, 30, 12)


def album(i, sales, genre="Rock", artist=1):
    return (i, artist, f"Album {i}", genre, 2001, 9, sales, 1.0, None, float("nan"))


def line(row):
    return ",".join("" if v is None or v != v else str(v) for v in row)


LINES = [  # file, line number, text, days after the first delivery
    ("b.csv", 1, line(album(1, 50)), 0), ("a.csv", 7, line(album(1, 70)), 0),  # b.csv is the later file
    ("c.csv", 1, line(album(1, 50)), 3), ("c.csv", 2, line(album(1, 40)), 3),
    ("d.csv", 1, line(album(1, 50)), 40), ("d.csv", 2, line(album(3, 90, artist=77)), 40), ("d.csv", 3, "3,short", 40),
    ("d.csv", 3, "3,short", 40), ("e.csv", 1, line(album(2, None)), 41), ("c.csv", 1, line(album(1, 50)), 100), ("c.csv", 2, "id,title", 100),
]


@pytest.fixture
def root(spark, scratch_dir):
    albums = [album(1, 50), album(1, 50), album(2, 60, "rock "), album(4, 5, "Hip-Hop"), album(5, 5, "hip hop"), album(6, None, None), album(7, 1, "")]
    artists = [*ARTIST_ROWS, (7, "Gus Lee", "Gus", "singer", None, "norway ", "Oslo", None, "0160")]
    lines = [(f, n, text, DAY + dt.timedelta(days=d)) for f, n, text, d in LINES]
    for name, rows, schema in (("albums", albums, ALBUMS), ("artists", artists, ARTISTS), ("album_lines", lines, CATALOG_LINES),
                               ("artist_lines", [("x.csv", 1, "9,only", DAY)], CATALOG_LINES)):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def rows(df):
    return sorted((repr(tuple(r)) for r in df.collect()))


def test_chart_follows_albums_over_months(spark, root):
    got = [tuple(r)[:3] + tuple(r)[5:] for r in upkeep.bestseller_chart(spark, root, k=2).orderBy("month", "rank").collect()]
    month = lambda m: dt.date(2024, m, 1)
    assert got == [
        (month(3), 1, 2, None, 1, 1), (month(3), 2, 1, None, 2, 1), (month(4), 1, 2, 1, 1, 2), (month(4), 2, 1, 2, 2, 2),
        (month(5), 1, 3, None, 1, 1), (month(5), 2, 1, 2, 2, 3), (month(6), 1, 3, 1, 1, 2), (month(6), 2, 1, 2, 2, 4),
        (month(7), 1, 3, 1, 1, 3), (month(7), 2, 1, 2, 2, 5)]


def test_chart_without_valid_lines_is_empty(spark, root):
    good, _ = L.album_ingest(spark.read.parquet(f"{root}/album_lines.parquet").where("false"))
    versions = history.row_versions(spark.read.parquet(f"{root}/albums.parquet"), good, ALBUM_COLUMNS)
    assert history.bestseller_chart(versions, good).collect() == []


def test_refresh_is_idempotent_and_renews_reports_with_the_tables(spark, root):
    target = f"{root}/catalog"
    first = {r["table_name"]: tuple(r)[1:] for r in upkeep.catalog_refresh(spark, root, target).collect()}
    assert first == {"artists": (7, 0, 0, 7, 7, None, 1), "albums": (6, 1, 2, 4, 7, 1, 3)}
    again = {r["table_name"]: tuple(r)[1:] for r in upkeep.catalog_refresh(spark, root, target).collect()}
    assert again == {"artists": (7, 0, 0, 7, 7, None, 1), "albums": (7, 0, 0, 7, 7, 1, 3)}
    newest = newest_version(spark, target)
    assert sorted(os.listdir(f"{newest}/reports")) == [f"result_{i}.tsv" for i in (3, 5, 6, 7, 9)]
    sales = {r["value"] for r in spark.read.text(f"{newest}/reports/result_5.tsv").collect()}
    assert "Rock\t140" in sales  # albums 1 and 3 as delivered last, album 2 without sales


def test_cleanup_unites_variants_and_finds_nothing_more(spark, root):
    found = upkeep.catalog_label_cleanup(spark, root, f"{root}/clean")
    labels = {(r["column_name"], r["value"]): (r["label"], r["n_ids"]) for r in found.collect()}
    assert labels[("genre", "rock ")] == labels[("genre", "Rock")] == ("Rock", 1)
    assert labels[("genre", "hip hop")] == ("Hip-Hop", 1) and labels[("genre", "")] == ("", 1)
    assert labels[("country", "norway ")] == ("Norway", 1) and labels[("country", "Norway")] == ("Norway", 4)
    for name, column, n in (("albums", "genre", 7), ("artists", "country", 7)):
        clean = published(spark, f"{root}/clean/{name}")
        clean.write.parquet(f"{root}/second/{name}.parquet")
        assert clean.count() == n and clean.where(F.col(column).isNull()).count() == (name == "albums")
    assert upkeep.catalog_label_cleanup(spark, f"{root}/second", f"{root}/clean2").where("value != label").count() == 0


def test_audit_traces_which_delivery_replaced_a_line(spark, root):
    got = {(r["file_name"], (r["delivered_at"] - DAY).days): tuple(r)[3:] for r in upkeep.catalog_lines_replay_audit(spark, root).where("source = 'albums'").collect()}
    assert got == {
        ("a.csv", 0): (1, 1, 0, 1, 0), ("b.csv", 0): (1, 1, 0, 1, 0), ("c.csv", 3): (2, 2, 0, 2, 0),
        ("d.csv", 40): (3, 2, 1, 1, 1), ("e.csv", 41): (1, 1, 0, 0, 1), ("c.csv", 100): (2, 1, 1, 0, 1)}
