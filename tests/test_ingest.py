"""Line parsing, quarantine and upsert on made-up dirty deliveries."""

import datetime as dt

import pytest
from encore.schemas import CATALOG_LINES, POST_LINES
from encore.sources import lines as L

T1 = dt.datetime(2024, 3, 1, 1, 0, 0)
T2 = dt.datetime(2024, 3, 4, 1, 0, 0)

# Made-up delivered album lines covering each validation rule.
ALBUM_LINES = [
    ("albums_a.csv", 1, "id,artist_id,album_title,genre,year_of_pub,num_of_tracks,num_of_sales,"
     "rolling_stone_critic,mtv_critic,music_maniac_critic", T1),
    ("albums_a.csv", 2, "", T1),
    ("albums_a.csv", 3, "12,2,Short,Rock", T1),
    ("albums_a.csv", 4, "20,1,Ok,Pop,2001,10,1000,3,3.0,4.5\r", T1),
    ("albums_a.csv", 5, "21,1,Under,Pop,2001,10,1_000,3,3,3", T1),
    ("albums_a.csv", 6, "22,1,Float,Pop,2001,10,123.0,3,3,3", T1),
    ("albums_a.csv", 7, "23,,\"Quoted\",,,,,,,", T1),
    ("albums_a.csv", 8, "x24,1,BadId,Pop,2001,10,5,3,3,3", T1),
    ("albums_a.csv", 9, "10,1,Renamed,Pop,2001,10,5,1,1,1,surplus", T1),
    ("albums_b.csv", 1, "10,1,Newest,Jazz,2002,11,6,2,2,2", T2),
    ("albums_b.csv", 2, " 25 ,1,Spaces, Pop ,2001,10, 7 ,3e0,.5,5.", T1),
]


def test_album_lines_validation(spark):
    lines = spark.createDataFrame(ALBUM_LINES, CATALOG_LINES)
    good, bad = L.album_ingest(lines)
    good_rows = {(r.file_name, r.line_no): r for r in good.collect()}
    bad_rows = {(r.file_name, r.line_no): r.reason for r in bad.collect()}
    assert bad_rows == {
        ("albums_a.csv", 1): "bad_number",
        ("albums_a.csv", 2): "too_few_fields",
        ("albums_a.csv", 3): "too_few_fields",
        ("albums_a.csv", 5): "bad_number",
        ("albums_a.csv", 6): "bad_number",
        ("albums_a.csv", 8): "bad_number",
    }
    assert len(good_rows) + len(bad_rows) == len(ALBUM_LINES)
    ok = good_rows[("albums_a.csv", 4)]
    assert (ok.num_of_sales, ok.mtv_critic, ok.music_maniac_critic) == (1000, 3.0, 4.5)
    empty = good_rows[("albums_a.csv", 7)]
    assert empty.album_title == '"Quoted"' and empty.genre == "" and empty.artist_id is None
    spaced = good_rows[("albums_b.csv", 2)]
    assert (spaced.id, spaced.genre, spaced.num_of_sales) == (25, " Pop ", 7)
    assert (spaced.rolling_stone_critic, spaced.mtv_critic, spaced.music_maniac_critic) == (3.0, 0.5, 5.0)


def test_post_lines(spark):
    # Made-up post lines: extra fields, empty user, no tab, doubled spaces.
    rows = [
        ("p.tsv", 1, "ann\ta  b\textra"),
        ("p.tsv", 2, "\tno user"),
        ("p.tsv", 3, "no tab here"),
        ("p.tsv", 4, "bob\t"),
    ]
    good, bad = L.post_ingest(spark.createDataFrame(rows, POST_LINES))
    assert sorted(tuple(r) for r in good.collect()) == [
        ("", "no user", "p.tsv", 2), ("ann", "a  b", "p.tsv", 1), ("bob", "", "p.tsv", 4)
    ]
    assert [tuple(r) for r in bad.collect()] == [("p.tsv", 3, "no tab here", "no_tab")]
