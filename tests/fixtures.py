"""Small hand-made catalogue and post tables with the awkward cases.

Names, e-mail addresses and posts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from encore.schemas import ALBUMS, ARTISTS, POSTS

ARTIST_ROWS = [
    (1, "Ada Berg", "Nova", "singer", 1975, "Norway", "Oslo", "a@example.com", "0150"),
    (2, "Bo Lind", "", "drummer", 1962, "Norway", "Bergen", "b@example.com", "5003"),
    (3, "Cy Moe", "Nova", "guitarist", 1990, "Norway", "Oslo", "c@example.com", "0151"),
    (4, "Di Aas", "Quiet", "bassist", 1988, "Norway", "Bodø", "d@example.com", "8001"),
    (5, "Eli Ek", "Echo", "singer", 1955, "Åland Islands", "Mariehamn", "e@example.com", "22100"),
    (6, "Fay Obi", "Zed", "rapper", 2000, "Zambia", "Lusaka", "f@example.com", "10101"),
]

ALBUM_ROWS = [
    (10, 1, "First", "Pop", 2001, 10, 1500000000, 5.0, 5.0, 5.0),
    (11, 1, '"Second"', "Pop", 2005, 12, 1500000000, 3.0, 2.5, 4.0),
    (12, 2, "Third", "Rock", 2010, 8, 700, 4.0, 5.0, 3.0),
    (13, 3, "Fourth", "Jazz", 2019, 9, 700, 1.0, 5.0, 0.5),
    (14, 99, "Orphan", "Folk", 2012, 7, 25, 5.0, 5.0, 5.0),
    (15, 5, "Fifth", "Folk", 2000, 11, 50, 5.0, 5.0, 5.0),
    (16, 6, "Sixth", "Rap", 2015, 14, 10, 2.0, 4.5, 2.5),
]

POST_TEXTS = [
    ("ann", "a a b  c"),
    ("ann", "b"),
    ("bob", "a b b b"),
    ("cat", "a  a"),
    ("dan", "z"),
    ("eve", "A b"),
    ("fay g", "c"),
]


def artists(spark):
    return spark.createDataFrame(ARTIST_ROWS, ARTISTS)


def albums(spark, copies: int = 1):
    return spark.createDataFrame(ALBUM_ROWS * copies, ALBUMS)


def post_rows(texts=POST_TEXTS, copies: int = 1):
    t0 = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = [
        (i + 1, user, text, t0 + dt.timedelta(minutes=i), t0 + dt.timedelta(minutes=i, seconds=5))
        for i, (user, text) in enumerate(texts)
    ]
    return rows * copies


def posts(spark, texts=POST_TEXTS, copies: int = 1):
    return spark.createDataFrame(post_rows(texts, copies), POSTS)
