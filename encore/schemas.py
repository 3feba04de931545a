"""Column layouts of the catalogue tables and of their delivered text lines."""

from __future__ import annotations

from pyspark.sql import types as T

ALBUM_FIELDS = [
    ("id", T.LongType()),
    ("artist_id", T.LongType()),
    ("album_title", T.StringType()),
    ("genre", T.StringType()),
    ("year_of_pub", T.IntegerType()),
    ("num_of_tracks", T.IntegerType()),
    ("num_of_sales", T.LongType()),
    ("rolling_stone_critic", T.DoubleType()),
    ("mtv_critic", T.DoubleType()),
    ("music_maniac_critic", T.DoubleType()),
]

ARTIST_FIELDS = [
    ("id", T.LongType()),
    ("real_name", T.StringType()),
    ("art_name", T.StringType()),
    ("role", T.StringType()),
    ("year_of_birth", T.IntegerType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("email", T.StringType()),
    ("zip_code", T.StringType()),
]

POST_FIELDS = [
    ("post_id", T.LongType()),
    ("user_name", T.StringType()),
    ("text", T.StringType()),
    ("posted_at", T.TimestampType()),
    ("ingested_at", T.TimestampType()),
]

LINE_FIELDS = [
    ("file_name", T.StringType()),
    ("line_no", T.LongType()),
    ("line", T.StringType()),
    ("delivered_at", T.TimestampType()),
]


def struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ALBUMS = struct(ALBUM_FIELDS)
ARTISTS = struct(ARTIST_FIELDS)
POSTS = struct(POST_FIELDS)
CATALOG_LINES = struct(LINE_FIELDS)
POST_LINES = struct(LINE_FIELDS[:3])

ALBUM_COLUMNS = [name for name, _ in ALBUM_FIELDS]
ARTIST_COLUMNS = [name for name, _ in ARTIST_FIELDS]
POST_COLUMNS = [name for name, _ in POST_FIELDS]
