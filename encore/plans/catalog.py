"""Catalogue queries over ``albums`` and ``artists``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import catalog as cat
from encore.sources.tables import read_table


def _albums(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "albums")


def _artists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "artists")


def distinct_genres(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct genre value, compared exactly."""
    return cat.distinct_genres(_albums(spark, root))


def earliest_birth_year(spark: SparkSession, root: str) -> DataFrame:
    """Birth year of the oldest artist, compared as integers."""
    return cat.earliest_birth_year(_artists(spark, root))


def artists_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Artists per country, largest first, ties by country code points."""
    return cat.artists_per_country(_artists(spark, root))


def album_id_sum_per_artist(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the distinct album ids of each artist id, largest first.

    Kept for continuity with an older per-artist report that summed ids where
    a count was meant; :func:`albums_per_artist` is the count.
    """
    return cat.album_id_sum_per_artist(_albums(spark, root))


def albums_per_artist(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct albums of each artist id."""
    return cat.albums_per_artist(_albums(spark, root))


def sales_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per genre over distinct albums, largest first."""
    return cat.sales_per_genre(_albums(spark, root))


def album_mean_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the three critic scores of every distinct album."""
    return cat.album_mean_score(_albums(spark, root))


def top_albums(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k best albums by mean critic score, ties by album id."""
    return cat.top_albums(_albums(spark, root), k)


def top_albums_with_country(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top k albums, then their artist's country; unknown artists drop out after the cut."""
    return cat.top_albums_with_country(_albums(spark, root), _artists(spark, root), k)


def artists_with_score(spark: SparkSession, root: str, score: float = 5.0) -> DataFrame:
    """Stage names of artists with an album whose MTV score equals ``score``."""
    return cat.artists_with_score(_albums(spark, root), _artists(spark, root), score)


def artist_mean_score_in_country(
    spark: SparkSession, root: str, country: str = "Norway"
) -> DataFrame:
    """Mean MTV score of each artist of one country who has an album."""
    return cat.artist_mean_score_in_country(_albums(spark, root), _artists(spark, root), country)


def artist_mean_score_all(spark: SparkSession, root: str) -> DataFrame:
    """Mean MTV score of every artist who has an album."""
    return cat.artist_mean_score_all(_albums(spark, root), _artists(spark, root))


def country_mean_score(spark: SparkSession, root: str) -> DataFrame:
    """Artists with albums and their albums' mean MTV score, per country."""
    return cat.country_mean_score(_albums(spark, root), _artists(spark, root))


def albums_with_artist(spark: SparkSession, root: str) -> DataFrame:
    """Every album with its mean score and its artist's stage name and country."""
    return cat.albums_with_artist(_albums(spark, root), _artists(spark, root))


def orphan_albums(spark: SparkSession, root: str) -> DataFrame:
    """Albums whose artist is null or unknown."""
    return cat.orphan_albums(_albums(spark, root), _artists(spark, root))


def artist_catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    """Album count, sales, mean score and active years of every artist."""
    return cat.artist_catalog_summary(_albums(spark, root), _artists(spark, root))


def genre_summary(spark: SparkSession, root: str) -> DataFrame:
    """Albums, artists, sales and mean score per genre."""
    return cat.genre_summary(_albums(spark, root))


def sales_per_genre_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Sales and album count per genre and publication year."""
    return cat.sales_per_genre_per_year(_albums(spark, root))


def top_albums_per_genre(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k best-scored albums within each genre."""
    return cat.top_albums_per_genre(_albums(spark, root), k)


def top_artists_by_sales(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k artists with the highest total sales."""
    return cat.top_artists_by_sales(_albums(spark, root), _artists(spark, root), k)


def duplicate_album_rows(spark: SparkSession, root: str) -> DataFrame:
    """Album ids on more than one row, with the number of distinct versions."""
    return cat.duplicate_album_rows(_albums(spark, root))


# Reference SQL (DuckDB) for the queries above. Album copies are exact, so
# SELECT DISTINCT over the needed columns yields one row per album id.

DISTINCT_GENRES_SQL = "SELECT DISTINCT genre FROM albums"

EARLIEST_BIRTH_YEAR_SQL = "SELECT min(year_of_birth) AS earliest_birth_year FROM artists"

ARTISTS_PER_COUNTRY_SQL = """
SELECT country, count(*) AS n_artists FROM artists
GROUP BY country ORDER BY n_artists DESC, country ASC NULLS LAST
"""

ALBUM_ID_SUM_PER_ARTIST_SQL = """
SELECT artist_id, CAST(sum(id) AS BIGINT) AS album_id_sum
FROM (SELECT DISTINCT id, artist_id FROM albums)
GROUP BY artist_id ORDER BY album_id_sum DESC NULLS LAST, artist_id ASC NULLS LAST
"""

ALBUMS_PER_ARTIST_SQL = """
SELECT artist_id, count(*) AS n_albums
FROM (SELECT DISTINCT id, artist_id FROM albums)
GROUP BY artist_id ORDER BY n_albums DESC, artist_id ASC NULLS LAST
"""

SALES_PER_GENRE_SQL = """
SELECT genre, CAST(sum(num_of_sales) AS BIGINT) AS total_sales
FROM (SELECT DISTINCT id, genre, num_of_sales FROM albums)
GROUP BY genre ORDER BY total_sales DESC NULLS LAST, genre ASC NULLS LAST
"""

ALBUM_MEAN_SCORE_SQL = """
SELECT DISTINCT id AS album_id,
       (rolling_stone_critic + mtv_critic + music_maniac_critic) / 3 AS avg_score
FROM albums
"""

TOP_ALBUMS_SQL = """
SELECT album_id, avg_score FROM (
  SELECT DISTINCT id AS album_id,
         (rolling_stone_critic + mtv_critic + music_maniac_critic) / 3 AS avg_score
  FROM albums)
WHERE avg_score IS NOT NULL
ORDER BY avg_score DESC, album_id LIMIT 10
"""

TOP_ALBUMS_WITH_COUNTRY_SQL = """
WITH top AS (
  SELECT album_id, artist_id, avg_score FROM (
    SELECT DISTINCT id AS album_id, artist_id,
           (rolling_stone_critic + mtv_critic + music_maniac_critic) / 3 AS avg_score
    FROM albums)
  WHERE avg_score IS NOT NULL
  ORDER BY avg_score DESC, album_id LIMIT 10)
SELECT top.album_id, top.avg_score, ar.country
FROM top JOIN artists ar ON ar.id = top.artist_id
ORDER BY top.avg_score DESC, top.album_id
"""

ARTISTS_WITH_SCORE_SQL = """
SELECT DISTINCT art_name FROM artists
WHERE id IN (SELECT artist_id FROM albums WHERE mtv_critic = 5.0)
ORDER BY art_name
"""

ARTIST_MEAN_SCORE_IN_COUNTRY_SQL = """
SELECT art_name, country, avg_mtv_critic FROM (
  SELECT ar.id, ar.art_name, ar.country, avg(a.mtv_critic) AS avg_mtv_critic
  FROM artists ar JOIN (SELECT DISTINCT id, artist_id, mtv_critic FROM albums) a
    ON a.artist_id = ar.id
  WHERE ar.country = 'Norway'
  GROUP BY ar.id, ar.art_name, ar.country)
ORDER BY avg_mtv_critic DESC NULLS LAST, art_name, id
"""

ARTIST_MEAN_SCORE_ALL_SQL = """
SELECT ar.id AS artist_id, ar.art_name, ar.country, avg(a.mtv_critic) AS avg_mtv_critic
FROM artists ar JOIN (SELECT DISTINCT id, artist_id, mtv_critic FROM albums) a
  ON a.artist_id = ar.id
GROUP BY ar.id, ar.art_name, ar.country
"""

COUNTRY_MEAN_SCORE_SQL = """
SELECT ar.country, count(DISTINCT ar.id) AS n_artists, avg(a.mtv_critic) AS avg_mtv_critic
FROM artists ar JOIN (SELECT DISTINCT id, artist_id, mtv_critic FROM albums) a
  ON a.artist_id = ar.id
GROUP BY ar.country
"""

ALBUMS_WITH_ARTIST_SQL = """
SELECT a.id AS album_id, a.artist_id, a.album_title, a.genre, a.year_of_pub, a.num_of_sales,
       (a.rolling_stone_critic + a.mtv_critic + a.music_maniac_critic) / 3 AS avg_score,
       ar.art_name, ar.country
FROM (SELECT DISTINCT * FROM albums) a LEFT JOIN artists ar ON ar.id = a.artist_id
"""

ORPHAN_ALBUMS_SQL = """
SELECT DISTINCT id AS album_id, artist_id,
       CASE WHEN artist_id IS NULL THEN 'null_artist' ELSE 'unknown_artist' END AS problem
FROM albums a
WHERE artist_id IS NULL OR NOT EXISTS (SELECT 1 FROM artists ar WHERE ar.id = a.artist_id)
"""

ARTIST_CATALOG_SUMMARY_SQL = """
WITH a AS (
  SELECT artist_id, count(*) AS n_albums, CAST(sum(num_of_sales) AS BIGINT) AS total_sales,
         avg((rolling_stone_critic + mtv_critic + music_maniac_critic) / 3) AS avg_score,
         min(year_of_pub) AS first_year, max(year_of_pub) AS last_year
  FROM (SELECT DISTINCT * FROM albums) GROUP BY artist_id)
SELECT ar.id AS artist_id, ar.art_name, coalesce(a.n_albums, 0) AS n_albums,
       a.total_sales, a.avg_score, a.first_year, a.last_year
FROM artists ar LEFT JOIN a ON a.artist_id = ar.id
"""

GENRE_SUMMARY_SQL = """
SELECT genre, count(*) AS n_albums, count(DISTINCT artist_id) AS n_artists,
       CAST(sum(num_of_sales) AS BIGINT) AS total_sales,
       avg((rolling_stone_critic + mtv_critic + music_maniac_critic) / 3) AS avg_score
FROM (SELECT DISTINCT * FROM albums) GROUP BY genre
"""

SALES_PER_GENRE_PER_YEAR_SQL = """
SELECT genre, year_of_pub, count(*) AS n_albums, CAST(sum(num_of_sales) AS BIGINT) AS total_sales
FROM (SELECT DISTINCT * FROM albums) GROUP BY genre, year_of_pub
"""

TOP_ALBUMS_PER_GENRE_SQL = """
SELECT genre, CAST(rank AS INTEGER) AS rank, album_id, avg_score FROM (
  SELECT genre, album_id, avg_score,
         row_number() OVER (PARTITION BY genre ORDER BY avg_score DESC, album_id) AS rank
  FROM (SELECT DISTINCT genre, id AS album_id,
               (rolling_stone_critic + mtv_critic + music_maniac_critic) / 3 AS avg_score
        FROM albums)
  WHERE avg_score IS NOT NULL)
WHERE rank <= 3
"""

TOP_ARTISTS_BY_SALES_SQL = """
WITH t AS (
  SELECT artist_id, CAST(sum(num_of_sales) AS BIGINT) AS total_sales
  FROM (SELECT DISTINCT id, artist_id, num_of_sales FROM albums)
  WHERE artist_id IS NOT NULL AND num_of_sales IS NOT NULL
  GROUP BY artist_id ORDER BY total_sales DESC, artist_id LIMIT 10)
SELECT t.artist_id, ar.art_name, t.total_sales
FROM t LEFT JOIN artists ar ON ar.id = t.artist_id
ORDER BY t.total_sales DESC, t.artist_id
"""

DUPLICATE_ALBUM_ROWS_SQL = """
SELECT r.id AS album_id, r.n_rows, v.n_versions
FROM (SELECT id, count(*) AS n_rows FROM albums GROUP BY id HAVING count(*) >= 2) r
JOIN (SELECT id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM albums) GROUP BY id) v
  ON v.id = r.id
"""
