"""Catalogue profile queries: distinct-count estimates and year ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import profile as prof
from encore.sources.tables import read_table


def approx_distinct_artists(spark: SparkSession, root: str, rsd: float = prof.DEFAULT_RSD) -> DataFrame:
    """Estimated number of distinct artist ids."""
    return prof.approx_distinct(read_table(spark, root, "artists"), "id", "distinct_artists", rsd)


def approx_distinct_albums(spark: SparkSession, root: str, rsd: float = prof.DEFAULT_RSD) -> DataFrame:
    """Estimated number of distinct album ids."""
    return prof.approx_distinct(read_table(spark, root, "albums"), "id", "distinct_albums", rsd)


def approx_distinct_genres(spark: SparkSession, root: str, rsd: float = prof.DEFAULT_RSD) -> DataFrame:
    """Estimated number of distinct genre values."""
    return prof.approx_distinct(read_table(spark, root, "albums"), "genre", "distinct_genres", rsd)


def approx_distinct_countries(spark: SparkSession, root: str, rsd: float = prof.DEFAULT_RSD) -> DataFrame:
    """Estimated number of distinct artist countries."""
    return prof.approx_distinct(
        read_table(spark, root, "artists"), "country", "distinct_countries", rsd
    )


def approx_distinct_artists_per_country(
    spark: SparkSession, root: str, rsd: float = prof.GROUP_RSD
) -> DataFrame:
    """Estimated distinct artist ids per country; the set of countries is exact."""
    return prof.approx_distinct_artists_per_country(read_table(spark, root, "artists"), rsd)


def min_year_of_pub(spark: SparkSession, root: str) -> DataFrame:
    """Earliest publication year, compared as integers."""
    return prof.extreme(read_table(spark, root, "albums"), "year_of_pub", "min", "min_year_of_pub")


def max_year_of_pub(spark: SparkSession, root: str) -> DataFrame:
    """Latest publication year, compared as integers."""
    return prof.extreme(read_table(spark, root, "albums"), "year_of_pub", "max", "max_year_of_pub")


def min_year_of_birth(spark: SparkSession, root: str) -> DataFrame:
    """Earliest artist birth year, compared as integers."""
    return prof.extreme(read_table(spark, root, "artists"), "year_of_birth", "min", "min_year_of_birth")


def max_year_of_birth(spark: SparkSession, root: str) -> DataFrame:
    """Latest artist birth year, compared as integers."""
    return prof.extreme(read_table(spark, root, "artists"), "year_of_birth", "max", "max_year_of_birth")


def catalog_profile(spark: SparkSession, root: str, rsd: float = prof.DEFAULT_RSD) -> DataFrame:
    """One row: four distinct-count estimates and the publication and birth year ranges."""
    return prof.catalog_profile(
        read_table(spark, root, "albums"), read_table(spark, root, "artists"), False, rsd
    )


def exact_catalog_profile(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue profile with exact distinct counts."""
    return prof.catalog_profile(
        read_table(spark, root, "albums"), read_table(spark, root, "artists"), True
    )


MIN_YEAR_OF_PUB_SQL = "SELECT min(year_of_pub) AS min_year_of_pub FROM albums"
MAX_YEAR_OF_PUB_SQL = "SELECT max(year_of_pub) AS max_year_of_pub FROM albums"
MIN_YEAR_OF_BIRTH_SQL = "SELECT min(year_of_birth) AS min_year_of_birth FROM artists"
MAX_YEAR_OF_BIRTH_SQL = "SELECT max(year_of_birth) AS max_year_of_birth FROM artists"

EXACT_CATALOG_PROFILE_SQL = """
SELECT ar.distinct_artists, al.distinct_albums, al.distinct_genres, ar.distinct_countries,
       al.min_year_of_pub, al.max_year_of_pub, ar.min_year_of_birth, ar.max_year_of_birth
FROM (SELECT count(DISTINCT id) AS distinct_albums, count(DISTINCT genre) AS distinct_genres,
             min(year_of_pub) AS min_year_of_pub, max(year_of_pub) AS max_year_of_pub
      FROM albums) al,
     (SELECT count(DISTINCT id) AS distinct_artists, count(DISTINCT country) AS distinct_countries,
             min(year_of_birth) AS min_year_of_birth, max(year_of_birth) AS max_year_of_birth
      FROM artists) ar
"""

# Exact counts the estimates are checked against (within 15%).
EXACT_DISTINCT_USERS_SQL = "SELECT count(DISTINCT user_name) AS distinct_users FROM posts"
EXACT_DISTINCT_ARTISTS_PER_COUNTRY_SQL = (
    "SELECT country, count(DISTINCT id) AS distinct_artists FROM artists GROUP BY country"
)
