"""One-row profiles of the catalogue: distinct counts and year ranges.

Distinct counts come in two flavours: HyperLogLog++ estimates
(``approx_count_distinct``, a fixed-size sketch merged map-side, so one
pass and no shuffle of the data) and exact counts for auditing them. Copies
of an album row do not change a distinct count, so no de-duplication is
needed. Years compare as integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_RSD = 0.05
# Many groups are estimated at once, so each needs a smaller error.
GROUP_RSD = 0.02


def _distinct(col: str, exact: bool, rsd: float):
    if exact:
        return F.countDistinct(col)
    return F.approx_count_distinct(col, rsd)


def approx_distinct(df: DataFrame, column: str, alias: str, rsd: float = DEFAULT_RSD) -> DataFrame:
    return df.agg(F.approx_count_distinct(column, rsd).alias(alias))


def extreme(df: DataFrame, column: str, how: str, alias: str) -> DataFrame:
    fn = {"min": F.min, "max": F.max}[how]
    return df.agg(fn(column).alias(alias))


def catalog_profile(
    albums: DataFrame, artists: DataFrame, exact: bool = False, rsd: float = DEFAULT_RSD
) -> DataFrame:
    """Eight statistics in one row from one aggregation over both tables.

    The two tables are stacked with ``unionByName`` (each side fills only its
    own columns, the rest null) and aggregated once; aggregates skip nulls, so
    no join of two one-row results is needed and each table is scanned once.
    """
    album_side = albums.select(
        F.col("id").alias("album_id"),
        "genre",
        "year_of_pub",
        F.lit(None).cast("bigint").alias("artist_id"),
        F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("int").alias("year_of_birth"),
    )
    artist_side = artists.select(
        F.lit(None).cast("bigint").alias("album_id"),
        F.lit(None).cast("string").alias("genre"),
        F.lit(None).cast("int").alias("year_of_pub"),
        F.col("id").alias("artist_id"),
        "country",
        "year_of_birth",
    )
    both = album_side.unionByName(artist_side)
    return both.agg(
        _distinct("artist_id", exact, rsd).alias("distinct_artists"),
        _distinct("album_id", exact, rsd).alias("distinct_albums"),
        _distinct("genre", exact, rsd).alias("distinct_genres"),
        _distinct("country", exact, rsd).alias("distinct_countries"),
        F.min("year_of_pub").alias("min_year_of_pub"),
        F.max("year_of_pub").alias("max_year_of_pub"),
        F.min("year_of_birth").alias("min_year_of_birth"),
        F.max("year_of_birth").alias("max_year_of_birth"),
    )


def approx_distinct_artists_per_country(artists: DataFrame, rsd: float = GROUP_RSD) -> DataFrame:
    return artists.groupBy("country").agg(
        F.approx_count_distinct("id", rsd).alias("distinct_artists")
    )
