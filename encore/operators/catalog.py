"""Catalogue analytics over the albums and artists tables.

Conventions
-----------
* The album table may hold exact copies of a row (equal ``id`` means equal
  row). Counting and summing operators first reduce it to one row per id with
  :func:`distinct_albums`, a shuffle on the uniformly distributed album id, so
  that later groupings on skewed keys (artist 1 owns ~5% of albums) only see
  partially aggregated rows. Idempotent aggregates (min, max, distinct) read
  the raw table.
* Orders are total: the value descending, then the key ascending in code-point
  order, nulls last, so results are deterministic under any partitioning.
* Top-k uses ``orderBy(...).limit(k)``, which Spark runs as a per-partition
  heap plus a final merge (TakeOrderedAndProject), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.scores import mean_score
from encore.operators.joins import dimension_join
from encore.operators.params import check_k


CRITICS = ("rolling_stone_critic", "mtv_critic", "music_maniac_critic")


def distinct_albums(albums: DataFrame, *columns: str) -> DataFrame:
    """One row per album id with ``id`` and the given columns.

    Rows with equal ids are exact copies, so a plain ``distinct`` over the
    needed columns collapses them: a hash aggregate whose shuffle carries only
    those columns (``dropDuplicates`` would keep the first of every column
    through a sort-based aggregate).
    """
    wanted = ["id"] + [c for c in columns if c != "id"]
    return albums.select(*wanted).distinct()


def album_scores(albums: DataFrame) -> DataFrame:
    """(album_id, avg_score) for every distinct album."""
    return distinct_albums(albums, *CRITICS).select(
        F.col("id").alias("album_id"), mean_score().alias("avg_score")
    )


def distinct_genres(albums: DataFrame) -> DataFrame:
    """Every distinct genre value, compared exactly; null is one value."""
    return albums.select("genre").distinct()


def earliest_birth_year(artists: DataFrame) -> DataFrame:
    return artists.agg(F.min("year_of_birth").alias("earliest_birth_year"))


def artists_per_country(artists: DataFrame) -> DataFrame:
    """(country, n_artists), largest first; the artist table has unique ids."""
    return (
        artists.groupBy("country")
        .agg(F.count(F.lit(1)).alias("n_artists"))
        .orderBy(F.desc("n_artists"), F.asc_nulls_last("country"))
    )


def album_id_sum_per_artist(albums: DataFrame) -> DataFrame:
    """(artist_id, album_id_sum): the sum of distinct album ids per artist."""
    return (
        distinct_albums(albums, "artist_id")
        .groupBy("artist_id")
        .agg(F.sum("id").alias("album_id_sum"))
        .orderBy(F.desc_nulls_last("album_id_sum"), F.asc_nulls_last("artist_id"))
    )


def albums_per_artist(albums: DataFrame) -> DataFrame:
    """(artist_id, n_albums) over distinct album ids, largest first."""
    return (
        distinct_albums(albums, "artist_id")
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("n_albums"))
        .orderBy(F.desc("n_albums"), F.asc_nulls_last("artist_id"))
    )


def sales_per_genre(albums: DataFrame) -> DataFrame:
    """(genre, total_sales) over distinct albums; bigint sums, nulls skipped."""
    return (
        distinct_albums(albums, "genre", "num_of_sales")
        .groupBy("genre")
        .agg(F.sum("num_of_sales").alias("total_sales"))
        .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("genre"))
    )


def album_mean_score(albums: DataFrame) -> DataFrame:
    return album_scores(albums)


def top_albums(albums: DataFrame, k: int = 10) -> DataFrame:
    """The k distinct albums with the best non-null mean score, ties by id."""
    check_k(k)
    return (
        album_scores(albums)
        .where(F.col("avg_score").isNotNull())
        .orderBy(F.desc("avg_score"), F.asc("album_id"))
        .limit(k)
    )


def top_albums_with_country(albums: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """Top k albums first, then their artist's country by inner join.

    Albums whose artist is null or unknown drop out after the cut, so fewer
    than k rows may remain. The k-row side is bounded by ``k`` and is
    broadcast; the artist table is only scanned.
    """
    top = (
        distinct_albums(albums, "artist_id", *CRITICS)
        .select(F.col("id").alias("album_id"), "artist_id", mean_score().alias("avg_score"))
        .where(F.col("avg_score").isNotNull())
        .orderBy(F.desc("avg_score"), F.asc("album_id"))
        .limit(check_k(k))
    )
    countries = artists.select(F.col("id").alias("artist_id"), "country")
    return (
        F.broadcast(top)
        .join(countries, "artist_id", "inner")
        .select("album_id", "avg_score", "country")
        .orderBy(F.desc("avg_score"), F.asc("album_id"))
    )


def artists_with_score(albums: DataFrame, artists: DataFrame, score: float = 5.0) -> DataFrame:
    """Distinct stage names of artists with an album whose mtv_critic equals ``score``."""
    # Distinct ids first: a partial aggregate that also removes a hot artist's repeats.
    matching = (
        albums.where(F.col("mtv_critic") == F.lit(float(score)))
        .select(F.col("artist_id").alias("id"))
        .distinct()
    )
    return (
        artists.join(matching, "id", "left_semi")
        .select("art_name")
        .distinct()
        .orderBy(F.asc_nulls_last("art_name"))
    )


def _artist_mtv_means(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """(artist_id, art_name, country, avg_mtv_critic) for artists with an album."""
    per_artist = (
        distinct_albums(albums, "artist_id", "mtv_critic")
        .where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.avg("mtv_critic").alias("avg_mtv_critic"))
    )
    return artists.select(F.col("id").alias("artist_id"), "art_name", "country").join(
        per_artist, "artist_id", "inner"
    )


def artist_mean_score_in_country(
    albums: DataFrame, artists: DataFrame, country: str = "Norway"
) -> DataFrame:
    """Mean mtv_critic per artist of one country who has an album.

    Grouped by artist id, which is then dropped, so namesakes stay apart.
    The country filter is pushed into the artist scan, and only those
    artists' albums reach the aggregation.
    """
    local = artists.where(F.col("country") == F.lit(country))
    ids = local.select(F.col("id").alias("artist_id"))
    albums_here = albums.join(ids, "artist_id", "left_semi")
    return (
        _artist_mtv_means(albums_here, local)
        .orderBy(F.desc_nulls_last("avg_mtv_critic"), F.asc_nulls_last("art_name"), F.asc("artist_id"))
        .select("art_name", "country", "avg_mtv_critic")
    )


def artist_mean_score_all(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """artist_mean_score_in_country for every country at once, keyed by artist id."""
    return _artist_mtv_means(albums, artists).select(
        "artist_id", "art_name", "country", "avg_mtv_critic"
    )


def country_mean_score(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """(country, n_artists with albums, mean mtv_critic over their distinct albums)."""
    countries = artists.select(F.col("id").alias("artist_id"), "country")
    per_artist = (
        distinct_albums(albums, "artist_id", "mtv_critic")
        .where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.sum("mtv_critic").alias("s"), F.count("mtv_critic").alias("c"))
    )
    return (
        countries.join(per_artist, "artist_id", "inner")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("n_artists"),
            F.when(F.sum("c") > 0, F.sum("s") / F.sum("c")).alias("avg_mtv_critic"),
        )
    )


def albums_with_artist(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Every distinct album with its mean score and its artist's name and country.

    The join on artist_id splits off heavy artists (one artist may own a large
    share of all albums) and joins them by broadcast; see :mod:`encore.operators.joins`.
    """
    names = artists.select(F.col("id").alias("artist_id"), "art_name", "country")
    return (
        distinct_albums(
            albums, "artist_id", "album_title", "genre", "year_of_pub", "num_of_sales", *CRITICS
        )
        .select(
            F.col("id").alias("album_id"),
            "artist_id",
            "album_title",
            "genre",
            "year_of_pub",
            "num_of_sales",
            mean_score().alias("avg_score"),
        )
        .transform(lambda df: dimension_join(df, names, "artist_id", "left", probe=albums))
        .select(
            "album_id", "artist_id", "album_title", "genre", "year_of_pub",
            "num_of_sales", "avg_score", "art_name", "country",
        )
    )


def orphan_albums(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Distinct albums whose artist_id is null ('null_artist') or unknown ('unknown_artist')."""
    ids = artists.select(F.col("id").alias("artist_id"))
    slim = albums.select(F.col("id").alias("album_id"), "artist_id")
    null_artist = slim.where(F.col("artist_id").isNull()).withColumn("problem", F.lit("null_artist"))
    unknown = dimension_join(
        slim.where(F.col("artist_id").isNotNull()), ids, "artist_id", "left_anti", probe=albums
    ).withColumn("problem", F.lit("unknown_artist"))
    return (
        null_artist.unionByName(unknown)
        .distinct()
        .select("album_id", "artist_id", "problem")
    )


def artist_catalog_summary(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per artist: album count, sales, mean score and active years."""
    per_artist = (
        distinct_albums(albums, "artist_id", "num_of_sales", "year_of_pub", *CRITICS)
        .where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).alias("n_albums"),
            F.sum("num_of_sales").alias("total_sales"),
            F.avg(mean_score()).alias("avg_score"),
            F.min("year_of_pub").alias("first_year"),
            F.max("year_of_pub").alias("last_year"),
        )
    )
    return (
        artists.select(F.col("id").alias("artist_id"), "art_name")
        .join(per_artist, "artist_id", "left")
        .select(
            "artist_id",
            "art_name",
            F.coalesce(F.col("n_albums"), F.lit(0).cast("bigint")).alias("n_albums"),
            "total_sales",
            "avg_score",
            "first_year",
            "last_year",
        )
    )


def genre_summary(albums: DataFrame) -> DataFrame:
    """One row per genre: albums, distinct artists, total sales, mean score."""
    return distinct_albums(albums, "genre", "artist_id", "num_of_sales", *CRITICS).groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_albums"),
        F.countDistinct("artist_id").alias("n_artists"),
        F.sum("num_of_sales").alias("total_sales"),
        F.avg(mean_score()).alias("avg_score"),
    )


def sales_per_genre_per_year(albums: DataFrame) -> DataFrame:
    return distinct_albums(albums, "genre", "year_of_pub", "num_of_sales").groupBy("genre", "year_of_pub").agg(
        F.count(F.lit(1)).alias("n_albums"),
        F.sum("num_of_sales").alias("total_sales"),
    )


def top_albums_per_genre(albums: DataFrame, k: int = 3) -> DataFrame:
    """The k best-scored distinct albums within each genre.

    ``row_number() <= k`` lets Spark insert a partial window-group limit
    before the shuffle, so each genre sends at most k rows per partition.
    """
    check_k(k)
    scored = (
        distinct_albums(albums, "genre", *CRITICS)
        .select("genre", F.col("id").alias("album_id"), mean_score().alias("avg_score"))
        .where(F.col("avg_score").isNotNull())
    )
    w = Window.partitionBy("genre").orderBy(F.desc("avg_score"), F.asc("album_id"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("genre", "rank", "album_id", "avg_score")
    )


def top_artists_by_sales(albums: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The k artist ids with the highest total sales over their distinct albums."""
    check_k(k)
    totals = (
        distinct_albums(albums, "artist_id", "num_of_sales")
        .where(F.col("artist_id").isNotNull() & F.col("num_of_sales").isNotNull())
        .groupBy("artist_id")
        .agg(F.sum("num_of_sales").alias("total_sales"))
        .orderBy(F.desc("total_sales"), F.asc("artist_id"))
        .limit(k)
    )
    names = artists.select(F.col("id").alias("artist_id"), "art_name")
    # Artists meet the k broadcast rows where they are read; a left join would shuffle them all.
    named = names.join(F.broadcast(totals.select("artist_id")), "artist_id")
    return (
        totals.join(F.broadcast(named), "artist_id", "left")
        .select("artist_id", "art_name", "total_sales")
        .orderBy(F.desc("total_sales"), F.asc("artist_id"))
    )


def duplicate_album_rows(albums: DataFrame) -> DataFrame:
    """Album ids on two or more rows, with the number of distinct full rows."""
    from encore.schemas import ALBUM_COLUMNS

    # A struct of all columns compares nulls as equal, so it identifies a full row.
    row = F.struct(*[F.col(c) for c in ALBUM_COLUMNS])
    repeated = albums.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("id")
    return (
        albums.join(repeated, "id", "left_semi")  # whole rows only for repeated ids
        .groupBy(F.col("id").alias("album_id"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(row).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )
