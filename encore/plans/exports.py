"""Text exports of catalogue results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import job_path
from encore.operators import catalog as cat
from encore.sources import text_io
from encore.sources.tables import read_table


def export_artists_per_country_tsv(
    spark: SparkSession, root: str, out_dir: str | None = None
) -> DataFrame:
    """Write artists per country as 'country<TAB>n_artists' lines; return the lines read back."""
    out = out_dir or job_path(spark, "export_artists_per_country_tsv", root)
    text_io.write_rows_tsv(cat.artists_per_country(read_table(spark, root, "artists")), out)
    return text_io.read_back_lines(spark, out)


def export_genres_text(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the distinct genres one per line (null as an empty line); return them read back."""
    out = out_dir or job_path(spark, "export_genres_text", root)
    text_io.write_values_text(cat.distinct_genres(read_table(spark, root, "albums")), "genre", out)
    return text_io.read_back_lines(spark, out)


def write_reports(albums: DataFrame, artists: DataFrame, out: str, country: str = "Norway", k: int = 10) -> list[str]:
    """Write the five standard catalogue reports below ``out`` and return their names.

    result_3.tsv artists per country, result_5.tsv sales per genre,
    result_6.tsv top k albums, result_7.tsv top k albums with country and
    result_9.tsv artist means in ``country``. Each folder holds the report's
    lines in its order: reports bounded by the number of countries, genres or
    k are written as one part file; the per-artist report is written by the
    range-partitioned sort itself, its part files in order.
    """
    reports = {
        "result_3.tsv": (cat.artists_per_country(artists), True),
        "result_5.tsv": (cat.sales_per_genre(albums), True),
        "result_6.tsv": (cat.top_albums(albums, k), True),
        "result_7.tsv": (cat.top_albums_with_country(albums, artists, k), True),
        "result_9.tsv": (cat.artist_mean_score_in_country(albums, artists, country), False),
    }
    for name, (df, bounded) in reports.items():
        text_io.write_rows_tsv(df, f"{out}/{name}", single_file=bounded)
    return list(reports)


def catalog_result_files(
    spark: SparkSession, root: str, out_dir: str | None = None, country: str = "Norway", k: int = 10
) -> DataFrame:
    """Write the five standard catalogue reports as tab-separated text folders.

    Returns (file_name, n_lines) counted from the files that :func:`write_reports` wrote.
    """
    out = out_dir or job_path(spark, "catalog_result_files", root, country, k)
    names = write_reports(read_table(spark, root, "albums"), read_table(spark, root, "artists"), out, country, k)
    counted = [
        text_io.read_back_lines(spark, f"{out}/{name}").agg(F.count(F.lit(1)).alias("n_lines"))
        .select(F.lit(name).alias("file_name"), "n_lines")
        for name in names
    ]
    return reduce(DataFrame.unionByName, counted)
