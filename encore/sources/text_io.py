"""Headerless delimited text: scanning delivered files and writing results.

Spark's CSV reader turns empty fields into null and its writer quotes and
trims; neither matches plain delimited text, so both directions go through
``read.text`` / ``write.text`` with explicit splitting and joining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schemas import ALBUM_FIELDS, ARTIST_FIELDS


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (file_name, line) rows, one per line.

    ``path`` may be a file, a folder or a glob. Line numbers are not kept, as
    Spark splits large files across tasks.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def _scan_delimited(spark: SparkSession, path: str, delimiter: str, fields) -> DataFrame:
    """Split each line at every delimiter and type the leading fields.

    A line with fewer fields fails the query, with the line in the message.
    Text fields keep their exact text ('' included). An empty numeric field
    is null; a malformed number fails the query at its cast (ANSI mode), as a
    plain delimited file offers no way to tell bad data from a bad reader.
    Use the line parsers in :mod:`encore.sources.lines` to quarantine instead.
    """
    parts = F.split(F.col("value"), delimiter, -1)
    short = F.format_string(f"expected {len(fields)} fields but found %d in the line: %s", F.size(parts), F.left("value", F.lit(200)))
    parts = F.when(F.size(parts) >= len(fields), parts).otherwise(F.raise_error(short))
    cols = []
    for i, (name, dtype) in enumerate(fields):
        raw = F.get(parts, i)
        if dtype.simpleString() != "string":
            raw = F.when(raw != F.lit(""), raw.cast(dtype))
        cols.append(raw.alias(name))
    return spark.read.text(path).select(*cols)


def scan_albums_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated album text in the ten album columns; surplus fields dropped."""
    return _scan_delimited(spark, path, ",", ALBUM_FIELDS)


def scan_artists_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated artist text in the nine artist columns; surplus fields dropped."""
    return _scan_delimited(spark, path, ",", ARTIST_FIELDS)


def scan_posts_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated (user_name, text) lines; fields after the second dropped."""
    from pyspark.sql import types as T

    return _scan_delimited(
        spark, path, "\t", [("user_name", T.StringType()), ("text", T.StringType())]
    )


def _field_text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(""))


def tsv_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row: every column as text, null as '', joined by tabs."""
    return df.select(F.concat_ws("\t", *[_field_text(F.col(c)) for c in df.columns]).alias("line"))


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace ``path`` with a folder of newline-terminated text part files.

    ``single_file`` keeps the input order in one part file; use it only for
    results of bounded size (a top-k report or a small ranking).
    """
    out = lines.coalesce(1) if single_file else lines
    out.write.mode("overwrite").text(path)


def write_rows_tsv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write rows as tab-joined lines with no header, quoting or escaping."""
    write_lines(tsv_lines(df), path, single_file)


def write_values_text(df: DataFrame, column: str, path: str) -> None:
    """Write one value per line; null becomes an empty line."""
    write_lines(df.select(_field_text(F.col(column)).alias("line")), path)


def read_back_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))
