"""Parse delivered catalogue and post lines into typed rows.

Delivered files are headerless, comma- (catalogue) or tab-separated (posts),
with no quoting and no trimming of text fields. Every line is validated; a
line either yields a typed row or a quarantine row carrying the reason, never
both and never neither. Parsing is a single projection over the line table,
so it runs inside whole-stage code generation with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.numbers import parse_double, parse_integer
from encore.schemas import ALBUM_COLUMNS, ALBUM_FIELDS, ARTIST_COLUMNS, ARTIST_FIELDS

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"
NO_TAB = "no_tab"


def _parse_delimited(lines: DataFrame, fields, carried: list[str]) -> DataFrame:
    """Split ``line`` at every comma and type the leading ``len(fields)`` parts.

    Adds the typed columns and ``reason`` (null for a valid line). The id
    (first field) must be a valid integer; other numeric fields may be empty
    (null) but not malformed. Surplus fields are dropped.
    """
    parts = F.split(F.col("line"), ",", -1)
    n_fields = len(fields)
    typed: list[Column] = []
    bad_flags: list[Column] = []
    for i, (name, dtype) in enumerate(fields):
        raw = F.get(parts, i)
        type_name = dtype.simpleString()
        if type_name == "string":
            typed.append(raw.alias(name))
            continue
        if type_name == "double":
            value, bad = parse_double(raw)
        else:
            value, bad = parse_integer(raw, type_name)
        if i == 0:
            bad = value.isNull()
        typed.append(value.alias(name))
        bad_flags.append(bad)
    any_bad = bad_flags[0]
    for flag in bad_flags[1:]:
        any_bad = any_bad | flag
    reason = (
        F.when(F.size(parts) < n_fields, F.lit(TOO_FEW_FIELDS))
        .when(any_bad, F.lit(BAD_NUMBER))
        .otherwise(F.lit(None).cast("string"))
    )
    return lines.select(*typed, *[F.col(c) for c in carried], F.col("line"), reason.alias("reason"))


def parse_album_lines(lines: DataFrame) -> DataFrame:
    """Album lines -> ten album columns, file_name, line_no, delivered_at, line, reason."""
    return _parse_delimited(lines, ALBUM_FIELDS, ["file_name", "line_no", "delivered_at"])


def parse_artist_lines(lines: DataFrame) -> DataFrame:
    """Artist lines -> nine artist columns, file_name, line_no, delivered_at, line, reason."""
    return _parse_delimited(lines, ARTIST_FIELDS, ["file_name", "line_no", "delivered_at"])


def valid_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*columns)


def invalid_rows(parsed: DataFrame, carried: list[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*carried, "reason")


def album_ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(albums, quarantine)`` for delivered album lines."""
    parsed = parse_album_lines(lines)
    good = valid_rows(parsed, ALBUM_COLUMNS + ["file_name", "line_no", "delivered_at"])
    bad = invalid_rows(parsed, ["file_name", "line_no", "line", "delivered_at"])
    return good, bad


def artist_ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(artists, quarantine)`` for delivered artist lines."""
    parsed = parse_artist_lines(lines)
    good = valid_rows(parsed, ARTIST_COLUMNS + ["file_name", "line_no", "delivered_at"])
    bad = invalid_rows(parsed, ["file_name", "line_no", "line", "delivered_at"])
    return good, bad


def parse_post_lines(lines: DataFrame) -> DataFrame:
    """Post lines -> user_name, text, file_name, line_no, line, reason.

    user_name is the text before the first tab, text the text up to the
    second tab (or the end); later fields are dropped. A line with no tab is
    invalid ('no_tab'). Nothing is trimmed; '' is a valid user name.
    """
    parts = F.split(F.col("line"), "\t", -1)
    has_tab = F.instr(F.col("line"), "\t") > 0
    return lines.select(
        F.when(has_tab, F.get(parts, 0)).alias("user_name"),
        F.when(has_tab, F.get(parts, 1)).alias("text"),
        "file_name",
        "line_no",
        "line",
        F.when(~has_tab, F.lit(NO_TAB)).alias("reason"),
    )


def post_ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(posts, quarantine)`` for delivered post lines."""
    parsed = parse_post_lines(lines)
    good = valid_rows(parsed, ["user_name", "text", "file_name", "line_no"])
    bad = invalid_rows(parsed, ["file_name", "line_no", "line"])
    return good, bad
