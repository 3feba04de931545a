"""Versions of catalogue rows over time, and what reads them.

A row's states are its row in the starting table, if any, and then the valid
delivered lines with its id. A state that differs from the one just before it
starts a new version, valid until the next version starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_versions(current: DataFrame, lines: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every version, with version (from 1), valid_from and valid_to.

    Of several lines with one id and delivery time, only the last by file name and
    line number is a state. ``valid_from`` is null for a version that starts with
    the row of ``current``, ``valid_to`` for the latest version. Null equals null
    and NaN equals NaN; a return to older values is a new version.
    """
    values = F.struct(*columns)
    delivered = (
        lines.groupBy("id", "delivered_at")
        .agg(F.max(F.struct("file_name", "line_no", values.alias("v"))).alias("last"))
        .select("id", F.col("delivered_at").alias("valid_from"), "last.v")
    )
    never = F.lit(None).cast(lines.schema["delivered_at"].dataType)
    states = current.select("id", never.alias("valid_from"), values.alias("v")).distinct().unionByName(delivered)
    by_time = Window.partitionBy("id").orderBy(F.asc_nulls_first("valid_from"))
    changed = (
        states.withColumns({"before": F.lag("v").over(by_time), "place": F.row_number().over(by_time)})
        .where((F.col("place") == 1) | ~F.col("v").eqNullSafe(F.col("before")))
    )
    return changed.select(
        "v.*", F.row_number().over(by_time).alias("version"), "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"),
    )


def as_of(versions: DataFrame, moment: Column) -> DataFrame:
    """The rows as they stood at ``moment``."""
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return versions.where(started & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def bestseller_chart(versions: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling albums at the end of each month, with their course so far.

    Months run from the first to the last delivery in ``lines``. Each version
    stands in the months at whose end it was valid, so an album has one row a
    month before the ``k`` best are taken.
    """
    month = lambda c: F.trunc(F.col(c).cast("date"), "month")
    span = lines.agg(F.min("delivered_at").alias("first"), F.max("delivered_at").alias("last"))
    first, last = span.select(month("first"), month("last")).first()
    if first is None:
        return _chart(versions.where("false").withColumn("month", F.lit(None).cast("date")), k)
    start = F.greatest(F.coalesce(month("valid_from"), F.lit(first)), F.lit(first))
    stop = F.coalesce(F.add_months(month("valid_to"), -1), F.lit(last))
    listed = versions.where(F.col("num_of_sales").isNotNull() & (start <= stop))
    return _chart(listed.withColumn("month", F.explode(F.sequence(start, stop, F.expr("interval 1 month")))), k)


def _chart(listed: DataFrame, k: int) -> DataFrame:
    """Ranks within each month, and how each album fared in the months before."""
    best = Window.partitionBy("month").orderBy(F.desc("num_of_sales"), F.asc("id"))
    chart = listed.select(
        "month", F.row_number().over(best).alias("rank"), F.col("id").alias("album_id"), "album_title", "num_of_sales",
    ).where(F.col("rank") <= k)
    course = Window.partitionBy("album_id").orderBy("month")
    so_far = course.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    follows = F.lag("month").over(course) == F.add_months("month", -1)
    return chart.select(
        "*", F.when(follows, F.lag("rank").over(course)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("best_rank"), F.count(F.lit(1)).over(so_far).cast("int").alias("months_on_chart"),
    )
