"""Unite spelling variants of a label column.

Values are variants of one label if they are equal after lower-casing and
without hyphens and white space. The variant on the most rows wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import WHITESPACE_CLASS
from encore.operators.joins import dimension_join

_IGNORED = "-|" + WHITESPACE_CLASS


def elect_labels(table: DataFrame, column: str) -> DataFrame:
    """(value, label, n_ids) for every distinct non-null value of ``column``.

    ``n_ids`` counts the distinct ids with exactly that value. The label is the
    variant with the most ids, then the smallest by code point. Accents and
    other characters count, so ``''`` only unites with blank and hyphen-only values.
    """
    values = (
        table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
        .agg(F.countDistinct("id").alias("n_ids"))
        .withColumn("form", F.regexp_replace(F.lower("value"), _IGNORED, ""))
    )
    elected = values.groupBy("form").agg(F.min(F.struct((-F.col("n_ids")).alias("n"), "value")).alias("best"))
    return values.join(elected, "form").select("value", F.col("best.value").alias("label"), "n_ids")


def apply_labels(table: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """``table`` with each value of ``column`` replaced by its label; nulls stay.

    Labels are few, but a common one may stand on a large share of all rows, so
    the join splits off heavy values.
    """
    renamed = labels.where("value != label").select(F.col("value").alias(column), F.col("label").alias("_label"))
    joined = dimension_join(table, renamed, column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(table.columns)
