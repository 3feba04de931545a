"""What a new version of a table changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: distinct ids before, added, changed, unchanged and after.

    ``new`` holds every id of ``old`` once; copies in ``old`` collapse. Rows are
    compared in all columns of ``new``: null equals null, NaN equals NaN, and
    text is compared exactly.
    """
    row = F.struct(*new.columns)
    both = new.select("id", row.alias("new")).join(old.select("id", row.alias("old")).distinct(), "id", "left")
    known, same = F.col("old").isNotNull(), F.col("old").eqNullSafe(F.col("new"))
    return both.agg(
        F.count_if(known).alias("n_before"), F.count_if(~known).alias("n_added"), F.count_if(known & ~same).alias("n_changed"),
        F.count_if(same).alias("n_unchanged"), F.count(F.lit(1)).alias("n_after"))
