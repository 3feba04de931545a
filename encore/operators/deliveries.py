"""What became of the lines of each delivered file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELIVERY = ["file_name", "delivered_at"]


def replay_audit(parsed: DataFrame) -> DataFrame:
    """Per delivery, its lines and how many were accepted, quarantined, superseded and are current.

    ``parsed`` holds parsed lines with ``reason`` (null if valid). An accepted
    line is superseded once a later delivery (by time, then file name) holds an
    accepted line with its id. Of the lines of the latest delivery of an id, the
    last one is current. Lines are counted per id and delivery before they are
    compared, so an id that is delivered very often stays cheap.
    """
    lines = parsed.select(*DELIVERY, "line_no", "id", F.col("reason").isNull().alias("valid")).distinct()
    latest = F.max(F.struct("delivered_at", "file_name")).over(Window.partitionBy("id"))
    fate = (
        lines.where("valid").groupBy("id", *DELIVERY).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("is_latest", F.struct("delivered_at", "file_name") == latest)
        .groupBy(*DELIVERY)
        .agg(F.sum(F.when(F.col("is_latest"), 0).otherwise(F.col("n"))).alias("n_superseded"),
             F.count_if("is_latest").alias("n_current"))
    )
    counted = lines.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("valid").alias("n_accepted"), F.count_if(~F.col("valid")).alias("n_quarantined"))
    return counted.join(fate, DELIVERY, "left").fillna(0, ["n_superseded", "n_current"])
