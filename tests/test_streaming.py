"""Streaming jobs over several batches, with stops and restarts, equal the batch jobs."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from encore.streaming import posts as sp


def _chunks(table, n):
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n)]


def _write_chunks(folder, chunks, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, f"{folder}/chunk_{start + i:03d}.parquet")


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_hours_are_utc_in_any_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' AS t").select(sp.utc_hour("t").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours == "2024-03-10 02:00:00"
