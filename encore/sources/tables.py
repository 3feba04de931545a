"""Access to a folder of Parquet tables named ``<name>.parquet``.

Reading is lazy: Catalyst prunes the columns a query uses and pushes its
filters into the Parquet scan, so readers never select columns themselves.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def newest_version(spark: SparkSession, folder: str) -> str | None:
    """Folder of the newest version that :func:`list_version` has listed, or None before the first."""
    log = f"{folder}/versions"
    spark.createDataFrame([], "version bigint").write.mode("append").parquet(log)  # so that it exists
    newest = spark.read.schema("version bigint").parquet(log).agg(F.max("version")).first()[0]
    return None if newest is None else f"{folder}/{newest}"


def new_version(folder: str) -> str:
    """A folder for the next version, to be filled and then listed."""
    return f"{folder}/{time.time_ns()}"


def list_version(spark: SparkSession, version: str) -> None:
    """Make a completely written version the newest one, with all that it holds."""
    folder, number = version.rsplit("/", 1)
    spark.createDataFrame([(int(number),)], "version bigint").write.mode("append").parquet(f"{folder}/versions")


def published(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest version of a table kept by :func:`publish`, or None before the first."""
    version = newest_version(spark, folder)
    return None if version is None else spark.read.parquet(version)


def publish(table: DataFrame, folder: str) -> DataFrame:
    """Write ``table`` as the newest version in ``folder`` and return it read back.

    A version counts once it is listed, after all its files are written, so a
    failed write leaves the earlier version current. Earlier versions stay for
    readers that still use them.
    """
    version = new_version(folder)
    table.write.parquet(version)
    list_version(table.sparkSession, version)
    return table.sparkSession.read.parquet(version)
