"""Session-level settings shared by jobs that write tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

# Bumped whenever the layout of written state changes, so that a new version
# never resumes from state written by an older one.
STATE_LAYOUT_VERSION = 5

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write a table (recommendations, ingested rows, quarantines,
    streaming state) put it below this folder when the caller gives no explicit
    location. The folder must be visible to every executor, so a local path is
    only acceptable on a single machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; give an explicit output location "
            "or configure a shared checkpoint folder for the session"
        )
    return root.rstrip("/")


def job_path(spark: SparkSession, name: str, *inputs: object) -> str:
    """Folder for one job's output below the shared root.

    The folder is keyed by the job name and a digest of its inputs (source
    folder and parameters): re-running a job on the same inputs reuses its
    folder (a streaming job resumes from its checkpoint), while a run on other
    inputs never touches that state.
    """
    key = repr((STATE_LAYOUT_VERSION, inputs)).encode("utf-8")
    digest = hashlib.sha1(key).hexdigest()[:16]
    return "/".join([shared_root(spark), "encore", name, digest])


@contextmanager
def shuffles_removed_after_use(spark: SparkSession) -> Iterator[None]:
    """Tables defined inside remove their shuffle files once they have been computed.

    Otherwise these files stay on the executors' disks until the driver happens to
    collect its garbage. Meant for tables that are written or checkpointed and then read from there.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, True)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)
