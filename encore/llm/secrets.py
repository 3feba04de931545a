"""Secrets in documents, told apart from widely copied examples by who owns them.

Patterns find assignments, access keys and hexadecimal strings. Their values and
every other long mixed token are candidates. Over the whole corpus, each
candidate is counted by the distinct repositories (documents) and owners
(sources) that hold it: an example key from a manual turns up at many owners,
a live credential at one. Long mixed tokens are only reported when they look
random and belong to few owners.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import documents, small_side, written

KINDS = ("assign", "access", "hex", "token")
EXAMPLE_OWNERS = 5  # held by this many owners or more, a value counts as an example
_ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
# Long runs with a digit that are no base match: random-looking ones are candidates.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{20,}")
_MIN_ENTROPY = 3.5


def _entropy(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(kind number, start, end, value) of every candidate; offsets in code points, end exclusive."""
    found = [(0, m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(1, m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(2, m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    covered = sorted((start, end) for _, start, end, _ in found)
    starts, reach = [start for start, _ in covered], [0, *accumulate((end for _, end in covered), max)]
    for m in _TOKEN.finditer(text):
        mixed = any(c.isalpha() for c in m[0]) and any(c.isdigit() for c in m[0])
        free = reach[bisect_left(starts, m.end())] <= m.start()  # nothing that starts before its end reaches into it
        if mixed and free and _entropy(m[0]) >= _MIN_ENTROPY:
            found.append((3, m.start(), m.end(), m[0]))
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates of every row, after one of kind -1 that stands for the row itself."""
    for batch in batches:
        at, kinds, starts, ends, values = [], [], [], [], []
        for i, text in enumerate(batch.column(1)):
            for kind, start, end, value in [(-1, 0, 0, ""), *find_candidates(text.as_py() or "")]:
                at.append(i)
                kinds.append(kind)
                starts.append(start)
                ends.append(end)
                values.append(hashlib.sha256(value.encode()).digest()[:16])
        take = pa.array(at, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(take), batch.column(2).take(take), batch.column(3).take(take), pa.array(kinds, pa.int32()),
             pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(values, pa.binary())],
            ["repo", "owner", "row", "kind", "start", "stop", "value"])


def judged_candidates(
    docs: DataFrame, example_owners: int = EXAMPLE_OWNERS, id_col: str = "doc_id",
    text_col: str = "text", owner_col: str = "source",
) -> DataFrame:
    """(row, repo, kind, start, stop, n_repos, n_owners, live): one row of kind -1 for each row of ``docs``, and its secrets.

    ``row`` numbers the rows, so that those without an id and repeated ones keep
    their own secrets. ``live`` marks values held by fewer than ``example_owners`` distinct owners.
    Only the hash of a value is ever shuffled or stored. A null text holds
    nothing; rows without an owner count as owned by their repository. Repeated
    rows repeat their secrets without raising the counts.
    """
    rows = docs.select(
        F.col(id_col).alias("repo"), F.col(text_col).cast("string").alias("text"),
        F.coalesce(F.col(owner_col).cast("string"), F.concat(F.lit("repo "), F.col(id_col).cast("string"))).alias("owner"),
        F.monotonically_increasing_id().alias("row"))
    kind = rows.schema["repo"].dataType.simpleString()
    found = written(rows.mapInArrow(
        _scan, f"repo {kind}, owner string, row long, kind int, start long, stop long, value binary"), "secret-candidates")
    # Counted in two steps each, so that a value in a third of all rows is combined before it is shuffled.
    secrets = found.where("kind >= 0")
    repos = secrets.groupBy("value", "repo").agg(F.min("owner").alias("owner"))
    owners = secrets.groupBy("value", "owner").agg(F.lit(1).alias("one")).groupBy("value").agg(F.sum("one").alias("n_owners"))
    spread = small_side(written(repos.groupBy("value").agg(F.count(F.lit(1)).alias("n_repos")).join(owners, "value"), "secret-spread"))
    judged = secrets.join(spread, "value").withColumn("live", F.col("n_owners") < example_owners)
    return judged.where((F.col("kind") < 3) | F.col("live")).drop("value", "owner").unionByName(
        found.where("kind < 0").drop("value", "owner"), allowMissingColumns=True)


def find_secrets(docs: DataFrame, **options) -> DataFrame:
    """(repo, kind, start, stop, n_repos, n_owners, live) for every secret found, see :func:`judged_candidates`."""
    return judged_candidates(docs, **options).where("kind >= 0").drop("row")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Counts, spans and ownership of the secrets in every document; a row for clean ones too.

    ``spans`` lists kind:start:end by start, then kind; ``base_sha256`` is the
    SHA-256 of the same list without the kind ``token``.
    """
    docs = documents(spark, root)
    named = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    span = F.struct("start", "kind", F.concat_ws(":", named, "start", "stop").alias("text"))
    number = lambda k: F.count_if(F.col("kind") == k)
    per_row = judged_candidates(docs).groupBy("row", F.col("repo").alias("doc_id")).agg(
        number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"), number(3).alias("n_token"),
        F.count_if("live").alias("n_live"), F.sort_array(F.collect_list(F.when(F.col("kind") >= 0, span))).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: s["text"]), ",")
    base = F.filter("found", lambda s: s["kind"] < 3)
    return per_row.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(listed(base), 256).alias("base_sha256"), listed("found").alias("spans"),
        "n_token", "n_live")
