"""Fact-to-dimension joins that stay balanced when one key holds many fact rows.

A shuffle join sends every row of a key to one task; if one artist owns a
third of all albums, that task does a third of the work. ``dimension_join``
first finds the heavy keys, those holding more than ``hot_fraction`` of the
fact rows (at most 1 / hot_fraction keys, so the list is bounded whatever the
data size), joins their fact rows map-side against a broadcast of just their
dimension rows, and joins all other rows with an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_FRACTION = 0.01


def heavy_keys(fact: DataFrame, key: str, hot_fraction: float = DEFAULT_HOT_FRACTION) -> list:
    """Non-null key values holding more than ``hot_fraction`` of the fact rows.

    One aggregation with a partial (map-side) count; the result has at most
    1 / hot_fraction values, so collecting it is bounded.
    """
    if not 0 < hot_fraction < 1:
        raise ValueError("hot_fraction must lie in (0, 1)")
    keyed = fact.where(F.col(key).isNotNull())
    total = keyed.count()
    per_key = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    rows = (
        per_key.where(F.col("_n") > F.lit(total * hot_fraction))
        .select(key)
        .limit(int(1 / hot_fraction) + 1)
        .collect()
    )
    return [r[0] for r in rows]


def dimension_join(
    fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
    hot_fraction: float = DEFAULT_HOT_FRACTION, probe: DataFrame | None = None,
) -> DataFrame:
    """``fact.join(dim, key, how)`` with heavy keys split off and joined by broadcast.

    ``dim`` must hold each key at most once (a dimension). Supports the join
    types that keep fact rows on the left: inner, left, left_semi, left_anti.
    ``probe`` is a cheaper DataFrame with the same key distribution to find the
    heavy keys on (for instance the raw table when ``fact`` is its
    de-duplicated form); by default ``fact`` itself is probed.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = heavy_keys(fact if probe is None else probe, key, hot_fraction)
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    hot_dim = dim.where(is_hot)
    hot_part = fact.where(is_hot).join(F.broadcast(hot_dim), key, how)
    cold_part = fact.where(~is_hot | F.col(key).isNull()).join(dim.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
