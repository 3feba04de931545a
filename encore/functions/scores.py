"""Album scoring expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CRITIC_COLUMNS = ("rolling_stone_critic", "mtv_critic", "music_maniac_critic")


def mean_score() -> Column:
    """Mean of the three critic scores, added left to right, unrounded.

    Null when any of the three is null (SQL arithmetic).
    """
    a, b, c = (F.col(n) for n in CRITIC_COLUMNS)
    return (a + b + c) / F.lit(3.0)


def share_difference(n: Column, a: Column, m: Column, b: Column) -> Column:
    """How clearly n out of a is a larger share than m out of b (two-proportion z statistic)."""
    p = (n + m) / (a + b)
    return (n / a - m / b) / F.sqrt(p * (1 - p) * (1 / a + 1 / b))
