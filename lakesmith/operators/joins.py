"""Joins against a derived table whose size is only known at run time.

A side is broadcast only after counting it against a row bound; above the
bound the join is left to a shuffle join (with adaptive execution splitting
skewed keys), so nothing unbounded is ever shipped to every executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast without a shuffle, in rows.
BROADCAST_MAX_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows. It is kept
    from the count for the join, so it is computed once."""
    df = df.persist()
    return F.broadcast(df) if df.count() <= max_rows else df


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its row count is within bound."""
    return big.join(small_side(small, max_rows), on=on, how=how)
