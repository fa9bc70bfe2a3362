"""Dealing rows out to tasks before they are grouped or sorted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

#: Rows that one task groups or sorts at once.
TASK_ROWS = 250_000


def deal_out(rows: DataFrame, keys: Sequence[str], total: int) -> DataFrame:
    """Bring rows of equal ``keys`` together, about ``TASK_ROWS`` to a task, so that the memory
    of one task stays the same however many rows (``total``) there are.

    If each core gets fewer, Spark chooses the number of tasks.
    """
    tasks = -(-total // TASK_ROWS)
    if tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(tasks, *keys)
