"""How rows are dealt out to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def deal_out(rows: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK, n: int | None = None) -> DataFrame:
    """``rows`` with equal ``keys`` together, in as many partitions as keep each at about
    ``rows_per_task`` rows.

    Narrow rows of few values compress well, so partitions sized by their shuffled bytes hold
    more rows than a task should group in memory. Unless ``n`` says how many rows there are at
    most, they are counted first, which for stored tables reads little more than their footers.
    """
    n = rows.count() if n is None else n
    busy = min(rows.sparkSession.sparkContext.defaultParallelism, n // 10_000)
    return rows.repartition(max(1, busy, -(-n // rows_per_task)), *keys)
