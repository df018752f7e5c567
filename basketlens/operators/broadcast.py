"""Broadcast a join side only behind a proven size bound.

A broadcast copies a table to every executor, so it is only safe for a side
whose size is bounded. Dimension tables (network blocks, locations) do not
grow with the event data, but their size is still proven before the hint is
given: either by a bound the caller derives (the block index's bucket rows
follow from the prefix lengths) or by counting. Above the limit the join
falls back to a shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default row limit for a broadcast side. At the few dozen bytes per row of a
#: parsed block or location this stays far below executor memory. A session
#: can change it with ``spark.basketlens.maxBroadcastRows``.
DEFAULT_BROADCAST_ROWS = 4_000_000
MAX_ROWS_CONF = "spark.basketlens.maxBroadcastRows"


@dataclass(frozen=True)
class SizedSide:
    """A join side together with the decision made from its measured size."""

    frame: DataFrame
    rows: int
    broadcast: bool


def sized_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
               rows: int | None = None) -> SizedSide:
    """Hint ``df`` for broadcast when it holds at most ``max_rows`` rows.

    ``rows`` is a proven upper bound on the row count when the caller has one;
    otherwise ``df`` is counted.
    """
    if max_rows == DEFAULT_BROADCAST_ROWS:
        max_rows = int(df.sparkSession.conf.get(MAX_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
    if rows is None:
        rows = df.count()
    if rows <= max_rows:
        return SizedSide(F.broadcast(df), rows, True)
    return SizedSide(df, rows, False)
