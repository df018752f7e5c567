"""Top-k helpers with a total order.

* ``global_top_k`` sorts by a measure and a tie-breaking key and keeps k rows;
  Spark plans it as ``TakeOrderedAndProject`` (a bounded top-k per partition,
  then a merge of at most k rows per partition).
* ``top_k_per_group`` numbers rows inside each group with ``row_number`` or
  ``rank`` and keeps numbers 1..k; Spark plans the filter as a partial
  ``WindowGroupLimit`` before the shuffle, so a hot group sends at most k rows
  per map task rather than all its rows.

Text keys order by code point (Spark compares UTF-8 bytes, which is the same
order); measures order descending with nulls last; keys ascending, nulls last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_columns(measures: Sequence[str], keys: Sequence[str]) -> list[Column]:
    return ([F.col(m).desc_nulls_last() for m in measures]
            + [F.col(k).asc_nulls_last() for k in keys])


def global_top_k(df: DataFrame, measures: Sequence[str], keys: Sequence[str],
                 k: int = 10) -> DataFrame:
    """The k first rows by measures descending, then keys ascending."""
    return df.orderBy(*order_columns(measures, keys)).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], measures: Sequence[str],
                    keys: Sequence[str], k: int = 10, number_col: str | None = None,
                    method: str = "row_number") -> DataFrame:
    """Keep rows numbered 1..k inside each group.

    ``method`` is ``row_number`` (exactly min(k, n) rows per group, ties broken
    by the keys) or ``rank`` (ties share a number and the next one skips, so a
    group may keep more than k rows).
    """
    if method == "row_number":
        w = Window.partitionBy(*groups).orderBy(*order_columns(measures, keys))
        numbered = df.withColumn("_n", F.row_number().over(w))
    elif method == "rank":
        w = Window.partitionBy(*groups).orderBy(*order_columns(measures, []))
        numbered = df.withColumn("_n", F.rank().over(w))
    else:
        raise ValueError(f"unknown numbering method {method!r}")
    kept = numbered.where(F.col("_n") <= k)
    if number_col:
        return kept.withColumnRenamed("_n", number_col).withColumn(
            number_col, F.col(number_col).cast("long"))
    return kept.drop("_n")
