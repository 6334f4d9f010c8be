"""Distinct counts of an item under several conditions, in two aggregation levels.

``countDistinct(when(cond, item))`` for several conditions makes Spark expand
every input row once per distinct expression.  Grouping first by
``(keys, item)`` with one boolean per condition, then summing the booleans
per ``keys``, shuffles each row once and lets both levels combine partially
on the map side, so a hot key (a school holding a third of all rows) is
reduced before it reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_counts(df: DataFrame, keys, item: str, total: str, conditions: dict[str, Column]) -> DataFrame:
    """Per ``keys``: ``total`` = distinct non-null ``item``, and for each named
    condition the distinct items with at least one row meeting it.  Keys whose
    items are all null count zero."""
    keys = list(keys)
    per_item = df.groupBy(*keys, item).agg(
        *[F.max(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in conditions.items()])
    return per_item.groupBy(*keys).agg(
        F.count(item).alias(total),
        *[F.count_if(F.col(name) & F.col(item).isNotNull()).alias(name) for name in conditions])
