"""Compare two versions of a keyed result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_not_in(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Rows of ``current`` with no equal row in ``previous`` (all columns, nulls equal)."""
    return current.subtract(previous.select(*current.columns))


def restatement(old: DataFrame, new: DataFrame) -> DataFrame:
    """``change`` 'new' for rows only in ``new``, 'removed' for rows only in ``old``."""
    added = rows_not_in(new, old).select(F.lit("new").alias("change"), *new.columns)
    removed = rows_not_in(old, new).select(F.lit("removed").alias("change"), *new.columns)
    return added.unionByName(removed)
