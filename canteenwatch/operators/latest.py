"""Keep one row per key: the one with the greatest ordering columns.

Implemented as ``groupBy(key).agg(max(struct(order..., payload...)))``, an
aggregate with a map-side partial step: a hot key is reduced to one row per
input partition before the shuffle, unlike a window with ``row_number``
that sorts every row of the key in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys, order, payload) -> DataFrame:
    """One row per ``keys`` with ``payload`` taken from the greatest ``order``.

    Struct ordering compares fields left to right with nulls lowest, so
    ``order`` lists the tie-breakers in priority order.
    """
    keys, order, payload = list(keys), list(order), list(payload)
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in payload]
    best = F.max(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])
