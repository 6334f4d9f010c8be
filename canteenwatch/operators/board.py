"""Boards: one JSON array per business day holding every published row.

The array is assembled in two aggregation levels.  Rows are first grouped by
day and the first two characters of the sort key, sorted and rendered to a
JSON fragment in many tasks; the day then only concatenates the fragments in
key order.  Sorting and rendering stay spread over the cluster, and the last
step handles one short text per key prefix rather than one struct per school.
Fragments concatenate in global key order because a shorter prefix or a
smaller prefix always means a smaller key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_CHARS = 2


def collect_board(rows: DataFrame, day_col: str, sort_col: str, fields: dict) -> DataFrame:
    """``day_col, schools, board`` with elements in ascending ``sort_col`` order.

    ``fields`` maps JSON field names to columns of ``rows``; nulls are written
    as null.  Rows with a null sort key sort first.
    """
    obj = F.to_json(F.struct(*[c.alias(name) for name, c in fields.items()]),
                    {"ignoreNullFields": "false"})
    keyed = rows.select(F.col(day_col).alias("_day"),
                        F.coalesce(F.substring(F.col(sort_col), 1, PREFIX_CHARS), F.lit("")).alias("_bucket"),
                        F.col(sort_col).alias("_k"), obj.alias("_obj"))
    fragments = (keyed.groupBy("_day", "_bucket")
                 .agg(F.array_sort(F.collect_list(F.struct("_k", "_obj"))).alias("_items"))
                 .select("_day", "_bucket", F.size("_items").alias("_n"),
                         F.array_join(F.transform("_items", lambda x: x["_obj"]), ",").alias("_text")))
    boards = (fragments.groupBy("_day")
              .agg(F.sum("_n").alias("schools"),
                   F.array_sort(F.collect_list(F.struct("_bucket", "_text"))).alias("_parts")))
    board_text: Column = F.concat(F.lit("["), F.array_join(F.transform("_parts", lambda p: p["_text"]), ","), F.lit("]"))
    return boards.select(F.col("_day").alias(day_col), F.col("schools").cast("bigint"), board_text.alias("board"))
