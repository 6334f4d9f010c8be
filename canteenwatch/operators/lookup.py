"""Attach labels from a dictionary table to arrays of codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_codes(df: DataFrame, row_key: str, codes_col: str, dictionary: DataFrame,
                code: str, label: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the label of each code in ``codes_col`` (array), in order.

    A code missing from the dictionary stays as itself; a null array stays
    null.  ``row_key`` must identify rows of ``df`` uniquely; one row may have
    a null key.
    """
    entries = dictionary.groupBy(F.col(code).alias("_c")).agg(F.max(label).alias("_l"))
    exploded = df.select(F.col(row_key).alias("_key"), F.posexplode(codes_col).alias("_pos", "_c"))
    labelled = (exploded.join(entries, "_c", "left")
                .groupBy("_key")
                .agg(F.array_sort(F.collect_list(F.struct("_pos", F.coalesce("_l", "_c").alias("_t")))).alias("_items"))
                .select("_key", F.transform("_items", lambda x: x["_t"]).alias(out_col)))
    joined = df.join(labelled, F.col(row_key).eqNullSafe(F.col("_key")), "left").drop("_key")
    empty = F.when(F.col(codes_col).isNotNull(), F.array().cast("array<string>"))
    return joined.withColumn(out_col, F.coalesce(F.col(out_col), empty))
