"""Contiguous shards of nearly equal byte size.

Documents are put in order of ``doc_id`` by a range partitioning. The totals of
the partitions give each its offset, a running sum gives each document its
place in the whole corpus, and the corpus is cut at equal byte targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canteenwatch.llm.tables import stored

N_SHARDS = 24
# Stored with each document besides its text.
RECORD_OVERHEAD = 8


def balanced_shards(docs: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text) in one of ``n_shards`` shards.

    Columns: doc_id; size, the UTF-8 bytes of the text plus 8; text_crc32, of
    the same bytes; law, always ``bytes``; shard, from 0; slot, the place within
    the shard, from 0 without gaps; grown_shard, always null.

    A shard's size differs from the target by less than one document at each
    end. A null text has no bytes. Repeated rows each get a slot of their own;
    rows with the same doc_id stand side by side, with a null doc_id first. A
    document larger than a target leaves the shards it spans empty but one. An
    empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # The random tie-break lets a doc_id with very many rows span partitions.
    order = ["doc_id", "text_crc32", "tie"]
    sized = docs.select("doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
                        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.rand(1).alias("tie"))
    parts = stored(sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shard_parts")

    # One row per partition; only these pass through a single task.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = parts.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("total"))

    running = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("bytes_before") + F.sum("size").over(running)
    placed = parts.join(offsets, "part").select(
        "doc_id", "size", "text_crc32", (F.col("rows_before") + F.count("*").over(running)).alias("place"),
        # The shard is that of the document's middle byte.
        F.floor((2 * end - F.col("size")) * n_shards / (2 * F.col("total"))).cast("int").alias("shard"))
    placed = stored(placed, "shard_places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("place") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
