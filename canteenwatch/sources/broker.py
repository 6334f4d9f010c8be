"""Live sources: raw topics read straight from the broker, and source-database tables.

Broker records have the same row shape as the stored topic tables (``key,
value, partition, offset, timestamp``), so the cleaning and KPI functions
run unchanged on them.  Both readers need their connector (Kafka, JDBC
driver) on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def broker_records(spark: SparkSession, bootstrap_servers: str, topic: str,
                   starting_timestamp_ms: int | None = None, streaming: bool = True) -> DataFrame:
    """Records of ``topic``, from ``starting_timestamp_ms`` (e.g. local midnight) or the earliest offset."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
    if starting_timestamp_ms is not None:
        reader = reader.option("startingTimestamp", str(starting_timestamp_ms))
    else:
        reader = reader.option("startingOffsets", "earliest")
    return reader.load().select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                                "partition", "offset", "timestamp")


def database_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                   partition_column: str | None = None, lower_bound: int | None = None,
                   upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A table of the source database read over JDBC, for lookups of its current rows.

    Re-read it in each micro-batch to see the latest rows.  With a numeric
    ``partition_column`` and bounds the read is split over ``num_partitions``
    tasks instead of one.  Needs the database's JDBC driver on the classpath.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions or 1)))
    return reader.load()
