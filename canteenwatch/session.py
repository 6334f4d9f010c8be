"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job needs: UTC session clock (business days are computed
# from explicit offsets) and adaptive execution, which re-plans joins from
# runtime sizes, coalesces small shuffle partitions and splits skewed ones.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "canteenwatch", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


_BROADCAST_SETTINGS = threading.RLock()


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Broadcast tables only by the size that they turn out to have, not by the size of their files.

    Snapshots of many days repeat themselves and are stored in a small part of
    the memory that they take, so by their files even millions of rows look small
    enough for the driver. Holds for what is planned inside the block.
    """
    planned, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    with _BROADCAST_SETTINGS:
        before = {name: spark.conf.get(name, None) for name in (planned, measured)}
        spark.conf.set(measured, before[measured] or spark.conf.get(planned))
        spark.conf.set(planned, "-1")
        try:
            yield
        finally:
            for name, value in before.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and published tables below it, so that every
    executor sees them and they survive the loss of any one machine. A session
    in local mode, which has only one machine, gets a folder of its own where
    the setting is missing.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="canteenwatch-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/canteenwatch/{name}/{uuid.uuid4().hex}"
