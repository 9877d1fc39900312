"""Session settings and the shared working folder.

Every job that writes an intermediate or published table puts it under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder is shared by
all executors, so a written table survives the loss of any executor and cuts a
long lineage.  A machine-local folder is only acceptable on a ``local[...]``
master, where the driver and the executors are one process.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that the jobs rely on.  The session time zone is pinned to UTC
# because all timestamps are zone-less wall times; adaptive execution re-plans
# joins at runtime, coalesces small shuffle partitions and splits skewed
# partitions of a join (one customer may hold a third of all orders).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs assume."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    It is the one named by ``spark.checkpoint.dir``, else the one that was set
    with ``SparkContext.setCheckpointDir``.  Where neither is set, a local master
    (unit tests, a laptop) gets a fresh folder.  On a cluster one of them is
    required, because a machine-local folder would be invisible to other executors.
    """
    context, named = spark.sparkContext, spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not named and not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="millrace-"))
    return (named or context.getCheckpointDir()).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of one job under the shared root.

    The folder is not created here; writers create it.  A unique suffix means
    concurrent or repeated runs never overwrite each other's files.
    """
    root = checkpoint_root(spark)
    path = f"{root}/millrace/{name}/{uuid.uuid4().hex}"
    if path.startswith("/"):
        os.makedirs(os.path.dirname(path), exist_ok=True)
    return path


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """Like ``work_dir``, for tables that nothing reads after the block: the folder goes when the block ends."""
    path = work_dir(spark, name)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside the block, Spark drops the shuffle files of each query when the query ends.

    Without this they stay until the JVM happens to collect the query, so a job of
    many queries needs disk for the shuffles of all of them.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def table_dir(spark: SparkSession, name: str) -> str:
    """The folder of a published table under the shared root: the same for every build, which adds a version.

    It is the same in later sessions too if ``spark.checkpoint.dir`` names the root.
    """
    return f"{checkpoint_root(spark)}/millrace/tables/{name}"


def scale_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Shuffle and scan settings sized for an input of ``input_bytes`` on ``cores`` cores.

    The initial shuffle partition count gives each reduce task about
    ``target_partition_bytes`` of input (at least two waves of tasks).  Adaptive execution then coalesces small partitions toward
    the advisory size and splits skewed ones, so the count is an upper bound
    that keeps every task's share within executor memory.  For 100 TB this gives about 400,000 partitions.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }
