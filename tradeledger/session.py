"""Session settings the jobs rely on, and where they may write scratch data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from tradeledger.sources.tables import INPUT_TABLES

# Settings for large runs. Adaptive execution re-plans joins and coalesces
# partitions at runtime and splits skewed join partitions; the broadcast
# threshold is the size check that decides when a small side is broadcast.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply ``RECOMMENDED_CONF`` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths`` on their file systems."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        hadoop_path = jvm.org.apache.hadoop.fs.Path(p)
        fs = hadoop_path.getFileSystem(conf)
        if fs.exists(hadoop_path):
            total += fs.getContentSummary(hadoop_path).getLength()
    return total


def shuffle_partitions_for(spark: SparkSession, root: str, expansion: float = 4.0,
                           target_bytes: int = 200 * 1024 * 1024, minimum: int = 200) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for the inputs under ``root``.

    Compressed Parquet grows several-fold as shuffled rows, hence
    ``expansion``; each reducer should get about ``target_bytes``. Adaptive
    execution merges partitions that turn out small, so erring high is cheap
    while erring low makes reducers spill.
    """
    size = input_bytes(spark, [f"{root.rstrip('/')}/{t}.parquet" for t in INPUT_TABLES])
    return max(minimum, int(size * expansion // target_bytes) + 1)


def even_partitions(spark: SparkSession, root: str, target_bytes: int = 16 * 1024 * 1024, most: int = 20_000) -> int:
    """Into how many partitions to deal the movements of the inputs under ``root``.

    Rows take about 25 times their shuffled size in a task that groups and sorts them,
    so a task gets about ``target_bytes``, whatever the size of the inputs. Movements
    take up to twice the size of their Parquet files. Above ``most`` partitions the
    shuffle itself would cost more than tasks that spill.
    """
    size = 2 * input_bytes(spark, [f"{root.rstrip('/')}/{t}.parquet" for t in INPUT_TABLES])
    return min(most, max(spark.sparkContext.defaultParallelism, size // target_bytes + 1))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``SparkContext.getCheckpointDir()`` or ``spark.checkpoint.dir``.
    When neither is set and Spark runs in local mode, a fresh temporary
    folder on this machine is registered; on a cluster an unset folder is an
    error, since executors cannot share a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradeledger-checkpoint-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
