"""Session defaults and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this package expects; each can be overridden by the cluster.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "strata", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the package defaults; explicit ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). When neither is set and Spark runs in local mode, a private
    temporary folder is set as the checkpoint directory; on a cluster the setting
    is required, because executors need a folder they all see.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job's tables and state."""
    return f"{checkpoint_root(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new scratch folder and read back.

    Later steps then read the same rows however often they run, also after an
    executor is lost, and do not repeat the work behind them.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Bytes of shuffled data a task should handle; adaptive execution merges smaller
# partitions up to its advisory size, so erring high on the count is cheap.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def sizing_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of Parquet on ``cores`` executor cores.

    The shuffle partition count keeps each partition near 256 MB (and at least a
    few waves of tasks), scans split files at the same size, and adaptive
    execution coalesces and splits partitions at run time from there.
    """
    partitions = max(cores * 3, -(-input_bytes // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    }
