"""Session settings and the shared working folder for stream checkpoints and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC for time arithmetic, adaptive execution
# for shuffle sizing and skew, RocksDB so unbounded streaming state spills to disk.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "rsvpflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``setCheckpointDir``). Only a local-mode session without one gets a fresh
    folder under the system temp directory, as tests need; on a cluster the
    setting is required, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stream jobs")
    path = tempfile.mkdtemp(prefix="rsvpflow-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``: its checkpoints and outputs start empty."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def sizing_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Shuffle and scan settings for a run over ``input_bytes`` on ``total_cores``.

    Adaptive execution starts from enough shuffle partitions for about
    ``target_partition_bytes`` each (never fewer than twice the cores) and
    coalesces small ones at run time; scans split files at the same size. For
    streaming queries with state, the shuffle partition count is fixed by the
    first run of a checkpoint, so pass the expected steady-state volume.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared one and read it back.

    The result is computed once however often it is used, and survives the loss
    of an executor without going back to its sources.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
