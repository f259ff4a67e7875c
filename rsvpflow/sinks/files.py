"""Parquet tables partitioned by batch number.

Writing a batch replaces exactly the ``batch_id`` partitions it holds (dynamic
partition overwrite), so a retried or replayed batch rewrites only itself and
never leaves its rows twice. ``REBALANCE`` lets adaptive execution size the
write tasks, splitting a batch that is much larger than the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def overwrite_batches(df: DataFrame, path: str, partition_col: str = "batch_id") -> None:
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_batch_folder(df: DataFrame, path: str, batch_id: int, column: str = "batch_id") -> None:
    """Write one micro-batch as the ``column=batch_id`` folder of a table.

    The layout equals ``partitionBy(column)``; overwriting just that folder
    makes a replayed batch replace its own rows, with no staging pass over
    other partitions and no shuffle, which keeps per-trigger cost low.
    """
    df.drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={int(batch_id)}")


def write_table(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    """Replace the whole table at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_cols)
    writer.parquet(path)


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as version ``version`` of a merge-on-read table.

    A keyed table is kept as versions: each micro-batch writes only its changed
    rows under its own ``version`` partition, replacing that partition on a
    replay. Readers take, per key, the row of the newest version
    (``read_latest``). No row is rewritten in place, so a write never
    races a reader and a replay is idempotent. Each task writes the rows it has.
    """
    write_batch_folder(df, path, version, "version")


BASE_MARKER = "_base_version"
NEWEST_MARKER = "_newest_batch"


def _write_marker(spark, path: str, value: int) -> None:
    """Write a one-line marker file through the file system API (no Spark job)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(str(int(value)).encode("ascii")))
    finally:
        out.close()


def _read_marker(spark, path: str) -> int | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream))
        line = reader.readLine()
    finally:
        stream.close()
    return int(line) if line else None


def mark_newest_batch(spark, path: str, batch_id: int) -> None:
    """Record ``batch_id`` as the newest batch of the table at ``path``."""
    _write_marker(spark, f"{path.rstrip('/')}/{NEWEST_MARKER}", batch_id)


def newest_batch_marker(spark, path: str) -> int | None:
    """The newest batch recorded for the table at ``path``, if a writer keeps one."""
    return _read_marker(spark, f"{path.rstrip('/')}/{NEWEST_MARKER}")


def _base_version(spark, path: str) -> int | None:
    """The version of the newest compacted snapshot, if any."""
    return _read_marker(spark, f"{path.rstrip('/')}/{BASE_MARKER}")


def read_latest(spark, path: str, keys: list[str], schema=None, before: int | None = None,
                only: DataFrame | None = None) -> DataFrame:
    """Rows of the newest version per key (null keys compare equal), optionally
    among versions below ``before`` and only for the keys listed in ``only``
    (restricted before the newest version is found).

    Versions older than the newest compacted snapshot are pruned by partition,
    so a read touches only the snapshot and the versions written after it. With a
    ``schema``, a table to which nothing was written yet is empty.
    """
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    table = reader.parquet(path)
    base = _base_version(spark, path)
    if base is not None and (before is None or base < before):
        table = table.where(F.col("version") >= F.lit(base))
    if before is not None:
        table = table.where(F.col("version") < F.lit(before))
    if only is not None:
        table = table.join(only.select(*keys).distinct(), keys, "left_semi")
    newest = table.groupBy(*keys).agg(F.max("version").alias("version"))
    cond = [table[k].eqNullSafe(newest[k]) for k in keys] + [table["version"] == newest["version"]]
    return table.join(newest, cond, "left_semi")


# Micro-batches between snapshots of a merge-on-read table.
COMPACT_EVERY = 100


def write_version_compacting(df: DataFrame, path: str, version: int, keys: list[str],
                             every: int = COMPACT_EVERY) -> None:
    """``write_version``, except that every ``every``-th version is written as a
    full snapshot (the newest earlier rows of every key not in ``df``, plus
    ``df``) and becomes the table's base: readers then skip every older version
    by partition pruning. A replayed snapshot batch recomputes the same
    snapshot from the versions before it, so replay stays idempotent.
    """
    spark = df.sparkSession
    if version <= 0 or version % every or not path_exists(spark, path):
        write_version(df, path, version)
        return
    schema = StructType([*df.schema.fields, StructField("version", LongType())])
    earlier = read_latest(spark, path, keys, schema, before=version).drop("version")
    same = reduce(lambda a, b: a & b, [earlier[k].eqNullSafe(df[k]) for k in keys])
    kept = earlier.join(df, same, "left_anti")
    snapshot = kept.unionByName(df.select(*earlier.columns)).checkpoint(eager=True)
    write_version(snapshot, path, version)
    _write_marker(spark, f"{path.rstrip('/')}/{BASE_MARKER}", version)


# Batches per folder of a backfilled table: one day of 20-second batches.
BATCHES_PER_FOLDER = 4320


def overwrite_batch_ranges(df: DataFrame, path: str, batches_per_folder: int = BATCHES_PER_FOLDER) -> None:
    """Write a table with many small batches, partitioned by ranges of batch_id.

    A backfill replays a whole history of 20-second batches at once; a folder
    per batch would mean hundreds of thousands of tiny files. Rows are instead
    grouped in folders of ``batches_per_folder`` consecutive batch numbers
    (``batch_range``) and sorted by ``batch_id`` inside them, so a filter on
    ``batch_id`` prunes by folder and by row-group statistics. Writing
    replaces the whole table, as a backfill replays the whole history.
    """
    ranged = df.withColumn("batch_range", F.floor(F.col("batch_id") / F.lit(batches_per_folder)).cast("long"))
    (
        ranged.hint("rebalance", "batch_range")
        .sortWithinPartitions("batch_range", "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("batch_range")
        .parquet(path)
    )
