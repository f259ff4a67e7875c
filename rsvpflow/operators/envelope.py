"""Checks on the topic's records themselves: partitions, arrival order and re-sent payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets per block when scanning a partition in offset order; each block is
# sorted by its own task, so one busy partition spreads over many tasks.
OFFSET_BLOCK = 1 << 20

# Digest that stands for a payload's bytes when grouping equal payloads.
DIGEST_BITS = 256


def partition_offset_summary(records: DataFrame) -> DataFrame:
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("null_values"),
    )


def late_records(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose timestamp is older than the latest one at a lower offset of their partition.

    A running maximum over a whole partition would sort that partition in one
    task. Instead offsets are cut into blocks: one aggregation gives each block's
    latest timestamp, a window over the (few) blocks of a partition gives the
    latest timestamp before each block, and a window within each block finishes
    the running maximum.
    """
    keyed = records.select(
        "topic", "partition", "offset", "timestamp", F.floor(F.col("offset") / F.lit(block)).alias("blk")
    )
    part = ["topic", "partition"]
    blocks = keyed.groupBy(*part, "blk").agg(F.max("timestamp").alias("blk_max"))
    before_block = blocks.select(
        *part,
        "blk",
        F.max("blk_max")
        .over(Window.partitionBy(*part).orderBy("blk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("prior_max"),
    )
    within = Window.partitionBy(*part, "blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    scanned = keyed.withColumn("local_max", F.max("timestamp").over(within)).join(
        before_block, part + ["blk"], "left"
    )
    latest_before = F.greatest(F.col("local_max"), F.col("prior_max"))
    return scanned.where(F.col("timestamp") < latest_before).select(
        *part,
        "offset",
        "timestamp",
        (F.unix_micros(latest_before) - F.unix_micros(F.col("timestamp"))).alias("lag_us"),
    )


def redelivered_messages(records: DataFrame) -> DataFrame:
    """Payloads carried by two or more records, byte for byte.

    Equal payloads are found by a SHA-256 digest and length, so the shuffle moves
    32-byte digests instead of whole payloads; only records of repeated
    payloads are fetched again to output the bytes.
    """
    keyed = records.where(F.col("value").isNotNull()).select(
        F.sha2(F.col("value"), DIGEST_BITS).alias("digest"),
        F.length("value").alias("nbytes"),
        "value",
        "partition",
        "timestamp",
    )
    per_partition = keyed.groupBy("digest", "nbytes", "partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")
    )
    repeated = (
        per_partition.groupBy("digest", "nbytes")
        .agg(
            F.sum("n").cast("long").alias("copies"),
            F.min("t0").alias("first_timestamp"),
            F.max("t1").alias("last_timestamp"),
            F.count(F.lit(1)).alias("partitions"),
        )
        .where(F.col("copies") >= 2)
    )
    payloads = keyed.select("digest", "nbytes", "value").join(repeated.select("digest", "nbytes"), ["digest", "nbytes"], "left_semi")
    one_payload = payloads.dropDuplicates(["digest", "nbytes"])
    return one_payload.join(repeated, ["digest", "nbytes"]).select(
        "value", "copies", "first_timestamp", "last_timestamp", "partitions"
    )
