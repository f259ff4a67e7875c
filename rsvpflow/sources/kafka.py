"""Kafka topic source: the production path for the RSVP topic.

The Kafka connector is not bundled with PySpark; these readers need the
``spark-sql-kafka`` package on the cluster's classpath. The returned frames have
exactly the envelope columns of ``rsvpflow.schemas.ENVELOPE_SCHEMA``, so every
operator that takes the topic works on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def kafka_options(
    servers: str,
    topic: str,
    starting: str = "latest",
    max_per_trigger: int | None = None,
    extra: dict[str, str] | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of a subscription to one topic. ``max_per_trigger`` caps the
    records per micro-batch, pacing intake; ``min_partitions`` splits busy
    topic partitions into more Spark tasks, so parsing is not limited to one
    task per topic partition."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }
    if max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    opts.update(extra or {})
    return opts


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
                 max_per_trigger: int | None = None, extra: dict[str, str] | None = None,
                 min_partitions: int | None = None) -> DataFrame:
    return spark.readStream.format("kafka").options(
        **kafka_options(servers, topic, starting, max_per_trigger, extra, min_partitions)
    ).load()


def kafka_batch(spark: SparkSession, servers: str, topic: str, extra: dict[str, str] | None = None) -> DataFrame:
    opts = kafka_options(servers, topic, "earliest", None, extra)
    opts["endingOffsets"] = "latest"
    return spark.read.format("kafka").options(**opts).load()
