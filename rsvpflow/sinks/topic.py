"""Publishing rows as unkeyed UTF-8 JSON topic records.

With Kafka servers given, records go to the topic through Spark's Kafka writer
(which needs the ``spark-sql-kafka`` package; delivery is at-least-once). Without
them the records land as Parquet with the same ``key``/``value`` columns, which
a file stream can replay as a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kafka_records(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One record per row: null key, value the row as a JSON object in which
    null fields appear as JSON null."""
    cols = columns or rows.columns
    value = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return rows.select(F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"))


def publish_records(records: DataFrame, topic: str, servers: str | None = None, path: str | None = None,
                    extra: dict[str, str] | None = None, mode: str = "append") -> None:
    """Send records to a Kafka topic, or land them at ``path``; ``mode`` says what becomes of records that lie there."""
    if servers:
        opts = {"kafka.bootstrap.servers": servers, "topic": topic}
        opts.update(extra or {})
        records.select("key", "value").write.format("kafka").options(**opts).save()
        return
    if not path:
        raise ValueError("give Kafka servers or a landing path")
    records.write.mode(mode).parquet(path)
