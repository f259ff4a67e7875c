"""Appending detail rows to a document store, nested topic lists intact.

With a MongoDB connection URI the rows go through the MongoDB Spark connector
(format ``mongodb``, which must be on the classpath), which replaces documents that
have the same ``_id``; a replayed batch therefore leaves no document twice. Without one they land as
JSON documents, one folder per batch number, which keeps the nested
``group_topics`` array as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_document_ids(batch: DataFrame, batch_id: int) -> DataFrame:
    """Rows with an ``_id`` made of batch number, content and copy, so that a replayed batch has the same ids."""
    content = F.sha2(F.to_json(F.struct(*batch.columns)), 256)
    copy = F.row_number().over(Window.partitionBy("_content").orderBy("_content"))
    ids = F.concat_ws("-", F.lit(str(int(batch_id))), "_content", copy.cast("string"))
    return batch.withColumn("_content", content).withColumn("_id", ids).drop("_content")


def append_documents(batch: DataFrame, batch_id: int, target: str, database: str | None = None,
                     collection: str | None = None) -> None:
    if target.startswith("mongodb://") or target.startswith("mongodb+srv://"):
        (
            with_document_ids(batch, batch_id).write.format("mongodb")
            .mode("append")
            .option("connection.uri", target)
            .option("database", database)
            .option("collection", collection)
            .save()
        )
        return
    batch.drop("batch_id").write.mode("overwrite").json(f"{target.rstrip('/')}/batch_id={int(batch_id)}")
