"""Writers: batch-partitioned Parquet tables, topic records, JDBC tables and the console."""

from rsvpflow.sinks.files import (
    mark_newest_batch,
    newest_batch_marker,
    overwrite_batch_ranges,
    overwrite_batches,
    path_exists,
    read_latest,
    write_batch_folder,
    write_table,
    write_version,
    write_version_compacting,
)
from rsvpflow.sinks.topic import kafka_records, publish_records
from rsvpflow.sinks.documents import append_documents
from rsvpflow.sinks.jdbc import append_batch_jdbc

__all__ = [
    "append_batch_jdbc",
    "append_documents",
    "kafka_records",
    "mark_newest_batch",
    "newest_batch_marker",
    "overwrite_batch_ranges",
    "overwrite_batches",
    "path_exists",
    "publish_records",
    "read_latest",
    "write_batch_folder",
    "write_table",
    "write_version",
    "write_version_compacting",
]
