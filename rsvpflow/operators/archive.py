"""Queries over the detail archive: recounts, batch sizes and rows stored twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.operators.counts import flag, response_counts
from rsvpflow.operators.flatten import all_detail_null
from rsvpflow.schemas import COUNT_KEYS, DETAIL_COLUMNS, DETAIL_PATHS, leaf

ARCHIVE_COLUMNS = DETAIL_COLUMNS + ["batch_id"]


def nested_messages(archive: DataFrame) -> DataFrame:
    """Every detail row as an unkeyed topic record, nested as the messages were.

    Flattening the records gives the same 22 columns again: numbers stay text with
    their digits, and missing, empty and null topic lists stay apart. Null fields
    are left out. The archive lacks the RSVP's id and time, so records have none.
    """
    parts: dict[str, list] = {}
    for path in DETAIL_PATHS:
        parts.setdefault(path.partition(".")[0], []).append(path)
    fields = [F.struct(*(F.col(leaf(p)) for p in paths)).alias(top) if "." in paths[0] else F.col(top) for top, paths in parts.items()]
    return archive.select(F.lit(None).cast("binary").alias("key"), F.encode(F.to_json(F.struct(*fields)), "UTF-8").alias("value"))


def archive_response_counts(archive: DataFrame) -> DataFrame:
    return response_counts(archive, COUNT_KEYS)


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the row's JSON text over ``columns``: equal rows (nulls
    equal, topic lists element by element) give equal digests, and the
    fixed column order makes the text, and so the digest, unique per row."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}), 256)


def archive_batch_sizes(archive: DataFrame) -> DataFrame:
    """Rows, all-null rows and distinct rows per batch number.

    Rows are compared through their digest, so the shuffle to find distinct
    rows carries 32-byte keys instead of whole archive rows.
    """
    keyed = archive.select("batch_id", row_digest(ARCHIVE_COLUMNS).alias("d"), flag(all_detail_null()).alias("all_null"))
    distinct_rows = keyed.groupBy("batch_id", "d").agg(F.count(F.lit(1)).alias("copies"), F.max("all_null").alias("all_null"))
    return distinct_rows.groupBy("batch_id").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.sum(F.col("copies") * F.col("all_null")).cast("long").alias("null_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def archive_repeated_rows(archive: DataFrame) -> DataFrame:
    """Rows stored two or more times, with their copies.

    Copies are counted per digest; only rows whose digest repeats are read
    again and shuffled to output one row per digest.
    """
    keyed = archive.select(*ARCHIVE_COLUMNS, row_digest(ARCHIVE_COLUMNS).alias("d"))
    repeated = keyed.groupBy("d").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    rows = keyed.join(repeated.select("d"), "d", "left_semi").dropDuplicates(["d"])
    return rows.join(repeated, "d").select(*ARCHIVE_COLUMNS, "copies")


# Reference SQL over the view ``detail_archive``.
ARCHIVE_RESPONSE_COUNTS_SQL = """
SELECT group_name, group_country, group_state, group_city, group_lat, group_lon, response,
       CAST(count(response) AS BIGINT) AS response_count
FROM detail_archive
GROUP BY ALL
"""

ARCHIVE_BATCH_SIZES_SQL = """
WITH d AS (
  SELECT *, count(*) AS copies FROM detail_archive GROUP BY ALL
)
SELECT batch_id,
       CAST(sum(copies) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN coalesce(group_name, group_country, group_state, group_city, group_lat,
                                   group_lon, group_id, member_name, response, guests, venue_name,
                                   lon, lat, venue_id, visibility, member_id, photo, event_name,
                                   event_id, time, event_url) IS NULL
                      AND group_topics IS NULL THEN copies ELSE 0 END) AS BIGINT) AS null_rows,
       CAST(count(*) AS BIGINT) AS distinct_rows
FROM d
GROUP BY batch_id
"""

ARCHIVE_REPEATED_ROWS_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS copies
FROM detail_archive
GROUP BY ALL
HAVING count(*) >= 2
"""
