"""Reading the count changelog back: newest batch, dashboard leaderboards, final values.

The changelog holds one row per key touched by a micro-batch with that key's
running total. Batch numbers restart after a stop, so a batch number can hold
rows of several runs, and appends retried after a failure repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.functions import answer_count
from rsvpflow.operators.counts import RANK_TOP_K, key_order
from rsvpflow.schemas import COUNT_KEYS

CHANGELOG_COLUMNS = COUNT_KEYS + ["response_count", "batch_id"]
def rank_order():
    """Count descending, then the seven keys ascending by code point, nulls last."""
    return [F.col("response_count").desc()] + key_order(COUNT_KEYS)


def max_batch_id(changelog: DataFrame) -> DataFrame:
    return changelog.agg(F.max("batch_id").cast("long").alias("max_batch_id"))


def newest_batch_number(changelog: DataFrame):
    """The largest batch number, or None for an empty table (one small job)."""
    return max_batch_id(changelog).first()["max_batch_id"]


def latest_batch(changelog: DataFrame, newest: int | None = None) -> DataFrame:
    """Rows of the newest batch. The maximum is resolved first (or taken from
    ``newest`` when the writer recorded it), so the filter reaches the scan as
    a literal: row groups and ``batch_id`` partitions outside the newest batch
    are skipped."""
    if newest is None:
        newest = newest_batch_number(changelog)
    if newest is None:
        return changelog.where(F.lit(False))
    return changelog.where(F.col("batch_id") == F.lit(newest))


def split_response_counts(changelog: DataFrame) -> DataFrame:
    return changelog.select(
        *COUNT_KEYS,
        "batch_id",
        answer_count(F.col("response"), F.col("response_count"), "yes").alias("yes_response_count"),
        answer_count(F.col("response"), F.col("response_count"), "no").alias("no_response_count"),
    )


def top_groups_grid(changelog: DataFrame, k: int = RANK_TOP_K, newest: int | None = None) -> DataFrame:
    """The ``k`` highest counts of the newest batch; ties broken by the seven keys."""
    return latest_batch(changelog, newest).orderBy(*rank_order()).limit(k).select(*CHANGELOG_COLUMNS)


def top_groups_yes_no(changelog: DataFrame, k: int = RANK_TOP_K, newest: int | None = None) -> DataFrame:
    """The grid's rows, in the grid's order, as group name with yes and no counts."""
    grid = top_groups_grid(changelog, k, newest)
    return split_response_counts(grid).select("group_name", "yes_response_count", "no_response_count")


def final_counts_from_changelog(changelog: DataFrame) -> DataFrame:
    """Latest recorded value per key: greatest batch_id, then greatest count."""
    latest = changelog.groupBy(*COUNT_KEYS).agg(F.max(F.struct("batch_id", "response_count")).alias("m"))
    return latest.select(*COUNT_KEYS, F.col("m.response_count").alias("response_count"), F.col("m.batch_id").alias("batch_id"))


def changelog_distinct_rows(changelog: DataFrame) -> DataFrame:
    return changelog.groupBy(*CHANGELOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def changelog_increments(changelog: DataFrame) -> DataFrame:
    """Per key, each distinct row's count minus the previous row's, ordered by
    batch_id then count; a negative step marks a restart.

    The window holds one key's rows, at most one per batch and run, so its
    size grows with the number of batches, not with the messages counted.
    """
    rows = changelog.select(*CHANGELOG_COLUMNS).distinct()
    w = Window.partitionBy(*COUNT_KEYS).orderBy("batch_id", "response_count")
    prev = F.lag("response_count").over(w)
    return rows.select(
        *COUNT_KEYS,
        "batch_id",
        "response_count",
        (F.col("response_count") - F.coalesce(prev, F.lit(0))).cast("long").alias("increment"),
    )


def rank_each_batch(changelog: DataFrame, k: int = RANK_TOP_K) -> DataFrame:
    """The ``k`` leading rows of every batch with rank and yes/no counts.

    Ranking is a window per batch_id: one batch's rows, a bounded set of keys
    touched in one trigger, are sorted in one task.
    """
    w = Window.partitionBy("batch_id").orderBy(*rank_order())
    ranked = changelog.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(
        *CHANGELOG_COLUMNS,
        "rank",
        answer_count(F.col("response"), F.col("response_count"), "yes").alias("yes_response_count"),
        answer_count(F.col("response"), F.col("response_count"), "no").alias("no_response_count"),
    )


# Reference SQL for the changelog queries, run by tests against DuckDB with the
# table registered as the view ``response_count_log``.
MAX_BATCH_ID_SQL = "SELECT CAST(max(batch_id) AS BIGINT) AS max_batch_id FROM response_count_log"

LATEST_BATCH_SQL = """
SELECT * FROM response_count_log
WHERE batch_id = (SELECT max(batch_id) FROM response_count_log)
"""

SPLIT_RESPONSE_COUNTS_SQL = """
SELECT group_name, group_country, group_state, group_city, group_lat, group_lon, response, batch_id,
       CAST(CASE WHEN response = 'yes' THEN response_count ELSE 0 END AS BIGINT) AS yes_response_count,
       CAST(CASE WHEN response = 'no' THEN response_count ELSE 0 END AS BIGINT) AS no_response_count
FROM response_count_log
"""

TOP_GROUPS_GRID_SQL = """
SELECT group_name, group_country, group_state, group_city, group_lat, group_lon, response,
       response_count, batch_id
FROM response_count_log
WHERE batch_id = (SELECT max(batch_id) FROM response_count_log)
ORDER BY response_count DESC, group_name ASC NULLS LAST, group_country ASC NULLS LAST,
         group_state ASC NULLS LAST, group_city ASC NULLS LAST, group_lat ASC NULLS LAST,
         group_lon ASC NULLS LAST, response ASC NULLS LAST
LIMIT 10
"""

TOP_GROUPS_YES_NO_SQL = """
SELECT group_name,
       CAST(CASE WHEN response = 'yes' THEN response_count ELSE 0 END AS BIGINT) AS yes_response_count,
       CAST(CASE WHEN response = 'no' THEN response_count ELSE 0 END AS BIGINT) AS no_response_count
FROM response_count_log
WHERE batch_id = (SELECT max(batch_id) FROM response_count_log)
ORDER BY response_count DESC, group_name ASC NULLS LAST, group_country ASC NULLS LAST,
         group_state ASC NULLS LAST, group_city ASC NULLS LAST, group_lat ASC NULLS LAST,
         group_lon ASC NULLS LAST, response ASC NULLS LAST
LIMIT 10
"""

FINAL_COUNTS_SQL = """
SELECT group_name, group_country, group_state, group_city, group_lat, group_lon, response,
       response_count, batch_id
FROM response_count_log
QUALIFY row_number() OVER (
  PARTITION BY group_name, group_country, group_state, group_city, group_lat, group_lon, response
  ORDER BY batch_id DESC, response_count DESC) = 1
"""

CHANGELOG_DISTINCT_ROWS_SQL = """
SELECT group_name, group_country, group_state, group_city, group_lat, group_lon, response,
       response_count, batch_id, CAST(count(*) AS BIGINT) AS copies
FROM response_count_log
GROUP BY ALL
"""

CHANGELOG_INCREMENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM response_count_log)
SELECT group_name, group_country, group_state, group_city, group_lat, group_lon, response,
       batch_id, response_count,
       CAST(response_count - coalesce(lag(response_count) OVER (
         PARTITION BY group_name, group_country, group_state, group_city, group_lat, group_lon, response
         ORDER BY batch_id, response_count), 0) AS BIGINT) AS increment
FROM d
"""
