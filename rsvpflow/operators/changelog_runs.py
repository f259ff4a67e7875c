"""Telling the runs of a count changelog apart, to report lost and repeated batches and to join totals.

Batch numbers and counts start again from 0 when the counting job restarts. The
changelog also records which append wrote each row, so appends can be put in order
and each compared with the one before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.operators.indexing import dense_rank_values, running_sum
from rsvpflow.schemas import COUNT_KEYS
from rsvpflow.session import materialize


def append_runs(log: DataFrame) -> DataFrame:
    """One row per append, in order: ``n`` from 0, ``append_id``, ``batch_id``, ``before`` (the previous
    append's batch), ``starts`` (whether it starts a run) and ``run`` from 0.

    A run starts where the batch number falls, or where a key that the previous
    append also holds has a lower count.
    """
    append = F.struct("append_id", "batch_id")
    order = dense_rank_values(log.select(append.alias("append")), "append", "n").select("append.*", "n")
    counts = log.groupBy("append_id", "batch_id", *COUNT_KEYS).agg(F.max("response_count").alias("count"))
    along = Window.partitionBy(*COUNT_KEYS).orderBy("n")
    fell = (F.lag("n").over(along) == F.col("n") - 1) & (F.lag("count").over(along) > F.col("count"))
    restarts = counts.join(order, ["append_id", "batch_id"]).select("n", fell.alias("fell")).where("fell").distinct()
    previous = order.select((F.col("n") + 1).alias("n"), F.col("batch_id").alias("before"))
    appends = order.join(previous, "n", "left").join(restarts, "n", "left")
    starts = F.col("before").isNull() | (F.col("batch_id") < F.col("before")) | F.coalesce("fell", F.lit(False))
    appends = materialize(appends.select("n", "append_id", "batch_id", "before", starts.alias("starts")), "changelog-runs")
    run = running_sum(appends.withColumn("_start", F.col("starts").cast("long")), "n", "_start", "run")
    return run.select("n", "append_id", "batch_id", "before", "starts", (F.col("run") - 1).alias("run"))


def changelog_gaps(log: DataFrame) -> DataFrame:
    """Appends that repeat a batch or come after missing ones, with the range of missing batch numbers."""
    first = F.when(F.col("starts"), F.lit(0)).otherwise(F.col("before") + 1).cast("long")
    found = append_runs(log).withColumn("first_skipped", first).withColumn(
        "finding", F.when(~F.col("starts") & (F.col("batch_id") == F.col("before")), "repeated")
        .when(F.col("batch_id") > F.col("first_skipped"), "skipped"))
    skipped = lambda c: F.when(F.col("finding") == "skipped", c)
    return found.where("finding IS NOT NULL").select(
        "append_id", "batch_id", "run", "finding", skipped(F.col("first_skipped")).alias("first_skipped"),
        skipped(F.col("batch_id") - 1).alias("last_skipped"))


def repaired_changelog(log: DataFrame) -> DataFrame:
    """The changelog with each batch once and totals that continue across runs.

    Of several appends of a batch, the last that holds a key counts, so retries
    complete one that broke off. ``total_count`` adds the largest count that the key
    reached in each earlier run. A key's rows in the sums are one per run.
    """
    rows = log.join(append_runs(log).select("append_id", "batch_id", "run", "n"), ["append_id", "batch_id"])
    last = rows.groupBy("run", "batch_id", *COUNT_KEYS).agg(
        F.max(F.struct("n", "response_count"))["response_count"].alias("response_count"), F.max("response_count").alias("highest"))
    last = materialize(last, "changelog-runs")
    reached = last.groupBy("run", *COUNT_KEYS).agg(F.max("highest").alias("reached"))
    earlier = Window.partitionBy(*COUNT_KEYS).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    carried = reached.select(F.col("run").alias("_run"), *(F.col(c).alias(f"_{c}") for c in COUNT_KEYS), F.coalesce(F.sum("reached").over(earlier), F.lit(0)).alias("carried"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in COUNT_KEYS], F.col("run") == F.col("_run"))
    return last.join(carried, same).select(
        "run", "batch_id", *COUNT_KEYS, "response_count", (F.col("response_count") + F.col("carried")).alias("total_count"))


def reached_totals(log: DataFrame) -> DataFrame:
    """What each count key had reached when the changelog ends: ``seed_count``, the sum of its highest counts in all runs."""
    rows = log.join(append_runs(log).select("append_id", "batch_id", "run"), ["append_id", "batch_id"])
    highest = rows.groupBy("run", *COUNT_KEYS).agg(F.max("response_count").alias("highest"))
    return highest.groupBy(*COUNT_KEYS).agg(F.sum("highest").alias("seed_count"))


#: The same reports over a table ``count_log_appends``, for comparison.
APPEND_RUNS_SQL = """
WITH appends AS (
  SELECT append_id, batch_id, row_number() OVER (ORDER BY append_id, batch_id) - 1 AS n
  FROM (SELECT DISTINCT append_id, batch_id FROM count_log_appends)),
counts AS (
  SELECT n, hash(group_name, group_country, group_state, group_city, group_lat, group_lon, response) AS k, max(response_count) AS c
  FROM count_log_appends JOIN appends USING (append_id, batch_id)
  GROUP BY n, k),
falls AS (SELECT DISTINCT b.n FROM counts a JOIN counts b ON b.n = a.n + 1 AND a.k = b.k AND b.c < a.c),
marked AS (
  SELECT *, lag(batch_id) OVER (ORDER BY n) AS before FROM appends),
runs AS (
  SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (ORDER BY n) - 1 AS run
  FROM (SELECT *, before IS NULL OR batch_id < before OR n IN (SELECT n FROM falls) AS starts FROM marked))
"""

CHANGELOG_GAPS_SQL = APPEND_RUNS_SQL + """
SELECT append_id, batch_id, CAST(run AS BIGINT) AS run, 'repeated' AS finding,
       CAST(NULL AS BIGINT) AS first_skipped, CAST(NULL AS BIGINT) AS last_skipped
FROM runs WHERE NOT starts AND batch_id = before
UNION ALL
SELECT append_id, batch_id, CAST(run AS BIGINT), 'skipped', CASE WHEN starts THEN 0 ELSE before + 1 END, batch_id - 1
FROM runs WHERE CASE WHEN starts THEN batch_id > 0 ELSE batch_id > before + 1 END
"""

REPAIRED_CHANGELOG_SQL = APPEND_RUNS_SQL + """
, rows AS (SELECT count_log_appends.*, run, n FROM count_log_appends JOIN runs USING (append_id, batch_id)),
last AS (
  SELECT run, batch_id, group_name, group_country, group_state, group_city, group_lat, group_lon, response, response_count
  FROM rows
  QUALIFY row_number() OVER (PARTITION BY run, batch_id, group_name, group_country, group_state, group_city, group_lat, group_lon, response
                             ORDER BY n DESC, response_count DESC) = 1),
reached AS (
  SELECT run, group_name, group_country, group_state, group_city, group_lat, group_lon, response, max(response_count) AS reached
  FROM rows GROUP BY ALL)
SELECT CAST(l.run AS BIGINT) AS run, l.batch_id, l.group_name, l.group_country, l.group_state, l.group_city, l.group_lat, l.group_lon,
       l.response, l.response_count,
       CAST(l.response_count + coalesce((SELECT sum(r.reached) FROM reached r WHERE r.run < l.run
         AND r.group_name IS NOT DISTINCT FROM l.group_name AND r.group_country IS NOT DISTINCT FROM l.group_country
         AND r.group_state IS NOT DISTINCT FROM l.group_state AND r.group_city IS NOT DISTINCT FROM l.group_city
         AND r.group_lat IS NOT DISTINCT FROM l.group_lat AND r.group_lon IS NOT DISTINCT FROM l.group_lon
         AND r.response IS NOT DISTINCT FROM l.response), 0) AS BIGINT) AS total_count
FROM last l
"""
