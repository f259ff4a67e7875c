"""Aggregations over detail rows: the running-count key, distinct people, pivots and roll-ups.

All are hash aggregations with map-side partial aggregation, so a hot key is
pre-aggregated in every task before the shuffle. Distinct counts are written as
two aggregations (first on key and member, then on key) rather than with
``countDistinct``; the first step spreads a hot key over its members and the
second only sees one row per member and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.functions import utc_monday
from rsvpflow.schemas import COUNT_KEYS, GROUP_KEYS
from rsvpflow.session import materialize

VENUE_KEYS = ["venue_id", "venue_name", "lat", "lon"]
RANK_TOP_K = 10


def is_answer(answer: str) -> Column:
    return F.col("response") == F.lit(answer)


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0 (a null condition counts 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long")


def response_counts(detail: DataFrame, keys: list[str] = COUNT_KEYS) -> DataFrame:
    """Messages with a non-null response per key; a key whose response is null shows 0."""
    return detail.groupBy(*keys).agg(F.count("response").alias("response_count"))


def key_order(keys: list[str]) -> list[Column]:
    """Ascending by code point (Spark compares strings as UTF-8 bytes), nulls last."""
    return [F.col(k).asc_nulls_last() for k in keys]


def top_k_with_rank(df: DataFrame, count_col: str, keys: list[str], k: int = RANK_TOP_K) -> DataFrame:
    """The ``k`` highest counts, ties broken by the keys, numbered 1..k.

    ``orderBy`` followed by ``limit`` plans as a top-k per task plus a final
    merge of k rows per task, never a global sort.
    """
    order = [F.col(count_col).desc()] + key_order(keys)
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def all_time_top_groups(detail: DataFrame, k: int = RANK_TOP_K) -> DataFrame:
    ranked = top_k_with_rank(response_counts(detail), "response_count", COUNT_KEYS, k)
    return ranked.select(*COUNT_KEYS, "response_count", "rank")


def distinct_members_by_group(detail: DataFrame) -> DataFrame:
    per_member = (
        detail.where(F.col("group_id").isNotNull())
        .groupBy("group_id", "member_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max(flag(is_answer("yes"))).alias("yes"))
    )
    return per_member.groupBy("group_id").agg(
        F.sum("n").cast("long").alias("messages"),
        F.count("member_id").alias("members"),
        F.sum(F.when(F.col("member_id").isNotNull(), F.col("yes")).otherwise(0)).cast("long").alias("yes_members"),
    )


def distinct_member_counts(detail: DataFrame) -> DataFrame:
    per_member = detail.select(*COUNT_KEYS, "member_id").distinct()
    return per_member.groupBy(*COUNT_KEYS).agg(
        F.when(F.col("response").isNull(), F.lit(0))
        .otherwise(F.count("member_id"))
        .cast("long")
        .alias("members")
    )


def response_pivot_by_group(detail: DataFrame) -> DataFrame:
    resp = F.col("response")
    return detail.groupBy(*GROUP_KEYS).agg(
        F.sum(flag(is_answer("yes"))).alias("yes_count"),
        F.sum(flag(is_answer("no"))).alias("no_count"),
        F.sum(flag(resp.isNotNull() & ~resp.isin("yes", "no"))).alias("other_count"),
        F.sum(flag(resp.isNull())).alias("null_count"),
    )


def topic_rsvp_counts(detail: DataFrame) -> DataFrame:
    """Per topic urlkey: rows listing it, their yes answers and distinct groups."""
    keys = F.array_distinct(
        F.filter(F.transform(F.col("group_topics"), lambda t: t.getField("urlkey")), lambda u: u.isNotNull())
    )
    listed = detail.select(F.explode(keys).alias("urlkey"), "group_id", "response")
    per_group = listed.groupBy("urlkey", "group_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(flag(is_answer("yes"))).alias("y")
    )
    return per_group.groupBy("urlkey").agg(
        F.sum("n").cast("long").alias("messages"),
        F.sum("y").cast("long").alias("yes_messages"),
        F.count("group_id").alias("groups"),
    )


def venue_response_counts(detail: DataFrame) -> DataFrame:
    return response_counts(detail, VENUE_KEYS + ["response"])


def member_activity(detail: DataFrame) -> DataFrame:
    return (
        detail.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.countDistinct("group_id").alias("groups"),
            F.countDistinct("event_id").alias("events"),
            F.sum(flag(is_answer("yes"))).alias("yes_messages"),
        )
    )


def geo_response_rollup(detail: DataFrame) -> DataFrame:
    """Counts per country, state and city with subtotals and a grand total.

    ``level`` says how many of the three columns the row is grouped on, which
    tells a rolled-up column from a null value.
    """
    rolled = detail.rollup("group_country", "group_state", "group_city").agg(
        F.count("response").alias("response_count"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    )
    return rolled.select(
        level.cast("int").alias("level"), "group_country", "group_state", "group_city", "response_count"
    )


def group_rename_report(detail: DataFrame) -> DataFrame:
    names = (
        detail.where(F.col("group_id").isNotNull() & F.col("group_name").isNotNull())
        .groupBy("group_id", "group_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        names.groupBy("group_id")
        .agg(F.sort_array(F.collect_list("group_name")).alias("names"), F.sum("n").cast("long").alias("messages"))
        .where(F.size("names") >= 2)
    )


def namesake_groups_report(detail: DataFrame) -> DataFrame:
    ids = (
        detail.where(F.col("group_id").isNotNull() & F.col("group_name").isNotNull())
        .groupBy(*GROUP_KEYS, "group_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        ids.groupBy(*GROUP_KEYS)
        .agg(F.sort_array(F.collect_list("group_id")).alias("group_ids"), F.sum("n").cast("long").alias("messages"))
        .where(F.size("group_ids") >= 2)
    )


def response_value_profile(detail: DataFrame) -> DataFrame:
    counted = detail.groupBy("response").agg(F.count(F.lit(1)).alias("messages"))
    normalized = F.lower(F.regexp_replace(F.col("response"), r"(?U)^\s+|\s+$", ""))
    return counted.select("response", normalized.alias("normalized"), "messages")


def detail_null_profile(detail: DataFrame, columns: list[str]) -> DataFrame:
    """Null count of every detail column, in one scan, unpivoted to one row per column."""
    sums = detail.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.sum(flag(F.col(c).isNull())).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"n{i}"), F.lit(0)).alias("null_rows"))
                for i, c in enumerate(columns)
            ]
        )
    ).alias("s")
    return sums.select(stacked, "total_rows").select(
        "s.column_name", F.col("s.null_rows").cast("long").alias("null_rows"), "total_rows"
    )


def approx_distinct_members_by_group(detail: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct members per group; the sketches merge
    across tasks, so the shuffle carries one small sketch per group and task."""
    return (
        detail.where(F.col("group_id").isNotNull())
        .groupBy("group_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("member_id", F.lit(log2_buckets))).cast("double").alias("members_estimate"))
    )


def heavy_hitters(items: DataFrame, column: str, threshold: float = 0.01) -> DataFrame:
    """Values of ``column`` that at least a ``threshold`` share of its non-null values have, with that share.

    Tasks count their own rows before the shuffle, so a very frequent value
    costs no more than a rare one. Shares are exact.
    """
    counted = items.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    counted = materialize(counted, "heavy-hitters")
    total = counted.agg(F.sum("n")).first()[0] or 1
    return counted.select(column, (F.col("n") / F.lit(total)).alias("share_estimate")).where(F.col("share_estimate") >= threshold)


def retention_cohorts(rows: DataFrame) -> DataFrame:
    """Of the members first seen in a week, how many are active in each later one.

    ``rows`` has member_id and timestamp. Weeks begin on Monday 00:00 UTC. One
    row per first week and number of weeks later in which anyone came back; at 0
    weeks later everyone is active.
    """
    monday = utc_monday(F.col("timestamp"))
    members = rows.where("member_id IS NOT NULL").groupBy("member_id").agg(F.collect_set(monday).alias("weeks"))
    active = members.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counted = active.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_members"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("long")
    first = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_members")))
    return counted.select(
        "cohort_week", later.alias("weeks_later"), first.over(Window.partitionBy("cohort_week")).alias("cohort_members"), "active_members")


def topic_pairs(detail: DataFrame, least_score: float = 10.83) -> DataFrame:
    """Pairs of topics that groups have together more often than chance would give.

    ``detail`` has group_id and group_topics. ``lift`` is the number of groups
    with both topics over the number expected if they were independent.
    ``score`` is the log-likelihood ratio of the pair's four counts; chance
    reaches 10.83 once in 1,000. A group counts once, whatever its messages.
    """
    keys = F.explode(F.transform("group_topics", lambda t: t["urlkey"])).alias("topic")
    listed = detail.where("group_id IS NOT NULL").select("group_id", keys).where("topic IS NOT NULL").distinct()
    listed = materialize(listed, "topic-pairs")
    total = F.lit(float(listed.select("group_id").distinct().count()))
    groups = listed.groupBy("topic").agg(F.count(F.lit(1)).alias("groups"))
    both = (
        listed.withColumnRenamed("topic", "topic_a").join(listed.withColumnRenamed("topic", "topic_b"), "group_id")
        .where("topic_a < topic_b").groupBy("topic_a", "topic_b").agg(F.count(F.lit(1)).alias("groups_both"))
    )
    pairs = both.join(groups.toDF("topic_a", "groups_a"), "topic_a").join(groups.toDF("topic_b", "groups_b"), "topic_b")
    a, b, ab = F.col("groups_a"), F.col("groups_b"), F.col("groups_both")
    cells = [(ab, a, b), (a - ab, a, total - b), (b - ab, total - a, b), (total - a - b + ab, total - a, total - b)]
    score = sum(F.when(n > 0, n * F.ln(n * total / (row * column))).otherwise(0.0) for n, row, column in cells)
    return pairs.select("topic_a", "topic_b", "groups_a", "groups_b", "groups_both",
                        (ab * total / (a * b)).alias("lift"), (2 * score).alias("score")).where(
        (F.col("lift") > 1) & (F.col("score") >= least_score))


def weekly_new_members(rows: DataFrame) -> DataFrame:
    """Per group and ISO week with rows: members first seen in the group in that week, and all seen so far.

    Weeks begin on Monday 00:00 UTC.

    ``rows`` has group_id, member_id and timestamp. A member's first week is a
    minimum per group and member; only one row per group and week is then ordered.
    """
    week = utc_monday(F.col("timestamp")).alias("week_start")
    members = rows.where("group_id IS NOT NULL").groupBy("group_id", "member_id", week).agg(F.lit(1).alias("seen"))
    first = members.where("member_id IS NOT NULL").groupBy("group_id", "member_id").agg(F.min("week_start").alias("week_start"))
    new = first.groupBy("group_id", "week_start").agg(F.count(F.lit(1)).alias("n"))
    weeks = members.select("group_id", "week_start").distinct().join(new, ["group_id", "week_start"], "left")
    so_far = Window.partitionBy("group_id").orderBy("week_start")
    new_members = F.coalesce("n", F.lit(0)).cast("long")
    return weeks.select("group_id", "week_start", new_members.alias("new_members"), F.sum(new_members).over(so_far).alias("total_members"))
