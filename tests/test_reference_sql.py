"""Queries over the changelog, the archive and the topic envelope against reference SQL run in DuckDB."""

import duckdb
import pytest

from rsvpflow.operators import archive as archive_ops
from rsvpflow.operators import changelog as changelog_ops
from rsvpflow.operators import changelog_runs
from rsvpflow.plans import changelog as changelog_plans
from rsvpflow.plans import streams as stream_plans
from rsvpflow.plans import topic as topic_plans

from helpers import diff, rows_of, same_multiset

TABLES = ["rsvp_messages", "feed_lines", "detail_archive", "response_count_log", "count_log_appends"]

CASES = [
    (changelog_plans.max_batch_id, changelog_ops.MAX_BATCH_ID_SQL, False),
    (changelog_plans.latest_batch, changelog_ops.LATEST_BATCH_SQL, False),
    (changelog_plans.split_response_counts, changelog_ops.SPLIT_RESPONSE_COUNTS_SQL, False),
    (changelog_plans.top_groups_grid, changelog_ops.TOP_GROUPS_GRID_SQL, True),
    (changelog_plans.top_groups_yes_no, changelog_ops.TOP_GROUPS_YES_NO_SQL, True),
    (changelog_plans.final_counts_from_changelog, changelog_ops.FINAL_COUNTS_SQL, False),
    (changelog_plans.changelog_distinct_rows, changelog_ops.CHANGELOG_DISTINCT_ROWS_SQL, False),
    (changelog_plans.changelog_increments, changelog_ops.CHANGELOG_INCREMENTS_SQL, False),
    (changelog_plans.changelog_gap_report, changelog_runs.CHANGELOG_GAPS_SQL, False),
    (stream_plans.changelog_repair, changelog_runs.REPAIRED_CHANGELOG_SQL, False),
    (changelog_plans.archive_response_counts, archive_ops.ARCHIVE_RESPONSE_COUNTS_SQL, False),
    (changelog_plans.archive_batch_sizes, archive_ops.ARCHIVE_BATCH_SIZES_SQL, False),
    (changelog_plans.archive_repeated_rows, archive_ops.ARCHIVE_REPEATED_ROWS_SQL, False),
    (topic_plans.partition_offset_summary, topic_plans.PARTITION_OFFSET_SUMMARY_SQL, False),
    (topic_plans.late_record_report, topic_plans.LATE_RECORD_REPORT_SQL, False),
    (topic_plans.redelivered_messages, topic_plans.REDELIVERED_MESSAGES_SQL, False),
]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, query, sql, ordered):
    folder = request.getfixturevalue(which)
    got = query(spark, folder)
    res = duck(folder).execute(sql)
    want_cols = [d[0] for d in res.description]
    want = rows_of_duck(res.fetchall())
    have = rows_of(got)
    assert got.columns == want_cols
    if ordered:
        assert have == want
    else:
        assert same_multiset(have, want), diff(have, want)


def rows_of_duck(rows):
    from helpers import norm

    return [tuple(norm(x) for x in r) for r in rows]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("block", [1, 7, 64])
def test_late_records_across_offset_blocks(spark, request, which, block):
    from rsvpflow.operators.envelope import late_records
    from rsvpflow.sources import read_topic

    folder = request.getfixturevalue(which)
    got = rows_of(late_records(read_topic(spark, folder), block=block))
    want = rows_of_duck(duck(folder).execute(topic_plans.LATE_RECORD_REPORT_SQL).fetchall())
    assert same_multiset(got, want), diff(got, want)


def test_empty_changelog(spark, scratch):
    from rsvpflow.schemas import CHANGELOG_SCHEMA

    folder = f"{scratch}/empty"
    spark.createDataFrame([], CHANGELOG_SCHEMA).write.parquet(f"{folder}/response_count_log.parquet")
    assert rows_of(changelog_plans.max_batch_id(spark, folder)) == [(None,)]
    assert changelog_plans.latest_batch(spark, folder).count() == 0
    assert changelog_plans.top_groups_grid(spark, folder).count() == 0
    assert changelog_plans.top_groups_yes_no(spark, folder).count() == 0


def test_grid_breaks_ties_by_keys(spark, scratch):
    from rsvpflow.schemas import CHANGELOG_SCHEMA

    folder = f"{scratch}/ties"
    # Made-up rows: equal counts in the newest batch, differing only in later keys or nulls.
    rows = [
        ("b", "x", None, None, None, None, "yes", 5, 2),
        ("a", "y", None, None, None, None, "yes", 5, 2),
        ("a", "x", None, None, None, None, "no", 5, 2),
        ("a", "x", None, None, None, None, "yes", 5, 2),
        (None, "x", None, None, None, None, "yes", 5, 2),
        ("a", None, None, None, None, None, "yes", 5, 2),
        ("é", "x", None, None, None, None, "yes", 5, 2),
        ("Z", "x", None, None, None, None, "yes", 5, 2),
        ("top", "x", None, None, None, None, "yes", 9, 1),
    ] + [(f"g{i:02d}", "x", None, None, None, None, "waitlist", 1, 2) for i in range(5)]
    spark.createDataFrame(rows, CHANGELOG_SCHEMA).write.parquet(f"{folder}/response_count_log.parquet")
    grid = [(r[0], r[1], r[6], r[7]) for r in rows_of(changelog_plans.top_groups_grid(spark, folder))]
    assert grid == [
        ("Z", "x", "yes", 5), ("a", "x", "no", 5), ("a", "x", "yes", 5), ("a", "y", "yes", 5),
        ("a", None, "yes", 5), ("b", "x", "yes", 5), ("é", "x", "yes", 5), (None, "x", "yes", 5),
        ("g00", "x", "waitlist", 1), ("g01", "x", "waitlist", 1),
    ]
    bars = rows_of(changelog_plans.top_groups_yes_no(spark, folder))
    assert bars[:3] == [("Z", 5, 0), ("a", 0, 5), ("a", 5, 0)] and bars[-1] == ("g01", 0, 0)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW response_count_log AS SELECT * FROM '{folder}/response_count_log.parquet/*.parquet'")
    assert rows_of_duck(con.execute(changelog_ops.TOP_GROUPS_GRID_SQL).fetchall()) == rows_of(changelog_plans.top_groups_grid(spark, folder))
