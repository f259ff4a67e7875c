"""Physical plans keep their scale properties: pruned scans, pushed filters, partial top-k."""

import contextlib
import io

from rsvpflow.operators.changelog import rank_each_batch
from rsvpflow.plans import changelog, topic
from rsvpflow.sources import read_changelog


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_topic_counts_read_only_the_payload(spark, small):
    plan = plan_of(topic.response_counts(spark, small))
    assert "ReadSchema: struct<value:binary>" in plan
    assert "partial_count" in plan


def test_newest_batch_filter_reaches_the_scan(spark, small):
    newest = changelog.max_batch_id(spark, small).first()[0]
    plan = plan_of(changelog.top_groups_grid(spark, small))
    assert f"EqualTo(batch_id,{newest})" in plan
    assert "TakeOrderedAndProject" in plan


def test_per_batch_ranking_limits_before_the_shuffle(spark, small):
    plan = plan_of(rank_each_batch(read_changelog(spark, small)))
    head = plan.split("Exchange")[1] if "Exchange" in plan else ""
    assert "WindowGroupLimit" in plan and "WindowGroupLimit" in head


def test_archive_rows_compared_by_digest(spark, small):
    plan = plan_of(changelog.archive_batch_sizes(spark, small))
    assert "sha2" in plan
