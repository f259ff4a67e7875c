"""Building small topic folders for stream tests: one Parquet file per micro-batch."""

import datetime
import json
import os

from rsvpflow.schemas import CHANGELOG_SCHEMA, ENVELOPE_SCHEMA

T0 = datetime.datetime(2026, 3, 2, 12, 0, 0)


def message(group=None, response=None, **extra):
    """A made-up RSVP message for tests; fields left out are absent from the JSON."""
    msg = dict(extra)
    if group is not None:
        msg["group"] = {"group_name": group}
    if response is not None:
        msg["response"] = response
    return json.dumps(msg)


def envelope_rows(payloads, partition=0, start_offset=0, start=T0, step=datetime.timedelta(seconds=1)):
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8"))
        rows.append((None, value, "rsvps", partition, start_offset + i, start + i * step, 0))
    return rows


def add_batch(spark, folder, table, rows, seq, schema=ENVELOPE_SCHEMA):
    """Append one file to ``folder/<table>.parquet`` and date it ``seq`` minutes
    after the previous ones, so a file stream reads batches in order."""
    path = os.path.join(folder, f"{table}.parquet")
    tmp = os.path.join(folder, f"_tmp{seq}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    os.makedirs(path, exist_ok=True)
    (src,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
    dst = os.path.join(path, f"batch-{seq:05d}.parquet")
    os.replace(os.path.join(tmp, src), dst)
    t = 1_700_000_000 + 60 * seq
    os.utime(dst, (t, t))


def add_topic_batch(spark, folder, payloads, seq, **kw):
    add_batch(spark, folder, "rsvp_messages", envelope_rows(payloads, **kw), seq)


def add_changelog_batch(spark, folder, rows, seq):
    add_batch(spark, folder, "response_count_log", rows, seq, CHANGELOG_SCHEMA)
