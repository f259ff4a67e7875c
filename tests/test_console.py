"""The console sink prints each micro-batch's changed counts with cells untruncated."""

import os
import subprocess
import sys
import tempfile
import textwrap

LONG_NAME = "A group name made up for the test that is much longer than twenty characters"

SCRIPT = textwrap.dedent(
    f"""
    import json, os, sys, tempfile
    sys.path.insert(0, {os.path.dirname(os.path.dirname(os.path.abspath(__file__)))!r})
    sys.path.insert(0, {os.path.dirname(os.path.abspath(__file__))!r})
    from rsvpflow.session import build_session
    from rsvpflow.sources import stream_topic
    from rsvpflow.streaming.counts import start_console
    from rsvpflow.streaming.runner import DRAIN_TRIGGER, await_all
    from streams import add_topic_batch, message
    base = tempfile.mkdtemp()
    spark = build_session(master="local[2]", shuffle_partitions=2, extra_conf={{"spark.checkpoint.dir": base}})
    add_topic_batch(spark, base + "/topic", [message({LONG_NAME!r}, "yes")] * 2, 0)
    await_all([start_console(stream_topic(spark, base + "/topic"), base + "/ck", DRAIN_TRIGGER)])
    spark.stop()
    """
)


def test_console_prints_untruncated_counts():
    with tempfile.TemporaryDirectory() as d:
        path = os.path.join(d, "run.py")
        with open(path, "w") as f:
            f.write(SCRIPT)
        out = subprocess.run([sys.executable, path], capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "Batch: 0" in out.stdout
    assert LONG_NAME in out.stdout
