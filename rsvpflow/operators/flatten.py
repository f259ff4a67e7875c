"""From topic records to detail rows: decode the payload, parse it, pick the leaves.

These are narrow transformations (no shuffle) that serve batch and streaming
frames alike. Callers that need only a few leaves pass ``columns`` so the JSON
parser converts just those fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.functions import decode_payload, parse_message, select_paths
from rsvpflow.schemas import DETAIL_COLUMNS, EXTRA_PATHS, leaf, pruned_message_schema

WIDE_EXTRA = [leaf(p) for p in EXTRA_PATHS]


def decode_envelope(records: DataFrame) -> DataFrame:
    """Payload text and record time; the other five envelope columns are dropped."""
    return records.select(decode_payload(F.col("value")).alias("value"), F.col("timestamp"))


def parse_envelope(records: DataFrame) -> DataFrame:
    """The parsed message as one struct column, ``message``, beside the record time."""
    return records.select(
        parse_message(decode_payload(F.col("value"))).alias("message"), F.col("timestamp")
    )


def expand_message(parsed: DataFrame) -> DataFrame:
    """The message's nine top-level fields as columns, then the record time."""
    return parsed.select("message.*", "timestamp")


def with_leaves(records: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Parse each record's payload and select the given leaves, after the kept
    envelope columns. Unparseable payloads give null leaves."""
    schema = pruned_message_schema(columns)
    msg = parse_message(decode_payload(F.col("value")), schema)
    return records.select(*[F.col(k) for k in keep or []], *select_paths(msg, columns))


def flatten_detail(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The 22-column detail row of every record (or just ``columns`` of it)."""
    return with_leaves(records, columns or DETAIL_COLUMNS)


def flatten_detail_wide(records: DataFrame, extra_keep: list[str] | None = None) -> DataFrame:
    """Detail row plus record identity, the three dropped fields and the record time."""
    schema = pruned_message_schema(DETAIL_COLUMNS + WIDE_EXTRA)
    msg = parse_message(decode_payload(F.col("value")), schema)
    return records.select(
        "partition",
        "offset",
        *select_paths(msg, DETAIL_COLUMNS + WIDE_EXTRA),
        "timestamp",
        *[F.col(c) for c in extra_keep or []],
    )


def all_detail_null(columns: list[str] = DETAIL_COLUMNS):
    """True when every listed detail column is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNull()
    return cond
