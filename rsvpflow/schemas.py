"""Schemas, column lists and key sets of the RSVP event stream.

Every payload leaf is read as a string: ids, coordinates, guest counts and epoch
times keep the text the JSON parser made of them, so no cast can fail on dirty
input and keys compare as exact text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


# Columns of a topic record as a Kafka source delivers them.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

TOPIC_STRUCT = StructType(_strings("urlkey", "topic_name"))

# The RSVP message: nine top-level fields and 26 string leaves, in feed order.
MESSAGE_SCHEMA = StructType(
    [
        StructField("venue", StructType(_strings("venue_name", "lon", "lat", "venue_id")), True),
        *_strings("visibility", "response", "guests"),
        StructField("member", StructType(_strings("member_id", "photo", "member_name")), True),
        *_strings("rsvp_id", "mtime"),
        StructField("event", StructType(_strings("event_name", "event_id", "time", "event_url")), True),
        StructField(
            "group",
            StructType(
                [
                    StructField("group_topics", ArrayType(TOPIC_STRUCT, True), True),
                    *_strings(
                        "group_city",
                        "group_country",
                        "group_id",
                        "group_name",
                        "group_lon",
                        "group_urlname",
                        "group_state",
                        "group_lat",
                    ),
                ]
            ),
            True,
        ),
    ]
)

# The 22 paths of a detail row, in output order; each column is named after its leaf.
DETAIL_PATHS = [
    "group.group_name",
    "group.group_country",
    "group.group_state",
    "group.group_city",
    "group.group_lat",
    "group.group_lon",
    "group.group_id",
    "group.group_topics",
    "member.member_name",
    "response",
    "guests",
    "venue.venue_name",
    "venue.lon",
    "venue.lat",
    "venue.venue_id",
    "visibility",
    "member.member_id",
    "member.photo",
    "event.event_name",
    "event.event_id",
    "event.time",
    "event.event_url",
]

# Fields the detail row drops but the wide row keeps.
EXTRA_PATHS = ["rsvp_id", "mtime", "group.group_urlname"]


def leaf(path: str) -> str:
    return path.rsplit(".", 1)[-1]


DETAIL_COLUMNS = [leaf(p) for p in DETAIL_PATHS]
PATH_OF = {leaf(p): p for p in DETAIL_PATHS + EXTRA_PATHS}

# Keys of the running count: the group's name and place, then the response.
GROUP_KEYS = ["group_name", "group_country", "group_state", "group_city", "group_lat", "group_lon"]
COUNT_KEYS = GROUP_KEYS + ["response"]

CHANGELOG_SCHEMA = StructType(
    [
        *_strings(*COUNT_KEYS),
        StructField("response_count", LongType(), True),
        StructField("batch_id", LongType(), True),
    ]
)

# A changelog that also records which append wrote each row.
APPENDS_SCHEMA = StructType([StructField("append_id", LongType(), True), *CHANGELOG_SCHEMA.fields])

DETAIL_SCHEMA = StructType(
    [
        StructField(c, ArrayType(TOPIC_STRUCT, True) if c == "group_topics" else StringType(), True)
        for c in DETAIL_COLUMNS
    ]
)

ARCHIVE_SCHEMA = StructType(DETAIL_SCHEMA.fields + [StructField("batch_id", LongType(), True)])

FEED_SCHEMA = StructType(
    [StructField("line_id", LongType(), True), StructField("value", StringType(), True)]
)


def pruned_message_schema(columns: list[str]) -> StructType:
    """The message schema cut down to the leaves behind ``columns``.

    The JSON parser keeps partial results field by field, so parsing with a
    pruned schema yields the same leaf values as the full schema while skipping
    the conversion of every other field.
    """
    wanted = {PATH_OF[c] for c in columns}
    fields = []
    for f in MESSAGE_SCHEMA.fields:
        if isinstance(f.dataType, StructType):
            sub = [s for s in f.dataType.fields if f"{f.name}.{s.name}" in wanted]
            if sub:
                fields.append(StructField(f.name, StructType(sub), True))
        elif f.name in wanted:
            fields.append(f)
    return StructType(fields)
