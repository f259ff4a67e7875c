"""Decoding topic payloads and parsing them against the fixed message schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rsvpflow.schemas import MESSAGE_SCHEMA, PATH_OF


def decode_payload(value: Column) -> Column:
    """Binary payload to text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_message(text: Column, schema: StructType = MESSAGE_SCHEMA) -> Column:
    """Permissive JSON parse: malformed text gives nulls, unknown fields are
    ignored, names are case-sensitive and numbers keep their text."""
    return F.from_json(text, schema)


def select_paths(message: Column, columns: list[str]) -> list[Column]:
    """Leaf columns of a parsed message, each named after its leaf."""
    out = []
    for name in columns:
        c = message
        for part in PATH_OF[name].split("."):
            c = c.getField(part)
        out.append(c.alias(name))
    return out
