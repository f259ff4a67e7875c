"""Column functions: payload decoding, JSON parsing and validation, text checks."""

from rsvpflow.functions.payload import decode_payload, parse_message, select_paths
from rsvpflow.functions.jsontext import json_line_is_valid, json_normalized
from rsvpflow.functions.text import (
    epoch_day,
    epoch_millis,
    finite_decimal_text,
    interval_index,
    is_blank_line,
    utc_day_of_week,
    utc_hour_of_day,
    utc_hour_start,
    utc_monday,
    whole_number,
)
from rsvpflow.functions.responses import answer_count

__all__ = [
    "answer_count",
    "decode_payload",
    "epoch_day",
    "epoch_millis",
    "finite_decimal_text",
    "interval_index",
    "is_blank_line",
    "json_line_is_valid",
    "json_normalized",
    "parse_message",
    "select_paths",
    "utc_day_of_week",
    "utc_hour_of_day",
    "utc_hour_start",
    "utc_monday",
    "whole_number",
]
