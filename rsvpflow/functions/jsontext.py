"""Validity of raw feed lines as JSON, by the rule the feed relay applies.

A line is valid when it holds exactly one JSON value, optionally surrounded by
spaces, tabs, CR or LF. ``NaN``, ``Infinity`` and ``-Infinity`` count as numbers,
repeated object keys are allowed (the last one wins), and anything after the
value makes the line invalid. Spark's own JSON readers differ on all three
points, so the check runs as an Arrow-batched pandas UDF around the standard
library decoder, which applies exactly this rule.
"""

from __future__ import annotations

import sys

import json

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType



# Python workers need not have this package installed: its task code is
# shipped with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _parse(line):
    if line is None:
        raise ValueError("null line")
    sys.set_int_max_str_digits(0)
    try:
        return json.loads(line)
    except RecursionError:
        return _with_room(line, _deep_decoder().decode, line)


def _deep_decoder():
    """The library's decoder in its Python form, whose nesting only the recursion limit bounds."""
    decoder = json.JSONDecoder()
    decoder.parse_object, decoder.parse_array = json.decoder.JSONObject, json.decoder.JSONArray
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    return decoder


def _with_room(line, function, value):
    """Call ``function`` with a recursion limit that the line's nesting cannot reach."""
    limit = sys.getrecursionlimit()
    sys.setrecursionlimit(limit + 4 * len(line))
    try:
        return function(value)
    finally:
        sys.setrecursionlimit(limit)


def _valid(line) -> bool:
    try:
        _parse(line)
        return True
    except ValueError:
        return False


def _normalized(line):
    # Non-ASCII is escaped, so a lone surrogate escape in the input still
    # gives text that encodes to UTF-8.
    try:
        value = _parse(line)
    except ValueError:
        return None
    try:
        return json.dumps(value, ensure_ascii=True)
    except RecursionError:
        return _with_room(line, lambda v: "".join(json.JSONEncoder().iterencode(v)), value)


@F.pandas_udf(BooleanType())
def _valid_udf(lines: pd.Series) -> pd.Series:
    return lines.map(_valid, na_action=None).astype(bool)


@F.pandas_udf(StringType())
def _normalized_udf(lines: pd.Series) -> pd.Series:
    return lines.map(_normalized, na_action=None)


def json_line_is_valid(line: Column) -> Column:
    """True when the line is one JSON value under the relay's rule."""
    return _valid_udf(line)


def json_normalized(line: Column) -> Column:
    """The line's JSON value re-serialised (repeated keys keep the last value),
    or null when the line is not valid."""
    return _normalized_udf(line)
