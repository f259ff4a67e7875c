"""Checks and conversions on text leaves and record times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign, then digits only.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# A finite decimal number: sign, digits with an optional fraction, optional exponent.
FINITE_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def whole_number(text: Column) -> Column:
    """The text as an exact integer (decimal(38,0)), or null when it is not a whole number."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("decimal(38,0)"))


def epoch_millis(text: Column) -> Column:
    """Milliseconds since 1970 that the text spells in digits only, or null; years from 10000 on are no times."""
    number = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("decimal(38,0)"))
    return F.when(number < 253_402_300_800_000, number.cast("long"))


def finite_decimal_text(text: Column) -> Column:
    """True when the text spells a finite decimal number."""
    return text.rlike(FINITE_DECIMAL)


def is_blank_line(line: Column) -> Column:
    """True when the line is empty or made only of spaces, tabs, CR or LF."""
    return line.rlike(r"^[ \t\r\n]*\z")


def interval_index(ts: Column, seconds: int) -> Column:
    """Index of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    return _floor_div(F.unix_micros(ts), seconds * 1_000_000)


def epoch_day(ts: Column) -> Column:
    """UTC calendar day of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), 86_400_000_000).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_micros(_floor_div(F.unix_micros(ts), 3_600_000_000) * F.lit(3_600_000_000))


def utc_hour_of_day(ts: Column) -> Column:
    """Hour of the UTC day (0-23) of ``ts``."""
    return F.pmod(_floor_div(F.unix_micros(ts), 3_600_000_000), F.lit(24)).cast("int")


def utc_day_of_week(ts: Column) -> Column:
    """Day of the week of ``ts`` in UTC, 1 = Sunday to 7 = Saturday."""
    return (F.pmod(_floor_div(F.unix_micros(ts), 86_400_000_000) + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def utc_monday(ts: Column) -> Column:
    """The Monday of the UTC week holding ``ts``, whatever the session time zone."""
    return F.date_sub(epoch_day(ts), F.pmod(utc_day_of_week(ts) + 5, F.lit(7)))


def _floor_div(x: Column, d: int) -> Column:
    """Floor division of a long column by a positive constant.

    Subtracting the remainder first leaves an exact multiple of ``d``, so the
    division is exact for every value below 2**53 (microseconds until year 2255).
    """
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")
