"""Response-text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def answer_count(response: Column, count: Column, answer: str) -> Column:
    """``count`` when the response is exactly ``answer`` (case and blanks matter), else 0."""
    return F.when(response == F.lit(answer), count).otherwise(F.lit(0)).cast("long")
