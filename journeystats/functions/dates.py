"""Dates stored as ``yyyyMMdd`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_yyyymmdd(col: Column | str) -> Column:
    """The date of ``yyyyMMdd`` text, or null when the text is not a real calendar date.

    The text must be exactly eight ASCII digits; the parse then rejects months
    outside 01-12 and days the month does not have (``20230230``). Malformed
    text gives null instead of failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def is_valid_yyyymmdd(col: Column | str) -> Column:
    """True when the text is a real ``yyyyMMdd`` calendar date, false otherwise (never null)."""
    return parse_yyyymmdd(col).isNotNull()
