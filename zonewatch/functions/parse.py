"""Lenient parsing of report days and numbers, per value (no per-column guess)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import END_JUNK, worked_out_once

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# A plain decimal count: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A general decimal number, exponent allowed (attribute files).
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_report_day(c: Column) -> Column:
    """Report day from text: drop every bracket, quote and blank, then
    ``yyyy-MM-dd``, else day-first ``d/M/yyyy``.  Impossible days and any
    other text give NULL."""
    def day(s: Column, other: Column) -> Column:
        month = F.substring_index(F.substring_index(s, "/", 2), "/", -1)
        turned = F.concat(F.substring_index(s, "/", -1), F.lit("-"), month, F.lit("-"), F.substring_index(s, "/", 1))
        return F.when(s.rlike(DAY_FIRST), turned.try_cast("date")).when(s.rlike(ISO_DAY), s.try_cast("date")).otherwise(other)

    # Most texts are a day as they stand.
    return day(c, worked_out_once(F.regexp_replace(c, END_JUNK, ""), lambda s: day(s, F.lit(None))))


def parse_count(c: Column) -> Column:
    """Count text to DOUBLE: a trimmed plain decimal number, else NULL
    (``ND``, ``N/D``, ``NULL``, blanks, ``17-`` and words never become 0)."""
    s = F.trim(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def parse_number(c: Column) -> Column:
    """Attribute value to DOUBLE: brackets, quotes and blanks trimmed from the
    ends, then any decimal number; other text gives NULL."""
    s = F.regexp_replace(c, rf"^{END_JUNK}+|{END_JUNK}+$", "")
    return F.when(s.rlike(DECIMAL), s.try_cast("double"))


def parse_decimal(c: Column) -> Column:
    """Trimmed decimal number (exponent allowed) to DOUBLE, else NULL."""
    s = F.trim(c)
    return F.when(s.rlike(DECIMAL), s.try_cast("double"))
