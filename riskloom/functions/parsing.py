"""Parsing of text columns that arrive as CSV-style strings.

Times and dates are parsed from fixed layouts by position and built with
``try_make_timestamp_ntz``, so the result never depends on the session time
zone (no daylight-saving gaps) and impossible dates become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time layouts accepted in transaction logs:
#   yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss, yyyy/MM/dd HH:mm:ss
TIME_TEXT_PATTERN = r"^(\d{4}-\d{2}-\d{2}[ T]|\d{4}/\d{2}/\d{2} )\d{2}:\d{2}:\d{2}\z"

# Date layouts accepted in application and customer tables:
#   yyyy-MM-dd, yyyy/MM/dd, yyyy-MM-dd HH:mm:ss
DATE_TEXT_PATTERN = r"^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\z"

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"

# Direction codes, compared after upper-casing without trimming.
DEBIT_CODES = ("D", "DEBIT", "借", "1")
CREDIT_CODES = ("C", "CREDIT", "贷", "0", "2")


def _part(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def _build(text: Column, with_time: Column) -> Column:
    zero = F.lit(0)
    hour = F.when(with_time, _part(text, 12, 2)).otherwise(zero)
    minute = F.when(with_time, _part(text, 15, 2)).otherwise(zero)
    second = F.when(with_time, _part(text, 18, 2)).otherwise(zero)
    year = _part(text, 1, 4)
    ok = (year >= 1) & (second < 60)
    built = F.try_make_timestamp_ntz(year, _part(text, 6, 2), _part(text, 9, 2), hour, minute, second)
    return F.when(ok, built)


def parse_time_text(col: Column | str) -> Column:
    """Parse transaction time text; null for nulls, other layouts or impossible times."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.rlike(TIME_TEXT_PATTERN), _build(text, F.lit(True))).cast("timestamp_ntz")


def parse_date_text(col: Column | str, trim: bool = False) -> Column:
    """Parse application date text (midnight when no time is given)."""
    text = F.col(col) if isinstance(col, str) else col
    if trim:
        text = F.trim(text)
    return F.when(text.rlike(DATE_TEXT_PATTERN), _build(text, F.length(text) > 10)).cast("timestamp_ntz")


def is_decimal_text(col: Column | str, trim: bool = True) -> Column:
    """True when the text (trimmed by default) is a plain decimal number."""
    text = F.col(col) if isinstance(col, str) else col
    if trim:
        text = F.trim(text)
    return text.rlike(DECIMAL_TEXT_PATTERN)


def parse_decimal_text(col: Column | str) -> Column:
    """Trimmed decimal text as DOUBLE, else null (``10+``, ``unknown``, empty)."""
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double"))


def debit_flag(col: Column | str) -> Column:
    """Upper-cased, untrimmed direction text is a debit code; false for null."""
    text = F.upper(F.col(col) if isinstance(col, str) else col)
    return F.coalesce(text.isin(*DEBIT_CODES), F.lit(False))


def credit_flag(col: Column | str) -> Column:
    """Upper-cased, untrimmed direction text is a credit code; false for null."""
    text = F.upper(F.col(col) if isinstance(col, str) else col)
    return F.coalesce(text.isin(*CREDIT_CODES), F.lit(False))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp, independent of the session time zone.

    ``timestamp_diff`` and ``unix_micros`` interpret timestamps without time
    zone in the session zone, so a difference across a daylight-saving change
    would gain or lose an hour; this works on the wall clock alone.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    day = F.unix_date(F.to_date(t)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), t)
    return (day * 86_400_000_000 + F.hour(t).cast("long") * 3_600_000_000 + F.minute(t).cast("long") * 60_000_000
            + (seconds * 1_000_000).cast("long"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds on the wall clock."""
    return epoch_micros(end) - epoch_micros(start)
