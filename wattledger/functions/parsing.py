"""Strict parsers and formatters for the date and time strings in the input data.

Spark's casts accept far more than the source formats (trailing text, whitespace, a bare year), so
each parser validates the exact format first. Malformed strings and nonexistent dates parse to
null; callers distinguish them from missing values by checking the original string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_format, lit, try_to_date, when

US_DATE_FORMAT = "M/d/yyyy"
SNAPSHOT_LABEL_FORMAT = "MM_dd_yyyy"

_YEAR = r"(?!0000)\d{4}"
_US_DATE = rf"\d\d?/\d\d?/{_YEAR}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET = r"(?:Z|[+-]\d\d:?\d\d)"
_DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)"


def parse_date(text: Column) -> Column:
    """Parse a date in ``M/d/yyyy`` or ``yyyy-MM-dd`` format."""
    return when(_full_match(text, _US_DATE), try_to_date(text, US_DATE_FORMAT)).when(
        _full_match(text, _ISO_DATE), text.try_cast("date")
    )


def parse_local_time(text: Column) -> Column:
    """Parse a wall-clock timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return when(
        _full_match(text, f"{_ISO_DATE} {_TIME}"), text.try_cast("timestamp_ntz")
    )


def parse_instant(text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss.SSS`` timestamp that ends in ``Z`` or a UTC offset."""
    pattern = rf"{_ISO_DATE}T{_TIME}\.\d{{3}}{_OFFSET}"
    return when(_full_match(text, pattern), text.try_cast("timestamp"))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal with an optional sign, rounding half up to six places."""
    return when(_full_match(text, _DECIMAL), text.try_cast("decimal(18,6)"))


def format_local_time(local_time: Column) -> Column:
    """Format a local timestamp as ``yyyy-MM-dd HH:mm:ss``.

    Unlike ``date_format``, the cast bypasses the session time zone.
    """
    return local_time.cast("string").substr(1, 19)


def snapshot_label(day: Column | str) -> Column:
    """Format a date as a model snapshot label, e.g. ``12_16_2022``."""
    return date_format(day, SNAPSHOT_LABEL_FORMAT)


def composite_key(trade_date: Column | str, strip: Column | str) -> Column:
    """The text key of a curve row, such as ``1/5/2024-2/1/2024``; null if either date is."""
    return concat(
        date_format(trade_date, US_DATE_FORMAT),
        lit("-"),
        date_format(strip, US_DATE_FORMAT),
    )


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
