"""Date handling for raw date texts.

Raw tables deliver dates as text. A text counts as a date only when, with
surrounding white space removed, it reads ``YYYY-MM-DD`` and names a real
calendar day; everything else (empty text, other layouts, February 30,
month 13) becomes null. Parsing never raises, whatever the session's ANSI
setting, so one bad row cannot fail a whole job.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The one accepted layout, optionally surrounded by white space.
DATE_TEXT_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2})\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_text(c: Column | str) -> Column:
    """The ``YYYY-MM-DD`` core of a text, or null when the text has another shape."""
    return F.nullif(F.regexp_extract(_col(c), DATE_TEXT_PATTERN, 1), F.lit(""))


def parse_date(c: Column | str) -> Column:
    """A strict, non-failing text-to-date conversion.

    Date and timestamp inputs are passed through as dates, so a table that
    already stores typed dates reads the same way.
    """
    return date_text(c).try_cast(T.DateType())


def to_date_column(c: Column | str, stored: T.DataType) -> Column:
    """Turn a stored date column of any accepted type into a ``DATE``."""
    col = _col(c)
    if isinstance(stored, T.DateType):
        return col
    if isinstance(stored, (T.TimestampType, T.TimestampNTZType)):
        return col.cast(T.DateType())
    return parse_date(col)


def is_padded_date(c: Column | str) -> Column:
    """True for a valid date text that carries surrounding white space."""
    col = _col(c)
    return parse_date(col).isNotNull() & (date_text(col) != col)


def days_between(end: Column | str, start: Column | str) -> Column:
    """Whole calendar days from ``start`` to ``end``; negative when end comes first."""
    return F.datediff(_col(end), _col(start))


def month_start(d: Column | str) -> Column:
    """The first day of a date's month; null for a null date.

    Grouping on this date (stored as an integer) and turning it into a label
    after aggregation formats text once per group instead of once per row.
    """
    return F.trunc(_col(d), "MM")


def month_label(d: Column | str) -> Column:
    """The calendar month of a date as ``YYYY-MM`` text; null for a null date."""
    return F.date_format(_col(d), "yyyy-MM")
