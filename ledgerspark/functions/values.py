"""Typed conversions of header and line-item text.

All conversions return null for text that does not fit instead of raising,
so they are safe with ANSI mode on and never fail a job on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,6)"

# A decimal number: optional sign, digits, optional fraction, optional exponent.
_DECIMAL_REGEX = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# An integer: optional sign and decimal digits.
_INTEGER_REGEX = r"^[+-]?[0-9]+\z"
# A calendar date written exactly as yyyy-MM-dd.
_ISO_DATE_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_amount(text: str | Column) -> Column:
    """``decimal(38,6)`` of a number written as text, rounded half up to six
    places; null for non-numbers (``N/A``, empty, null) and out-of-range values."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_DECIMAL_REGEX), t.try_cast(AMOUNT_TYPE))


def to_int(text: str | Column) -> Column:
    """Integer of text that is an optional sign and decimal digits within int range."""
    t = _col(text)
    return F.when(t.rlike(_INTEGER_REGEX), t.try_cast("int"))


def to_long(text: str | Column) -> Column:
    t = _col(text)
    return F.when(t.rlike(_INTEGER_REGEX), t.try_cast("bigint"))


def report_year(text: str | Column) -> Column:
    """Header year as an integer: ``2020`` and ``' 2020 '`` give 2020,
    ``'2020.0'`` and ``'FY20'`` give null."""
    return to_int(F.trim(_col(text)))


def report_date(text: str | Column) -> Column:
    """A date written exactly ``yyyy-MM-dd`` that exists in the calendar, else null."""
    t = _col(text)
    return F.when(t.rlike(_ISO_DATE_REGEX), F.try_to_date(t, "yyyy-MM-dd"))
