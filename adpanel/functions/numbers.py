"""Numeric parsing, rounding and display helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpanel.functions._cols import as_col
from adpanel.functions.text import trim_blanks

# A plain decimal number: optional sign, digits, optional fraction.  Text such
# as 'n/a', '<5' or '1,234.5' does not qualify and parses to null.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def is_plain_number(c) -> Column:
    return trim_blanks(c).rlike(PLAIN_NUMBER)


def parse_plain_number(c) -> Column:
    """Double from text that is a plain decimal number, else null."""
    t = trim_blanks(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def finite_or_null(c) -> Column:
    """NaN and infinities become null, matching how missing values are treated."""
    c = as_col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def round_half_even(c, scale: int = 0) -> Column:
    """Round half to even (banker's rounding), never half up."""
    return F.bround(as_col(c), scale)


def sum_nulls_as_zero(cols) -> Column:
    """Row sum where a null counts as 0, so an all-null set sums to 0."""
    total = None
    for c in cols:
        term = F.coalesce(as_col(c), F.lit(0.0))
        total = term if total is None else total + term
    return total


def thousands(c) -> Column:
    """Whole number text with ',' thousands separators (``1234`` -> ``1,234``)."""
    return F.format_number(as_col(c).cast("long"), 0)


def number_text(c) -> Column:
    """A number as text, without a trailing '.0' when it is whole."""
    c = as_col(c)
    return F.when(c == F.floor(c), c.cast("long").cast("string")).otherwise(c.cast("string"))
