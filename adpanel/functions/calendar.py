"""Fiscal calendar arithmetic.

The statistics are fiscal-year-to-date averages and the fiscal year starts on
1 October, so every release date maps to a fiscal start, a 1-based fiscal day
and a short label such as ``FY25``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpanel.functions._cols import as_col

# Months from the fiscal year start (1 October) to the next calendar year start.
FISCAL_SHIFT_MONTHS = 3


def fiscal_start(d) -> Column:
    """The latest 1 October on or before the date."""
    shifted = F.add_months(as_col(d), FISCAL_SHIFT_MONTHS)
    return F.add_months(F.trunc(shifted, "year"), -FISCAL_SHIFT_MONTHS)


def fiscal_day(d) -> Column:
    """Days since the fiscal start plus one: 1 October is day 1."""
    return (F.datediff(as_col(d), fiscal_start(d)) + 1).cast("int")


def fiscal_label(d) -> Column:
    """``FY`` and the year in which the fiscal year ends minus 2000, unpadded."""
    ending_year = F.year(F.add_months(as_col(d), FISCAL_SHIFT_MONTHS)) - 2000
    return F.concat(F.lit("FY"), ending_year.cast("string"))


def iso_date(d) -> Column:
    """``yyyy-MM-dd`` text of a date."""
    return F.date_format(as_col(d), "yyyy-MM-dd")


def days_between_seconds(later_ts, date_col) -> Column:
    """Whole days (rounded down) from midnight UTC of ``date_col`` to the
    timestamp ``later_ts``, independent of the session time zone."""
    secs = F.unix_seconds(as_col(later_ts)) - F.unix_date(as_col(date_col)).cast("long") * 86400
    return F.floor(secs / 86400).cast("int")
