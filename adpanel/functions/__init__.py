"""Scalar ``Column`` functions: text keys, fiscal calendar, numbers."""

from adpanel.functions.calendar import fiscal_day, fiscal_label, fiscal_start, iso_date
from adpanel.functions.numbers import (
    finite_or_null,
    parse_plain_number,
    round_half_even,
    sum_nulls_as_zero,
)
from adpanel.functions.text import (
    blank_to_null,
    clean_title,
    key_upper,
    slug_filename,
    title_case,
    trim_blanks,
)

__all__ = [
    "blank_to_null",
    "clean_title",
    "finite_or_null",
    "fiscal_day",
    "fiscal_label",
    "fiscal_start",
    "iso_date",
    "key_upper",
    "parse_plain_number",
    "round_half_even",
    "slug_filename",
    "sum_nulls_as_zero",
    "title_case",
    "trim_blanks",
]
