"""Scalar functions: title case, keys, fiscal calendar, rounding, file names."""

import datetime as dt

from pyspark.sql import functions as F

from adpanel.functions import (
    clean_title,
    fiscal_day,
    fiscal_label,
    fiscal_start,
    key_upper,
    round_half_even,
    slug_filename,
)
from adpanel.functions.numbers import number_text, parse_plain_number, thousands


def _one(spark, col, values, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(col).collect()]


def test_title_case_word_starts(spark):
    got = _one(spark, clean_title("s"), ["NORTH-SIDE (ABC) ANNEX", "EAST/WEST  annex\t", "o'BRIEN", None, ""])
    assert got == ["North-Side (Abc) Annex", "East/West  Annex", "O'brien", None, ""]


def test_key_upper_trims_tabs(spark):
    assert _one(spark, key_upper("s"), ["\tAb c \r\n"]) == ["AB C"]


def test_fiscal_calendar_examples(spark):
    dates = [dt.date(2024, 9, 30), dt.date(2024, 10, 1), dt.date(2025, 9, 30)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    rows = df.select(fiscal_start("d"), fiscal_day("d"), fiscal_label("d")).collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2023, 10, 1), 366, "FY24"),
        (dt.date(2024, 10, 1), 1, "FY25"),
        (dt.date(2024, 10, 1), 365, "FY25"),
    ]


def test_round_half_even(spark):
    got = _one(spark, round_half_even("x", 0), [2.5, 3.5, 0.4], "x double")
    assert got == [2.0, 4.0, 0.0]
    assert _one(spark, round_half_even("x", -2), [250.0, 251.0, 350.0], "x double") == [200.0, 300.0, 400.0]


def test_slug_filename(spark):
    assert _one(spark, slug_filename("s"), ["East/West Annex"]) == ["EAST-WEST_ANNEX.html"]


def test_plain_number_parsing(spark):
    got = _one(spark, parse_plain_number("s"), [" 12.5 ", "n/a", "<5", "1,234.5", "", "7", "-3"])
    assert got == [12.5, None, None, None, None, 7.0, -3.0]


def test_display_numbers(spark):
    assert _one(spark, thousands("x"), [1234.0, 100.0], "x double") == ["1,234", "100"]
    assert _one(spark, number_text("x"), [100.0, 12.5, None], "x double") == ["100", "12.5", None]
