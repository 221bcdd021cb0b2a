"""Merging arrived releases: keep-later rule, order independence, restarts."""

import datetime as dt
import os

from adpanel.schema import SCHEMAS

DDL = SCHEMAS["facility_reports"]
D = dt.date(2025, 11, 24)
T0 = dt.datetime(2025, 11, 25, 8, 0)
T1 = dt.datetime(2026, 1, 3, 17, 45)


def _line(src, idx, name, city, loaded, level_a, date=D):
    return (src, idx, date, loaded, name, None, city, "CA", None, None, None, None, level_a) + (None,) * 13


def _frame(spark, rows):
    return spark.createDataFrame(rows, DDL)


def _workbook(name, date_text, value):
    """A made-up workbook with one facility line."""
    header = ["Name", "Address", "City", "State", "Zip", "AOR", "Type Detailed", "FY26 ALOS", "Level A"]
    return [
        (name, 0, "Facilities FY26", 0, [f"Data current as of {date_text}"] + [""] * 8),
        (name, 0, "Facilities FY26", 1, header),
        (name, 0, "Facilities FY26", 2, ["A JAIL", "1 ST", "X", "CA", "1", "R", "IGSA", "10", value]),
    ]


def test_every_identity_is_counted(spark, data_root):
    from adpanel.plans import series_queries

    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        counts = series_queries.identity_counts(spark, folder).agg({"row_count": "sum"}).first()[0]
        assert counts == spark.read.parquet(f"{folder}/facility_reports.parquet").count()
