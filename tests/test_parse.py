"""Text-to-value rules on small made-up values, edge cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitlane.functions import parse as P


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_integers_take_sign_and_digits_only(spark):
    values = ["7", " 7 ", "+5", "-3", "007", "1.0", "12,5", "abc", "", "\\N", None, "99999999999", "\t7"]
    assert _one(spark, values, P.to_int) == [7, 7, 5, -3, 7, None, None, None, None, None, None, None, None]


def test_decimals_take_plain_decimal_text(spark):
    values = ["12.5", " 0.5 ", "12,5", "1e3", "7", ".5", "NaN", "\\N", None]
    assert _one(spark, values, P.to_double) == [12.5, 0.5, None, None, 7.0, 0.5, None, None, None]


def test_dates_take_iso_layout_only(spark):
    values = ["2024-03-01", "01/03/2024", "2024-02-30", "\\N", "", None, "2024-3-1"]
    assert _one(spark, values, P.to_date) == [dt.date(2024, 3, 1), None, None, None, None, None, None]


def test_missing_text_is_null_and_present_text_is_kept(spark):
    values = ["\\N", "", "   ", None, " Monaco ", "N"]
    assert _one(spark, values, P.text) == [None, None, None, None, " Monaco ", "N"]


def test_full_name_trims_parts_and_needs_both(spark):
    df = spark.createDataFrame(
        [(" Ana ", "Lima "), ("Bo", "\\N"), (None, "X"), ("Zoë", "Øster")], "f string, s string"
    )
    got = [r[0] for r in df.select(P.full_name("f", "s")).collect()]
    assert got == ["Ana Lima", None, None, "Zoë Øster"]


def test_lap_time_text_to_milliseconds(spark):
    values = ["1:23.456", "0:59.001", "12:00.000", "1:23.45", "83.456", "\\N", None]
    assert _one(spark, values, P.lap_time_ms) == [83456, 59001, 720000, None, None, None, None]


def test_time_of_day_layout(spark):
    values = ["14:05:09", "14:05", "25:13.5", None]
    assert _one(spark, values, P.time_of_day) == ["14:05:09", None, None, None]
