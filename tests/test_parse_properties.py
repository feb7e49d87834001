"""Parsing rules checked on generated texts against a plain-Python statement of each rule."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitlane.functions import parse as P

PIECES = ["0", "1", "7", "9", "12", "+", "-", ".", ",", " ", "a", "e", "\\N", "2024-02-29", "2023-02-29",
          "01/03/2024", "99999999999", ""]
texts = st.lists(st.sampled_from(PIECES), min_size=0, max_size=4).map("".join)
values = st.lists(st.one_of(st.none(), texts), min_size=1, max_size=40)


def missing(s):
    return s is None or s.strip(" ") in ("", "\\N")


def int_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def decimal_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    return float(t)


def date_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_parsing_agrees_with_the_rules(spark, batch):
    df = spark.createDataFrame([(v,) for v in batch], "s string")
    rows = df.select(
        "s", P.to_int("s").alias("i"), P.to_double("s").alias("d"), P.to_date("s").alias("t"),
        P.text("s").alias("x"),
    ).collect()
    for r in rows:
        assert r.i == int_rule(r.s), r.s
        assert r.d == decimal_rule(r.s), r.s
        assert r.t == date_rule(r.s), r.s
        assert r.x == (None if missing(r.s) else r.s), r.s
