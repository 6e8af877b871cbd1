"""Property tests: column expressions against plain-Python versions on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aircast.functions import scalars as S

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
FIRST_NUMBER = re.compile(r"[-+]?([0-9]+(\.[0-9]+)?|\.[0-9]+)")

cell_text = st.one_of(
    st.from_regex(r"\A *[+-]?[0-9]{1,4}(\.[0-9]{0,3})? *\Z"),
    st.sampled_from(["", " ", "NaN", "n/a", "x", "1e3", "-", ".", "+.5", "1.2.3", "--1"]),
    st.text(alphabet="0123456789.-+ aeNn/", max_size=6),
)


def python_number(text):
    t = text.strip(" ")
    return float(t) if DECIMAL.fullmatch(t) else None


def python_first_number(text):
    m = FIRST_NUMBER.search(text)
    return float(m.group(0)) if m else None


@settings(max_examples=15, deadline=None)
@given(st.lists(cell_text, min_size=1, max_size=40))
def test_to_number_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(S.to_number(F.col("t")).alias("v")).collect()]
    assert got == [python_number(t) for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.-+:\"value ", max_size=12), min_size=1, max_size=40))
def test_extract_number_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(S.extract_number(F.col("t")).alias("v")).collect()]
    assert got == [python_first_number(t) for t in texts]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 1, 1)),
                          st.booleans(), st.sampled_from(["+01:00", "+00:00", "-05:00", "Z"])),
                min_size=1, max_size=30))
def test_export_time_keeps_wall_clock(spark, stamps):
    texts, want = [], []
    for ts, compact, offset in stamps:
        ts = ts.replace(second=0 if compact else ts.second, microsecond=0)
        texts.append(ts.strftime("%Y%m%d %H:%M") if compact else ts.strftime("%Y-%m-%dT%H:%M:%S") + offset)
        want.append(ts)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(S.parse_export_time(F.col("t")).alias("v")).collect()]
    assert got == want
