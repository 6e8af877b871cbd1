"""Constant columns over many partitions, long moving averages, and number texts as they stand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from aircast.operators.aggregates import correlation_matrix
from aircast.operators.scaling import standard_scale
from aircast.operators.windows import exp_moving_average
from aircast.sources.readings import page_rows


def test_constant_column_over_many_partitions(spark):
    df = spark.range(3000).select(F.lit("a").alias("k"), F.lit(0.1).alias("c"), F.rand(1).alias("x")).repartition(16)
    got = {(r.column_a, r.column_b): r.r for r in correlation_matrix(df, "k", ["c", "x"]).collect()}
    assert got[("c", "c")] is None and got[("c", "x")] is None and got[("x", "x")] == 1.0
    _, stats = standard_scale(df, "k", ["c"])
    assert stats.first()["_s_c"] == 1.0


@pytest.mark.parametrize("span", [7, 100])
def test_moving_average_is_the_plain_recursion(spark, span):
    values = [None, None] + [float((i * 37) % 101) for i in range(600)]
    rows = [("a", dt.date(2020, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    got = [r[-1] for r in exp_moving_average(spark.createDataFrame(rows, "k string, date date, x double"),
                                             "k", "date", ["x"], span).orderBy("date").collect()]
    want, last = [], None
    for v in values:
        last = v if last is None else last if v is None else last + 2 / (span + 1) * (v - last)
        want.append(last)
    assert got[:2] == [None, None] and got[2:] == pytest.approx(want[2:])


def test_number_texts_keep_their_zeros(spark):
    # Made-up page body with the same number written in several ways.
    data = ", ".join('{"station_number": "s", "formula": "O3", "timestamp_measured": "2024-07-01T10:00:00+00:00", '
                     f'"value": {v}}}' for v in ("10.0", "10", '"-3"', "null"))
    pages = spark.createDataFrame([(1, "s", "O3", 200, '{"data": [' + data + "]}")],
                                  "page_id long, station_code string, formula string, http_status int, body string")
    now = F.lit("2024-07-01").cast("timestamp")
    got = page_rows(pages.withColumns({"window_end": now, "fetched_at": now})).orderBy("ordinal").collect()
    assert [r.raw_text for r in got] == ["10.0", "10", json.dumps("-3"), "null"]
    assert [r.value for r in got] == [10.0, 10.0, -3.0, None]
