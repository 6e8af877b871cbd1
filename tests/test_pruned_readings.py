"""Jobs over a few days read only the readings around them."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from aircast.plans import live


def test_days_between_bounds_equal_those_of_all_readings(spark, small):
    first, last = dt.date(2024, 10, 21), dt.date(2024, 10, 28)
    part = live.daily_pooled(spark, small, first, last)
    whole = live.daily_pooled(spark, small).where(F.col("date").between(F.lit(first), F.lit(last)))
    rows = sorted(map(tuple, part.collect()))
    assert rows and rows == sorted(map(tuple, whole.collect()))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        part.explain("formatted")
    pushed = next(x for x in plan.getvalue().splitlines() if "PushedFilters" in x)
    assert "GreaterThanOrEqual(measured_at" in pushed and "LessThan(measured_at" in pushed
