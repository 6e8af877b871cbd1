"""Readings, forecast and weather-archive jobs against hand-written DuckDB SQL."""

from __future__ import annotations

import os

import pytest

from aircast.plans import archive, live, monitoring, panel, serving
from tests.helpers import compare_with_sql

CASES = [
    (live.readings_latest, live.READINGS_LATEST_SQL),
    (live.daily_pooled, live.DAILY_POOLED_SQL),
    (live.daily_status, live.THRESHOLD_STATUS_SQL),
    (live.daily_band, live.SEVERITY_BAND_SQL),
    (live.exceedance_days, live.LIMIT_EXCEEDANCE_SQL),
    (live.hour_coverage, live.STATION_HOUR_COVERAGE_SQL),
    (live.lateness, live.LATENESS_PROFILE_SQL),
    (monitoring.forecast_history, monitoring.FORECAST_BATCH_REPLACE_SQL),
    (monitoring.forecast_vs_actual, monitoring.FORECAST_VS_ACTUAL_SQL),
    (monitoring.actuals_with_forecast, monitoring.ACTUALS_WITH_FORECAST_SQL),
    (monitoring.select_forecasts, monitoring.FORECAST_SELECTION_SQL),
    (monitoring.timeline, monitoring.FORECAST_TIMELINE_SQL),
    (monitoring.horizon_metrics, monitoring.HORIZON_METRICS_SQL),
    (monitoring.live_accuracy, monitoring.LIVE_ACCURACY_SQL),
    (monitoring.live_accuracy_summary, monitoring.LIVE_ACCURACY_SUMMARY_SQL),
    (monitoring.overall_metrics, monitoring.OVERALL_METRICS_SQL),
    (archive.weather_clean, archive.WEATHER_ARCHIVE_CLEAN_SQL),
    (live.page_values, live.MEASUREMENT_PAGE_ROWS_SQL),
    (live.page_daily, live.PAGE_WINDOW_MEAN_SQL),
    (live.weather_rows, live.WEATHER_RESPONSE_ROWS_SQL),
    (live.feed_weather, live.WEATHER_FEED_UPSERT_SQL),
    (live.feed_units_truncate, live.FEED_UNITS_TRUNCATE_SQL),
    (live.feed_units_round, live.FEED_UNITS_ROUND_SQL),
    (live.pending_dates, live.PENDING_LOAD_DATES_SQL),
    (serving.recent_week, live.RECENT_WEEK_PANEL_SQL),
    (panel.compact_dates, archive.PARSE_COMPACT_DATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    compare_with_sql(job(spark, root), root, sql)
