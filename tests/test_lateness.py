"""The lateness profile on made-up readings."""

from __future__ import annotations

from aircast.operators import aggregates


def test_tasks_group_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "TASK_ROWS", 10)
    readings = spark.range(400).selectExpr(
        "id AS reading_id", "'RGX' AS area_code", "'AQ1' AS station_code", "'NO2' AS formula",
        "timestamp_seconds(3600 * (id div 2)) AS measured_at", "timestamp_seconds(3600 * (id div 2) + 7200 * (id % 2)) AS received_at")
    profile = aggregates.lateness_profile(readings)
    assert ", 40)" in profile._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1].split("\n")[0] + ")"
    row = profile.first()
    assert (row.n_rows, row.n_late_1h, row.n_late_1d, row.max_lateness_s, row.n_redelivered) == (400, 200, 0, 7200, 200)
