"""Forecasts of heating requests: no look ahead, defined on odd days, better than the mean."""

import datetime as dt
import os

import pytest

from civicflow.operators import weather
from civicflow.plans import jobs

COLUMNS = "date date, temperature_2m_mean double, complaint_count bigint"


def forecast(spark, days):
    rows = [(dt.date(2026, 1, 1) + dt.timedelta(n), t, c) for n, (t, c) in enumerate(days)]
    return [r.expected_count for r in weather.heat_volume_forecast(spark.createDataFrame(rows, COLUMNS), "2026-01-01")
            .orderBy("date").collect()]


def test_forecast_follows_the_line_of_earlier_days(spark):
    days = [(5.0, 10), (5.0, 20), (None, 99), (3.0, 19), (1.0, 0), (50.0, 0)]
    found = forecast(spark, days)
    assert found[:3] == [0.0, 10.0, None] and found[3] == pytest.approx(43.0)
    assert found[4] == pytest.approx(23.0) and all(x is None or x >= 0 for x in found)
    # A day's own count and later days change nothing.
    assert forecast(spark, [*days[:4], (1.0, 500), (9.0, 500)])[:5] == found[:5]


def test_forecast_beats_the_mean_of_earlier_days(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    days = jobs.daily_volume_vs_weather(spark, data_dir).orderBy("date").collect()
    counts = {r.date: r.complaint_count for r in days}
    ours = plain = 0
    for row in jobs.heat_volume_forecast(spark, data_dir).where("expected_count is not null").collect():
        earlier = [count for date, count in counts.items() if date < row.date]
        ours += abs(row.expected_count - row.complaint_count)
        plain += abs(sum(earlier) / len(earlier) - row.complaint_count)
    assert 0 < ours <= 0.9 * plain, ours / plain
