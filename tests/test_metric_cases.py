"""Summary, quality and weather rules on hand-built clean rows."""

import datetime as dt
from decimal import Decimal

import pytest

from civicflow.operators import metrics, quality, weather

AS_OF = "2026-08-01 00:00:00"
CLEAN = ("complaint_id long, created_at timestamp, closed_at timestamp, agency string, "
         "complaint_type string, borough string, intake_channel string, "
         "_duration_valid boolean, response_time_hours decimal(10,2), _ingested_at timestamp")


def clean_df(spark, *rows):
    # Clean request rows made up for the test.
    base = {"complaint_id": 1, "created_at": dt.datetime(2026, 7, 1), "closed_at": None,
            "agency": "DSNY", "complaint_type": "Missed Collection", "borough": "Queens",
            "intake_channel": "Mobile", "_duration_valid": True, "response_time_hours": None,
            "_ingested_at": dt.datetime(2026, 7, 27)}
    names = [c.split()[0] for c in CLEAN.split(", ")]
    return spark.createDataFrame([tuple({**base, **r}[n] for n in names) for r in rows], CLEAN)


def closed(i, hours, created=dt.datetime(2026, 7, 1), **kw):
    return {"complaint_id": i, "created_at": created,
            "closed_at": created + dt.timedelta(hours=float(hours)),
            "response_time_hours": Decimal(str(hours)), **kw}


def opened(hours_ago, **kw):
    return {"created_at": dt.datetime(2026, 8, 1) - dt.timedelta(hours=hours_ago), **kw}


def in_month(month, *hours, **kw):
    return [closed(i, h, dt.datetime(2026, month, 3), **kw) for i, h in enumerate(hours)]


FLAGGED = {"_duration_valid": False, "response_time_hours": None}


def test_each_closing_month_has_its_own_hours_and_the_same_backlog(spark):
    late = closed(9, 1, dt.datetime(2026, 5, 31, 23, 30))  # closes in June
    df = clean_df(spark, *in_month(5, 31, 4, 10), *in_month(6, 9, 2, 5), late,
                  {**closed(8, 7, dt.datetime(2026, 6, 9)), **FLAGGED}, opened(36), opened(72.5))
    got = {r.month.month: tuple(r)[3:] for r in metrics.agency_performance(df, AS_OF).collect()}
    backlog = (2, Decimal("54.00"))
    assert got == {5: (3, Decimal("10.00"), Decimal("31.00"), *backlog),
                   6: (5, Decimal("3.50"), Decimal("9.00"), *backlog)}


def test_pairs_share_nothing_even_where_agency_or_type_is_unknown(spark):
    pairs = [(None, "Graffiti"), ("DOT", None), (None, None), ("DOT", "Graffiti")]
    rows = []
    for n, (agency, kind) in enumerate(pairs):
        names = {"agency": agency, "complaint_type": kind}
        rows += in_month(4, *range(1, n + 1), **names) + [opened(10 * n, **names)] * (n % 3)
    got = {(r.agency, r.complaint_type): (r.month is None, r.closed_count, r.open_count, r.median_open_age_hours)
           for r in metrics.agency_performance(clean_df(spark, *rows), AS_OF).collect()}
    assert got == {("DOT", None): (False, 1, 1, Decimal("10.00")), (None, None): (False, 2, 2, Decimal("20.00")),
                   ("DOT", "Graffiti"): (False, 3, 0, None)}
    waiting, = metrics.agency_performance(clean_df(spark, opened(5), opened(8)), AS_OF).collect()
    assert tuple(waiting)[2:] == (None, 0, None, None, 2, Decimal("6.50"))


def test_exact_median_and_p90(spark):
    hours = [0.01, 0.02, 0.03, 0.04, 0.05, 0.06, 0.07, 0.08, 0.09, 1.00]
    df = clean_df(spark, *[closed(i, h) for i, h in enumerate(hours)])
    row, = metrics.closed_stats_monthly(df).collect()
    assert row.median_response_time_hours == Decimal("0.06")  # (0.05 + 0.06) / 2 rounds up
    assert row.p90_response_hours == Decimal("0.09")
    two = clean_df(spark, closed(1, 1.00), closed(2, 3.00))
    row, = metrics.closed_stats_monthly(two).collect()
    assert (row.median_response_time_hours, row.p90_response_hours) == (Decimal("2.00"), Decimal("3.00"))


def test_approximate_quantiles_are_observed_values(spark):
    df = clean_df(spark, *[closed(i, i / 100) for i in range(1, 1001)])
    row, = metrics.agency_performance(df, AS_OF, approx=True).collect()
    assert abs(row.median_response_time_hours - Decimal("5.00")) <= Decimal("0.01")
    assert abs(row.p90_response_hours - Decimal("9.00")) <= Decimal("0.01")


def test_borough_hours_span_all_months(spark):
    df = clean_df(spark, *in_month(2, 1, 3, borough="Bronx"), *in_month(6, 8, 20, borough="Bronx"),
                  {**closed(7, 1), **FLAGGED, "borough": None}, opened(3, borough=None))
    got = {r.borough: tuple(r)[2:] for r in metrics.borough_metrics(df, AS_OF).collect()}
    assert got == {"Bronx": (4, Decimal("5.50"), Decimal("20.00"), 0, None),
                   None: (1, None, None, 1, Decimal("3.00"))}


def test_channels_are_counted_by_creation_month(spark):
    days = [dt.datetime(2026, 1, 31, 23, 59), dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 28), None]
    df = clean_df(spark, *[{"created_at": d, "intake_channel": c} for d in days for c in ("Online", None, None)])
    got = {(r.intake_channel, r.month and r.month.month): r.complaint_count
           for r in metrics.channel_trends(df).collect()}
    assert got == {(c, m): n * k for c, n in (("Online", 1), (None, 2)) for m, k in ((1, 1), (2, 2), (None, 1))}


def test_weather_join_counts_quiet_days_as_zero(spark):
    series = spark.createDataFrame(
        [(dt.date(2026, 7, 1), 30.0, 20.0, 25.004), (dt.date(2026, 7, 2), 31.0, 21.0, 2.675)],
        "date date, temperature_2m_max double, temperature_2m_min double, temperature_2m_mean double")
    df = clean_df(spark, {"complaint_type": "HEAT/HOT WATER"}, {"created_at": dt.datetime(2026, 7, 2)})
    got = {r.date: (r.complaint_count, r.temperature_2m_mean) for r in
           weather.daily_volume_vs_weather(series, metrics.daily_category_volume(df)).collect()}
    assert got == {dt.date(2026, 7, 1): (1, 25.0), dt.date(2026, 7, 2): (0, 2.68)}


def test_transpose_parallel_arrays(spark):
    fetches = spark.createDataFrame(
        [(1, (["2026-07-01", "2026-07-02"], [30.0, 31.0], [20.0], [25.0, None])),
         (2, ([], [], [], [])), (3, None)],
        "fetch_id bigint, daily struct<time: array<string>, temperature_2m_max: array<double>, "
        "temperature_2m_min: array<double>, temperature_2m_mean: array<double>>")
    rows = weather.transpose_parallel_arrays(fetches).orderBy("position").collect()
    assert [(r.fetch_id, r.position, r.time, r.temperature_2m_min, r.temperature_2m_mean)
            for r in rows] == [(1, 0, "2026-07-01", 20.0, 25.0), (1, 1, "2026-07-02", None, None)]


def test_quality_counts(spark):
    keys = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,), (None,)], "complaint_id long")
    assert quality.duplicate_count(keys).first()[0] == 3
    df = clean_df(spark, {"complaint_id": 1, "_ingested_at": dt.datetime(2026, 7, 1)},
                  {"complaint_id": 1, "_duration_valid": False},
                  {"complaint_id": 2, "_duration_valid": None})
    row = quality.quality_gate(df).first()
    assert (row.duplicate_count, row.bounds_violation_count, row.total_rows, row.passed) == (1, 1, 3, False)
    assert row.latest_ingested_at == dt.datetime(2026, 7, 27)
    with pytest.raises(quality.QualityGateError):
        quality.enforce_quality_gate(row.asDict())


def test_weighted_median_labels_missing_boroughs(spark):
    boroughs = spark.createDataFrame(
        [(None, "a", 2, Decimal("10.00")), ("Unspecified/Missing", "b", 2, Decimal("20.00")),
         ("Queens", "a", 1, None)],
        "borough string, complaint_type string, closed_count long, median_response_time_hours decimal(10,2)")
    got = {r.borough: (r.weighted_median_hours, r.closed_count)
           for r in metrics.borough_weighted_median(boroughs).collect()}
    assert got == {"Unspecified/Missing": (15.0, 4), "Queens": (None, 0)}


def test_heat_days_missing_weather_keeps_null_and_unmatched_days(spark):
    series = spark.createDataFrame([(dt.date(2026, 7, 1), 1.0, 0.0, 0.5)],
                                   "date date, temperature_2m_max double, "
                                   "temperature_2m_min double, temperature_2m_mean double")
    df = clean_df(spark, *[{"complaint_type": "HEAT/HOT WATER", "created_at": day}
                           for day in (dt.datetime(2026, 7, 1), None, dt.datetime(2026, 8, 3))])
    got = {(r.date, r.complaint_count) for r in weather.heat_days_missing_weather(
        metrics.daily_category_volume(df), series).collect()}
    assert got == {(None, 1), (dt.date(2026, 8, 3), 1)}


def _rank_ok(values, got, fraction):
    import bisect
    if not values:
        return got is None
    n = len(values)
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    target, slack = fraction * n, max(1.0, 0.001 * n)
    return lo < hi and lo - slack <= target <= hi + slack


def test_approximate_borough_metrics_stay_within_rank_bounds(spark, data_root):
    import os
    from collections import defaultdict
    from civicflow.operators import cleaning
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "request_versions.parquet"))
    clean = cleaning.build_clean_table(raw)
    hours, ages = defaultdict(list), defaultdict(list)
    age = cleaning.open_age_hours(AS_OF).alias("age")
    for r in clean.select("borough", "complaint_type", "closed_at", "response_time_hours", age).collect():
        key = (r.borough, r.complaint_type)
        if r.closed_at is not None and r.response_time_hours is not None:
            hours[key].append(r.response_time_hours)
        if r.closed_at is None and r.age is not None:
            ages[key].append(Decimal(r.age))
    exact = {(r.borough, r.complaint_type): r for r in metrics.borough_metrics(clean, AS_OF).collect()}
    approx = {(r.borough, r.complaint_type): r
              for r in metrics.borough_metrics(clean, AS_OF, approx=True).collect()}
    assert exact.keys() == approx.keys()
    for key, r in approx.items():
        e = exact[key]
        assert (r.closed_count, r.open_count) == (e.closed_count, e.open_count)
        h, a = sorted(hours[key]), sorted(ages[key])
        assert _rank_ok(h, r.median_response_time_hours, 0.5)
        assert _rank_ok(h, r.p90_response_hours, 0.9)
        assert _rank_ok(a, r.median_open_age_hours, 0.5)


def test_slowest_pairs_and_backlogs_look_at_the_last_complete_month_only(spark):
    graffiti, noise, lost = ({"complaint_type": t, "agency": a} for t, a in (("Graffiti", "DOT"), ("Noise", "DOT"), ("Lost", None)))
    rows = [*in_month(7, *[8] * 10, **graffiti), *in_month(7, *[20] * 9, **noise), *in_month(7, *[30] * 11, **lost),
            *in_month(6, *[500] * 12, **graffiti), *in_month(6, *[500] * 12, **noise),
            closed(1, 1, dt.datetime(2026, 7, 31, 23), **noise),  # closes at the as-of time, so in the next month
            opened(5, **graffiti), opened(9, **graffiti), opened(9, **noise), opened(7, **lost)]
    df = clean_df(spark, *rows)
    assert [tuple(r)[:5] for r in metrics.slowest_agencies(df, AS_OF).collect()] == [
        (1, None, "Lost", 11, Decimal("30.00")), (2, "DOT", "Graffiti", 10, Decimal("8.00"))]
    assert [tuple(r) for r in metrics.backlog_by_agency(df, AS_OF).collect()] == [(1, "DOT", 2, 1), (2, None, 1, 1)]
    assert len(metrics.slowest_agencies(df, AS_OF, k=1).collect()) == 1
