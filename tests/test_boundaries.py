"""Inputs at the edges of extraction, time parsing, correlation and streaming."""

import pytest


from civicflow.config import DEFAULT_CONFIG
from civicflow.functions.times import parse_local_time
from civicflow.operators.weather import heat_temperature_correlation
from civicflow.plans import jobs
from civicflow.plans.tables import TableStore
from civicflow.sources import landing
from civicflow.sources.raw import read_table


def test_a_trailing_line_feed_is_not_part_of_a_time(spark):
    texts = spark.createDataFrame([("2026-01-01T00:00:00",), ("2026-01-01T00:00:00\n",), ("2026-01-01\n",)], "t string")
    assert [r[0] is None for r in texts.select(parse_local_time("t")).collect()] == [False, True, True]


@pytest.mark.parametrize("rows", [[(1, 5.0), (2, 5.0)], [(3, 1.0), (3, 2.0)], []])
def test_correlation_is_null_for_a_constant_series(spark, rows):
    days = spark.createDataFrame(rows, "complaint_count bigint, temperature_2m_mean double")
    assert heat_temperature_correlation(days).first()["correlation"] is None


def test_streams_read_a_table_of_several_files(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/sf0.001", "request_versions")
    raw.repartition(3).write.parquet(f"{scratch}/request_versions.parquet")
    counts = jobs.stream_channel_counts(spark, scratch)
    expected = jobs.stream_channel_counts(spark, f"{data_root}/sf0.001")
    assert sorted(map(str, counts.collect())) == sorted(map(str, expected.collect()))


def test_an_extraction_without_new_rows_lands_nothing_and_keeps_the_cursor(spark, data_root, scratch):
    feed = read_table(spark, f"{data_root}/sf0.001", "request_feed").limit(0)
    seed = read_table(spark, f"{data_root}/sf0.001", "extract_cursor")
    cursor = landing.CursorStore(TableStore(spark, f"{scratch}/store", "no_new_rows"), seed=seed)
    before = cursor.read()
    landing.ingest_from_source(spark, feed, cursor, f"{scratch}/landed", DEFAULT_CONFIG, days_per_commit=7)
    assert landing.read_landed(spark, f"{scratch}/landed", "unique_key string").count() == 0
    assert cursor.read() == before
