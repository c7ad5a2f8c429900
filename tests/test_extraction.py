"""Day ranges, positions within ranges, the cursor and landing."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window, functions as F

from civicflow.config import RunConfig
from civicflow.operators.ranking import position_within_groups
from civicflow.plans.tables import TableStore
from civicflow.schema import RAW_FIELDS
from civicflow.sources import extraction, landing, raw


def test_day_ranges_tile_the_interval(spark):
    ranges = extraction.day_ranges(spark, "2026-07-27T07:59:59.000", "2026-08-01T00:00:00") \
        .orderBy("chunk_start").collect()
    assert ranges[0].chunk_start == dt.datetime(2026, 7, 27, 7, 59, 59)
    assert ranges[-1].chunk_end == dt.datetime(2026, 8, 1)
    assert all(a.chunk_end == b.chunk_start for a, b in zip(ranges, ranges[1:]))
    assert len(ranges) == 5
    assert extraction.day_ranges(spark, "2026-08-01T00:00:00", "2026-08-01T00:00:00").count() == 0
    short = extraction.day_ranges(spark, "2026-07-31T10:00:00", "2026-07-31T12:00:00").collect()
    assert [(r.chunk_start.hour, r.chunk_end.hour) for r in short] == [(10, 12)]


def test_midnight_belongs_to_the_range_ending_there(spark):
    df = spark.createDataFrame([("2026-07-29T00:00:00.000",)], "created_date string") \
        .withColumn("_created", F.col("created_date").cast("timestamp"))
    start, end = extraction.day_range_of(F.col("_created"), "2026-07-27T12:00:00", "2026-08-01T00:00:00")
    row = df.select(start.alias("s"), end.alias("e")).first()
    assert (row.s, row.e) == (dt.datetime(2026, 7, 28), dt.datetime(2026, 7, 29))


def test_positions_equal_a_plain_row_number(spark):
    # One hot group holding most rows, a few small ones, and a null group.
    data = [("hot", i % 17, f"r{i:05d}") for i in range(3000)]
    data += [(f"g{i % 5}", i, f"s{i:05d}") for i in range(50)] + [(None, 1, "n1"), (None, 0, "n2")]
    df = spark.createDataFrame(data, "g string, t long, id string")
    got = position_within_groups(df, ["g"], ["t", "id"], num_partitions=7)
    w = Window.partitionBy("g").orderBy("t", "id")
    expected = df.withColumn("position", F.row_number().over(w) - 1)
    def key(row):
        return tuple((v is None, v if v is not None else 0) for v in row)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, expected.collect()), key=key)


def test_plan_resumes_or_restarts():
    start = "2025-10-01T00:00:00"
    state = {"max_created_date": "2026-07-27T07:59:59.000", "start_date": start}
    assert extraction.plan_extract(state, start, "x").since == "2026-07-27T07:59:59.000"
    assert extraction.plan_extract({**state, "start_date": "2025-09-01T00:00:00"}, start, "x").since == start
    assert extraction.plan_extract(None, start, "x").since == start


def feed(spark, created):
    # Source records made up for the test.
    return spark.createDataFrame(
        [(f"row-{i}", str(i), c, None) for i, c in enumerate(created)],
        "row_id string, unique_key string, created_date string, closed_date string")


def test_ingest_lands_then_commits_and_reruns_extract_nothing(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "t"), schema="t_ingest")
    cursor = landing.CursorStore(store)
    cfg = RunConfig(start_date="2026-07-28T00:00:00", as_of="2026-08-01 00:00:00")
    source = feed(spark, ["2026-07-28T00:00:00.000", "2026-07-28T05:00:00.000",
                          "2026-07-30T23:59:59.000", "2026-08-01T00:00:00.000",
                          "2026-08-02T00:00:00.000", "not a time"])
    root = os.path.join(scratch, "landing")
    landing.ingest_from_source(spark, source, cursor, root, cfg, days_per_commit=1)
    landed = landing.read_landed(spark, root, "row_id string").select("row_id").collect()
    assert sorted(r.row_id for r in landed) == ["row-1", "row-2", "row-3"]
    assert cursor.read()["max_created_date"] == "2026-08-01T00:00:00.000"
    landing.ingest_from_source(spark, source, cursor, root, cfg, days_per_commit=1)
    assert landing.read_landed(spark, root, "row_id string").count() == 3
    files = os.listdir(os.path.join(root, "ingest_date=2026-08-01"))
    assert all(f.endswith(".json.gz") for f in files if not f.startswith((".", "_")))


def test_resume_after_stop_loses_nothing(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "t"), schema="t_resume")
    cursor = landing.CursorStore(store)
    cfg = RunConfig(start_date="2026-07-28T00:00:00", as_of="2026-08-01 00:00:00")
    source = feed(spark, [f"2026-07-{d}T12:00:00.000" for d in (28, 29, 30, 31)])
    root = os.path.join(scratch, "landing")
    stopped = extraction.select_interval(source, cfg.start_date, "2026-07-30T00:00:00")
    landing.land_records(stopped.drop("_created"), root, "2026-08-01")
    landing.ingest_from_source(spark, source, cursor, root, cfg, days_per_commit=1)
    landed = landing.read_landed(spark, root, "row_id string")
    assert landed.select("row_id").distinct().count() == 4
    assert landed.count() == 6


def test_time_ranges_split_days_and_tile():
    from civicflow.sources.api_source import time_ranges
    ranges = time_ranges("2026-07-30T10:30:00", "2026-08-01T00:00:00", range_hours=12)
    assert ranges[0] == ("2026-07-30T10:30:00", "2026-07-30T12:00:00")
    assert ranges[1] == ("2026-07-30T12:00:00", "2026-07-31T00:00:00")
    assert ranges[-1][1] == "2026-08-01T00:00:00"
    assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    assert len(time_ranges("2026-07-30T10:30:00", "2026-08-01T00:00:00")) == 2


def test_api_source_reads_every_row_of_the_interval_once(spark, data_root):
    from civicflow.sources.api_source import RequestApiSource
    path = os.path.join(data_root, "sf0.001", "request_feed.parquet")
    spark.dataSource.register(RequestApiSource)
    df = (spark.read.format("civicflow_requests")
          .option("since", "2026-07-01T00:00:00").option("until", "2026-08-01T00:00:00")
          .option("fetch", "tests.snapshot:page_fetcher")
          .option("fetch_arg", path).option("page_size", "7").option("range_hours", "6").load())
    got = sorted(r.row_id for r in df.select("row_id").collect())
    expected = extraction.select_interval(spark.read.parquet(path), "2026-07-01T00:00:00",
                                          "2026-08-01T00:00:00")
    assert got == sorted(r.row_id for r in expected.select("row_id").collect())
    assert len(got) > 7


def test_ingest_through_the_api_source(spark, scratch, data_root):
    from civicflow.sources.api_source import api_reader
    path = os.path.join(data_root, "sf0.001", "request_feed.parquet")
    store = TableStore(spark, os.path.join(scratch, "t"), schema="t_api")
    cursor = landing.CursorStore(store)
    cfg = RunConfig(start_date="2026-07-20T00:00:00", as_of="2026-08-01 00:00:00")
    read = api_reader(spark, "tests.snapshot:page_fetcher", path, page_size=5)
    root = os.path.join(scratch, "landing")
    landing.ingest_from_source(spark, read, cursor, root, cfg, days_per_commit=4)
    expected = extraction.select_interval(spark.read.parquet(path), cfg.start_date, cfg.until)
    landed = landing.read_landed(spark, root, "row_id string")
    assert sorted(r.row_id for r in landed.collect()) == sorted(r.row_id for r in expected.collect())
    latest = expected.orderBy(F.col("_created").desc(), F.col("created_date").desc()).first()
    assert cursor.read()["max_created_date"] == latest.created_date


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_do_not_depend_on_shared_shuffles(spark, reuse):
    count = 1_000_000
    df = spark.range(count).select("id", (F.col("id") % 2).alias("g")).repartition(5)
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranked = position_within_groups(df, ["g"], ["id"], num_partitions=9)
        right = F.col("position") == F.floor(F.col("id") / 2)
        assert tuple(ranked.agg(F.count("*"), F.count_if(right)).first()) == (count, count)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_landed_pages_hold_at_most_a_page_and_never_overwrite(spark, scratch):
    records = spark.range(2500).selectExpr("string(id) AS unique_key", "named_struct('latitude', '1.5', 'zip', string(null)) AS location")
    for _ in range(2):
        landing.land_records(records.coalesce(1), scratch, "2026-08-01", page_size=1000)
    landed = landing.read_landed(spark, scratch, "unique_key string")
    sizes = [r["count"] for r in landed.groupBy("file_name").count().collect()]
    assert sorted(sizes) == [500, 500, 1000, 1000, 1000, 1000]
    assert landed.select("unique_key").distinct().count() == 2500


def test_landed_json_keeps_texts_as_they_are(spark, scratch):
    # Made up for the test: nested and unknown fields, a number, text with spaces, a line that is no JSON.
    lines = ['{"unique_key": " 7 ", "location": {"latitude": "1.5", "a": [1]}, "extra": 1}', '{"unique_key": 8, "city": ""}', "{broken"]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.option("compression", "gzip").text(f"{scratch}/json")
    rows = raw.read_raw_json(spark, f"{scratch}/json")
    assert rows.columns == list(RAW_FIELDS)
    found = {(r.unique_key, r.location, r.city) for r in rows.collect()}
    assert found == {(" 7 ", '{"latitude": "1.5", "a": [1]}', None), ("8", None, ""), (None, None, None)}
