"""Scheduled runs over one lasting folder, and catching up with the source's current records."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from civicflow.__main__ import main
from civicflow.config import DEFAULT_CONFIG
from civicflow.operators import cleaning
from civicflow.plans import refresh
from civicflow.plans.workspace import Workspace
from civicflow.sources import landing
from tests.rows import raw_df


@pytest.fixture()
def tables(spark, data_root):
    return {name: spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
            for name in ("request_feed", "weather_fetches", "request_versions")}


def forget(spark, schema):
    """Empty the catalog as a new session would find it; the files stay."""
    spark.sql(f"DROP SCHEMA {schema} CASCADE")


def test_each_run_continues_from_the_last_even_in_a_new_session(spark, scratch, tables):
    feed, fetches = tables["request_feed"], tables["weather_fetches"]
    runs = ["2025-10-20 08:00:00", "2025-10-27 08:00:00", "2025-10-27 08:00:00"]
    for run_at in runs:
        ws = Workspace(spark, scratch, "t_schedule")
        refresh.scheduled_run(spark, feed.where(F.col("row_created_at") <= F.lit(run_at).cast("timestamp")), ws, fetches, run_at)
        log = ws.store.read("run_log").collect()
        ingested = ws.raw_rows().groupBy("_ingested_at").count().count()
        quality = ws.store.read("quality_log").count()
        forget(spark, "t_schedule")
    first, second, again = sorted(log, key=lambda r: (r.raw_rows, r.run_at, -r.records))
    assert first.since == DEFAULT_CONFIG.start_date and second.since == first.new_cursor and again.since == second.new_cursor
    assert (first.chunks, second.records > 0, again.records, again.pages) == (20, True, 0, 0)
    assert (first.raw_rows, second.raw_rows, again.raw_rows) == (first.records, first.records + second.records, second.raw_rows)
    assert again.new_cursor == second.new_cursor and (ingested, quality) == (2, 3)
    seen = feed.where(F.col("created_date") <= second.new_cursor).select("unique_key").distinct().count()
    assert second.clean_rows <= seen and second.median_open_age_hours == again.median_open_age_hours


def test_updates_from_the_command_line_continue_too(spark, scratch, data_root, capsys):
    data = os.path.join(data_root, "sf0.001")
    for as_of in ("2025-10-20 00:00:00", "2025-10-24 00:00:00", "2025-10-24 00:00:00"):
        main(["update", data, scratch, "--schema", "t_cli", "--as-of", as_of])
        forget(spark, "t_cli")
    counts = [int(line.split()[0]) for line in capsys.readouterr().out.splitlines() if "new records" in line]
    whole = spark.read.parquet(f"{data}/request_feed.parquet").where(
        (F.col("created_date") > "2025-10-01T00:00:00.000") & (F.col("created_date") <= "2025-10-24T00:00:00.000")).count()
    assert counts[0] > counts[1] > counts[2] == 0 and sum(counts) == whole


def test_new_rows_are_ingested_after_all_stored_ones_whatever_the_clock_says(spark, scratch):
    future = dt.datetime(2099, 1, 1)
    ws = Workspace(spark, scratch, "t_clock", existing_raw=raw_df(spark, {"_ingested_at": future}))
    landing.land_records(spark.createDataFrame([("7",)], "unique_key string"), ws.landing, "2026-08-01")
    ws.stream_landed()
    times = [r[0] for r in ws.raw_rows().orderBy("_ingested_at").select("_ingested_at").collect()]
    assert times == [future, future + dt.timedelta(microseconds=1)]


def test_catching_up_tells_new_changed_and_same_and_changes_nothing_twice(spark, scratch, tables):
    old = "2026-06-01T00:00:00.000"
    raw = raw_df(spark, {"unique_key": "1", "resolution_action_updated_date": old},
                 {"unique_key": "2", "resolution_action_updated_date": "2026-07-30T00:00:00.000"},
                 {"unique_key": "3", "resolution_action_updated_date": old, "closed_date": old}, {"unique_key": "4"})
    # Source records made up for the test.
    update = {"created_date": "2026-03-14T09:30:00.000", "agency": "DSNY", "complaint_type": "Missed Collection",
              "borough": "QUEENS", "resolution_action_updated_date": old}
    records = [update | {"unique_key": "1", "closed_date": old}, update | {"unique_key": "2", "closed_date": old},
               update | {"unique_key": " 3 ", "closed_date": old}, update | {"unique_key": "5"},
               update | {"unique_key": "5", "agency": "dot"}, update | {"unique_key": "N/A"}]
    fields = ["unique_key", "created_date", "closed_date", "agency", "complaint_type", "borough", "resolution_action_updated_date"]
    feed = spark.createDataFrame(
        [(*[r.get(f) for f in fields], f"row-{n}", dt.datetime(2026, 7, 1)) for n, r in enumerate(records)],
        ", ".join(f"{f} string" for f in [*fields, "row_id"]) + ", row_updated_at timestamp").withColumn(
        "row_created_at", F.col("row_updated_at"))
    ws = Workspace(spark, scratch, "t_catch_up", existing_raw=raw)
    found = refresh.catch_up(spark, feed, ws, tables["weather_fetches"], DEFAULT_CONFIG).collect()
    assert {r.complaint_id: r.change for r in found} == {1: "changed", 2: "same", 3: "same", 4: "same", 5: "new"}
    assert {r.complaint_id: r.agency for r in found}[5] == "DOT"
    repeated = refresh.catch_up(spark, feed, ws, tables["weather_fetches"], DEFAULT_CONFIG).collect()
    assert {r.change for r in repeated} == {"same"} and len(repeated) == 5
    assert ws.raw_rows().count() == 4 + 2 * 4


def test_a_withdrawn_delivery_leaves_every_table(spark, scratch, tables):
    fetches = tables["weather_fetches"]
    folder = "landing/ingest_date=2026-04-{}/part-0.json.gz".format
    raw = raw_df(spark, {"_source_file": folder("02")},
                 {"_source_file": folder("09"), "_ingested_at": dt.datetime(2026, 4, 9), "status": "Assigned"},
                 {"_source_file": folder("09"), "unique_key": "9000001", "agency": "DOT"},
                 {"_source_file": folder("09"), "unique_key": "none"},
                 {"_source_file": folder("02"), "unique_key": "5022"})
    config = replace(DEFAULT_CONFIG, range_width=1000)
    ws = Workspace(spark, scratch, "t_withdraw", existing_raw=raw)
    refresh.refresh_all(spark, raw, fetches, ws.store, config)
    assert ws.store.read("clean").count() == 3 and ws.store.read("rejects").count() == 1
    found = refresh.withdraw_delivery(spark, ws, fetches, "2026-04-09", config)
    assert sorted((r.complaint_id, r.status, r.change) for r in found.collect()) == [
        (5021, "Open", "reverted"), (5022, "Open", "same"), (9000001, None, "removed")]
    kept = raw.where(raw._source_file == folder("02"))
    assert {r.agency for r in ws.store.read("agency_performance").collect()} <= {"DSNY"}
    again = refresh.withdraw_delivery(spark, ws, fetches, "2026-04-09", config)
    assert {r.change for r in again.collect()} == {"same"}
    refresh.refresh_all(spark, ws.raw_rows(), fetches, ws.store, replace(config, incremental_clean=True))
    for rows, expected in ((ws.raw_rows(), kept), (ws.store.read("clean"), cleaning.build_clean_table(kept))):
        assert sorted(map(str, rows.collect())) == sorted(map(str, expected.collect()))
    assert ws.store.read("rejects").count() == 0
