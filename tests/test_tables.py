"""Snapshot writes, upserts, logs, descriptions and the quality gate of a refresh."""

import datetime as dt
import os

import pytest

from civicflow.config import RunConfig
from civicflow.operators import quality
from civicflow.plans import refresh
from civicflow.plans.tables import DuplicateKeyError, TableStore
from civicflow.plans.workspace import Workspace
from tests.rows import raw_df


def store(spark, scratch, name):
    return TableStore(spark, os.path.join(scratch, "tables"), schema=f"t_{name}")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_replaces_inserts_keeps_and_is_idempotent(spark, scratch):
    s = store(spark, scratch, "upsert")
    s.upsert("t", spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), ["k"])
    source = spark.createDataFrame([(2, "B"), (3, "C")], "k long, v string")
    s.upsert("t", source, ["k"])
    s.upsert("t", source, ["k"])
    assert rows(s.read("t"), "k", "v") == [(1, "a"), (2, "B"), (3, "C")]


def test_null_safe_upsert_never_duplicates_null_grains(spark, scratch):
    s = store(spark, scratch, "nullsafe")
    source = spark.createDataFrame([(None, "x", 1), ("b", None, 2)], "a string, b string, n long")
    for _ in range(3):
        s.upsert("t", source, ["a", "b"], null_safe=True)
    assert s.read("t").count() == 2


def test_upsert_refuses_repeated_source_keys(spark, scratch):
    s = store(spark, scratch, "dupes")
    with pytest.raises(DuplicateKeyError):
        s.upsert("t", spark.createDataFrame([(1,), (1,)], "k long"), ["k"])


def test_failed_replace_leaves_previous_snapshot_readable(spark, scratch):
    s = store(spark, scratch, "failed")
    s.replace("t", spark.createDataFrame([(1,)], "k long"))
    # Division by zero under ANSI mode fails the write job part-way.
    broken = spark.range(5).selectExpr("1 / (id - 3) AS k")
    with pytest.raises(Exception):
        s.replace("t", broken)
    assert rows(s.read("t"), "k") == [(1,)]


def test_descriptions_survive_rewrites_and_quotes(spark, scratch):
    s = store(spark, scratch, "describe")
    s.replace("t", spark.createDataFrame([(1,)], "k long"))
    s.describe("t", "It's a 'quoted' table \\ with a backslash", {"k": "the key's value"})
    s.replace("t", spark.createDataFrame([(2,)], "k long"))
    got = rows(s.descriptions(["t"]), "table_name", "described")
    assert got == [("t", True), ("t", True)]
    assert spark.catalog.getTable("t_describe.t").description.startswith("It's a 'quoted'")


def test_repeated_ids_stop_the_refresh_before_the_clean_table_changes(spark, scratch, monkeypatch):
    s = store(spark, scratch, "gate")
    refresh.refresh_clean_table(spark, raw_df(spark, {"unique_key": "1"}, {"unique_key": "2"}), s)
    before = rows(s.read("clean"), "complaint_id")
    build = refresh.cleaning.build_clean_table
    monkeypatch.setattr(refresh.cleaning, "build_clean_table", lambda raw: build(raw).union(build(raw)))
    with pytest.raises(quality.QualityGateError):
        refresh.refresh_clean_table(spark, raw_df(spark, {"unique_key": "3"}), s)
    assert rows(s.read("clean"), "complaint_id") == before
    assert sorted(rows(s.read("quality_log"), "duplicate_count")) == [(0,), (1,)]


def test_late_rows_with_old_ingest_times_reach_the_clean_table(spark, scratch):
    s = store(spark, scratch, "late")
    day = dt.datetime(2026, 5, 1)
    raw = [{"unique_key": "1", "_ingested_at": day}, {"unique_key": "2", "_source_file": None}]
    late = [{"unique_key": "3", "_ingested_at": day}, {"unique_key": "4", "_source_file": None},
            {"unique_key": "5", "_ingested_at": day - dt.timedelta(days=9)}]
    refresh.refresh_clean_table(spark, raw_df(spark, *raw), s)
    refresh.refresh_clean_table(spark, raw_df(spark, *raw, *late), s, incremental=True)
    assert sorted(r.complaint_id for r in s.read("clean").collect()) == [1, 2, 3, 4, 5]


def test_clean_refresh_rerun_changes_only_the_log(spark, scratch):
    s = store(spark, scratch, "rerun")
    raw = raw_df(spark, {"unique_key": "1"}, {"unique_key": "1", "agency": "dot"},
                 {"unique_key": "x"}, {"unique_key": "2"})
    refresh.refresh_clean_table(spark, raw, s)
    first = sorted(map(tuple, s.read("clean").collect()))
    report = refresh.refresh_clean_table(spark, raw, s)
    assert sorted(map(tuple, s.read("clean").collect())) == first
    assert report.tables == {"clean": 2, "rejects": 1, "quality_log": 2}
    assert report.stages == {"raw_rows": 4, "rejected_rows": 1, "clean_rows": 2,
                             "removed_by_dedup": 1}


def test_end_to_end_rerun_only_appends_a_log_row(spark, scratch, data_root):
    data = os.path.join(data_root, "sf0.001")
    ws = Workspace(spark, scratch, "t_e2e", existing_raw=spark.read.parquet(f"{data}/request_versions.parquet"),
                   cursor_seed=spark.read.parquet(f"{data}/extract_cursor.parquet"))
    s, cursor = ws.store, ws.cursor
    args = dict(source=spark.read.parquet(f"{data}/request_feed.parquet"), workspace=ws,
                fetches=spark.read.parquet(f"{data}/weather_fetches.parquet"), config=RunConfig())
    first = refresh.end_to_end(spark, **args)
    tables = {n: sorted(map(tuple, s.read(n).collect()), key=repr) for n in
              ("clean", "agency_performance", "borough_metrics", "channel_trends",
               "daily_volume_vs_weather", "daily_series")}
    state = cursor.read()
    second = refresh.end_to_end(spark, **args)
    assert {k: v for k, v in second.tables.items() if k != "quality_log"} == \
        {k: v for k, v in first.tables.items() if k != "quality_log"}
    assert (first.tables["quality_log"], second.tables["quality_log"]) == (1, 2)
    assert cursor.read() == state
    for name, rows_before in tables.items():
        assert sorted(map(tuple, s.read(name).collect()), key=repr) == rows_before, name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_refresh_equals_full_rebuild(spark, scratch, data_root, folder):
    from pyspark.sql import functions as F
    data = os.path.join(data_root, folder)
    if not os.path.isdir(data):
        data = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    raw = spark.read.parquet(os.path.join(data, "request_versions.parquet"))
    cut = F.col("_ingested_at") < F.lit("2026-03-01").cast("timestamp")
    s = store(spark, scratch, f"incremental_{folder.replace('.', '_')}")
    refresh.refresh_clean_table(spark, raw.where(cut), s)
    report = refresh.refresh_clean_table(spark, raw, s, incremental=True)
    full = store(spark, scratch, f"full_{folder.replace('.', '_')}")
    refresh.refresh_clean_table(spark, raw, full)
    assert sorted(map(tuple, s.read("clean").collect()), key=repr) == \
        sorted(map(tuple, full.read("clean").collect()), key=repr)
    assert report.checks["duplicate_count"] == 0


def test_an_upsert_writes_only_the_ranges_it_touches(spark, scratch):
    s = store(spark, scratch, "ranges")
    frame = lambda *r: spark.createDataFrame(r, "k long, v string")
    s.upsert("t", frame((1, "a"), (12, "b"), (15, "c"), (31, "d"), (-4, "e")), ["k"], range_width=10)
    before, fixed = set(s.read("t").inputFiles()), s.read_fixed("t")
    s.upsert("t", frame((12, "B"), (19, "f"), (47, "g")), ["k"])
    s.upsert("t", frame(), ["k"])
    after = set(s.read("t").inputFiles())
    expected = [(-4, "e"), (1, "a"), (12, "B"), (15, "c"), (19, "f"), (31, "d"), (47, "g")]
    assert rows(s.read("t"), "k", "v") == expected
    kept = {f.split("_range_of_10=")[1].split("/")[0] for f in before & after}
    assert kept == {"0", "3"} and len(before - after) == 1
    assert rows(fixed, "k", "v") == [(-4, "e"), (1, "a"), (12, "b"), (15, "c"), (31, "d")]
    with pytest.raises(DuplicateKeyError):
        s.upsert("t", frame((1, "x"), (1, "y")), ["k"])
    # A new session finds the newest folder of each range.
    spark.sql("DROP SCHEMA t_ranges CASCADE")
    s = store(spark, scratch, "ranges")
    s.attach()
    assert rows(s.read("t"), "k", "v") == expected


def test_an_upsert_leaves_ranges_without_a_change_as_they_are(spark, scratch):
    s = store(spark, scratch, "unchanged")
    frame = lambda *r: spark.createDataFrame(r, "k long, v string")
    s.upsert("t", frame((1, "a"), (12, None), (25, "c")), ["k"], range_width=10)
    before = set(s.read("t").inputFiles())
    s.upsert("t", frame((1, "a"), (12, None), (25, "c")), ["k"])
    assert set(s.read("t").inputFiles()) == before
    s.upsert("t", frame((1, "a"), (12, "b"), (25, "c")), ["k"], gone=frame((25, "c")).where("k > 25"))
    assert len(set(s.read("t").inputFiles()) & before) == 2
    assert rows(s.read("t"), "k", "v") == [(1, "a"), (12, "b"), (25, "c")]


def test_an_incremental_refresh_keeps_the_files_of_other_requests(spark, scratch):
    s = store(spark, scratch, "touched")
    first = [{"unique_key": str(n)} for n in (1, 2, 150, 290)] + [{"unique_key": "x"}]
    later = dt.datetime(2026, 6, 1)
    refresh.refresh_clean_table(spark, raw_df(spark, *first), s, range_width=100)
    before = set(s.read("clean").inputFiles())
    new = [{"unique_key": "150", "agency": "dot", "_ingested_at": later}, {"unique_key": "y", "_ingested_at": later}]
    report = refresh.refresh_clean_table(spark, raw_df(spark, *first, *new), s, incremental=True)
    assert len(before & set(s.read("clean").inputFiles())) == 2
    assert rows(s.read("clean"), "complaint_id", "agency") == [(1, "DSNY"), (2, "DSNY"), (150, "DOT"), (290, "DSNY")]
    assert rows(s.read("rejects"), "unique_key") == [("x",), ("y",)]
    assert report.stages == {"raw_rows": 7, "rejected_rows": 2, "clean_rows": 4, "removed_by_dedup": 1}
