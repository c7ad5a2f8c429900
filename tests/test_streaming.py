"""Checkpointed streams: exactly-once ingest and a latest state equal to the batch result."""

import datetime as dt
import os

from civicflow.operators import cleaning, metrics
from civicflow.plans.tables import TableStore
from civicflow.sources import landing
from civicflow.streaming.ingest import stream_landed_files
from civicflow.streaming.latest_state import stream_latest_state
from tests.rows import raw_df


def records(spark, keys):
    # Landed records made up for the test.
    return spark.createDataFrame([(str(k), "2026-07-30T10:00:00.000") for k in keys],
                                 "unique_key string, created_date string")


def test_stream_appends_each_file_once(spark, scratch):
    root, raw, cp = (os.path.join(scratch, p) for p in ("landing", "raw", "cp"))
    landing.land_records(records(spark, range(5)), root, "2026-08-01")
    stream_landed_files(spark, root, raw, cp)
    stream_landed_files(spark, root, raw, cp)
    assert spark.read.parquet(raw).count() == 5
    landing.land_records(records(spark, range(5, 8)), root, "2026-08-02")
    stream_landed_files(spark, root, raw, cp)
    out = spark.read.parquet(raw)
    assert out.count() == 8
    assert out.where("_ingested_at IS NULL OR _source_file IS NULL").count() == 0
    assert out.where("_source_file LIKE '%ingest_date=2026-08-02%'").count() == 3


def _write_batches(spark, folder, batches):
    for rows in batches:
        raw_df(spark, *rows).coalesce(1).write.mode("append").parquet(folder)


def test_stream_state_equals_batch_dedup_across_batches_and_restart(spark, scratch):
    t = dt.datetime
    batches = [
        [{"unique_key": "1", "resolution_action_updated_date": "2025-10-05T00:00:00",
          "open_data_channel_type": "online", "_ingested_at": t(2026, 1, 1)},
         {"unique_key": "2", "_ingested_at": t(2026, 1, 1)},
         {"unique_key": "bad", "_ingested_at": t(2026, 1, 1)}],
        # A later-arriving but older version of request 1 must not win.
        [{"unique_key": "1", "resolution_action_updated_date": "2025-10-02T00:00:00",
          "open_data_channel_type": "phone", "_ingested_at": t(2026, 2, 1)},
         {"unique_key": "2", "open_data_channel_type": "mobile", "_ingested_at": t(2026, 2, 1)}],
        [{"unique_key": "3", "_ingested_at": t(2026, 3, 1)}],
    ]
    folder = os.path.join(scratch, "raw")
    store = TableStore(spark, os.path.join(scratch, "t"), schema="t_stream")
    cp = os.path.join(scratch, "cp")
    _write_batches(spark, folder, batches[:2])
    stream_latest_state(spark, folder, store, cp, max_files_per_trigger=1)
    # A restart from the checkpoint picks up only the new file.
    _write_batches(spark, folder, batches[2:])
    stream_latest_state(spark, folder, store, cp, max_files_per_trigger=1)

    everything = raw_df(spark, *[r for b in batches for r in b])
    expected = cleaning.latest_per_key(cleaning.prepare_records(everything))
    assert sorted(map(tuple, store.read("latest_state").collect())) == \
        sorted(map(tuple, expected.collect()))
    counts = {(r.intake_channel, r.complaint_count) for r in store.read("channel_counts").collect()}
    assert counts == {(r.intake_channel, r.complaint_count)
                      for r in metrics.channel_trends(expected).collect()}


def test_stream_rejects_land_once(spark, scratch):
    folder = os.path.join(scratch, "raw")
    store = TableStore(spark, os.path.join(scratch, "t"), schema="t_rejects")
    cp = os.path.join(scratch, "cp")
    _write_batches(spark, folder, [[{"unique_key": "x1"}, {"unique_key": "1"}], [{"unique_key": None}]])
    stream_latest_state(spark, folder, store, cp, max_files_per_trigger=1)
    stream_latest_state(spark, folder, store, cp, max_files_per_trigger=1)
    assert spark.read.parquet(os.path.join(store.root, "latest_state_rejects")).count() == 2
    assert store.read("latest_state").count() == 1


def test_stream_over_odd_tables_equals_batch_dedup(spark, scratch, data_root):
    data = os.path.join(data_root, "odd")
    if not os.path.isdir(data):
        data = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    store = TableStore(spark, os.path.join(scratch, "t"), schema="t_stream_odd")
    stream_latest_state(spark, data, store, os.path.join(scratch, "cp"),
                        file_glob="request_versions.parquet")
    raw = spark.read.parquet(os.path.join(data, "request_versions.parquet"))
    expected = cleaning.latest_per_key(cleaning.prepare_records(raw))
    assert sorted(map(tuple, store.read("latest_state").collect()), key=repr) == \
        sorted(map(tuple, expected.collect()), key=repr)
    counts = sorted(map(tuple, store.read("channel_counts").collect()), key=repr)
    assert counts == sorted(map(tuple, metrics.channel_trends(expected).collect()), key=repr)
