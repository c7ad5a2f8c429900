"""Per-row cleaning, deduplication and duration rules on hand-built rows."""

import datetime as dt
import random
import re
from decimal import Decimal

from civicflow.functions import text
from civicflow.operators import cleaning
from tests.rows import raw_df


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_select_rename_keeps_fifteen_columns(spark):
    out = cleaning.select_rename(raw_df(spark, {}))
    assert out.columns == [
        "complaint_id", "created_at", "closed_at", "last_updated_at", "agency", "agency_name",
        "complaint_type", "description", "borough", "status", "intake_channel",
        "incident_address", "city", "_ingested_at", "_source_file"]


def test_whitespace_collapses_and_edge_tab_vanishes(spark):
    df = raw_df(spark, {"descriptor": "\tBin \n\n left  full\x0b", "agency_name": "a b"})
    row = one(cleaning.cleaned_text_columns(df, "collapse"))
    assert row.description == "Bin left full"
    assert row.agency_name == "a b"


def test_time_text_is_left_alone_by_text_cleaning(spark):
    row = one(cleaning.cleaned_text_columns(raw_df(spark, {"created_date": " next  Tuesday "}), "collapse"))
    assert row.created_at == " next  Tuesday "


def test_placeholders_become_null_but_words_containing_them_do_not(spark):
    df = raw_df(spark, {"agency": " N/A ", "borough": "UNSPECIFIED", "city": "\t \n",
                        "incident_address": "Unknown Street", "status": "unknown"})
    row = one(cleaning.cleaned_text_columns(df, "placeholders"))
    assert (row.agency, row.borough, row.city, row.status) == (None, None, None, None)
    assert row.incident_address == "Unknown Street"


def test_case_rules_differ_by_column(spark):
    mixed = "sTATEN iSLAND-south 2b"
    columns = ("agency", "borough", "city", "open_data_channel_type", "complaint_type", "descriptor")
    row = one(cleaning.cleaned_text_columns(raw_df(spark, dict.fromkeys(columns, mixed)), "case"))
    assert row.agency == mixed.upper()
    assert {row.borough, row.city, row.intake_channel} == {"Staten Island-south 2b"}
    assert {row.complaint_type, row.description} == {mixed}


def test_key_and_time_parsing(spark):
    df = raw_df(spark,
                {"unique_key": " 007 ", "created_date": "2025-10-01 12:30:00.123456"},
                {"unique_key": "1.5", "created_date": "10/01/2025 12:30:00 PM"},
                {"unique_key": "99999999999999999999", "created_date": "2026-02-29T00:00:00"},
                {"unique_key": "-3", "created_date": "2025-10-01"},
                {"unique_key": "1e3", "created_date": "2025-10-01T24:00:00"})
    rows = cleaning.prepare_records(df).select("complaint_id", "created_at").collect()
    assert [r.complaint_id for r in rows] == [7, None, None, -3, None]
    assert [r.created_at for r in rows] == [
        dt.datetime(2025, 10, 1, 12, 30, 0, 123456), None, None, dt.datetime(2025, 10, 1), None]


def test_a_close_time_decides_the_status_before_the_source_does(spark):
    said = ["In  Progress", "Pending", "", " n/a ", None]
    times = {"2026-03-20T17:00:00": True, "soon": False, None: False}
    df = raw_df(spark, *[{"unique_key": str(i), "status": status, "closed_date": time}
                         for i, (status, time) in enumerate((s, t) for s in said for t in times)])
    got = [r.status for r in cleaning.reconcile_status(df).orderBy("complaint_id").collect()]
    left_open = ["In Progress", "Pending", "Open", "Open", "Open"]
    assert got == ["Closed" if done else status for status in left_open for done in times.values()]


def test_latest_version_wins_by_update_then_ingest(spark):
    df = raw_df(
        spark,
        {"resolution_action_updated_date": "2025-10-02T00:00:00", "agency": "old"},
        {"resolution_action_updated_date": "2025-10-03T00:00:00", "agency": "new"},
        {"unique_key": "2", "agency": "early", "_ingested_at": dt.datetime(2026, 1, 1)},
        {"unique_key": "2", "agency": "late", "_ingested_at": dt.datetime(2026, 1, 2)},
        {"unique_key": "3", "resolution_action_updated_date": None, "agency": "null update",
         "_ingested_at": dt.datetime(2026, 5, 1)},
        {"unique_key": "3", "resolution_action_updated_date": "2025-10-02T00:00:00",
         "agency": "has update"})
    got = {r.complaint_id: r.agency for r in
           cleaning.latest_per_key(cleaning.prepare_records(df)).collect()}
    assert got == {5021: "NEW", 2: "LATE", 3: "HAS UPDATE"}


def test_latest_version_ignores_order_and_partitioning(spark):
    base = [{"unique_key": str(k % 7), "agency": f"a{k}", "_source_file": f"f{k % 3}",
             "resolution_action_updated_date": None if k % 4 == 0 else "2025-10-05T00:00:00"}
            for k in range(60)]
    expected = None
    for seed in range(3):
        rows = base[:]
        random.Random(seed).shuffle(rows)
        df = raw_df(spark, *rows).repartition(seed + 1)
        got = sorted(map(tuple, cleaning.latest_per_key(cleaning.prepare_records(df)).collect()))
        expected = expected or got
        assert got == expected


def test_duration_bounds_and_hours(spark):
    created = "2025-10-01T00:00:00.000"
    cases = {
        "open": None,
        "zero": "2025-10-01T00:00:00.000",
        "two hours": "2025-10-01T02:00:00.000",
        "negative": "2025-09-30T23:00:00.000",
        "limit": "2030-10-01T06:00:00.000",
        "limit + 1": "2030-10-01T06:00:01.000",
        "ten years": "2035-10-01T00:00:00.000",
        "3618 s": "2025-10-01T01:00:18.000",
    }
    df = raw_df(spark, *[{"unique_key": str(i), "created_date": created, "closed_date": c}
                         for i, c in enumerate(cases.values())])
    rows = cleaning.resolution_hours(cleaning.prepare_records(df)).orderBy("complaint_id").collect()
    got = {name: (r.duration_seconds, r._duration_valid, r.response_time_hours)
           for name, r in zip(cases, rows)}
    assert got["open"] == (None, True, None)
    assert got["zero"] == (0, True, Decimal("0.00"))
    assert got["two hours"] == (7200, True, Decimal("2.00"))
    assert got["negative"] == (-3600, False, None)
    assert got["limit"] == (157_788_000, True, Decimal("43830.00"))
    assert got["limit + 1"][1:] == (False, None)
    assert got["ten years"][1:] == (False, None)
    assert got["3618 s"] == (3618, True, Decimal("1.01"))


def test_a_later_delivery_without_an_update_does_not_reopen_a_request(spark):
    closed = dict.fromkeys(("closed_date", "resolution_action_updated_date"), "2026-03-14T10:15:00")
    row = one(cleaning.build_clean_table(raw_df(spark, closed, {"_ingested_at": dt.datetime(2026, 6, 1)})))
    assert (row.status, row.response_time_hours) == ("Closed", Decimal("0.75"))


def test_bad_ids_are_rejected_with_a_reason(spark):
    df = raw_df(spark, {"unique_key": None}, {"unique_key": " n/a "}, {"unique_key": "7A91X"},
                {"unique_key": "5"})
    got = sorted((r.unique_key or "", r.reason) for r in cleaning.rejected_records(df).collect())
    assert got == [("", "missing"), (" n/a ", "missing"), ("7A91X", "not_integer")]
    assert cleaning.build_clean_table(df).count() == 1


def test_reopened_requests_need_an_open_version_after_a_closed_one(spark):
    from civicflow.operators import quality
    closed = {"closed_date": "2025-10-02T00:00:00.000"}
    df = raw_df(
        spark,
        {**closed, "unique_key": "1", "_ingested_at": dt.datetime(2026, 1, 1)},
        {"unique_key": "1", "_ingested_at": dt.datetime(2026, 2, 1)},
        {"unique_key": "2", "_ingested_at": dt.datetime(2026, 1, 1)},
        {**closed, "unique_key": "2", "_ingested_at": dt.datetime(2026, 2, 1)},
        {**closed, "unique_key": "3"}, {"unique_key": None})
    rows = quality.reopened_requests(cleaning.prepare_records(df)).collect()
    assert [(r.complaint_id, r.versions) for r in rows] == [(1, 2)]


def test_cleaning_stays_small_enough_for_the_jvm_to_compile(spark, scratch, capsys):
    raw_df(spark, {}).write.parquet(f"{scratch}/raw")
    cleaning.prepare_records(spark.read.parquet(f"{scratch}/raw")).explain(mode="codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 8000


def test_request_ids_are_read_like_other_cleaned_numbers(spark):
    texts = ["7", "0042", " 7 ", "7\n", "\t7", "+7", "-7", "7.0", "7e3", "1 2", "", " ", "N/A", "x", None,
             "9" * 18, "9" * 19, "9223372036854775807", "٧", " 7"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        text.request_id("t").alias("id"), text.to_bigint_strict(text.clean_text("t")).alias("expected")).collect()
    assert [r.id for r in rows] == [r.expected for r in rows]
    assert [r.id for r in rows[:7]] == [7, 42, 7, 7, 7, 7, -7]


def test_request_ids_are_tested_in_code_compiled_with_the_scan(spark, scratch, capsys):
    raw_df(spark, {}).write.parquet(f"{scratch}/raw")
    cleaning.prepare_records(spark.read.parquet(f"{scratch}/raw")).where("complaint_id is null").explain()
    assert "*(1) Filter" in capsys.readouterr().out


def test_every_kind_of_white_space_is_collapsed(spark):
    texts = [f"{edge}a{gap}b{edge}" for gap in ("  ", "\t", "\n", "\v", "\f", "\r", " \t ") for edge in ("", " ", gap)]
    rows = spark.createDataFrame([(t,) for t in [*texts, "a b", None]], "t string").select(text.collapse_ws("t")).collect()
    assert [r[0] for r in rows] == ["a b"] * (len(texts) + 1) + [None]
