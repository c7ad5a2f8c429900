"""Places of requests read from nested and damaged JSON, and gaps of the extraction."""

import datetime as dt
import json

import pytest

from civicflow.operators import places, source_checks
from tests.rows import raw_df


def location(address, **members):
    return json.dumps({"latitude": "40.5", "longitude": "-73.25"} | members | {"human_address": address})


GOOD = json.dumps({"address": " 12  ELM ST ", "zip": "10001"})


# Deliberately damaged locations, made up for the test.
@pytest.mark.parametrize("text, expected", [
    (location(GOOD), (40.5, -73.25, "12 ELM ST", "10001")),
    (location(json.dumps({"address": "", "zip": "Unspecified"})), (40.5, -73.25, None, None)),
    (location('{"address": "12 ELM'), (40.5, -73.25, None, None)),
    (location(None, latitude=40, longitude="west"), (40.0, None, None, None)),
    (location(GOOD, latitude="NaN", longitude="1e999"), (None, None, "12 ELM ST", "10001")),
    (location(GOOD, latitude={"deg": 4}, longitude="7d"), (None, None, "12 ELM ST", "10001")),
    ('{"latitude": "40.5"', (None, None, None, None)),
    ("not json", (None, None, None, None)), ("[]", (None, None, None, None)),
    ("", (None, None, None, None)), (None, (None, None, None, None)),
])
def test_location_members_are_typed_or_null(spark, text, expected):
    row, = places.request_places(raw_df(spark, {"location": text})).collect()
    assert (row.latitude, row.longitude, row.address, row.zip) == expected


def test_community_board_needs_a_number_and_a_name(spark):
    boards = {"07 SOUTHPORT": (7, "Southport"), " 3\t NORTH  END ": (3, "North End"), "12 Unspecified": (12, None),
              "Unspecified SOUTHPORT": (None, None), "12": (None, None), "": (None, None), None: (None, None)}
    rows = [{"unique_key": str(n), "community_board": text} for n, text in enumerate(boards)]
    found = places.request_places(raw_df(spark, *rows)).orderBy("complaint_id").collect()
    assert [(r.board_number, r.board_borough) for r in found] == list(boards.values())


def test_places_come_from_the_latest_version_and_ties_from_the_greatest(spark):
    newer = {"_ingested_at": dt.datetime(2026, 5, 1)}
    rows = [{"community_board": "09 OLD"}, newer | {"community_board": "04 EAST"}, newer | {"community_board": "05 EAST"},
            newer | {"community_board": None}, {"unique_key": "N/A", "community_board": "01 LOST"}]
    for order in (rows, rows[::-1]):
        row, = places.request_places(raw_df(spark, *order)).collect()
        assert (row.complaint_id, row.board_number, row.board_borough) == (5021, 5, "East")


def test_gaps_tell_late_entries_from_losses(spark):
    # Source records made up for the test: (id text, creation time, hours until it was entered).
    records = [("1", "2026-03-02T08:00:00.000", 1), ("2", "2026-03-02T09:00:00.000", 2), ("3", "2026-03-02T10:00:00.000", 50),
               ("3", "2026-03-02T10:00:00.000", 24), ("N/A", "2026-03-02T11:00:00.000", 0), ("4", "2026-03-03T08:00:00.000", 0),
               ("5", "2026-03-01T00:00:00.000", 0), ("6", "2026-03-04T00:00:00.001", 0)]
    feed = spark.createDataFrame(
        [(f"row-{n}", key, at, dt.datetime.fromisoformat(at) + dt.timedelta(hours=h)) for n, (key, at, h) in enumerate(records)],
        "row_id string, unique_key string, created_date string, row_created_at timestamp")
    raw = raw_df(spark, {"unique_key": " 1 "}, {"unique_key": "1"}, {"unique_key": "4"}, {"unique_key": None}, {"unique_key": "2x"})
    found = source_checks.extraction_gaps(raw, feed, "2026-03-01T00:00:00", "2026-03-04T00:00:00.000").orderBy("date").collect()
    assert [tuple(r) for r in found] == [(dt.date(2026, 3, 2), 5, 1, 3), (dt.date(2026, 3, 3), 1, 0, 0)]


def test_hot_spots_keep_edges_and_score_neighbourhoods(spark):
    spots = [("0.29", "0.58"), ("0.295", "0.589"), ("0.30", "0.58"), ("-0.01", "-0.001"), ("2", "2"), ("91", "0"), (None, "1")]
    rows = [{"unique_key": str(n), "location": json.dumps({"latitude": a, "longitude": b})} for n, (a, b) in enumerate(spots)]
    found = {(r.cell_south, r.cell_west): (r.request_count, r.z_score) for r in places.hot_spots(raw_df(spark, *rows)).collect()}
    assert {cell: count for cell, (count, _) in found.items()} == {(29, 58): 2, (30, 58): 1, (-1, -1): 1, (200, 200): 1}
    # Four cells with counts 2, 1, 1, 1: mean 1.25, deviation sqrt(3)/4; two cells hold 3.
    assert found[29, 58][1] == found[30, 58][1] == pytest.approx(0.5 / (3 ** 0.5 / 4 * (4 / 3) ** 0.5))
    alone, = places.hot_spots(raw_df(spark, rows[0])).collect()
    assert (alone.request_count, alone.z_score) == (1, None)
    assert places.hot_spots(raw_df(spark, rows[0]).limit(0)).count() == 0
