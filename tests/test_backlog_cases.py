"""Waits, daily backlogs, requests raised again and histories against plain loops over made-up requests."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

from civicflow.operators import backlog, cleaning, history
from civicflow.operators.history import STATE_COLUMNS
from civicflow.schema import PREPARED_COLUMNS, prepared_schema
from tests.rows import raw_df

AS_OF = dt.datetime(2026, 8, 1)
FIELDS = ("complaint_id long, created_at timestamp, closed_at timestamp, agency string, complaint_type string, "
          "borough string, incident_address string")


def requests(spark, seed, n):
    """Clean rows made up for the test: few values, many ties, nulls and odd times."""
    rng = random.Random(seed)
    start = dt.datetime(2026, 6, 1)
    rows = []
    for i in range(n):
        created = rng.choice([None] + [start + dt.timedelta(hours=rng.randrange(1500), microseconds=rng.choice([0, 500_000]))] * 9)
        closed = rng.choice([None, created and created + dt.timedelta(hours=rng.randrange(-3, 700), microseconds=rng.choice([0, -400_000]))])
        rows.append((i, created, closed, rng.choice(["DOT", "DSNY", None]), rng.choice(["Noise", None]),
                     rng.choice(["Queens", None]), rng.choice(["1 ELM", "2 ELM", None])))
    df = cleaning.add_resolution_hours(spark.createDataFrame(rows, FIELDS))
    return df, df.collect()


def test_waits_count_open_requests_among_those_waiting(spark):
    df, rows = requests(spark, 1, 300)
    groups = defaultdict(list)
    for r in rows:
        if r.closed_at:
            waited = r.response_time_hours
        else:
            waited = r.created_at and Decimal(int((AS_OF - r.created_at) / dt.timedelta(hours=1)))
        if waited is not None and waited >= 0:
            groups[r.agency, r.complaint_type].append((waited, r.closed_at is not None))
    expected = {}
    for pair, waits in groups.items():
        still, reached = 1.0, {}
        for t in sorted({w for w, closed in waits if closed}):
            still *= 1 - waits.count((t, True)) / sum(w >= t for w, _ in waits)
            for limit in (0.5, 0.1):
                if still <= limit + 1e-9:
                    reached.setdefault(limit, t)
        closed = sum(c for _, c in waits)
        expected[pair] = (closed, len(waits) - closed, reached.get(0.5), reached.get(0.1))
    assert {(r[0], r[1]): tuple(r)[2:] for r in backlog.wait_until_closed(df, str(AS_OF)).collect()} == expected


def test_without_open_requests_waits_are_plain_quantiles(spark):
    hours = [Decimal(n) / 100 for n in (5, 5, 10, 30, 70, 70, 70, 80, 90, 400)]
    rows = [(dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 2), "DOT", "Noise", h) for h in hours]
    df = spark.createDataFrame(rows, "created_at timestamp, closed_at timestamp, agency string, complaint_type string, "
                                     "response_time_hours decimal(10,2)")
    row, = backlog.wait_until_closed(df, str(AS_OF)).collect()
    assert tuple(row)[2:] == (10, 0, hours[4], hours[8])


def test_daily_backlog_covers_every_agency_and_day(spark):
    df, rows = requests(spark, 2, 200)
    first, last = dt.date(2026, 6, 10), dt.date(2026, 7, 12)
    used = [r for r in rows if r.created_at and not (r.closed_at and r.closed_at < r.created_at)]
    days = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    expected = []
    for day, agency in product(days, {r.agency for r in used}):
        own = [r for r in used if r.agency == agency]
        midnight = dt.datetime.combine(day, dt.time()) + dt.timedelta(1)
        expected.append((day, agency, sum(r.created_at.date() == day for r in own),
                         sum(r.closed_at is not None and r.closed_at.date() == day for r in own),
                         sum(r.created_at < midnight and not (r.closed_at and r.closed_at < midnight) for r in own)))
    found = backlog.daily_open_backlog(df, str(first), str(last)).collect()
    assert Counter(map(tuple, found)) == Counter(expected)


def test_raised_again_equals_a_search_over_all_pairs(spark):
    for seed, days in ((3, 30), (4, 1), (5, 2)):
        df, rows = requests(spark, seed, 250)
        located = [r for r in rows if r.incident_address and r.created_at]
        expected = defaultdict(lambda: [0, 0])
        for r in located:
            if r.closed_at and r._duration_valid:
                again = any(o.complaint_id != r.complaint_id and dt.timedelta(0) < o.created_at - r.closed_at <= dt.timedelta(days)
                            and (o.complaint_type, o.borough, o.incident_address) == (r.complaint_type, r.borough, r.incident_address)
                            for o in located)
                expected[r.agency, r.complaint_type][0] += 1
                expected[r.agency, r.complaint_type][1] += again
        found = {(r[0], r[1]): [r.closed_count, r.raised_again_count] for r in backlog.raised_again(df, days).collect()}
        assert found == dict(expected)


def test_own_creation_within_the_second_of_closing_is_no_new_request(spark):
    # Made up: closed a moment before its own creation; the next request at the address follows in the same hour, or not at all.
    at = dt.datetime(2026, 7, 1, 9, 0, 5)
    own = (1, at + dt.timedelta(microseconds=900_000), at, "DOT", "Noise", "Queens", "1 ELM")
    later = (2, at + dt.timedelta(minutes=5), None, "DOT", "Noise", "Queens", "1 ELM")
    for rows, expected in (([own], 0), ([own, later], 1)):
        df = cleaning.add_resolution_hours(spark.createDataFrame(rows, FIELDS))
        row, = backlog.raised_again(df).collect()
        assert (row.closed_count, row.raised_again_count) == (1, expected)


def test_history_follows_the_latest_version_after_each_ingest(spark):
    rng = random.Random(6)
    times = [dt.datetime(2026, 5, d) for d in range(1, 8)]
    rows = []
    for _ in range(400):
        row = dict.fromkeys(PREPARED_COLUMNS) | {
            "complaint_id": rng.choice([None, *range(40)]), "last_updated_at": rng.choice([None, *times]),
            "status": rng.choice(["Open", "Closed", None]), "city": rng.choice(["Rome", "rome"]),
            "_ingested_at": rng.choice(times), "_source_file": rng.choice("ab")}
        rows.append(tuple(row.values()))
    rows += rng.sample(rows, 50)  # delivered twice

    order = ["last_updated_at", "_ingested_at", "_source_file", *[c for c in STATE_COLUMNS if c != "last_updated_at"]]

    def rank(row):
        return [(row[PREPARED_COLUMNS.index(c)] is not None, row[PREPARED_COLUMNS.index(c)] or 0) for c in order]

    expected = []
    for key in range(40):
        own, periods = [r for r in rows if r[0] == key], []
        for t in sorted({r[-2] for r in own}):
            state = max((r for r in own if r[-2] <= t), key=rank)[1:-2]
            if not periods or periods[-1][0] != state:
                periods.append((state, t))
        ends = [t for _, t in periods[1:]] + [None]
        expected += [(key, n, *state, t, end) for n, ((state, t), end) in enumerate(zip(periods, ends), 1)]
    df = spark.createDataFrame(rows, prepared_schema())
    assert Counter(map(tuple, history.request_history(df).collect())) == Counter(expected)


def test_a_state_that_returns_is_a_new_period(spark):
    changes = [{"status": s, "resolution_action_updated_date": f"2026-04-0{n}T00:00:00", "_ingested_at": dt.datetime(2026, 4, n),
                "created_date": None} for n, s in enumerate(["Open", "Assigned", "Open"], 1)]
    same_time = [c | {"resolution_action_updated_date": "2026-04-01T00:00:00"} for c in changes]
    found = history.request_history(cleaning.prepare_records(raw_df(spark, *same_time))).orderBy("version").collect()
    assert [(r.version, r.status, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [
        (1, "Open", 1, 2), (2, "Assigned", 2, 3), (3, "Open", 3, None)]


def test_incidents_are_groups_of_overlapping_requests(spark):
    for seed in (7, 8):
        df, rows = requests(spark, seed, 250)
        spans = defaultdict(list)
        for r in rows:
            end = r.closed_at or dt.datetime.max
            if r.incident_address and r.created_at and r._duration_valid and end >= r.created_at:
                spans[r.complaint_type, r.borough, r.incident_address].append((r.created_at, end))
        expected = []
        for place, own in spans.items():
            groups = []
            for start, end in sorted(own):
                if groups and start <= groups[-1][1]:
                    groups[-1] = groups[-1][0], max(end, groups[-1][1]), groups[-1][2] + 1
                else:
                    groups.append((start, end, 1))
            expected += [(*place, start, None if end == dt.datetime.max else end, n) for start, end, n in groups]
        assert Counter(map(tuple, backlog.incidents(df).collect())) == Counter(expected)


def test_first_figures_are_those_known_a_week_after_the_month(spark):
    closed = {"created_date": "2026-03-30T00:00:00", "closed_date": "2026-03-31T00:00:00"}
    versions = [
        closed | {"unique_key": "1", "_ingested_at": dt.datetime(2026, 4, 7, 23)},
        closed | {"unique_key": "2", "_ingested_at": dt.datetime(2026, 4, 8)},  # delivered too late for the report
        closed | {"unique_key": "3", "_ingested_at": dt.datetime(2026, 4, 1)},
        {"unique_key": "3", "agency": "dot", "_ingested_at": dt.datetime(2026, 4, 9)},  # open again since
    ]
    prepared = cleaning.prepare_records(raw_df(spark, *versions))
    row, = history.restated_months(history.request_history(prepared), cleaning.clean_from_prepared(prepared),
                                   "2026-01-01", "2026-03-01").collect()
    assert tuple(row)[2:] == (dt.datetime(2026, 3, 1), 2, 2, Decimal("24.00"), Decimal("24.00"))


def test_remaining_waits_follow_the_share_still_waiting(spark):
    df, rows = requests(spark, 9, 400)
    groups, open_rows, expected = defaultdict(list), [], {}
    for r in rows:
        if r.closed_at and r.closed_at > AS_OF or not r.closed_at and not r.created_at:
            continue
        waited = r.response_time_hours if r.closed_at else Decimal(int((AS_OF - r.created_at) / dt.timedelta(hours=1)))
        if waited is not None and waited >= 0:
            groups[r.agency, r.complaint_type].append((waited, r.closed_at is not None))
            open_rows += [] if r.closed_at else [(r, waited)]
    shares = {}
    for pair, waits in groups.items():
        still, shares[pair] = 1.0, []
        for t in sorted({w for w, closed in waits if closed}):
            still *= 1 - waits.count((t, True)) / sum(w >= t for w, _ in waits)
            shares[pair].append((t, still))
    for r, age in open_rows:
        steps = shares[r.agency, r.complaint_type]
        own = min((s for t, s in steps if t <= age), default=1.0)
        later = [t for t, s in steps if t > age and s <= own / 2 + 1e-9]
        expected[r.complaint_id] = (r.agency, r.complaint_type, int(age), round(own, 9), min(later) - age if later else None)
    found = {r[0]: (*r[1:4], round(r[4], 9), r[5]) for r in backlog.remaining_wait(df, str(AS_OF)).collect()}
    assert found == expected and any(r[-1] for r in found.values()) and any(r[-1] is None for r in found.values())
