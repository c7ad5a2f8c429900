"""Property tests: tiling, order independence, count laws and upsert idempotence."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings, strategies as st

from civicflow.operators import cleaning
from civicflow.plans.tables import TableStore
from civicflow.sources.api_source import time_ranges
from tests.rows import raw_df

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

instants = st.datetimes(min_value=dt.datetime(2025, 1, 1), max_value=dt.datetime(2026, 12, 31))


@settings(max_examples=200, deadline=None)
@given(instants, st.integers(0, 24 * 20 * 60), st.sampled_from([1, 3, 6, 12, 24]))
def test_time_ranges_tile_the_interval(since, minutes, hours):
    until = since + dt.timedelta(minutes=minutes)
    ranges = time_ranges(since.isoformat(), until.isoformat(), hours)
    if minutes == 0:
        assert ranges == []
        return
    assert ranges[0][0] == since.isoformat() and ranges[-1][1] == until.isoformat()
    for (a, b), (c, _) in zip(ranges, ranges[1:]):
        assert b == c and a < b
    for a, b in ranges:
        start, end = dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)
        assert end - start <= dt.timedelta(hours=hours)
        assert start.date() == (end - dt.timedelta(microseconds=1)).date()


versions = st.lists(
    st.fixed_dictionaries({
        "unique_key": st.sampled_from(["1", "2", "3", " 4 ", "x", None]),
        "agency": st.sampled_from(["hpd", "DOT", None, "n/a"]),
        "closed_date": st.sampled_from([None, "2025-10-01T05:00:00.000", "2025-09-01T00:00:00.000"]),
        "resolution_action_updated_date": st.sampled_from([None, "2025-10-02T00:00:00", "2025-10-03T00:00:00"]),
        "_ingested_at": st.sampled_from([dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)]),
    }), min_size=1, max_size=12)


@SETTINGS
@given(versions, st.randoms())
def test_clean_table_ignores_order_and_keeps_count_laws(spark, rows, rnd):
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    a = cleaning.build_clean_table(raw_df(spark, *rows))
    b = cleaning.build_clean_table(raw_df(spark, *shuffled).repartition(3))
    got = sorted(map(tuple, a.collect()), key=repr)
    assert got == sorted(map(tuple, b.collect()), key=repr)
    ids = {r.complaint_id for r in cleaning.prepare_records(raw_df(spark, *rows)).collect()} - {None}
    assert len(got) == len(ids)
    opened = sum(1 for r in a.collect() if r.closed_at is None)
    assert opened + sum(1 for r in a.collect() if r.closed_at is not None) == len(got)
    assert all(r.response_time_hours is None for r in a.collect() if r.closed_at is None)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([None, "a", "b"]), st.integers(0, 3)), min_size=1,
                max_size=8, unique_by=lambda t: t[0]))
def test_null_safe_upsert_is_idempotent(spark, scratch_root, source_rows):
    s = TableStore(spark, os.path.join(scratch_root, "prop"), schema="t_prop")
    s.replace("t", spark.createDataFrame([("a", 9), (None, 9), ("c", 9)], "k string, v long"))
    source = spark.createDataFrame(source_rows, "k string, v long")
    s.upsert("t", source, ["k"], null_safe=True)
    once = sorted(map(tuple, s.read("t").collect()), key=repr)
    s.upsert("t", source, ["k"], null_safe=True)
    assert sorted(map(tuple, s.read("t").collect()), key=repr) == once
    keys = [k for k, _ in once]
    assert len(keys) == len(set(keys))


rows_for_ranking = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(0, 5)),
    min_size=1, max_size=60)


@SETTINGS
@given(rows_for_ranking, st.integers(1, 9))
def test_positions_match_row_number(spark, rows, partitions):
    from pyspark.sql import Window, functions as F
    from civicflow.operators.ranking import position_within_groups
    data = [(g, t, f"id{i:03d}") for i, (g, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, t long, id string")
    got = position_within_groups(df, ["g"], ["t", "id"], num_partitions=partitions)
    expected = df.withColumn("position", F.row_number().over(
        Window.partitionBy("g").orderBy("t", "id")) - 1)
    assert sorted(map(tuple, got.collect()), key=repr) == \
        sorted(map(tuple, expected.collect()), key=repr)


quantile_rows = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "a", None]),
              st.one_of(st.none(), st.integers(0, 40))), min_size=1, max_size=80)


@SETTINGS
@given(quantile_rows)
def test_exact_quantiles_match_brute_force(spark, rows):
    from collections import defaultdict
    from civicflow.operators.group_quantiles import exact_quantiles
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: (r._rows, r._lo, r._hi, r._p90) for r in exact_quantiles(df, ["g"], "v").collect()}
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    expected = {}
    for g, vs in groups.items():
        xs = sorted(v for v in vs if v is not None)
        n = len(xs)
        if n == 0:
            expected[g] = (len(vs), None, None, None)
        else:
            expected[g] = (len(vs), xs[(n + 1) // 2 - 1], xs[n // 2], xs[(9 * n + 9) // 10 - 1])
    assert got == expected


@SETTINGS
@given(versions, versions)
def test_merging_batches_equals_one_deduplication(spark, first, second):
    earlier = cleaning.prepare_records(raw_df(spark, *first)).where("complaint_id IS NOT NULL")
    later = cleaning.prepare_records(raw_df(spark, *second)).where("complaint_id IS NOT NULL")
    merged = cleaning.merge_latest(cleaning.merge_latest(None, earlier), later)
    together = cleaning.keep_latest(earlier.unionByName(later))
    assert sorted(map(tuple, merged.collect()), key=repr) == \
        sorted(map(tuple, together.collect()), key=repr)
