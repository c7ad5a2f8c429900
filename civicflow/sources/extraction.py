"""Incremental extraction from the source's records by creation time.

The source is any DataFrame of source records (a table snapshot, a landed
feed, or a partitioned Python data source); every step below is a Spark
filter, aggregate or window over it.  An interval ``(since, until]`` is cut
into day ranges at midnights so each range can be fetched, landed and
committed on its own; the ranges are a small table bounded by the number
of days in the interval.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from civicflow.functions.times import parse_local_time
from civicflow.operators.ranking import position_within_groups



def _one_day() -> Column:
    return F.make_dt_interval(days=F.lit(1))


def _ts(text: str) -> Column:
    return parse_local_time(F.lit(text))


def day_ranges(spark: SparkSession, since: str, until: str) -> DataFrame:
    """``(since, until]`` cut at every midnight: ``chunk_start``, ``chunk_end``.

    The first range ends at the first midnight after ``since``, the last one
    at ``until``; ranges neither gap nor overlap.  Empty when since >= until.
    """
    s, u = _ts(since), _ts(until)
    first_midnight = F.date_trunc("day", s) + _one_day()
    midnights = F.when(first_midnight < u, F.sequence(first_midnight, u, _one_day())) \
                 .otherwise(F.array().cast("array<timestamp>"))
    inner = F.filter(midnights, lambda m: m < u)
    starts = F.concat(F.array(s), inner)
    ends = F.concat(inner, F.array(u))
    ranges = spark.range(1).select(
        F.when(s < u, F.arrays_zip(starts.alias("chunk_start"), ends.alias("chunk_end")))
         .alias("_r"))
    return ranges.select(F.inline("_r"))


def in_interval(instant: Column, since: str, until: str) -> Column:
    """``since < instant <= until``."""
    return (instant > _ts(since)) & (instant <= _ts(until))


def day_range_of(instant: Column, since: str, until: str) -> tuple[Column, Column]:
    """Start and end of the day range holding ``instant``.

    A midnight instant belongs to the range ending at that midnight.
    """
    day = F.date_trunc("day", instant)
    ceiling = F.when(instant == day, instant).otherwise(day + _one_day())
    return (F.greatest(ceiling - _one_day(), _ts(since)), F.least(ceiling, _ts(until)))


def select_interval(source: DataFrame, since: str, until: str,
                    created: str = "created_date") -> DataFrame:
    """Source rows created in ``(since, until]``, with ``_created`` parsed.

    Times start with the date, so comparing the text with the two dates drops
    no row, and the scan can skip data by it.
    """
    dates = (F.col(created) >= since[:10]) & (F.col(created) <= until[:10] + "~")
    return (source.where(dates).withColumn("_created", parse_local_time(created))
                  .where(in_interval(F.col("_created"), since, until)))


def latest_text(created: str = "created_date") -> Column:
    """Aggregate: the created text with the latest instant (ties: greatest text)."""
    return F.max(F.struct(F.col("_created"), F.col(created)))[created]


def paged_range_scan(source: DataFrame, since: str, until: str, page_size: int = 50_000,
                     created: str = "created_date", row_id: str = "row_id") -> DataFrame:
    """Source rows of ``(since, until]`` with their day range, position and page.

    The position orders a range by created instant, then row id; it is
    computed without sorting a whole range in one task, so a day holding a
    large share of the rows still spreads over the cluster.
    """
    rows = select_interval(source, since, until, created)
    start, end = day_range_of(F.col("_created"), since, until)
    rows = rows.select(row_id, "unique_key", created, "_created",
                       start.alias("chunk_start"), end.alias("chunk_end"))
    ranked = position_within_groups(rows, ["chunk_start"], ["_created", row_id])
    return ranked.select(row_id, "unique_key", created, "chunk_start", "chunk_end", "position",
                         (F.col("position") / F.lit(page_size)).cast("bigint").alias("page"))


@dataclass(frozen=True)
class ExtractPlan:
    """Where an extraction run starts and ends."""
    since: str
    until: str
    start_date: str


def plan_extract(state: dict | None, configured_start: str, until: str) -> ExtractPlan:
    """Resume from the stored cursor unless the configured start changed."""
    if state and state.get("start_date") == configured_start and state.get("max_created_date"):
        since = state["max_created_date"]
    else:
        since = configured_start
    return ExtractPlan(since=since, until=until, start_date=configured_start)


def incremental_extract(source: DataFrame, plan: ExtractPlan,
                        created: str = "created_date") -> DataFrame:
    """One row: bounds, number of rows to extract, the next cursor and start."""
    rows = select_interval(source, plan.since, plan.until, created)
    stats = rows.agg(F.count(F.lit(1)).alias("records"), latest_text(created).alias("_latest"))
    return stats.select(
        F.lit(plan.since).alias("since"), F.lit(plan.until).alias("until"), "records",
        F.coalesce(F.col("_latest"), F.lit(plan.since)).alias("new_cursor"),
        F.lit(plan.start_date).alias("start_date"))


def ingest_run_summary(spark: SparkSession, source: DataFrame, since: str, until: str,
                       page_size: int | None = 50_000, created: str = "created_date") -> DataFrame:
    """Per day range: records, pages and the cursor after the range.

    Empty ranges are reported too; ``cursor_after`` carries the latest
    created text of this and earlier ranges, or ``since`` before any row.
    With ``page_size=None`` the pages column is left out.
    """
    rows = select_interval(source, since, until, created)
    start, end = day_range_of(F.col("_created"), since, until)
    per_range = rows.groupBy(start.alias("chunk_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.max(F.struct(F.col("_created"), F.col(created))).alias("_latest"))
    ranges = day_ranges(spark, since, until)
    joined = ranges.join(per_range, "chunk_start", "left")
    so_far = Window.orderBy("chunk_start").rowsBetween(Window.unboundedPreceding, 0)
    out = joined.select(
        "chunk_start", "chunk_end",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.max("_latest").over(so_far)[created], F.lit(since)).alias("cursor_after"))
    if page_size is None:
        return out
    pages = F.ceil(F.col("records") / F.lit(page_size)).cast("bigint")
    return out.select("chunk_start", "chunk_end", "records", pages.alias("pages"), "cursor_after")


def extract_by_update_time(source: DataFrame, cursor_text: str, lookback_days: int,
                           until: str) -> DataFrame:
    """Source rows changed in ``(cursor - lookback, until]``, by last-change time.

    Catches closures and late-entered rows that a creation-time cursor misses.
    """
    since = _ts(cursor_text) - F.make_dt_interval(days=F.lit(int(lookback_days)))
    changed = (F.col("row_updated_at") > since) & (F.col("row_updated_at") <= _ts(until))
    return source.where(changed).select("row_id", "unique_key", "created_date", "closed_date",
                                        "row_updated_at")
