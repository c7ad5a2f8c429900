"""How long requests wait, how the backlog develops, and which closures did not last.

Busy agencies, types and addresses are cut to counts per distinct time, day or
hour before a window sees them, so no task holds all rows of one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from civicflow.functions.times import hundredths_to_hours
from civicflow.operators.cleaning import open_age_hours
from civicflow.operators.metrics import PAIR

# Shares are running products of fractions; this much above a limit still counts as reached.
SHARE_TOLERANCE = 1e-9

PROBLEM = ("complaint_type", "borough", "incident_address")


def _hundredths_waited(as_of: str) -> Column:
    """Hours waited until the closing or, while open, until ``as_of``, in hundredths."""
    return F.when(F.col("closed_at").isNotNull(), F.col("response_time_hours") * 100).otherwise(
        open_age_hours(as_of) * 100).cast("bigint")


def _waiting_shares(clean: DataFrame, as_of: str) -> DataFrame:
    """Per agency, type and distinct time waited: closed and open requests, and the share still waiting after it.

    A request still open has waited at least its age, so it counts among those
    waiting up to that age and then leaves without a closure (the Kaplan-Meier
    estimate).
    """
    closed = F.col("closed_at").isNotNull()
    counts = (clean.select(*PAIR, closed.alias("_is_closed"), _hundredths_waited(as_of).alias("_waited"))
                   .where(F.col("_waited") >= 0)
                   .groupBy(*PAIR, "_waited")
                   .agg(F.count_if("_is_closed").alias("_closed"), F.count_if(~F.col("_is_closed")).alias("_open")))
    pair = Window.partitionBy(*PAIR)
    by_time = pair.orderBy("_waited")
    left_before = F.sum(F.col("_closed") + F.col("_open")).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    all_rows = F.sum(F.col("_closed") + F.col("_open")).over(pair)
    waiting = counts.withColumn("_waiting", all_rows - F.coalesce(left_before, F.lit(0)))
    still = F.product(1 - F.col("_closed") / F.col("_waiting")).over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return waiting.withColumn("_still_waiting", still)


def wait_until_closed(clean: DataFrame, as_of: str) -> DataFrame:
    """Median and 90th-percentile wait per agency and type, open requests counted in.

    A percentile that closures have not reached yet is null.  Requests without
    a usable duration, and those created after ``as_of``, are left out.
    """
    def reached(share: float) -> Column:
        enough = (F.col("_closed") > 0) & (F.col("_still_waiting") <= share + SHARE_TOLERANCE)
        return hundredths_to_hours(F.min(F.when(enough, F.col("_waited"))))

    return _waiting_shares(clean, as_of).groupBy(*PAIR).agg(
        F.sum("_closed").alias("closed_count"), F.sum("_open").alias("open_count"),
        reached(0.5).alias("median_wait_hours"), reached(0.1).alias("p90_wait_hours"))


def remaining_wait(clean: DataFrame, as_of: str) -> DataFrame:
    """How much longer each open request is likely to wait, judged by its agency and type.

    ``waiting_share`` is the share of requests that wait longer than this one
    has.  When half of those are closed too, ``median_remaining_hours`` have
    passed; it is null if closures never got that far.  Requests closed after
    ``as_of`` are left out, and open ones without an age get no row.
    """
    known = clean.where(F.col("closed_at").isNull() | (F.col("closed_at") <= F.lit(as_of).cast("timestamp")))
    shares = _waiting_shares(known, as_of)
    # Each age looks for the largest share, so the earliest closing time, at or below half its own.
    half = F.when(F.col("_open") > 0, F.struct((F.col("_still_waiting") / 2 + SHARE_TOLERANCE).alias("_share"), F.lit(1).alias("_asks")))
    step = F.when(F.col("_closed") > 0, F.struct(F.col("_still_waiting").alias("_share"), F.lit(0).alias("_asks")))
    marks = shares.select(*PAIR, "_waited", "_still_waiting", F.explode(F.array(half, step)).alias("_mark")).where(
        F.col("_mark").isNotNull())
    upward = Window.partitionBy(*PAIR).orderBy("_mark._share", "_mark._asks").rowsBetween(Window.unboundedPreceding, -1)
    closing = F.last(F.when(F.col("_mark._asks") == 0, F.col("_waited")), ignorenulls=True).over(upward)
    ages = marks.withColumn("_closing", closing).where(F.col("_mark._asks") == 1).alias("s")
    waiting = known.where(F.col("closed_at").isNull()).select(
        "complaint_id", *PAIR, open_age_hours(as_of).alias("open_age_hours")).alias("r")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in PAIR]
    return waiting.join(ages, [*same, F.col("open_age_hours") * 100 == F.col("_waited")]).select(
        "complaint_id", "r.agency", "r.complaint_type", "open_age_hours", F.col("_still_waiting").alias("waiting_share"),
        hundredths_to_hours(F.col("_closing") - F.col("_waited")).alias("median_remaining_hours"))


def daily_open_backlog(clean: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per agency and day from ``first_day`` to ``last_day``: requests opened, closed and still open.

    Every agency has a row for every day.  Requests created earlier count as
    open from the first day on.  Requests without a creation time, or closed
    before it, are left out.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    before = F.date_sub(first, 1)
    usable = clean.where(F.col("created_at").isNotNull()
                         & (F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("created_at"))))
    events = usable.select("agency", F.inline(F.array(
        F.struct(F.to_date("created_at").alias("_day"), F.lit(1).alias("_opened"), F.lit(0).alias("_closed")),
        F.struct(F.to_date("closed_at").alias("_day"), F.lit(0).alias("_opened"), F.lit(1).alias("_closed")))))
    # Earlier days become one, later ones and missing closures another.
    day = F.greatest(F.least(F.coalesce("_day", F.date_add(last, 1)), F.date_add(last, 1)), before)
    counts = events.groupBy("agency", day.alias("_day")).agg(
        F.sum("_opened").alias("_opened"), F.sum("_closed").alias("_closed"))
    # At most one entry per calendar day.
    agencies = counts.groupBy("agency").agg(F.map_from_entries(F.collect_list(
        F.struct("_day", F.struct("_opened", "_closed")))).alias("_days"))
    calendar = agencies.select("agency", "_days", F.explode(F.sequence(before, last)).alias("date"))
    found = F.try_element_at("_days", F.col("date"))
    filled = calendar.select(
        "agency", "date", F.coalesce(found["_opened"], F.lit(0)).alias("opened_count"),
        F.coalesce(found["_closed"], F.lit(0)).alias("closed_count"))
    so_far = Window.partitionBy("agency").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (filled.withColumn("open_count", F.sum(F.col("opened_count") - F.col("closed_count")).over(so_far))
                  .where(F.col("date") >= first)
                  .select("date", "agency", "opened_count", "closed_count", "open_count"))


def raised_again(clean: DataFrame, within_days: int = 30) -> DataFrame:
    """Per agency and type: closed requests, and those whose problem was reported again at the address.

    A closed request was raised again if another request of the same type,
    borough and address was created after its closing and within
    ``within_days``.  Requests without an address or creation time, and
    closures with an implausible duration, are left out.

    Instead of pairing requests, each closing looks up the next creation: first
    within its own hour, then in the next hour that has one.  So an address with very many
    requests is spread over its hours.
    """
    usable = clean.where(F.col("incident_address").isNotNull() & F.col("created_at").isNotNull())
    closing = F.col("closed_at").isNotNull() & F.col("_duration_valid")
    created = F.struct(F.col("created_at").alias("_time"), F.col("complaint_id").alias("_created_id"))
    ended = F.when(closing, F.struct(F.col("closed_at").alias("_time"), F.lit(None).cast("bigint").alias("_created_id")))
    events = (usable.select("complaint_id", "agency", *PROBLEM, F.explode(F.array(created, ended)).alias("_event"))
                    .where(F.col("_event").isNotNull())
                    .select("complaint_id", "agency", *PROBLEM, "_event.*",
                            F.date_trunc("hour", "_event._time").alias("_hour")))
    creation = F.when(F.col("_created_id").isNotNull(), F.struct("_time", "_created_id"))

    # Latest first; at equal times closings come first, as only later creations count.
    latest_first = Window.partitionBy(*PROBLEM, "_hour").orderBy(
        F.col("_time").desc(), F.col("_created_id").asc_nulls_first())
    later = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    first_next = events.withColumn("_next", F.last(creation, ignorenulls=True).over(later))
    # A request created and closed within one second may have its own creation next; look behind it.
    second_next = first_next.withColumn(
        "_after_next", F.last(F.when(creation.isNotNull(), F.struct("_next")), ignorenulls=True).over(later))
    own = F.col("_next._created_id") == F.col("complaint_id")
    closings = second_next.where(F.col("_created_id").isNull()).select(
        "agency", *PROBLEM, "_hour", "_time",
        F.when(own, F.col("_after_next._next._time")).otherwise(F.col("_next._time")).alias("_next"))

    hours = events.groupBy(*PROBLEM, "_hour").agg(F.min(F.when(creation.isNotNull(), F.col("_time"))).alias("_first"))
    later_hours = Window.partitionBy(*PROBLEM).orderBy(F.col("_hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("_later", F.last("_first", ignorenulls=True).over(later_hours))
    c, h = closings.alias("c"), hours.alias("h")
    same_hour = [F.col(f"c.{k}").eqNullSafe(F.col(f"h.{k}")) for k in (*PROBLEM, "_hour")]
    found = c.join(h, same_hour, "left").select(
        "agency", "c.complaint_type", (F.unix_micros(F.coalesce("_next", "_later")) - F.unix_micros("_time")).alias("_gap"))
    again = F.count_if(F.col("_gap") <= within_days * 86_400_000_000)
    return found.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("closed_count"), again.alias("raised_again_count"),
        (again / F.count(F.lit(1))).alias("raised_again_share"))


def _merged(spans: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Spans of equal ``keys`` joined where they overlap or touch, with their number of requests."""
    by_start = Window.partitionBy(*keys).orderBy("started_at")
    reached = F.max("_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("started_at") > reached), 1).otherwise(0)
    numbered = spans.withColumn("_begins", begins).withColumn(
        "_group", F.sum("_begins").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_group").agg(
        F.min("started_at").alias("started_at"), F.max("_end").alias("_end"), F.sum("request_count").alias("request_count")).drop("_group")


def incidents(clean: DataFrame) -> DataFrame:
    """Requests of one type at one address merged into incidents where they overlap in time.

    A request lasts from its creation to its closing, both included, or without
    end while it is open; so does an incident, from its first request to the
    last closing.  Requests without an address or creation time, or with an
    implausible duration, are left out.

    Requests are merged within the hour of their creation first, so an address
    with very many requests is spread over its hours.
    """
    never = F.lit("9999-12-31").cast("timestamp")
    spans = clean.where(F.col("incident_address").isNotNull() & F.col("created_at").isNotNull() & F.col("_duration_valid")
                        & (F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("created_at")))).select(
        *PROBLEM, F.date_trunc("hour", "created_at").alias("_hour"), F.col("created_at").alias("started_at"),
        F.coalesce("closed_at", never).alias("_end"), F.lit(1).alias("request_count"))
    found = _merged(_merged(spans, (*PROBLEM, "_hour")).drop("_hour"), PROBLEM)
    return found.select(*PROBLEM, "started_at", F.when(F.col("_end") < never, F.col("_end")).alias("ended_at"), "request_count")
