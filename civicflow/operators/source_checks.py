"""Checks of the clean table against the source's current records.

Extraction follows creation time, so requests closed after they were
extracted, or entered at the source days after their creation time, can be
missed.  These operators measure both gaps and close them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from civicflow.functions.text import request_id
from civicflow.functions.times import parse_local_time
from civicflow.operators.history import STATE_COLUMNS
from civicflow.sources.extraction import select_interval

_MICROS_PER_HOUR = 3_600_000_000


def stale_open_tickets(clean: DataFrame, feed: DataFrame) -> DataFrame:
    """Clean requests still open that the source now shows closed.

    The feed is reduced to one latest close time per id before the join, so
    repeated source rows of one request never multiply the join.
    """
    closures = (feed.select(request_id("unique_key").alias("complaint_id"),
                            parse_local_time("closed_date").alias("_closed"))
                    .where(F.col("complaint_id").isNotNull() & F.col("_closed").isNotNull())
                    .groupBy("complaint_id").agg(F.max("_closed").alias("source_closed_at")))
    still_open = clean.where(F.col("closed_at").isNull()).select(
        "complaint_id", "agency", "created_at")
    return still_open.join(closures, "complaint_id", "inner")


def _lag_micros(created: Column) -> Column:
    return F.unix_micros("row_created_at") - F.unix_micros(created)


def late_entered_requests(feed: DataFrame, min_lag_hours: int = 24) -> DataFrame:
    """Source rows entered more than ``min_lag_hours`` after their creation time."""
    created = parse_local_time("created_date")
    lag_micros = _lag_micros(created)
    return (feed.where(lag_micros > F.lit(min_lag_hours * _MICROS_PER_HOUR))
                .select("row_id", "unique_key", created.alias("created_at"), "row_created_at",
                        F.floor(lag_micros / F.lit(_MICROS_PER_HOUR)).cast("bigint")
                         .alias("lag_hours")))


def extraction_gaps(raw: DataFrame, feed: DataFrame, since: str, until: str, min_lag_hours: int = 24) -> DataFrame:
    """Per creation day: source records created in ``(since, until]``, and those never delivered.

    A record is missing when no raw row has its request id; one without a
    usable id always is.  Missing records entered more than ``min_lag_hours``
    after their creation are known late entries, which extraction by creation
    time skips; the others are unexplained.  Days without gaps have a row too.
    """
    # Distinct ids, so a request delivered many times joins once.
    delivered = raw.select(request_id("unique_key").alias("_id")).where(F.col("_id").isNotNull()).distinct().withColumn("_found", F.lit(True))
    covered = select_interval(feed, since, until).select(
        F.to_date("_created").alias("date"), request_id("unique_key").alias("_id"),
        F.coalesce(_lag_micros(F.col("_created")) > min_lag_hours * _MICROS_PER_HOUR, F.lit(False)).alias("_late"))
    missing = F.col("_found").isNull()
    return covered.join(delivered, "_id", "left").groupBy("date").agg(
        F.count(F.lit(1)).alias("source_records"), F.count_if(missing & F.col("_late")).alias("missing_late"),
        F.count_if(missing & ~F.col("_late")).alias("missing_unexplained"))


def current_records(feed: DataFrame) -> DataFrame:
    """The source's records as extraction lands them: one per usable request id, the last changed."""
    newest = Window.partitionBy("_id").orderBy(F.col("row_updated_at").desc_nulls_last(), F.col("row_id").desc_nulls_last())
    return (feed.withColumn("_id", request_id("unique_key")).where(F.col("_id").isNotNull())
                .withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1)
                .drop("_id", "_rank", "row_created_at", "row_updated_at"))


def reversions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every clean request of ``before`` as it is in ``after``, and whether it was removed, reverted or stayed the same."""
    old = before.select("complaint_id", F.struct(*STATE_COLUMNS).alias("_old"))
    change = (F.when(F.col("_found").isNull(), "removed").when(F.struct(*STATE_COLUMNS) != F.col("_old"), "reverted")
               .otherwise("same"))
    return old.join(after.withColumn("_found", F.lit(True)), "complaint_id", "left").select(
        "complaint_id", *STATE_COLUMNS, "_duration_valid", "response_time_hours", change.alias("change"))


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Clean requests without their lineage, and whether each is new, changed or the same as ``before``."""
    old = before.select(F.col("complaint_id").alias("_id"), F.struct(*STATE_COLUMNS).alias("_old"))
    change = (F.when(F.col("_id").isNull(), "new").when(F.struct(*STATE_COLUMNS) != F.col("_old"), "changed")
               .otherwise("same"))
    return after.join(old, F.col("complaint_id") == F.col("_id"), "left").select(
        "complaint_id", *STATE_COLUMNS, "_duration_valid", "response_time_hours", change.alias("change"))
