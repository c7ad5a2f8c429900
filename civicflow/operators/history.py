"""What was known about each request, and when.

A request is delivered again and again, and a later delivery does not always
carry a newer state.  The history keeps every state that was ever the current
one, with the time during which it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from civicflow.operators import metrics
from civicflow.operators.cleaning import RECENCY_COLUMNS, add_resolution_hours
from civicflow.schema import INGESTED_AT, PREPARED_COLUMNS

# The columns that describe a request, without its id and lineage.
STATE_COLUMNS = tuple(c for c in PREPARED_COLUMNS if c not in ("complaint_id", INGESTED_AT, "_source_file"))


def request_history(prepared: DataFrame) -> DataFrame:
    """Every state of each request that was current, with ``valid_from`` and ``valid_to``.

    After each ingest the current state is the latest version delivered so
    far.  Ingests that leave the state as it was extend its period; a state
    that returns after another one is a new row.  The open period has a null
    ``valid_to``.  Rows without a usable id are left out.

    Versions are first reduced to the best one per id and ingest, map-side, so
    a request delivered any number of times costs one row per ingest.
    """
    rank = F.struct(*RECENCY_COLUMNS, *[c for c in STATE_COLUMNS if c not in RECENCY_COLUMNS])
    best = (prepared.where(F.col("complaint_id").isNotNull())
                    .groupBy("complaint_id", INGESTED_AT).agg(F.max(rank).alias("_best")))
    ingests = Window.partitionBy("complaint_id").orderBy(INGESTED_AT)
    so_far = ingests.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current = best.withColumn("_best", F.max("_best").over(so_far)).select(
        "complaint_id", F.col(INGESTED_AT).alias("valid_from"),
        F.struct(*[F.col(f"_best.{c}") for c in STATE_COLUMNS]).alias("_state"))
    periods = Window.partitionBy("complaint_id").orderBy("valid_from")
    # Structs compare null fields as equal, so this is false for an unchanged state.
    changes = (current.withColumn("_before", F.lag("_state").over(periods))
                      .where(F.col("_before").isNull() | (F.col("_before") != F.col("_state"))))
    return changes.select(
        "complaint_id", F.row_number().over(periods).alias("version"), "_state.*",
        "valid_from", F.lead("valid_from").over(periods).alias("valid_to"))


def restated_months(periods: DataFrame, current: DataFrame, first_month: str, last_month: str,
                    days_until_report: int = 7) -> DataFrame:
    """Closure figures per agency, type and closing month as first reported, beside the current ones.

    A month is first reported ``days_until_report`` days after its end, from
    what was known then: ``periods`` is the :func:`request_history`, so a
    closure counts if the state with it was current at that moment.  A side
    that lacks a group has a count of 0 and no median.
    """
    month = F.date_trunc("month", "closed_at")
    reported_at = (F.add_months(month, 1) + F.lit(days_until_report)).cast("timestamp")
    known = periods.where((F.col("valid_from") < reported_at) & (F.col("valid_to").isNull() | (F.col("valid_to") >= reported_at)))
    covered = month.between(F.lit(first_month).cast("timestamp"), F.lit(last_month).cast("timestamp"))

    def figures(clean: DataFrame, side: str) -> DataFrame:
        return metrics.closed_stats_monthly(clean.where(covered)).select(*metrics.PAIR, "month", F.lit(side).alias("_side"),
                                                                        "closed_count", "median_response_time_hours")

    both = figures(add_resolution_hours(known), "first").union(figures(current, "current"))
    of = lambda side, column: F.max(F.when(F.col("_side") == side, F.col(column)))
    return both.groupBy(*metrics.PAIR, "month").agg(
        *[F.coalesce(of(side, "closed_count"), F.lit(0)).alias(f"{side}_closed_count") for side in ("first", "current")],
        *[of(side, "median_response_time_hours").alias(f"{side}_median_hours") for side in ("first", "current")])
