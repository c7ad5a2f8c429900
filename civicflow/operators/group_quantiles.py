"""Exact per-group median and 90th percentile that scale with hot groups.

Spark's exact ``percentile`` ships one value->count map per group from every
map task and merges them all in one reducer, so a group holding a large
share of the rows makes that reducer merge (tasks x distinct values)
entries.  Here the work is split in two phases:

1. count rows per (group, value): partial counts are combined map-side and
   shuffled by value, so a hot group spreads over many reducers;
2. per group, running counts over its distinct values: one task per group,
   but bounded by the number of distinct values (for hundredths of an hour
   under the five-year limit, at most about 4.4 million), not by its rows.

The median is the mean of the values at sorted positions floor((n+1)/2) and
floor(n/2)+1 (1-based); the 90th percentile is the value at ceil(0.9 n),
the smallest value with at least 90% of values at or below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _position_value(position: Column, value: str) -> Column:
    """Aggregate: the smallest value whose running count reaches ``position``."""
    return F.min(F.when(F.col("_running") >= position, F.col(value)))


def exact_quantiles(df: DataFrame, keys: list[str], value: str,
                    cluster: list[str] | None = None) -> DataFrame:
    """Per group of ``keys``: ``_rows`` (all rows), and over non-null values
    ``_lo`` and ``_hi`` (the two middle values) and ``_p90``.

    Every group appears, with null quantiles when it has no non-null value.
    ``cluster`` names a subset of ``keys`` to hash-partition the per-value
    counts on, so later steps grouped by that subset need no further shuffle.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count"))
    if cluster:
        counts = counts.repartition(*cluster)
    present = F.when(F.col(value).isNotNull(), F.col("_count"))
    whole = Window.partitionBy(*keys)
    running = (Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_first())
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (counts.withColumn("_running", F.coalesce(F.sum(present).over(running), F.lit(0)))
                    .withColumn("_n", F.coalesce(F.sum(present).over(whole), F.lit(0)))
                    .withColumn("_rows", F.sum("_count").over(whole)))
    n = F.col("_n")
    return ranked.groupBy(*keys).agg(
        F.max("_rows").alias("_rows"),
        _position_value(F.floor((n + 1) / 2), value).alias("_lo"),
        _position_value(F.floor(n / 2) + 1, value).alias("_hi"),
        _position_value(F.floor((n * 9 + 9) / 10), value).alias("_p90"))
