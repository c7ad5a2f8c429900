"""Data-quality measures, each a single aggregation returning one small frame.

The checks stay lazy DataFrames so a caller can fuse them into one scan,
log them and only then act; :func:`enforce_quality_gate` is the one place
that brings a row to the Spark driver, and that row is a handful of counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from civicflow.functions.text import clean_text
from civicflow.operators.cleaning import select_rename
from civicflow.schema import INGESTED_AT, TEXT_COLUMNS


class QualityGateError(RuntimeError):
    """Raised when a clean result still holds a repeated request id."""


def _duplicates(key: str) -> Column:
    # Wrapping the key in a struct makes a null id count as one distinct value.
    return (F.count(F.lit(1)) - F.count_distinct(F.struct(key))).alias("duplicate_count")


def _violations() -> Column:
    return F.count_if(~F.col("_duration_valid")).alias("bounds_violation_count")


def duplicate_count(df: DataFrame, key: str = "complaint_id") -> DataFrame:
    """Rows beyond the first per key; a null key counts as one key."""
    return df.agg(_duplicates(key))


def bounds_violation_count(clean: DataFrame) -> DataFrame:
    """Rows whose duration flag is false (a null flag is not counted)."""
    return clean.agg(_violations())


def freshness_summary(clean: DataFrame) -> DataFrame:
    """Latest ingest time and row count."""
    return clean.agg(F.max(INGESTED_AT).alias("latest_ingested_at"),
                     F.count(F.lit(1)).alias("total_rows"))


def quality_report(clean: DataFrame, key: str = "complaint_id") -> DataFrame:
    """Duplicates, violations, freshness and row count from one scan."""
    return clean.agg(_duplicates(key), _violations(),
                     F.max(INGESTED_AT).alias("latest_ingested_at"),
                     F.count(F.lit(1)).alias("total_rows"))


def quality_gate(clean: DataFrame, key: str = "complaint_id") -> DataFrame:
    """The quality report plus ``passed``: true when no id repeats.

    Bounds violations are reported but never fail the gate.
    """
    return quality_report(clean, key).withColumn("passed", F.col("duplicate_count") == 0)


def enforce_quality_gate(checks: dict) -> None:
    """Raise :class:`QualityGateError` when a check row did not pass."""
    if not checks.get("passed", checks.get("duplicate_count") == 0):
        raise QualityGateError(
            f"{checks['duplicate_count']} repeated request id(s) in the clean result")


def row_reconciliation(prepared: DataFrame) -> DataFrame:
    """Row counts per cleaning stage, from one scan of the prepared rows.

    Clean rows equal the distinct non-null ids, which is exactly what
    deduplication keeps, so no deduplication is run to count them.
    """
    counts = prepared.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("complaint_id").isNull()).alias("rejected_rows"),
        F.count_distinct("complaint_id").alias("clean_rows"))
    return counts.withColumn(
        "removed_by_dedup", F.col("raw_rows") - F.col("rejected_rows") - F.col("clean_rows"))


def placeholder_profile(raw: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Per cleaned text column: rows, source nulls and placeholders nulled by cleaning."""
    renamed = select_rename(raw)
    measures = []
    for c in columns:
        measures += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                     F.count_if(F.col(c).isNotNull() & clean_text(c).isNull()).alias(f"{c}__ph")]
    wide = renamed.agg(F.count(F.lit(1)).alias("rows"), *measures)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("rows"),
                 F.col(f"{c}__nulls").alias("source_nulls"),
                 F.col(f"{c}__ph").alias("placeholders"))
        for c in columns])
    return wide.select(F.inline(entries))


def redelivery_profile(prepared: DataFrame) -> DataFrame:
    """Number of requests per count of delivered raw versions."""
    per_id = (prepared.where(F.col("complaint_id").isNotNull())
                      .groupBy("complaint_id").agg(F.count(F.lit(1)).alias("versions")))
    return per_id.groupBy("versions").agg(F.count(F.lit(1)).alias("requests"))


def status_mismatch_report(latest_with_status: DataFrame) -> DataFrame:
    """Source status text against the presence of a close time."""
    return latest_with_status.groupBy("source_status").agg(
        F.count("closed_at").alias("with_close_time"),
        F.count_if(F.col("closed_at").isNull()).alias("without_close_time"))


def reopened_requests(prepared: DataFrame) -> DataFrame:
    """Requests delivered closed and later delivered open again.

    Per id, the first ingest of a closed version is compared with the last
    ingest of an open one; one aggregation per id, combined map-side, so a
    request with very many versions never becomes one large task.
    """
    per_id = (prepared.where(F.col("complaint_id").isNotNull())
                      .groupBy("complaint_id")
                      .agg(F.min(F.when(F.col("closed_at").isNotNull(), F.col(INGESTED_AT)))
                            .alias("first_closed_ingest"),
                           F.max(F.when(F.col("closed_at").isNull(), F.col(INGESTED_AT)))
                            .alias("last_open_ingest"),
                           F.count(F.lit(1)).alias("versions")))
    return per_id.where(F.col("last_open_ingest") > F.col("first_closed_ingest"))
