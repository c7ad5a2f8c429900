"""Refresh jobs: raw table to checked clean table to documented summaries.

``refresh_clean_table`` stages the deduplicated result once in the shared
folder (cutting its lineage), checks it from the staged files, appends the
check row to the quality log, stops on a repeated id, and only then
upserts the clean table.  ``refresh_marts`` computes every summary from one
clean snapshot and commits each table on its own, reapplying descriptions
after each write.  Both are safe to rerun: the same inputs give the same
tables, and only the quality log grows.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicflow.config import DEFAULT_CONFIG, RunConfig
from civicflow.operators import cleaning, metrics, quality, source_checks, weather
from civicflow.plans.descriptions import (
    COLUMN_DESCRIPTIONS, SUMMARY_GRAIN, SUMMARY_TABLES, TABLE_DESCRIPTIONS,
)
from civicflow.plans.tables import TableStore, new_run_id
from civicflow.plans.workspace import Workspace
from civicflow.schema import INGESTED_AT, SOURCE_FILE, raw_table_schema
from civicflow.session import use_utc
from civicflow.sources import landing

QUALITY_LOG_SCHEMA = ("run_at timestamp, duplicate_count bigint, bounds_violation_count bigint, "
                      "latest_ingested_at timestamp, total_rows bigint")

# Rows that arrived together: one landed file, read at one time.
DELIVERY = (SOURCE_FILE, INGESTED_AT)


@dataclass
class RefreshReport:
    """Row counts of the tables a refresh wrote, its stage counts, and what it extracted, if anything."""
    tables: dict[str, int] = field(default_factory=dict)
    stages: dict[str, int] = field(default_factory=dict)
    checks: dict = field(default_factory=dict)
    ingest: landing.IngestReport | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Table names and row counts as a small DataFrame."""
        return spark.createDataFrame(list(self.tables.items()),
                                     "table_name string, row_count bigint")


def _describe(store: TableStore, name: str) -> None:
    if name in TABLE_DESCRIPTIONS:
        store.describe(name, TABLE_DESCRIPTIONS[name], COLUMN_DESCRIPTIONS.get(name, {}))


def log_quality(store: TableStore, checks: dict, run_at: dt.datetime | None = None) -> None:
    """Append one immutable check row, stamped with the run time in UTC."""
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    row = (run_at, checks["duplicate_count"], checks["bounds_violation_count"],
           checks["latest_ingested_at"], checks["total_rows"])
    store.append("quality_log", store.spark.createDataFrame([row], QUALITY_LOG_SCHEMA))
    _describe(store, "quality_log")


def _new_deliveries(delivered: DataFrame, store: TableStore) -> DataFrame:
    """Deliveries whose row count differs from the one last merged."""
    merged = store.read("merged_deliveries").alias("m")
    return delivered.alias("d").join(
        merged, [F.col(f"d.{c}").eqNullSafe(F.col(f"m.{c}")) for c in delivered.columns], "left_anti")


def _of_deliveries(rows: DataFrame, deliveries: DataFrame, how: str) -> DataFrame:
    return rows.alias("r").join(deliveries.alias("n"), [F.col(f"r.{c}").eqNullSafe(F.col(f"n.{c}")) for c in DELIVERY], how)


def _check(store: TableStore, result: DataFrame) -> dict:
    """Check a clean result, log the checks, and stop on a repeated id."""
    checks = quality.quality_gate(result).first().asDict()
    log_quality(store, checks)
    quality.enforce_quality_gate(checks)
    return checks


def refresh_clean_table(spark: SparkSession, raw: DataFrame, store: TableStore,
                        report: RefreshReport | None = None, incremental: bool = False,
                        range_width: int = DEFAULT_CONFIG.range_width) -> RefreshReport:
    """Clean, quarantine bad ids, deduplicate, check, log, gate, then upsert.

    With ``incremental`` and an existing clean table, only deliveries that are
    new or have grown since the last refresh are cleaned, rejected and merged
    (see :func:`cleaning.updated_requests`), and only the id ranges that hold
    their requests are written.  Older raw files are skipped by their newest
    ingest time.  The raw table is append-only, so the result equals a full
    rebuild, whatever ingest times late rows carry.
    """
    use_utc(spark)
    report = report or RefreshReport()
    staging = f"{store.root}/_staging/{new_run_id()}"
    raw.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("raw_rows")).write.parquet(f"{staging}/deliveries")
    delivered = spark.read.parquet(f"{staging}/deliveries")
    incremental = incremental and store.exists("clean")
    if incremental:
        new = _new_deliveries(delivered, store)
        since = new.agg(F.min(F.coalesce(INGESTED_AT, F.lit("0001-01-01").cast("timestamp"))).cast("string")).first()[0]
        recent = F.lit(False) if since is None else F.col(INGESTED_AT).isNull() | (F.col(INGESTED_AT) >= F.lit(since).cast("timestamp"))
        fresh = _of_deliveries(raw.where(recent), new, "left_semi")
        changed = cleaning.updated_requests(store.read("clean"), fresh)
        rejects = _of_deliveries(store.read("rejects"), new, "left_anti").unionByName(cleaning.rejected_records(fresh))
    else:
        changed, rejects = cleaning.build_clean_table(raw), cleaning.rejected_records(raw)

    # The rejects and the staged clean rows are independent writes.
    with ThreadPoolExecutor(max_workers=2) as pool:
        writes = [pool.submit(store.replace, "rejects", rejects), pool.submit(changed.write.parquet, f"{staging}/clean")]
        for write in writes:
            write.result()
    staged = result = spark.read.parquet(f"{staging}/clean")
    if incremental:
        untouched = store.read("clean").join(staged.select("complaint_id"), "complaint_id", "left_anti")
        result = untouched.unionByName(staged)

    checks = _check(store, result)
    store.upsert("clean", staged, ["complaint_id"], check_unique=False, range_width=range_width)
    store.replace("merged_deliveries", delivered)
    _describe(store, "clean")

    rejected = store.read("rejects").count()
    raw_rows = delivered.agg(F.coalesce(F.sum("raw_rows"), F.lit(0))).first()[0]
    report.stages.update({"raw_rows": raw_rows, "rejected_rows": rejected, "clean_rows": checks["total_rows"],
                          "removed_by_dedup": raw_rows - rejected - checks["total_rows"]})
    report.checks = checks
    report.tables.update({"clean": store.read("clean").count(), "rejects": rejected,
                          "quality_log": store.read("quality_log").count()})
    return report


def compute_marts(clean: DataFrame, series: DataFrame, config: RunConfig) -> dict[str, DataFrame]:
    """The four summaries from one clean snapshot and one temperature series."""
    return {
        "agency_performance": metrics.agency_performance(clean, config.as_of),
        "borough_metrics": metrics.borough_metrics(clean, config.as_of),
        "channel_trends": metrics.channel_trends(clean),
        "daily_volume_vs_weather": weather.daily_volume_vs_weather(
            series, metrics.daily_category_volume(clean)),
    }


def refresh_marts(spark: SparkSession, clean: DataFrame, fetches: DataFrame, store: TableStore,
                  config: RunConfig, prune: bool = False,
                  report: RefreshReport | None = None) -> RefreshReport:
    """Publish the summaries and the daily series, each committed separately.

    Summaries are upserted on their grain with null matching null; with
    ``prune`` a summary is replaced in full, so grains that no longer occur
    disappear.  The daily series is always replaced in full.
    """
    use_utc(spark)
    report = report or RefreshReport()
    series = weather.daily_series(fetches, config.series_start, config.series_end, config.today)
    store.replace("daily_series", series)
    _describe(store, "daily_series")
    stored_series = store.read("daily_series")

    def publish(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        if prune:
            store.replace(name, df)
        else:
            store.upsert(name, df, SUMMARY_GRAIN[name], null_safe=True)
        _describe(store, name)
        return name, store.read(name).count()

    # The summaries are independent, so their jobs run side by side; each
    # table still commits and is described on its own.
    marts = compute_marts(clean, stored_series, config)
    with ThreadPoolExecutor(max_workers=len(marts)) as pool:
        report.tables.update(dict(pool.map(publish, marts.items())))
    report.tables["daily_series"] = stored_series.count()
    return report


def refresh_all(spark: SparkSession, raw: DataFrame, fetches: DataFrame, store: TableStore,
                config: RunConfig) -> RefreshReport:
    """Clean-table refresh, then summaries from the clean snapshot just published."""
    report = refresh_clean_table(spark, raw, store, incremental=config.incremental_clean, range_width=config.range_width)
    refresh_marts(spark, store.read("clean"), fetches, store, config, prune=True, report=report)
    return report


def published_descriptions(store: TableStore) -> DataFrame:
    """Catalog read-back of the summary tables' descriptions and column types."""
    return store.descriptions(SUMMARY_TABLES)


def end_to_end(spark: SparkSession, source, workspace: Workspace, fetches: DataFrame,
               config: RunConfig) -> RefreshReport:
    """Scheduled run: extract and land, stream into the raw table, refresh everything.

    Each step starts only after the previous one succeeded.  A rerun lands
    nothing new (the cursor has moved), the stream checkpoint appends nothing,
    and the refresh rewrites identical tables and one more log row.
    """
    ingest = landing.ingest_from_source(spark, source, workspace.cursor, workspace.landing, config)
    workspace.stream_landed()
    raw = workspace.raw_rows()
    report = refresh_all(spark, raw, fetches, workspace.store, config)
    report.ingest = ingest
    report.tables["raw"] = raw.count()
    report.tables["cursor"] = 1 if workspace.cursor.read() else 0
    return report


RUN_LOG_SCHEMA = ("run_at string, since string, records bigint, chunks bigint, pages bigint, new_cursor string, "
                  "raw_rows bigint, clean_rows bigint")


def scheduled_run(spark: SparkSession, source, workspace: Workspace, fetches: DataFrame, run_at: str,
                  config: RunConfig = DEFAULT_CONFIG) -> RefreshReport:
    """One run of the schedule at ``run_at`` over a lasting workspace, noted in its ``run_log`` table.

    The run continues from the cursor, stream checkpoint and tables that the
    previous one left, merges only new deliveries into the clean table, and
    measures open ages at ``run_at``.
    """
    report = end_to_end(spark, source, workspace, fetches, replace(config.at(run_at), incremental_clean=True))
    ingest, tables = report.ingest, report.tables
    run = spark.createDataFrame(
        [(run_at, ingest.plan.since, ingest.records, len(ingest.ranges), ingest.pages, ingest.new_cursor,
          tables["raw"], tables["clean"])], RUN_LOG_SCHEMA)
    open_age = metrics.median_open_age(workspace.store.read("clean"), run_at)
    workspace.store.append("run_log", run.withColumn("run_at", F.col("run_at").cast("timestamp")).join(open_age, how="left"))
    _describe(workspace.store, "run_log")
    return report


def catch_up(spark: SparkSession, source: DataFrame, workspace: Workspace, fetches: DataFrame,
             config: RunConfig) -> DataFrame:
    """Bring the tables up to the source's current records; every clean request and how it changed.

    Extraction follows creation time, so it never sees later closures and late
    entries.  Here all current records with a usable id, the last changed one
    per id, are landed and streamed into the raw table as new versions, and
    the clean table and summaries are refreshed from it.  ``change`` is
    ``new``, ``changed`` or ``same``, by the request's state before.  A record
    older than a delivered version changes nothing.
    """
    use_utc(spark)
    store = workspace.store
    if not store.exists("clean"):
        refresh_clean_table(spark, workspace.raw_rows(), store)
    before = store.read_fixed("clean")
    landing.land_records(source_checks.current_records(source), workspace.landing, config.as_of[:10], config.page_size)
    workspace.stream_landed()
    refresh_all(spark, workspace.raw_rows(), fetches, store, replace(config, incremental_clean=True))
    return source_checks.changes(before, store.read("clean"))


def withdraw_delivery(spark: SparkSession, workspace: Workspace, fetches: DataFrame, ingest_date: str,
                      config: RunConfig) -> DataFrame:
    """Take the delivery of one ingest date back out; every clean request and how that changed it.

    Its files leave the raw table.  Requests that it held return to their
    latest state in the other deliveries, or go if there is none, and only the
    id ranges that hold them are written.  The summaries follow.  ``change`` is
    ``removed``, ``reverted`` or ``same``.  The requests concerned are found in
    the withdrawn rows themselves, so a rerun completes a run that stopped
    midway, and otherwise changes nothing.
    """
    use_utc(spark)
    store = workspace.store
    if not store.exists("clean"):
        refresh_clean_table(spark, workspace.raw_rows(), store, range_width=config.range_width)
    before = store.read_fixed("clean")
    of_delivery = F.coalesce(F.col(SOURCE_FILE).contains(f"/ingest_date={ingest_date}/"), F.lit(False))
    faulty = workspace.raw_rows(withdrawn=True).where(of_delivery)
    workspace.withdraw(faulty.select(SOURCE_FILE))

    staging = f"{store.root}/_staging/{new_run_id()}"
    cleaning.cast_key(faulty).select("complaint_id").where("complaint_id is not null").distinct().write.parquet(f"{staging}/ids")
    ids = spark.read.parquet(f"{staging}/ids")
    versions = cleaning.prepare_records(workspace.raw_rows()).join(ids, "complaint_id", "left_semi")
    cleaning.clean_from_prepared(versions).write.parquet(f"{staging}/clean")
    restored = spark.read.parquet(f"{staging}/clean")

    _check(store, before.join(ids, "complaint_id", "left_anti").unionByName(restored))
    store.upsert("clean", restored, ["complaint_id"], check_unique=False, gone=ids)
    for name in ("rejects", "merged_deliveries"):
        store.replace(name, store.read(name).where(~of_delivery))
    refresh_marts(spark, store.read("clean"), fetches, store, config, prune=True)
    return source_checks.reversions(before, store.read("clean"))
