"""Ready-to-run jobs over a data folder.

Each job takes a session and a folder holding the tables as
``<name>.parquet`` (``request_versions``, ``request_feed``,
``weather_fetches``, ``extract_cursor``) and returns a lazy DataFrame.  The
raw table is read once per job and every step is a Spark transformation, so
the work grows with the tables and is spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.config import DEFAULT_CONFIG, RunConfig
from civicflow.operators import (
    backlog, cleaning, history, metrics, places, quality, source_checks, weather,
)
from civicflow.plans import refresh
from civicflow.plans.workspace import Workspace
from civicflow.session import use_utc
from civicflow.sources import extraction, landing
from civicflow.sources.extraction import ExtractPlan
from civicflow.sources.raw import read_spread, read_table
from civicflow.streaming import latest_state

RAW = "request_versions"
FEED = "request_feed"
FETCHES = "weather_fetches"
CURSOR = "extract_cursor"

# Start of the re-scan window the paged scan reports on by default.
RESCAN_SINCE = "2026-06-28T12:00:00"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_spread(spark, data_dir, RAW)


def _prepared(spark, data_dir) -> DataFrame:
    return cleaning.prepare_records(_raw(spark, data_dir))


def _clean(spark, data_dir) -> DataFrame:
    return cleaning.build_clean_table(_raw(spark, data_dir))


def _series(spark, data_dir, config: RunConfig) -> DataFrame:
    use_utc(spark)
    return weather.daily_series(read_table(spark, data_dir, FETCHES), config.series_start,
                                config.series_end, config.today)


# ------------------------------------------------------------ cleaning

def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table as stored, every row and column unchanged."""
    return read_table(spark, data_dir, RAW)


def select_rename(spark, data_dir):
    """The 15 raw columns the clean layer keeps, under their clean names."""
    return cleaning.select_rename(_raw(spark, data_dir))


def collapse_whitespace(spark, data_dir):
    """Renamed columns with whitespace runs collapsed and edges trimmed (times untouched)."""
    return cleaning.cleaned_text_columns(_raw(spark, data_dir), "collapse")


def nullify_placeholders(spark, data_dir):
    """As collapse_whitespace, with placeholder texts such as 'N/A' turned into null."""
    return cleaning.cleaned_text_columns(_raw(spark, data_dir), "placeholders")


def normalize_case(spark, data_dir):
    """As nullify_placeholders, with borough, city and channel title-cased and agency upper-cased."""
    return cleaning.cleaned_text_columns(_raw(spark, data_dir), "case")


def cast_key(spark, data_dir):
    """Raw id text beside its 64-bit integer reading; null when it is not an integer."""
    return cleaning.cast_key(_raw(spark, data_dir))


def parse_timestamps(spark, data_dir):
    """Raw created, closed and updated texts beside their parsed UTC times."""
    return cleaning.parse_timestamps(_raw(spark, data_dir))


def reconcile_status(spark, data_dir):
    """Status derived from the close time, beside the source status it replaces."""
    return cleaning.reconcile_status(_raw(spark, data_dir))


def prepare_records(spark, data_dir):
    """Every raw row fully cleaned and typed; no row added or removed."""
    return _prepared(spark, data_dir)


def latest_per_key(spark, data_dir):
    """Each request's latest delivered version (rows with usable ids only)."""
    return cleaning.latest_per_key(_prepared(spark, data_dir))


def flag_duration_bounds(spark, data_dir):
    """Per prepared row: whole-second duration and whether it is within bounds."""
    return cleaning.duration_report(_prepared(spark, data_dir))


def resolution_hours(spark, data_dir):
    """Per prepared row: duration, bounds flag and resolution hours."""
    return cleaning.resolution_hours(_prepared(spark, data_dir))


def finalize_records(spark, data_dir):
    """Latest version per id (null ids as one group) with flag and hours."""
    return cleaning.finalize_records(_prepared(spark, data_dir))


def build_clean_table(spark, data_dir):
    """The clean table: one typed, cleaned, latest-state row per request id."""
    return _clean(spark, data_dir)


def rejected_records(spark, data_dir):
    """Raw rows whose id is missing or not an integer, with the reason."""
    return cleaning.rejected_records(_raw(spark, data_dir))


def flagged_durations(spark, data_dir):
    """Clean requests with a negative or longer-than-five-years duration, for review."""
    return cleaning.flagged_durations(_clean(spark, data_dir))


def open_ticket_age(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Whole hours each open request has been open at the as-of time."""
    return cleaning.open_ticket_age(_clean(spark, data_dir), config.as_of)


# ------------------------------------------------------------ summaries

def closed_stats_monthly(spark, data_dir):
    """Closed count, median and p90 hours per agency, type and closing month."""
    return metrics.closed_stats_monthly(_clean(spark, data_dir))


def open_backlog_stats(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Open count and median open age per agency and type."""
    return metrics.open_backlog_stats(_clean(spark, data_dir), config.as_of)


def agency_performance(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Monthly resolution statistics per agency and type beside the open backlog."""
    return metrics.agency_performance(_clean(spark, data_dir), config.as_of)


def agency_performance_approx(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """agency_performance with sketch quantiles for very large groups."""
    return metrics.agency_performance(_clean(spark, data_dir), config.as_of, approx=True)


def borough_metrics(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Closed and open counts and quantiles per borough and type, all periods."""
    return metrics.borough_metrics(_clean(spark, data_dir), config.as_of)


def borough_metrics_approx(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """borough_metrics with sketch quantiles for very large groups."""
    return metrics.borough_metrics(_clean(spark, data_dir), config.as_of, approx=True)


def borough_weighted_median(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """One closure-weighted resolution time per borough, missing boroughs labelled."""
    return metrics.borough_weighted_median(borough_metrics(spark, data_dir, config))


def channel_trends(spark, data_dir):
    """Requests per intake channel and creation month."""
    return metrics.channel_trends(_clean(spark, data_dir))


def channel_share(spark, data_dir):
    """Each channel's share of its creation month's requests."""
    return metrics.channel_share(channel_trends(spark, data_dir))


def daily_category_volume(spark, data_dir):
    """Heating requests per creation day."""
    return metrics.daily_category_volume(_clean(spark, data_dir))


def slowest_agencies(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """The ten slowest agency and type pairs in the last complete month."""
    return metrics.slowest_agencies(_clean(spark, data_dir), config.as_of)


def backlog_by_agency(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Open backlog of the agencies' qualifying pairs in the last complete month, top ten."""
    return metrics.backlog_by_agency(_clean(spark, data_dir), config.as_of)


def instant_closures(spark, data_dir):
    """Agency, type and month groups closing requests within a minute of creation."""
    return metrics.instant_closures(_clean(spark, data_dir))


def mart_reconciliation(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Whether the agency summary's counts add back to the clean table's, per pair."""
    clean = _clean(spark, data_dir)
    return metrics.mart_reconciliation(metrics.agency_performance(clean, config.as_of), clean)


def closure_within_target(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Share of closed requests resolved within the target hours, per agency, type and month."""
    return metrics.closure_within_target(_clean(spark, data_dir), config.target_hours)


def channel_by_borough(spark, data_dir):
    """Requests per borough and intake channel, with the channel's share of its borough."""
    return metrics.channel_by_borough(_clean(spark, data_dir))


def wait_until_closed(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Median and p90 wait until closed per agency and type, open requests counted in."""
    return backlog.wait_until_closed(_clean(spark, data_dir), config.as_of)


def daily_open_backlog(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Requests opened, closed and still open per agency at the end of every day."""
    return backlog.daily_open_backlog(_clean(spark, data_dir), config.start_date[:10], config.series_end)


def raised_again(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Closed requests followed by a new one for the same problem at the same address."""
    return backlog.raised_again(_clean(spark, data_dir), config.raised_again_days)


def request_history(spark, data_dir):
    """Every state a request was known in, with the period during which it was current."""
    return history.request_history(_prepared(spark, data_dir))


def request_places(spark, data_dir):
    """Coordinates, address and community board of every request."""
    return places.request_places(_raw(spark, data_dir))


def hot_spots(spark, data_dir):
    """Where each type of request clusters beyond chance."""
    return places.hot_spots(_raw(spark, data_dir))


# -------------------------------------------------------------- weather

def transpose_parallel_arrays(spark, data_dir):
    """Every weather payload as one row per position of its arrays."""
    return weather.transpose_parallel_arrays(read_table(spark, data_dir, FETCHES))


def daily_series_scan(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Daily temperatures for the configured range from the latest weather fetch."""
    return _series(spark, data_dir, config)


def daily_volume_vs_weather(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Daily heating requests beside daily temperatures; quiet days as zero."""
    return weather.daily_volume_vs_weather(_series(spark, data_dir, config),
                                           daily_category_volume(spark, data_dir))


def heat_temperature_correlation(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Correlation of daily heating requests with daily mean temperature."""
    return weather.heat_temperature_correlation(daily_volume_vs_weather(spark, data_dir, config))


def heat_days_missing_weather(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Heating-request days that have no temperature row."""
    return weather.heat_days_missing_weather(daily_category_volume(spark, data_dir),
                                             _series(spark, data_dir, config))


def heat_response_by_temperature(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Volume and resolution hours of heating requests by how cold the day was."""
    return weather.heat_response_by_temperature(_series(spark, data_dir, config), _clean(spark, data_dir))


def heat_volume_forecast(spark, data_dir, config: RunConfig = DEFAULT_CONFIG, first: str = "2026-01-01"):
    """Heating requests to expect each day, from its temperature and the weeks before it."""
    return weather.heat_volume_forecast(daily_volume_vs_weather(spark, data_dir, config), first)


# -------------------------------------------------------------- quality

def duplicate_count(spark, data_dir):
    """Raw rows beyond the first per request id (a missing id counts as one id)."""
    return quality.duplicate_count(_prepared(spark, data_dir))


def bounds_violation_count(spark, data_dir):
    """Clean requests whose duration is flagged as out of bounds."""
    return quality.bounds_violation_count(_clean(spark, data_dir))


def freshness_summary(spark, data_dir):
    """Latest ingest time and row count of the clean table."""
    return quality.freshness_summary(_clean(spark, data_dir))


def quality_report(spark, data_dir):
    """Duplicates, bounds violations, freshness and row count of the clean table."""
    return quality.quality_report(_clean(spark, data_dir))


def row_reconciliation(spark, data_dir):
    """Row counts at each cleaning stage."""
    return quality.row_reconciliation(_prepared(spark, data_dir))


def placeholder_profile(spark, data_dir):
    """Per cleaned text column: source nulls and placeholders cleaning nulled."""
    return quality.placeholder_profile(_raw(spark, data_dir))


def redelivery_profile(spark, data_dir):
    """Number of requests per count of delivered raw versions."""
    return quality.redelivery_profile(_prepared(spark, data_dir))


def status_mismatch_report(spark, data_dir):
    """Source status text against the presence of a close time."""
    prepared = cleaning.prepare_records(_raw(spark, data_dir), keep_source_status=True)
    return quality.status_mismatch_report(cleaning.latest_per_key(prepared))


# ------------------------------------------------------- source checks

def stale_open_tickets(spark, data_dir):
    """Requests open in the clean table that the source now shows closed."""
    return source_checks.stale_open_tickets(_clean(spark, data_dir),
                                            read_table(spark, data_dir, FEED))


def late_entered_requests(spark, data_dir):
    """Source rows entered more than a day after their creation time."""
    use_utc(spark)
    return source_checks.late_entered_requests(read_table(spark, data_dir, FEED))


def extraction_gaps(spark, data_dir):
    """Per creation day: source records within the cursor's reach, and those never delivered."""
    use_utc(spark)
    state = read_table(spark, data_dir, CURSOR).first()
    return source_checks.extraction_gaps(read_table(spark, data_dir, RAW), read_table(spark, data_dir, FEED),
                                         state["start_date"], state["max_created_date"])


# ----------------------------------------------------------- extraction

def _extract_plan(spark, data_dir, config: RunConfig) -> ExtractPlan:
    state = read_table(spark, data_dir, CURSOR).first()
    return extraction.plan_extract(state.asDict() if state else None, config.start_date,
                                   config.until)


def _feed(spark, data_dir) -> DataFrame:
    use_utc(spark)
    return read_spread(spark, data_dir, FEED)


def paged_range_scan(spark, data_dir, since: str = RESCAN_SINCE,
                     config: RunConfig = DEFAULT_CONFIG):
    """Source rows of a re-scan window with their day range, position and page."""
    return extraction.paged_range_scan(_feed(spark, data_dir), since, config.until,
                                       config.page_size)


def incremental_extract(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Bounds, row count and next cursor of an extraction from the stored cursor, landed and committed."""
    ws = Workspace.fresh(spark, "incremental_extract", cursor_seed=read_table(spark, data_dir, CURSOR))
    report = landing.ingest_from_source(spark, _feed(spark, data_dir), ws.cursor, ws.landing, config)
    plan = report.plan
    return spark.createDataFrame([(plan.since, plan.until, report.records, report.new_cursor, plan.start_date)],
                                 "since string, until string, records bigint, new_cursor string, start_date string")


def ingest_run_summary(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Per day range of that extraction: records, pages and the cursor after it."""
    plan = _extract_plan(spark, data_dir, config)
    return extraction.ingest_run_summary(spark, _feed(spark, data_dir), plan.since, plan.until,
                                         config.page_size)


def cursor_progress(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """A backfill from the configured start, landed and committed, with the cursor after each day."""
    ws = Workspace.fresh(spark, "cursor_progress")
    report = landing.ingest_from_source(spark, _feed(spark, data_dir), ws.cursor, ws.landing, config)
    return report.to_frame(spark).drop("pages")


def extract_by_update_time(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Source rows changed since the cursor minus a look-back, by last-change time."""
    cursor = read_table(spark, data_dir, CURSOR).first()["max_created_date"]
    return extraction.extract_by_update_time(_feed(spark, data_dir), cursor,
                                             config.lookback_days, config.until)


# ------------------------------------------------ landing, tables, streams

def landing_write(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Extracted records landed as gzip JSON lines, read back with their file names."""
    ws = Workspace.fresh(spark, "landing_write")
    plan = _extract_plan(spark, data_dir, config)
    records = extraction.select_interval(_feed(spark, data_dir), plan.since, plan.until)
    landing.land_records(records.drop("_created"), ws.landing, config.as_of[:10],
                         config.page_size)
    landed = landing.read_landed(spark, ws.landing, "row_id string, unique_key string")
    return landed.select("row_id", "unique_key", "ingest_date", "file_name")


def ingest_from_source(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Extract, land and commit the cursor; the landed rows read back."""
    ws = Workspace.fresh(spark, "ingest_from_source", cursor_seed=read_table(spark, data_dir, CURSOR))
    landing.ingest_from_source(spark, _feed(spark, data_dir), ws.cursor, ws.landing, config)
    landed = landing.read_landed(spark, ws.landing,
                                 "row_id string, unique_key string, created_date string")
    return landed.select("row_id", "unique_key", "created_date", "ingest_date")


def refresh_clean_table(spark, data_dir):
    """Refresh the clean table from the raw table into a fresh store; its rows."""
    ws = Workspace.fresh(spark, "refresh_clean_table")
    refresh.refresh_clean_table(spark, _raw(spark, data_dir), ws.store)
    return ws.store.read("clean")


def _stored_clean(spark, data_dir, ws: Workspace) -> DataFrame:
    """The clean rows, computed once however many summaries read them."""
    path = f"{ws.root}/staging/clean"
    _clean(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def refresh_marts(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Publish the summaries and daily series from the clean rows; row counts."""
    ws = Workspace.fresh(spark, "refresh_marts")
    report = refresh.refresh_marts(spark, _stored_clean(spark, data_dir, ws),
                                   read_table(spark, data_dir, FETCHES), ws.store, config)
    return report.to_frame(spark)


def refresh_all(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Clean-table refresh then summaries, into a fresh store; row counts."""
    ws = Workspace.fresh(spark, "refresh_all")
    report = refresh.refresh_all(spark, _raw(spark, data_dir),
                                 read_table(spark, data_dir, FETCHES), ws.store, config)
    return report.to_frame(spark)


def publish_documented_table(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Catalog descriptions of the published summaries, read back."""
    ws = Workspace.fresh(spark, "publish_documented_table")
    refresh.refresh_marts(spark, _stored_clean(spark, data_dir, ws), read_table(spark, data_dir, FETCHES),
                          ws.store, config)
    return refresh.published_descriptions(ws.store)


def end_to_end_refresh(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Extract, land, stream into the raw table, then refresh everything.

    The existing raw table is the data folder's ``request_versions``; the
    stream appends newly landed rows to a raw folder of this run, and the
    refresh reads both.
    """
    ws = Workspace.fresh(spark, "end_to_end_refresh", existing_raw=_raw(spark, data_dir),
                         cursor_seed=read_table(spark, data_dir, CURSOR))
    report = refresh.end_to_end(spark, _feed(spark, data_dir), ws, read_table(spark, data_dir, FETCHES), config)
    return report.to_frame(spark)


def catch_up_from_source(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """The clean table brought up to the source's current records, and how each request changed."""
    ws = Workspace.fresh(spark, "catch_up_from_source", existing_raw=_raw(spark, data_dir))
    return refresh.catch_up(spark, read_table(spark, data_dir, FEED), ws, read_table(spark, data_dir, FETCHES), config)


def withdraw_delivery(spark, data_dir, config: RunConfig = DEFAULT_CONFIG, ingest_date: str = "2026-03-02"):
    """The clean table without one faulty delivery, and what became of each request."""
    ws = Workspace.fresh(spark, "withdraw_delivery", existing_raw=_raw(spark, data_dir))
    return refresh.withdraw_delivery(spark, ws, read_table(spark, data_dir, FETCHES), ingest_date, config)


def restated_months(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Each month's closure figures as first reported, beside those after catching up with the source."""
    return history.restated_months(request_history(spark, data_dir), catch_up_from_source(spark, data_dir, config),
                                   config.start_date[:10], config.last_restated_month)


def incidents(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Simultaneous requests about one problem at one address, merged, after catching up with the source."""
    return backlog.incidents(catch_up_from_source(spark, data_dir, config))


def remaining_wait(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """How much longer each open request is likely to wait, after catching up with the source."""
    return backlog.remaining_wait(catch_up_from_source(spark, data_dir, config), config.as_of)


def _raw_files(data_dir: str) -> str:
    """The raw table as a path that a file stream accepts, be it one file or a folder of files."""
    return f"{data_dir}/{RAW}.parque[t]"


def stream_latest_state(spark, data_dir):
    """The raw table streamed into a latest-state table; its rows."""
    ws = Workspace.fresh(spark, "stream_latest_state")
    latest_state.stream_latest_state(spark, _raw_files(data_dir), ws.store, ws.checkpoint("latest"),
                                     counts_table=None)
    return ws.store.read("latest_state")


def stream_channel_counts(spark, data_dir):
    """Channel counts maintained over the raw stream; their rows."""
    ws = Workspace.fresh(spark, "stream_channel_counts")
    latest_state.stream_latest_state(spark, _raw_files(data_dir), ws.store, ws.checkpoint("latest"))
    return ws.store.read("channel_counts")


def quality_gate(spark, data_dir):
    """Check the clean result, append the check row to the log, then gate.

    Returns the check row with ``passed``; raises before any clean write when
    a request id repeats.
    """
    ws = Workspace.fresh(spark, "quality_gate")
    checks = quality.quality_gate(_stored_clean(spark, data_dir, ws))
    row = checks.first().asDict()
    refresh.log_quality(ws.store, row)
    quality.enforce_quality_gate(row)
    return checks


def backlog_age_bands(spark, data_dir, config: RunConfig = DEFAULT_CONFIG):
    """Open requests per agency, type and age band at the as-of time."""
    return metrics.backlog_age_bands(_clean(spark, data_dir), config.as_of)


def resolution_trend(spark, data_dir):
    """Month-over-month change of median resolution hours per agency and type."""
    return metrics.resolution_trend(metrics.closed_stats_monthly(_clean(spark, data_dir)))


def reopened_requests(spark, data_dir):
    """Requests delivered closed and later delivered open again."""
    return quality.reopened_requests(_prepared(spark, data_dir))
