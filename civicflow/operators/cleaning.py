"""Per-row cleaning, deduplication and derived duration columns.

Everything here is a narrow projection except the deduplication, which
shuffles once on the request id.  ``row_number() == 1`` over the id lets
Spark insert a partial group limit before the shuffle, so a request with
very many versions is cut to one candidate per map task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from civicflow.functions.text import (
    clean_text, collapse_ws, nullify_placeholder, request_id, title_words,
)
from civicflow.functions.times import (
    hundredths_of_hour, hundredths_to_hours, parse_local_time, seconds_between,
    timestamp_lit, whole_hours_between,
)
from civicflow.schema import (
    CLEAN_COLUMNS, INGESTED_AT, KEPT_COLUMNS, MAX_DURATION_SECONDS,
    PREPARED_COLUMNS, SOURCE_FILE, TEXT_COLUMNS, TIME_COLUMNS,
    TITLE_CASE_COLUMNS, UPPER_CASE_COLUMNS,
)

# Columns ranked first when choosing a request's latest version, most
# significant first; the remaining prepared columns follow in output order.
RECENCY_COLUMNS = ("last_updated_at", INGESTED_AT, SOURCE_FILE)


# ---------------------------------------------------------------- per row

def select_rename(raw: DataFrame) -> DataFrame:
    """Keep the 15 raw columns the clean layer uses, under their clean names."""
    return raw.select(*[F.col(src).alias(dst) for src, dst in KEPT_COLUMNS])


def collapse_whitespace(df: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Collapse whitespace runs and trim, in every text column but the times."""
    return df.withColumns({c: collapse_ws(c) for c in columns})


def nullify_placeholders(df: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Null placeholder texts such as 'N/A' or 'Unspecified' (after collapsing)."""
    return df.withColumns({c: nullify_placeholder(c) for c in columns})


def normalize_case(df: DataFrame) -> DataFrame:
    """Title-case borough, city and channel; upper-case the agency code."""
    changes = {c: title_words(c) for c in TITLE_CASE_COLUMNS}
    changes.update({c: F.upper(c) for c in UPPER_CASE_COLUMNS})
    return df.withColumns(changes)


def _reconciled_status(closed_at: Column, source_status: Column) -> Column:
    return (F.when(closed_at.isNotNull(), F.lit("Closed"))
            .otherwise(F.coalesce(source_status, F.lit("Open"))))


def prepare_records(raw: DataFrame, keep_source_status: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """All per-row cleaning; the row count is unchanged.

    Text is whitespace-collapsed, placeholder-nulled and case-normalised, the
    id becomes a 64-bit integer, times are parsed, and status is derived from
    the close time.  With ``keep_source_status`` the cleaned source status is
    kept as an extra ``source_status`` column.  The raw columns named in
    ``keep`` follow unchanged.

    Cleaning and typing are separate projections so each column's regular
    expression runs once per row.
    """
    renamed = raw.select(*[F.col(src).alias(dst) for src, dst in KEPT_COLUMNS], *keep)
    cleaned = renamed.select(*[
        request_id(c).alias(c) if c == "complaint_id"
        else clean_text(c).alias(c) if c in TEXT_COLUMNS
        else parse_local_time(c).alias(c) if c in TIME_COLUMNS
        else F.col(c) for c in PREPARED_COLUMNS], *keep)
    final = {c: title_words(c) for c in TITLE_CASE_COLUMNS}
    final.update({c: F.upper(c) for c in UPPER_CASE_COLUMNS})
    final["status"] = _reconciled_status(F.col("closed_at"), F.col("status"))
    columns = [final.get(c, F.col(c)).alias(c) for c in PREPARED_COLUMNS]
    if keep_source_status:
        columns.append(F.col("status").alias("source_status"))
    return cleaned.select(*columns, *keep)


def cast_key(raw: DataFrame) -> DataFrame:
    """Raw id text beside its 64-bit integer reading (null when not an integer)."""
    return raw.select("unique_key",
                      request_id("unique_key").alias("complaint_id"))


def parse_timestamps(raw: DataFrame) -> DataFrame:
    """Raw created, closed and updated texts beside their parsed times."""
    pairs = [("created_date", "created_at"), ("closed_date", "closed_at"),
             ("resolution_action_updated_date", "last_updated_at")]
    return raw.select(*[src for src, _ in pairs],
                      *[parse_local_time(src).alias(dst) for src, dst in pairs])


def reconcile_status(raw: DataFrame) -> DataFrame:
    """Derived status beside the close time and the cleaned source status."""
    closed_at = parse_local_time("closed_date")
    source_status = clean_text("status")
    return raw.select(
        request_id("unique_key").alias("complaint_id"),
        closed_at.alias("closed_at"),
        source_status.alias("source_status"),
        _reconciled_status(closed_at, source_status).alias("status"))


# ---------------------------------------------------------- deduplication

def latest_version_order(columns, key: str = "complaint_id") -> list[Column]:
    """Ordering that puts a request's latest delivered version first.

    Newest update time (null lowest), newest ingest time, greatest source
    file, then the remaining columns in output order, greater first and null
    lowest, so the winner never depends on input order or partitioning.
    """
    rest = [c for c in columns if c != key and c not in RECENCY_COLUMNS]
    return [F.col(c).desc_nulls_last() for c in (*RECENCY_COLUMNS, *rest)]


def keep_latest(df: DataFrame, key: str = "complaint_id") -> DataFrame:
    """One row per ``key`` (null keys form one group): its latest version."""
    order = latest_version_order(df.columns, key)
    window = Window.partitionBy(key).orderBy(*order)
    return (df.withColumn("_version_rank", F.row_number().over(window))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def latest_per_key(prepared: DataFrame) -> DataFrame:
    """Latest state of every request with a usable id."""
    return keep_latest(prepared.where(F.col("complaint_id").isNotNull()))


# ------------------------------------------------------ derived durations

def duration_seconds() -> Column:
    """Closed minus created, in whole seconds; null while either is missing."""
    return seconds_between("created_at", "closed_at")


def duration_valid(seconds: Column) -> Column:
    """False only for a negative or longer-than-five-years duration."""
    return F.coalesce(seconds.between(0, MAX_DURATION_SECONDS), F.lit(True))


def flag_duration_bounds(df: DataFrame, keep_seconds: bool = False) -> DataFrame:
    """Add ``_duration_valid`` (and optionally ``duration_seconds``); no row is dropped."""
    out = df.withColumn("duration_seconds", duration_seconds())
    out = out.withColumn("_duration_valid", duration_valid(F.col("duration_seconds")))
    return out if keep_seconds else out.drop("duration_seconds")


def resolution_hours_column(seconds: Column, valid: Column) -> Column:
    """Hours as ``decimal(10,2)``, half up; null when open or flagged."""
    return F.when(valid & seconds.isNotNull(),
                  hundredths_to_hours(hundredths_of_hour(seconds)))


def add_resolution_hours(df: DataFrame) -> DataFrame:
    """Add the duration flag and resolution hours computed from the row's times."""
    seconds = duration_seconds()
    valid = duration_valid(seconds)
    return df.withColumns({
        "_duration_valid": valid,
        "response_time_hours": resolution_hours_column(seconds, valid),
    })


def duration_report(prepared: DataFrame) -> DataFrame:
    """Per prepared row: id, times, whole-second duration and its validity."""
    seconds = duration_seconds()
    return prepared.select("complaint_id", "created_at", "closed_at",
                           seconds.alias("duration_seconds"),
                           duration_valid(seconds).alias("_duration_valid"))


def resolution_hours(prepared: DataFrame) -> DataFrame:
    """Per prepared row: duration, validity flag and resolution hours."""
    seconds = duration_seconds()
    valid = duration_valid(seconds)
    return prepared.select("complaint_id", seconds.alias("duration_seconds"),
                           valid.alias("_duration_valid"),
                           resolution_hours_column(seconds, valid).alias("response_time_hours"))


def finalize_records(prepared: DataFrame) -> DataFrame:
    """Deduplicate to the latest version per id, then add flag and hours."""
    return add_resolution_hours(keep_latest(prepared.select(*PREPARED_COLUMNS)))


def clean_from_prepared(prepared: DataFrame) -> DataFrame:
    """Prepared rows to the clean table: usable ids only, latest version, hours."""
    keyed = prepared.select(*PREPARED_COLUMNS).where(F.col("complaint_id").isNotNull())
    return add_resolution_hours(keep_latest(keyed)).select(*CLEAN_COLUMNS)


def build_clean_table(raw: DataFrame) -> DataFrame:
    """Raw versions to one typed, cleaned, latest-state row per request id."""
    return clean_from_prepared(prepare_records(raw))


def merge_latest(current: DataFrame | None, versions: DataFrame,
                 key: str = "complaint_id") -> DataFrame:
    """Stored latest-state rows updated with new versions of the same columns.

    Only stored rows whose key occurs among the new versions are ranked again
    with them; the others are copied through.  When the new keys are few,
    adaptive execution broadcasts them after measuring their size, so the
    stored state is filtered in one pass instead of being shuffled.
    """
    latest = keep_latest(versions, key)
    if current is None:
        return latest
    keys = latest.select(key)
    untouched = current.join(keys, key, "left_anti")
    touched = current.join(keys, key, "left_semi")
    return untouched.unionByName(keep_latest(touched.unionByName(latest), key))


def updated_requests(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Clean rows of all requests that occur in new raw versions, merged with those versions.

    The latest-version order is total, so the latest of (clean rows plus new
    versions) equals the latest over all versions: putting these rows in place
    of the old ones gives the same table as a full rebuild.  The flag and hours
    of all other rows depend on the row alone.
    """
    latest = latest_per_key(prepare_records(raw).select(*PREPARED_COLUMNS))
    touched = clean.select(*PREPARED_COLUMNS).join(latest.select("complaint_id"), "complaint_id", "left_semi")
    return add_resolution_hours(keep_latest(touched.unionByName(latest))).select(*CLEAN_COLUMNS)


def rejected_records(raw: DataFrame) -> DataFrame:
    """Raw rows whose id is missing or not an integer once cleaned."""
    cleaned_key = clean_text("unique_key")
    return (raw.where(request_id("unique_key").isNull())
               .select("unique_key", "created_date", INGESTED_AT, SOURCE_FILE,
                       F.when(cleaned_key.isNull(), F.lit("missing"))
                        .otherwise(F.lit("not_integer")).alias("reason")))


def flagged_durations(clean: DataFrame) -> DataFrame:
    """Clean requests whose duration is out of bounds, with the kind of fault."""
    seconds = duration_seconds()
    return (clean.where(~F.col("_duration_valid"))
                 .select("complaint_id", "agency", "complaint_type", "created_at",
                         "closed_at", seconds.alias("duration_seconds"),
                         F.when(seconds < 0, F.lit("negative"))
                          .otherwise(F.lit("too_long")).alias("kind")))


def open_age_hours(as_of: str) -> Column:
    """Whole hours a request has been open at ``as_of``, toward zero."""
    return whole_hours_between("created_at", timestamp_lit(as_of))


def open_ticket_age(clean: DataFrame, as_of: str) -> DataFrame:
    """Age in whole hours at ``as_of`` of every request without a close time."""
    return (clean.where(F.col("closed_at").isNull())
                 .select("complaint_id", "created_at",
                         open_age_hours(as_of).alias("open_age_hours")))


def cleaned_text_columns(raw: DataFrame, steps: str) -> DataFrame:
    """The renamed raw columns with the text steps named in ``steps`` applied.

    ``steps`` is a prefix of the cleaning order: ``"collapse"``,
    ``"placeholders"`` or ``"case"``.
    """
    df = collapse_whitespace(select_rename(raw))
    if steps in ("placeholders", "case"):
        df = nullify_placeholders(df)
    if steps == "case":
        df = normalize_case(df)
    return df

