"""Reference SQL (DuckDB dialect) for the cleaning jobs.

Each constant states, independently of the Spark code, what one cleaning
job returns when ``request_versions`` is a view of the raw table.  Tests run
these statements and compare them with the Spark results.
"""

from __future__ import annotations

TEXT_COLUMNS = ("complaint_id", "agency", "agency_name", "complaint_type", "description",
                "borough", "status", "intake_channel", "incident_address", "city",
                "_source_file")
PREPARED_COLUMNS = ("complaint_id", "created_at", "closed_at", "last_updated_at", "agency",
                    "agency_name", "complaint_type", "description", "borough", "status",
                    "intake_channel", "incident_address", "city", "_ingested_at",
                    "_source_file")


def collapse(x: str) -> str:
    """Whitespace runs to one space, then edge spaces trimmed."""
    return rf"trim(regexp_replace({x}, '[ \t\n\r\f\v]+', ' ', 'g'), ' ')"


def clean(x: str) -> str:
    """Collapsed text, or null for a placeholder."""
    c = collapse(x)
    return f"(CASE WHEN lower({c}) IN ('', 'n/a', 'unspecified', 'unknown') THEN NULL ELSE {c} END)"


def title(x: str) -> str:
    """Upper first letter and lower rest of every space-delimited word."""
    return (f"array_to_string(list_transform(string_split({x}, ' '), "
            f"lambda w: upper(w[1:1]) || lower(w[2:])), ' ')")


def strict_bigint(x: str) -> str:
    """Optional sign and digits as a 64-bit integer, else null."""
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN try_cast({x} AS BIGINT) END)"


def local_time(x: str) -> str:
    """ISO local date-time (or bare date) text as a timestamp, else null."""
    pattern = r"\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
    return f"(CASE WHEN regexp_full_match({x}, '{pattern}') THEN try_cast({x} AS TIMESTAMP) END)"


RENAMED_CTE = """renamed AS (
  SELECT unique_key AS complaint_id, created_date AS created_at, closed_date AS closed_at,
         resolution_action_updated_date AS last_updated_at, agency, agency_name,
         complaint_type, descriptor AS description, borough, status,
         open_data_channel_type AS intake_channel, incident_address, city,
         timezone('UTC', _ingested_at) AS _ingested_at, _source_file
  FROM request_versions)"""

PREPARED_CTE = RENAMED_CTE + f""",
prepared AS (
  SELECT {strict_bigint(clean('complaint_id'))} AS complaint_id,
         {local_time('created_at')} AS created_at,
         {local_time('closed_at')} AS closed_at,
         {local_time('last_updated_at')} AS last_updated_at,
         upper({clean('agency')}) AS agency,
         {clean('agency_name')} AS agency_name,
         {clean('complaint_type')} AS complaint_type,
         {clean('description')} AS description,
         {title(clean('borough'))} AS borough,
         CASE WHEN {local_time('closed_at')} IS NOT NULL THEN 'Closed'
              ELSE coalesce({clean('status')}, 'Open') END AS status,
         {title(clean('intake_channel'))} AS intake_channel,
         {clean('incident_address')} AS incident_address,
         {title(clean('city'))} AS city,
         _ingested_at,
         {clean('_source_file')} AS _source_file,
         {clean('status')} AS source_status
  FROM renamed)"""

LATEST_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in
    ("last_updated_at", "_ingested_at", "_source_file", "created_at", "closed_at", "agency",
     "agency_name", "complaint_type", "description", "borough", "status", "intake_channel",
     "incident_address", "city", "source_status"))

_SECONDS = ("(epoch_us(date_trunc('second', closed_at)) "
            "- epoch_us(date_trunc('second', created_at))) // 1000000")

LATEST_CTE = PREPARED_CTE + f""",
latest AS (
  SELECT * FROM prepared WHERE complaint_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY {LATEST_ORDER}) = 1),
flagged AS (
  SELECT *, {_SECONDS} AS duration_seconds FROM latest),
clean AS (
  SELECT {', '.join(PREPARED_COLUMNS)},
         coalesce(duration_seconds BETWEEN 0 AND 157788000, true) AS _duration_valid,
         CASE WHEN duration_seconds BETWEEN 0 AND 157788000
              THEN CAST(CAST((duration_seconds + 18) // 36 AS DECIMAL(12,0)) * 0.01 AS DECIMAL(10,2))
         END AS response_time_hours
  FROM flagged)"""

CLEAN_CTE = LATEST_CTE

SELECT_RENAME_SQL = f"WITH {RENAMED_CTE} SELECT * FROM renamed"

COLLAPSE_WHITESPACE_SQL = f"""WITH {RENAMED_CTE}
SELECT {', '.join(collapse(c) + ' AS ' + c if c in TEXT_COLUMNS else c for c in PREPARED_COLUMNS)}
FROM renamed"""

NULLIFY_PLACEHOLDERS_SQL = f"""WITH {RENAMED_CTE}
SELECT {', '.join(clean(c) + ' AS ' + c if c in TEXT_COLUMNS else c for c in PREPARED_COLUMNS)}
FROM renamed"""


def _cased(c: str) -> str:
    if c in ("borough", "city", "intake_channel"):
        return f"{title(clean(c))} AS {c}"
    if c == "agency":
        return f"upper({clean(c)}) AS {c}"
    return f"{clean(c)} AS {c}" if c in TEXT_COLUMNS else c


NORMALIZE_CASE_SQL = f"""WITH {RENAMED_CTE}
SELECT {', '.join(_cased(c) for c in PREPARED_COLUMNS)} FROM renamed"""

CAST_KEY_SQL = f"""SELECT unique_key, {strict_bigint(clean('unique_key'))} AS complaint_id
FROM request_versions"""

PARSE_TIMESTAMPS_SQL = f"""SELECT created_date, closed_date, resolution_action_updated_date,
  {local_time('created_date')} AS created_at, {local_time('closed_date')} AS closed_at,
  {local_time('resolution_action_updated_date')} AS last_updated_at
FROM request_versions"""

RECONCILE_STATUS_SQL = f"""WITH {PREPARED_CTE}
SELECT complaint_id, closed_at, source_status, status FROM prepared"""

PREPARE_RECORDS_SQL = f"WITH {PREPARED_CTE} SELECT {', '.join(PREPARED_COLUMNS)} FROM prepared"

LATEST_PER_KEY_SQL = f"WITH {LATEST_CTE} SELECT {', '.join(PREPARED_COLUMNS)} FROM latest"

FLAG_DURATION_BOUNDS_SQL = f"""WITH {PREPARED_CTE}, d AS (SELECT *, {_SECONDS} AS duration_seconds FROM prepared)
SELECT complaint_id, created_at, closed_at, duration_seconds,
       coalesce(duration_seconds BETWEEN 0 AND 157788000, true) AS _duration_valid
FROM d"""

RESOLUTION_HOURS_SQL = f"""WITH {PREPARED_CTE}, d AS (SELECT *, {_SECONDS} AS duration_seconds FROM prepared)
SELECT complaint_id, duration_seconds,
       coalesce(duration_seconds BETWEEN 0 AND 157788000, true) AS _duration_valid,
       CASE WHEN duration_seconds BETWEEN 0 AND 157788000
            THEN CAST(CAST((duration_seconds + 18) // 36 AS DECIMAL(12,0)) * 0.01 AS DECIMAL(10,2))
       END AS response_time_hours
FROM d"""

FINALIZE_RECORDS_SQL = f"""WITH {PREPARED_CTE},
latest_all AS (
  SELECT * FROM prepared
  QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY {LATEST_ORDER}) = 1),
d AS (SELECT *, {_SECONDS} AS duration_seconds FROM latest_all)
SELECT {', '.join(PREPARED_COLUMNS)},
       coalesce(duration_seconds BETWEEN 0 AND 157788000, true) AS _duration_valid,
       CASE WHEN duration_seconds BETWEEN 0 AND 157788000
            THEN CAST(CAST((duration_seconds + 18) // 36 AS DECIMAL(12,0)) * 0.01 AS DECIMAL(10,2))
       END AS response_time_hours
FROM d"""

BUILD_CLEAN_TABLE_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

REJECTED_RECORDS_SQL = f"""SELECT unique_key, created_date, timezone('UTC', _ingested_at) AS _ingested_at,
       _source_file,
       CASE WHEN {clean('unique_key')} IS NULL THEN 'missing' ELSE 'not_integer' END AS reason
FROM request_versions
WHERE {strict_bigint(clean('unique_key'))} IS NULL"""

FLAGGED_DURATIONS_SQL = f"""WITH {CLEAN_CTE}, d AS (SELECT *, {_SECONDS} AS duration_seconds FROM clean)
SELECT complaint_id, agency, complaint_type, created_at, closed_at, duration_seconds,
       CASE WHEN duration_seconds < 0 THEN 'negative' ELSE 'too_long' END AS kind
FROM d WHERE NOT _duration_valid"""

OPEN_AGE = ("(epoch_us(TIMESTAMP '2026-08-01 00:00:00') - epoch_us(created_at)) // 3600000000")

OPEN_TICKET_AGE_SQL = f"""WITH {CLEAN_CTE}
SELECT complaint_id, created_at, {OPEN_AGE} AS open_age_hours
FROM clean WHERE closed_at IS NULL"""
