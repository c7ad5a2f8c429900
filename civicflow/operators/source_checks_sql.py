"""Reference SQL (DuckDB dialect) for the checks against the source feed."""

from __future__ import annotations

from civicflow.operators.cleaning_sql import (
    BUILD_CLEAN_TABLE_SQL, CLEAN_CTE, LATEST_ORDER, PREPARED_CTE, clean, local_time, strict_bigint,
)
from civicflow.operators.metrics_sql import median_hours, sorted_list

STALE_OPEN_TICKETS_SQL = f"""WITH {CLEAN_CTE},
closures AS (
  SELECT {strict_bigint(clean('unique_key'))} AS complaint_id,
         max({local_time('closed_date')}) AS source_closed_at
  FROM request_feed
  WHERE {strict_bigint(clean('unique_key'))} IS NOT NULL AND {local_time('closed_date')} IS NOT NULL
  GROUP BY 1)
SELECT c.complaint_id, c.agency, c.created_at, f.source_closed_at
FROM clean c JOIN closures f ON c.complaint_id = f.complaint_id
WHERE c.closed_at IS NULL"""

LATE_ENTERED_REQUESTS_SQL = f"""WITH f AS (
  SELECT row_id, unique_key, {local_time('created_date')} AS created_at,
         timezone('UTC', row_created_at) AS row_created_at FROM request_feed)
SELECT row_id, unique_key, created_at, row_created_at,
       (epoch_us(row_created_at) - epoch_us(created_at)) // 3600000000 AS lag_hours
FROM f
WHERE epoch_us(row_created_at) - epoch_us(created_at) > 86400000000"""

EXTRACTION_GAPS_SQL = f"""WITH delivered AS (
  SELECT {strict_bigint(clean('unique_key'))} AS id FROM request_versions),
covered AS (
  SELECT {strict_bigint(clean('unique_key'))} AS id, {local_time('created_date')} AS created_at,
         epoch_us(timezone('UTC', row_created_at)) - epoch_us({local_time('created_date')}) > 86400000000 AS late
  FROM request_feed, extract_cursor
  WHERE {local_time('created_date')} > {local_time('start_date')}
    AND {local_time('created_date')} <= {local_time('max_created_date')}),
judged AS (
  SELECT *, id IS NULL OR id NOT IN (SELECT id FROM delivered WHERE id IS NOT NULL) AS missing FROM covered)
SELECT CAST(created_at AS DATE) AS date, count(*) AS source_records,
       count(*) FILTER (WHERE missing AND late) AS missing_late,
       count(*) FILTER (WHERE missing AND NOT late) AS missing_unexplained
FROM judged GROUP BY 1"""

_RAW_FIELDS = ("unique_key, created_date, closed_date, resolution_action_updated_date, agency, agency_name, complaint_type, "
               "descriptor, borough, status, open_data_channel_type, incident_address, city")
_STATE = ("created_at, closed_at, last_updated_at, agency, agency_name, complaint_type, description, borough, status, "
          "intake_channel, incident_address, city")
_CLEAN_AFTER = BUILD_CLEAN_TABLE_SQL.replace("FROM request_versions)", "FROM enlarged)")

CATCH_UP_FROM_SOURCE_SQL = f"""WITH current_records AS (
  SELECT * FROM request_feed WHERE {strict_bigint(clean('unique_key'))} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {strict_bigint(clean('unique_key'))}
                             ORDER BY row_updated_at DESC NULLS LAST, row_id DESC) = 1),
enlarged AS (
  SELECT {_RAW_FIELDS}, _ingested_at, _source_file FROM request_versions
  UNION ALL
  SELECT {_RAW_FIELDS}, (SELECT max(_ingested_at) FROM request_versions) + INTERVAL 1 DAY, 'source' FROM current_records),
before AS ({BUILD_CLEAN_TABLE_SQL}),
after AS ({_CLEAN_AFTER})
SELECT complaint_id, {_STATE}, _duration_valid, response_time_hours,
       CASE WHEN b.id IS NULL THEN 'new' WHEN b.state IS DISTINCT FROM row({_STATE}) THEN 'changed' ELSE 'same' END AS change
FROM after LEFT JOIN (SELECT complaint_id AS id, row({_STATE}) AS state FROM before) b ON b.id = complaint_id"""

_STATE_AFTER = ", ".join(f"a.{name}" for name in _STATE.split(", "))

WITHDRAW_DELIVERY_SQL = f"""WITH remaining AS (
  SELECT * FROM request_versions WHERE NOT contains(_source_file, '/ingest_date=2026-03-02/')),
before AS ({BUILD_CLEAN_TABLE_SQL}),
after AS ({BUILD_CLEAN_TABLE_SQL.replace("FROM request_versions)", "FROM remaining)")})
SELECT b.id AS complaint_id, {_STATE_AFTER}, a._duration_valid, a.response_time_hours,
       CASE WHEN a.complaint_id IS NULL THEN 'removed' WHEN b.state IS DISTINCT FROM row({_STATE_AFTER}) THEN 'reverted'
            ELSE 'same' END AS change
FROM (SELECT complaint_id AS id, row({_STATE}) AS state FROM before) b LEFT JOIN after a ON a.complaint_id = b.id"""

_MONTHLY = f"""SELECT agency, complaint_type, date_trunc('month', closed_at) AS month, count(*) AS n,
       {median_hours(sorted_list('CAST(response_time_hours * 100 AS BIGINT)'))} AS m"""

RESTATED_MONTHS_SQL = f"""WITH {PREPARED_CTE},
months AS (SELECT m, m + INTERVAL 1 MONTH + INTERVAL 7 DAY AS report
           FROM range(TIMESTAMP '2025-10-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH) r(m)),
known AS (
  SELECT *, (epoch_us(date_trunc('second', closed_at)) - epoch_us(date_trunc('second', created_at))) // 1000000 AS s
  FROM (SELECT * FROM months JOIN prepared ON _ingested_at < report WHERE complaint_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY m, complaint_id ORDER BY {LATEST_ORDER}) = 1)
  WHERE date_trunc('month', closed_at) = m),
timed AS (
  SELECT *, CASE WHEN s BETWEEN 0 AND 157788000 THEN CAST((s + 18) // 36 * 0.01 AS DECIMAL(10,2)) END AS response_time_hours FROM known),
first AS ({_MONTHLY} FROM timed GROUP BY 1, 2, 3),
current AS ({_MONTHLY} FROM ({CATCH_UP_FROM_SOURCE_SQL}) WHERE date_trunc('month', closed_at) IN (SELECT m FROM months) GROUP BY 1, 2, 3)
SELECT coalesce(f.agency, c.agency) AS agency, coalesce(f.complaint_type, c.complaint_type) AS complaint_type,
       coalesce(f.month, c.month) AS month, coalesce(f.n, 0) AS first_closed_count, coalesce(c.n, 0) AS current_closed_count,
       f.m AS first_median_hours, c.m AS current_median_hours
FROM first f FULL JOIN current c ON f.agency IS NOT DISTINCT FROM c.agency
  AND f.complaint_type IS NOT DISTINCT FROM c.complaint_type AND f.month = c.month"""
