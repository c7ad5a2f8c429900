"""Reference SQL (DuckDB dialect) for the data-quality jobs."""

from __future__ import annotations

from civicflow.operators.cleaning_sql import (
    CLEAN_CTE, LATEST_CTE, PREPARED_CTE, RENAMED_CTE, TEXT_COLUMNS, clean,
)

DUPLICATE_COUNT_SQL = f"""WITH {PREPARED_CTE}
SELECT count(*) - count(DISTINCT complaint_id)
       - CASE WHEN count(*) FILTER (WHERE complaint_id IS NULL) > 0 THEN 1 ELSE 0 END AS duplicate_count
FROM prepared"""

BOUNDS_VIOLATION_COUNT_SQL = f"""WITH {CLEAN_CTE}
SELECT count(*) FILTER (WHERE NOT _duration_valid) AS bounds_violation_count FROM clean"""

FRESHNESS_SUMMARY_SQL = f"""WITH {CLEAN_CTE}
SELECT max(_ingested_at) AS latest_ingested_at, count(*) AS total_rows FROM clean"""

QUALITY_REPORT_SQL = f"""WITH {CLEAN_CTE}
SELECT count(*) - count(DISTINCT complaint_id)
       - CASE WHEN count(*) FILTER (WHERE complaint_id IS NULL) > 0 THEN 1 ELSE 0 END AS duplicate_count,
       count(*) FILTER (WHERE NOT _duration_valid) AS bounds_violation_count,
       max(_ingested_at) AS latest_ingested_at,
       count(*) AS total_rows
FROM clean"""

ROW_RECONCILIATION_SQL = f"""WITH {PREPARED_CTE},
c AS (SELECT count(*) AS raw_rows, count(*) FILTER (WHERE complaint_id IS NULL) AS rejected_rows,
             count(DISTINCT complaint_id) AS clean_rows FROM prepared)
SELECT raw_rows, rejected_rows, clean_rows, raw_rows - rejected_rows - clean_rows AS removed_by_dedup
FROM c"""

PLACEHOLDER_PROFILE_SQL = f"WITH {RENAMED_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL) AS source_nulls,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {clean(c)} IS NULL) AS placeholders
FROM renamed""" for c in TEXT_COLUMNS)

REDELIVERY_PROFILE_SQL = f"""WITH {PREPARED_CTE},
v AS (SELECT complaint_id, count(*) AS versions FROM prepared
      WHERE complaint_id IS NOT NULL GROUP BY 1)
SELECT versions, count(*) AS requests FROM v GROUP BY 1"""

STATUS_MISMATCH_REPORT_SQL = f"""WITH {LATEST_CTE}
SELECT source_status, count(closed_at) AS with_close_time,
       count(*) FILTER (WHERE closed_at IS NULL) AS without_close_time
FROM latest GROUP BY 1"""

REOPENED_REQUESTS_SQL = f"""WITH {PREPARED_CTE},
v AS (SELECT complaint_id,
             min(_ingested_at) FILTER (WHERE closed_at IS NOT NULL) AS first_closed_ingest,
             max(_ingested_at) FILTER (WHERE closed_at IS NULL) AS last_open_ingest,
             count(*) AS versions
      FROM prepared WHERE complaint_id IS NOT NULL GROUP BY 1)
SELECT * FROM v WHERE last_open_ingest > first_closed_ingest"""
