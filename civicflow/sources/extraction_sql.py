"""Reference SQL (DuckDB dialect) for the extraction jobs over ``request_feed``.

The configured start is 2025-10-01T00:00:00, extraction runs up to
2026-08-01T00:00:00, and the stored cursor is the ``extract_cursor`` row.
"""

from __future__ import annotations

from civicflow.operators.cleaning_sql import local_time

START = "2025-10-01T00:00:00"
UNTIL = "TIMESTAMP '2026-08-01 00:00:00'"


def _bounds_cte(since_sql: str) -> str:
    return f"""bounds AS (SELECT {since_sql} AS since),
interval_rows AS (
  SELECT f.*, {local_time('created_date')} AS c FROM request_feed f, bounds
  WHERE {local_time('created_date')} > {local_time('bounds.since')}
    AND {local_time('created_date')} <= {UNTIL})"""


STORED_SINCE = f"""coalesce((SELECT CASE WHEN start_date = '{START}' AND max_created_date IS NOT NULL
                          THEN max_created_date ELSE '{START}' END
                   FROM extract_cursor LIMIT 1), '{START}')"""

EXTRACT_CTE = _bounds_cte(STORED_SINCE)

INCREMENTAL_EXTRACT_SQL = f"""WITH {EXTRACT_CTE}
SELECT since, '2026-08-01T00:00:00' AS until,
       (SELECT count(*) FROM interval_rows) AS records,
       coalesce((SELECT created_date FROM interval_rows ORDER BY c DESC, created_date DESC LIMIT 1),
                since) AS new_cursor,
       '{START}' AS start_date
FROM bounds"""


def _ranges_sql(with_pages: bool) -> str:
    pages = ", CAST(ceil(records / 50000.0) AS BIGINT) AS pages" if with_pages else ""
    return f"""ranged AS (
  SELECT *, CASE WHEN c = date_trunc('day', c) THEN c ELSE date_trunc('day', c) + INTERVAL 1 DAY END AS ceil_mid
  FROM interval_rows),
assigned AS (
  SELECT *, greatest(ceil_mid - INTERVAL 1 DAY, {local_time('(SELECT since FROM bounds)')}) AS chunk_start
  FROM ranged),
mids AS (
  SELECT unnest(generate_series(date_trunc('day', {local_time('since')}) + INTERVAL 1 DAY,
                                {UNTIL}, INTERVAL 1 DAY)) AS m FROM bounds),
ends AS (
  SELECT m AS chunk_end FROM mids WHERE m < {UNTIL}
  UNION ALL SELECT {UNTIL} FROM bounds WHERE {local_time('since')} < {UNTIL}),
ranges AS (
  SELECT coalesce(lag(chunk_end) OVER (ORDER BY chunk_end),
                  (SELECT {local_time('since')} FROM bounds)) AS chunk_start, chunk_end
  FROM ends),
counted AS (
  SELECT r.chunk_start, r.chunk_end, CAST(count(a.c) AS BIGINT) AS records
  FROM ranges r LEFT JOIN assigned a ON a.chunk_start = r.chunk_start
  GROUP BY r.chunk_start, r.chunk_end)
SELECT chunk_start, chunk_end, records{pages},
       coalesce((SELECT created_date FROM interval_rows x WHERE x.c <= counted.chunk_end
                 ORDER BY x.c DESC, x.created_date DESC LIMIT 1),
                (SELECT since FROM bounds)) AS cursor_after
FROM counted"""


INGEST_RUN_SUMMARY_SQL = f"WITH {EXTRACT_CTE},\n{_ranges_sql(True)}"

CURSOR_PROGRESS_SQL = f"WITH {_bounds_cte(repr(START))},\n{_ranges_sql(False)}"

_RESCAN = "'2026-06-28T12:00:00'"

PAGED_RANGE_SCAN_SQL = f"""WITH {_bounds_cte(_RESCAN)},
ranged AS (
  SELECT *, CASE WHEN c = date_trunc('day', c) THEN c ELSE date_trunc('day', c) + INTERVAL 1 DAY END AS ceil_mid
  FROM interval_rows),
assigned AS (
  SELECT row_id, unique_key, created_date, c,
         greatest(ceil_mid - INTERVAL 1 DAY, TIMESTAMP '2026-06-28 12:00:00') AS chunk_start,
         least(ceil_mid, {UNTIL}) AS chunk_end
  FROM ranged),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY chunk_start ORDER BY c, row_id) - 1 AS position
  FROM assigned)
SELECT row_id, unique_key, created_date, chunk_start, chunk_end, position, position // 50000 AS page
FROM numbered"""

EXTRACT_BY_UPDATE_TIME_SQL = f"""SELECT row_id, unique_key, created_date, closed_date,
       timezone('UTC', row_updated_at) AS row_updated_at
FROM request_feed, (SELECT max_created_date FROM extract_cursor LIMIT 1) cur
WHERE timezone('UTC', row_updated_at) > {local_time('cur.max_created_date')} - INTERVAL 7 DAY
  AND timezone('UTC', row_updated_at) <= {UNTIL}"""

INGEST_FROM_SOURCE_SQL = f"""WITH {EXTRACT_CTE}
SELECT row_id, unique_key, created_date, DATE '2026-08-01' AS ingest_date FROM interval_rows"""
