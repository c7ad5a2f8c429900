"""Reference SQL (DuckDB dialect) for waits, daily backlogs and requests raised again.

Each statement follows the definition directly: pairs of requests, pairs of
requests and days, and the requests still waiting at each closing time.
"""

from __future__ import annotations

from civicflow.operators.cleaning_sql import CLEAN_CTE, OPEN_AGE

WAIT_UNTIL_CLOSED_SQL = f"""WITH {CLEAN_CTE},
waits AS (
  SELECT row(agency, complaint_type) AS pair, closed_at IS NOT NULL AS closed,
         CASE WHEN closed_at IS NOT NULL THEN response_time_hours ELSE {OPEN_AGE} END AS t
  FROM clean),
used AS (SELECT * FROM waits WHERE t >= 0),
closings AS (
  SELECT u.pair, u.t, u.d, count(*) AS n
  FROM (SELECT pair, t, count(*) AS d FROM used WHERE closed GROUP BY ALL) u
  JOIN used w ON w.pair = u.pair AND w.t >= u.t
  GROUP BY ALL),
shares AS (
  SELECT pair, t, product(1 - d / n) OVER (PARTITION BY pair ORDER BY t) AS s FROM closings),
reached AS (
  SELECT pair, min(t) FILTER (WHERE s <= 0.5 + 1e-9) AS m, min(t) FILTER (WHERE s <= 0.1 + 1e-9) AS p
  FROM shares GROUP BY pair)
SELECT u.pair[1] AS agency, u.pair[2] AS complaint_type, count(*) FILTER (WHERE closed) AS closed_count,
       count(*) FILTER (WHERE NOT closed) AS open_count,
       CAST(any_value(m) AS DECIMAL(10,2)) AS median_wait_hours, CAST(any_value(p) AS DECIMAL(10,2)) AS p90_wait_hours
FROM used u LEFT JOIN reached r ON r.pair = u.pair GROUP BY u.pair"""

DAILY_OPEN_BACKLOG_SQL = f"""WITH {CLEAN_CTE},
usable AS (
  SELECT * FROM clean WHERE created_at IS NOT NULL AND (closed_at IS NULL OR closed_at >= created_at)),
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-10-01', DATE '2026-08-01', INTERVAL 1 DAY) r(d))
SELECT date, a.agency,
       count(*) FILTER (WHERE CAST(created_at AS DATE) = date) AS opened_count,
       count(*) FILTER (WHERE CAST(closed_at AS DATE) = date) AS closed_count,
       count(*) FILTER (WHERE created_at < date + 1 AND (closed_at IS NULL OR closed_at >= date + 1)) AS open_count
FROM days CROSS JOIN (SELECT DISTINCT agency FROM usable) a
JOIN usable u ON u.agency IS NOT DISTINCT FROM a.agency
GROUP BY date, a.agency"""

RAISED_AGAIN_SQL = f"""WITH {CLEAN_CTE},
located AS (SELECT * FROM clean WHERE incident_address IS NOT NULL AND created_at IS NOT NULL),
closings AS (
  SELECT *, EXISTS (
    SELECT 1 FROM located n
    WHERE n.incident_address = c.incident_address AND n.complaint_type IS NOT DISTINCT FROM c.complaint_type
      AND n.borough IS NOT DISTINCT FROM c.borough AND n.complaint_id <> c.complaint_id
      AND n.created_at > c.closed_at AND n.created_at <= c.closed_at + INTERVAL 2592000 SECOND) AS again
  FROM located c WHERE closed_at IS NOT NULL AND _duration_valid)
SELECT agency, complaint_type, count(*) AS closed_count, count(*) FILTER (WHERE again) AS raised_again_count,
       count(*) FILTER (WHERE again) / count(*) AS raised_again_share
FROM closings GROUP BY agency, complaint_type"""
