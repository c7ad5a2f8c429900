"""Reference SQL (DuckDB dialect) for the summary-table jobs.

Quantiles are stated directly from their definitions over sorted lists of
integer hundredths of an hour: the median is the mean of the two middle
values, rounded half up; the 90th percentile is the value at sorted position
ceil(0.9 n).
"""

from __future__ import annotations

from civicflow.operators.cleaning_sql import CLEAN_CTE, OPEN_AGE


def median_hours(lst: str) -> str:
    """Median of a sorted list of hundredths, half up, as decimal hours."""
    n = f"len({lst})"
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST(({lst}[({n} + 1) // 2] + {lst}[{n} // 2 + 1] + 1) // 2 "
            f"AS DECIMAL(12,0)) * 0.01 AS DECIMAL(10,2)) END")


def p90_hours(lst: str) -> str:
    """Value at sorted position ceil(0.9 n) of a list of hundredths, as decimal hours."""
    n = f"len({lst})"
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST({lst}[(9 * {n} + 9) // 10] AS DECIMAL(12,0)) * 0.01 "
            f"AS DECIMAL(10,2)) END")


def median_age(lst: str) -> str:
    """Median of a sorted list of whole-hour ages, as decimal hours."""
    n = f"len({lst})"
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST({lst}[({n} + 1) // 2] + {lst}[{n} // 2 + 1] "
            f"AS DECIMAL(18,0)) * 0.5 AS DECIMAL(10,2)) END")


def sorted_list(x: str) -> str:
    """Aggregate: the sorted list of the non-null values."""
    return f"list_sort(list({x}) FILTER (WHERE {x} IS NOT NULL))"


INPUTS_CTE = CLEAN_CTE + f""",
inputs AS (
  SELECT *, date_trunc('month', closed_at) AS month,
         CAST(response_time_hours * 100 AS BIGINT) AS h,
         CASE WHEN closed_at IS NULL THEN {OPEN_AGE} END AS age
  FROM clean)"""

CLOSED_PART = f""",
closed_lists AS (
  SELECT agency, complaint_type, month, count(*) AS closed_count, {sorted_list('h')} AS hl
  FROM inputs WHERE closed_at IS NOT NULL GROUP BY agency, complaint_type, month),
closed_stats AS (
  SELECT agency, complaint_type, month, closed_count,
         {median_hours('hl')} AS median_response_time_hours,
         {p90_hours('hl')} AS p90_response_hours
  FROM closed_lists),
open_lists AS (
  SELECT agency, complaint_type, count(*) AS open_count, {sorted_list('age')} AS al
  FROM inputs WHERE closed_at IS NULL GROUP BY agency, complaint_type),
open_stats AS (
  SELECT agency, complaint_type, open_count, {median_age('al')} AS median_open_age_hours
  FROM open_lists)"""

CLOSED_STATS_CTE = INPUTS_CTE + CLOSED_PART

CLOSED_STATS_MONTHLY_SQL = f"WITH {CLOSED_STATS_CTE} SELECT * FROM closed_stats"

OPEN_BACKLOG_STATS_SQL = f"WITH {CLOSED_STATS_CTE} SELECT * FROM open_stats"

PERFORMANCE_PART = """,
performance AS (
  SELECT coalesce(c.agency, o.agency) AS agency,
         coalesce(c.complaint_type, o.complaint_type) AS complaint_type,
         c.month,
         coalesce(c.closed_count, 0) AS closed_count,
         c.median_response_time_hours, c.p90_response_hours,
         coalesce(o.open_count, 0) AS open_count,
         o.median_open_age_hours
  FROM closed_stats c FULL OUTER JOIN open_stats o
    ON c.agency IS NOT DISTINCT FROM o.agency
   AND c.complaint_type IS NOT DISTINCT FROM o.complaint_type)"""

PERFORMANCE_CTE = CLOSED_STATS_CTE + PERFORMANCE_PART

AGENCY_PERFORMANCE_SQL = f"WITH {PERFORMANCE_CTE} SELECT * FROM performance"

BOROUGH_PART = f""",
borough_lists AS (
  SELECT borough, complaint_type,
         count(closed_at) AS closed_count,
         {sorted_list('h')} AS hl,
         count(*) FILTER (WHERE closed_at IS NULL) AS open_count,
         {sorted_list('age')} AS al
  FROM inputs GROUP BY borough, complaint_type),
boroughs AS (
  SELECT borough, complaint_type, closed_count,
         {median_hours('hl')} AS median_response_time_hours,
         {p90_hours('hl')} AS p90_response_hours,
         open_count, {median_age('al')} AS median_open_age_hours
  FROM borough_lists)"""

BOROUGH_CTE = INPUTS_CTE + BOROUGH_PART

# Agency and borough summaries over one clean snapshot.
MARTS_CTE = PERFORMANCE_CTE + BOROUGH_PART

BOROUGH_METRICS_SQL = f"WITH {BOROUGH_CTE} SELECT * FROM boroughs"

BOROUGH_WEIGHTED_MEDIAN_SQL = f"""WITH {BOROUGH_CTE},
w AS (
  SELECT coalesce(borough, 'Unspecified/Missing') AS borough,
         sum(CASE WHEN median_response_time_hours IS NOT NULL
                  THEN median_response_time_hours * closed_count END) AS num,
         sum(CASE WHEN median_response_time_hours IS NOT NULL THEN closed_count END) AS den
  FROM boroughs GROUP BY 1)
SELECT borough,
       CASE WHEN den > 0 THEN CAST(num AS DOUBLE) / CAST(den AS DOUBLE) END AS weighted_median_hours,
       CAST(coalesce(den, 0) AS BIGINT) AS closed_count
FROM w"""

CHANNEL_TRENDS_SQL = f"""WITH {CLEAN_CTE}
SELECT intake_channel, date_trunc('month', created_at) AS month, count(*) AS complaint_count
FROM clean GROUP BY 1, 2"""

CHANNEL_SHARE_SQL = f"""WITH {CLEAN_CTE},
t AS (SELECT intake_channel, date_trunc('month', created_at) AS month, count(*) AS complaint_count
      FROM clean GROUP BY 1, 2)
SELECT month, intake_channel, complaint_count,
       complaint_count / sum(complaint_count) OVER (PARTITION BY month) AS share
FROM t WHERE month IS NOT NULL"""

HEAT_PART = """,
heat AS (
  SELECT CAST(created_at AS DATE) AS date, count(*) AS complaint_count
  FROM clean WHERE complaint_type = 'HEAT/HOT WATER' GROUP BY 1)"""

HEAT_VOLUME_CTE = CLEAN_CTE + HEAT_PART

DAILY_CATEGORY_VOLUME_SQL = f"WITH {HEAT_VOLUME_CTE} SELECT * FROM heat"

_PREVIOUS_MONTH = "TIMESTAMP '2026-07-01 00:00:00'"

SLOWEST_AGENCIES_SQL = f"""WITH {PERFORMANCE_CTE}
SELECT CAST(row_number() OVER (ORDER BY median_response_time_hours DESC,
                                         agency ASC NULLS LAST, complaint_type ASC NULLS LAST) AS INTEGER) AS rank,
       agency, complaint_type, closed_count, median_response_time_hours, p90_response_hours
FROM performance
WHERE month = {_PREVIOUS_MONTH} AND closed_count >= 10 AND median_response_time_hours IS NOT NULL
ORDER BY rank LIMIT 10"""

BACKLOG_BY_AGENCY_SQL = f"""WITH {PERFORMANCE_CTE},
a AS (SELECT agency, CAST(sum(open_count) AS BIGINT) AS open_backlog, count(*) AS pairs
      FROM performance WHERE month = {_PREVIOUS_MONTH} AND closed_count >= 10 GROUP BY agency)
SELECT CAST(row_number() OVER (ORDER BY open_backlog DESC, agency ASC NULLS LAST) AS INTEGER) AS rank,
       agency, open_backlog, pairs
FROM a ORDER BY rank LIMIT 10"""

INSTANT_CLOSURES_SQL = f"""WITH {CLEAN_CTE},
d AS (SELECT agency, complaint_type, date_trunc('month', closed_at) AS month,
             (epoch_us(date_trunc('second', closed_at)) - epoch_us(date_trunc('second', created_at))) // 1000000 AS s
      FROM clean WHERE closed_at IS NOT NULL),
g AS (SELECT agency, complaint_type, month,
             count(*) FILTER (WHERE s BETWEEN 0 AND 59) AS instant_count, count(*) AS closed_count
      FROM d GROUP BY 1, 2, 3)
SELECT agency, complaint_type, month, instant_count, closed_count,
       instant_count / closed_count AS share
FROM g WHERE instant_count > 0"""

MART_RECONCILIATION_SQL = f"""WITH {PERFORMANCE_CTE},
m AS (SELECT agency, complaint_type, CAST(sum(closed_count) AS BIGINT) AS mart_closed,
             max(open_count) AS mart_open FROM performance GROUP BY 1, 2),
a AS (SELECT agency, complaint_type, count(closed_at) AS clean_closed,
             count(*) FILTER (WHERE closed_at IS NULL) AS clean_open FROM clean GROUP BY 1, 2),
j AS (SELECT coalesce(m.agency, a.agency) AS agency,
             coalesce(m.complaint_type, a.complaint_type) AS complaint_type,
             CAST(coalesce(mart_closed, 0) AS BIGINT) AS mart_closed,
             CAST(coalesce(mart_open, 0) AS BIGINT) AS mart_open,
             CAST(coalesce(clean_closed, 0) AS BIGINT) AS clean_closed,
             CAST(coalesce(clean_open, 0) AS BIGINT) AS clean_open
      FROM m FULL OUTER JOIN a
        ON m.agency IS NOT DISTINCT FROM a.agency
       AND m.complaint_type IS NOT DISTINCT FROM a.complaint_type)
SELECT *, mart_closed = clean_closed AND mart_open = clean_open AS consistent FROM j"""

BACKLOG_AGE_BANDS_SQL = f"""WITH {CLEAN_CTE},
a AS (SELECT agency, complaint_type, {OPEN_AGE} AS age FROM clean WHERE closed_at IS NULL)
SELECT agency, complaint_type,
       CASE WHEN age IS NULL THEN NULL WHEN age < 24 THEN 'under 1 day'
            WHEN age < 168 THEN '1-7 days' WHEN age < 720 THEN '7-30 days'
            WHEN age < 2160 THEN '30-90 days' ELSE '90 days or more' END AS age_band,
       count(*) AS open_count
FROM a GROUP BY 1, 2, 3"""

RESOLUTION_TREND_SQL = f"""WITH {CLOSED_STATS_CTE}
SELECT agency, complaint_type, month, closed_count, median_response_time_hours,
       lag(median_response_time_hours) OVER w AS previous_median_hours,
       median_response_time_hours - lag(median_response_time_hours) OVER w AS median_change_hours
FROM closed_stats
WINDOW w AS (PARTITION BY agency, complaint_type ORDER BY month)"""

CLOSURE_WITHIN_TARGET_SQL = f"""WITH {CLEAN_CTE}
SELECT agency, complaint_type, date_trunc('month', closed_at) AS month, count(*) AS closed_count,
       count(response_time_hours) AS measured_count,
       count(*) FILTER (WHERE response_time_hours <= 72) AS within_target_count,
       count(*) FILTER (WHERE response_time_hours <= 72) / nullif(count(response_time_hours), 0) AS within_target_share
FROM clean WHERE closed_at IS NOT NULL GROUP BY 1, 2, 3"""

CHANNEL_BY_BOROUGH_SQL = f"""WITH {CLEAN_CTE}
SELECT borough, intake_channel, count(*) AS complaint_count,
       count(*) / sum(count(*)) OVER (PARTITION BY borough) AS share
FROM clean GROUP BY 1, 2"""
