"""Reference SQL (DuckDB dialect) for the temperature-series jobs.

Rounding to two places goes through a six-place decimal so that, like
Spark, it rounds the value as written in decimal rather than its binary
approximation.
"""

from __future__ import annotations

from civicflow.operators.cleaning_sql import CLEAN_CTE
from civicflow.operators.metrics_sql import HEAT_PART, median_hours, p90_hours, sorted_list

VARIABLES = ("temperature_2m_max", "temperature_2m_min", "temperature_2m_mean")

_POSITIONS = """positions AS (
  SELECT fetch_id, daily, generate_subscripts(daily.time, 1) AS i FROM {source}),
transposed AS (
  SELECT fetch_id, CAST(i - 1 AS INTEGER) AS position, daily.time[i] AS time,
         daily.temperature_2m_max[i] AS temperature_2m_max,
         daily.temperature_2m_min[i] AS temperature_2m_min,
         daily.temperature_2m_mean[i] AS temperature_2m_mean
  FROM positions)"""

TRANSPOSE_PARALLEL_ARRAYS_SQL = ("WITH " + _POSITIONS.format(source="weather_fetches")
                                 + " SELECT * FROM transposed")

SERIES_CTE = """latest_fetch AS (
  SELECT * FROM weather_fetches WHERE daily IS NOT NULL
  ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1),
""" + _POSITIONS.format(source="latest_fetch") + r""",
dated AS (
  SELECT *, CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}') THEN try_cast(time AS DATE) END AS date
  FROM transposed),
series AS (
  SELECT date, temperature_2m_max, temperature_2m_min, temperature_2m_mean FROM dated
  WHERE date BETWEEN DATE '2025-09-24' AND least(DATE '2026-07-31', DATE '2026-08-01')
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY position) = 1)"""

DAILY_SERIES_SCAN_SQL = f"WITH {SERIES_CTE} SELECT * FROM series"


def round2(x: str) -> str:
    """A double rounded half up to two places as written in decimal."""
    return f"CAST(round(CAST({x} AS DECIMAL(18,6)), 2) AS DOUBLE)"


# Heating volume, the daily series and their comparison, over a clean snapshot.
COMPARISON_PART = HEAT_PART + ",\n" + SERIES_CTE + f""",
comparison AS (
  SELECT s.date, {', '.join(round2('s.' + v) + ' AS ' + v for v in VARIABLES)},
         coalesce(h.complaint_count, 0) AS complaint_count
  FROM series s LEFT JOIN heat h ON s.date = h.date)"""

COMPARISON_CTE = CLEAN_CTE + COMPARISON_PART

DAILY_VOLUME_VS_WEATHER_SQL = f"WITH {COMPARISON_CTE} SELECT * FROM comparison"

HEAT_TEMPERATURE_CORRELATION_SQL = f"""WITH {COMPARISON_CTE},
s AS (SELECT count(*) AS days,
             corr(CAST(complaint_count AS DOUBLE), temperature_2m_mean) AS r,
             var_pop(CAST(complaint_count AS DOUBLE)) AS vc, var_pop(temperature_2m_mean) AS vt
      FROM comparison WHERE temperature_2m_mean IS NOT NULL)
SELECT days, CASE WHEN days >= 2 AND vc > 0 AND vt > 0 THEN r END AS correlation FROM s"""

HEAT_DAYS_MISSING_WEATHER_SQL = f"""WITH {CLEAN_CTE}{HEAT_PART},
{SERIES_CTE}
SELECT date, complaint_count FROM heat
WHERE date IS NULL OR date NOT IN (SELECT date FROM series)"""

HEAT_RESPONSE_BY_TEMPERATURE_SQL = f"""WITH {CLEAN_CTE}, {SERIES_CTE},
bands AS (SELECT date, CAST(floor(temperature_2m_mean / 5) * 5 AS INTEGER) AS band_start FROM series),
days AS (SELECT band_start, count(*) AS days FROM bands GROUP BY 1),
requests AS (
  SELECT band_start, count(*) AS n, {sorted_list('CAST(response_time_hours * 100 AS BIGINT)')} AS hl
  FROM clean JOIN bands ON date = CAST(created_at AS DATE)
  WHERE complaint_type = 'HEAT/HOT WATER' GROUP BY 1)
SELECT d.band_start, days, coalesce(n, 0) AS complaint_count, coalesce(n, 0) / days AS complaints_per_day,
       {median_hours('hl')} AS median_response_time_hours, {p90_hours('hl')} AS p90_response_hours
FROM days d LEFT JOIN requests r ON r.band_start IS NOT DISTINCT FROM d.band_start"""
