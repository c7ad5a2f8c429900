"""Reference SQL (DuckDB dialect) for what the refresh jobs publish.

A refresh into empty targets publishes exactly the rows of the queries of
the same names, so the expected table contents and row counts are stated
from those queries' reference SQL.
"""

from __future__ import annotations

from civicflow.operators.cleaning_sql import CLEAN_CTE, REJECTED_RECORDS_SQL
from civicflow.operators.metrics_sql import MARTS_CTE
from civicflow.operators.quality_sql import QUALITY_REPORT_SQL
from civicflow.operators.weather_sql import COMPARISON_PART

TABLE_SCAN_SQL = """SELECT * EXCLUDE (_ingested_at, _source_file),
       timezone('UTC', _ingested_at) AS _ingested_at, _source_file
FROM request_versions"""

REFRESH_CLEAN_TABLE_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

QUALITY_GATE_SQL = f"SELECT *, duplicate_count = 0 AS passed FROM ({QUALITY_REPORT_SQL})"

_MART_COUNTS_CTE = MARTS_CTE + COMPARISON_PART

_MART_COUNTS = """SELECT 'agency_performance' AS table_name, count(*) AS row_count FROM performance
UNION ALL SELECT 'borough_metrics', count(*) FROM boroughs
UNION ALL SELECT 'channel_trends', count(*) FROM (
  SELECT DISTINCT intake_channel, date_trunc('month', created_at) FROM clean)
UNION ALL SELECT 'daily_volume_vs_weather', count(*) FROM comparison
UNION ALL SELECT 'daily_series', count(*) FROM series"""

REFRESH_MARTS_SQL = f"WITH {_MART_COUNTS_CTE}\n{_MART_COUNTS}"

REFRESH_ALL_SQL = f"""WITH {_MART_COUNTS_CTE}
SELECT 'clean' AS table_name, count(*) AS row_count FROM clean
UNION ALL SELECT 'rejects', count(*) FROM ({REJECTED_RECORDS_SQL})
UNION ALL SELECT 'quality_log', 1
UNION ALL {_MART_COUNTS}"""

_DESCRIBED_COLUMNS = {
    "agency_performance": (("agency", "string"), ("complaint_type", "string"),
                           ("month", "timestamp"), ("closed_count", "bigint"),
                           ("median_response_time_hours", "decimal(10,2)"),
                           ("p90_response_hours", "decimal(10,2)"), ("open_count", "bigint"),
                           ("median_open_age_hours", "decimal(10,2)")),
    "borough_metrics": (("borough", "string"), ("complaint_type", "string"),
                        ("closed_count", "bigint"),
                        ("median_response_time_hours", "decimal(10,2)"),
                        ("p90_response_hours", "decimal(10,2)"), ("open_count", "bigint"),
                        ("median_open_age_hours", "decimal(10,2)")),
    "channel_trends": (("intake_channel", "string"), ("month", "timestamp"),
                       ("complaint_count", "bigint")),
    "daily_volume_vs_weather": (("date", "date"), ("temperature_2m_max", "double"),
                                ("temperature_2m_min", "double"),
                                ("temperature_2m_mean", "double"), ("complaint_count", "bigint")),
}

PUBLISH_DOCUMENTED_TABLE_SQL = "SELECT * FROM (VALUES " + ",\n  ".join(
    [f"('{t}', NULL, NULL, true)" for t in _DESCRIBED_COLUMNS]
    + [f"('{t}', '{c}', '{ty}', true)" for t, cols in _DESCRIBED_COLUMNS.items() for c, ty in cols]
) + ") AS v(table_name, column_name, data_type, described)"
