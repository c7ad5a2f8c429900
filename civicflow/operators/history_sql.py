"""Reference SQL (DuckDB dialect) for the request history.

The state at each ingest is looked up on its own among all rows delivered up
to then.
"""

from __future__ import annotations

from civicflow.operators.cleaning_sql import LATEST_ORDER, PREPARED_CTE

_STATE = ("created_at, closed_at, last_updated_at, agency, agency_name, complaint_type, description, "
          "borough, status, intake_channel, incident_address, city")

REQUEST_HISTORY_SQL = f"""WITH {PREPARED_CTE},
ingests AS (SELECT DISTINCT complaint_id AS id, _ingested_at AS t FROM prepared WHERE complaint_id IS NOT NULL),
states AS (
  SELECT id, t, row({_STATE}) AS state, {_STATE}
  FROM ingests JOIN prepared ON complaint_id = id AND _ingested_at <= t
  QUALIFY row_number() OVER (PARTITION BY id, t ORDER BY {LATEST_ORDER}) = 1),
changes AS (
  SELECT * FROM states
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY t) = 1
       OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY t))
SELECT id AS complaint_id, row_number() OVER w AS version, {_STATE},
       t AS valid_from, lead(t) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY id ORDER BY t)"""
