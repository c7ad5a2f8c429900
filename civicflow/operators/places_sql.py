"""Reference SQL (DuckDB dialect) for the places of requests."""

from __future__ import annotations

from civicflow.operators.cleaning_sql import LATEST_ORDER, LATEST_PER_KEY_SQL, PREPARED_CTE, clean, collapse, title

# Adds the raw columns to the cleaned rows they belong to.
_WITH_RAW = PREPARED_CTE.replace("FROM request_versions)", ", location, community_board FROM request_versions)").replace(
    "AS source_status\n", "AS source_status, location, community_board\n")

_BOARD = collapse("community_board")

REQUEST_PLACES_SQL = f"""WITH {_WITH_RAW},
opened AS (
  SELECT *, CASE WHEN json_valid(location) THEN location END AS l,
         CASE WHEN json_valid(l->>'human_address') THEN l->>'human_address' END AS a,
         CASE WHEN regexp_full_match({_BOARD}, '[0-9]+ .+') THEN {_BOARD} END AS b
  FROM prepared WHERE complaint_id IS NOT NULL),
places AS (
  SELECT * EXCLUDE (location, community_board, l, a, b),
         try_cast(l->>'latitude' AS DOUBLE) AS latitude, try_cast(l->>'longitude' AS DOUBLE) AS longitude,
         {clean("(a->>'address')")} AS address, {clean("(a->>'zip')")} AS zip,
         try_cast(split_part(b, ' ', 1) AS INTEGER) AS board_number,
         {clean(title("substr(b, instr(b, ' ') + 1)"))} AS board_borough
  FROM opened)
SELECT complaint_id, latitude, longitude, address, zip, board_number, board_borough FROM places
QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY {LATEST_ORDER.replace(', source_status DESC NULLS LAST', '')},
  latitude DESC NULLS LAST, longitude DESC NULLS LAST, address DESC NULLS LAST, zip DESC NULLS LAST,
  board_number DESC NULLS LAST, board_borough DESC NULLS LAST) = 1"""


HOT_SPOTS_SQL = f"""WITH located AS (
  SELECT complaint_type, floor(round(latitude * 100, 6))::INT AS south, floor(round(longitude * 100, 6))::INT AS west
  FROM ({REQUEST_PLACES_SQL}) JOIN ({LATEST_PER_KEY_SQL}) USING (complaint_id)
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
area AS (SELECT DISTINCT south, west FROM located),
types AS (SELECT DISTINCT complaint_type FROM located),
grid AS (
  SELECT t.complaint_type, a.south, a.west, count(l.south) AS x
  FROM types t CROSS JOIN area a LEFT JOIN located l
    ON l.complaint_type IS NOT DISTINCT FROM t.complaint_type AND l.south = a.south AND l.west = a.west
  GROUP BY ALL),
spread AS (
  SELECT complaint_type, avg(x) AS m, stddev_pop(x) AS s, count(*) AS n, min(x) = max(x) AS even FROM grid GROUP BY ALL),
around AS (
  SELECT g.complaint_type, g.south, g.west, g.x, count(*) AS k, sum(o.x) AS total
  FROM grid g JOIN grid o ON o.complaint_type IS NOT DISTINCT FROM g.complaint_type
    AND o.south BETWEEN g.south - 1 AND g.south + 1 AND o.west BETWEEN g.west - 1 AND g.west + 1
  WHERE g.x > 0 GROUP BY ALL)
SELECT a.complaint_type, south AS cell_south, west AS cell_west, x AS request_count,
       CASE WHEN k < n AND NOT even THEN (total - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) END AS z_score
FROM around a JOIN spread p ON a.complaint_type IS NOT DISTINCT FROM p.complaint_type"""
