"""Column names, schemas and constants of the request data model.

Raw layer: one delivered version of a request, 44 text fields as the
source's JSON gives them, plus two lineage columns stamped on ingest.
Clean layer: one typed, latest-state row per request id, 17 columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 44 source fields of a service request, in the order the raw table holds them.
RAW_FIELDS = (
    "unique_key", "created_date", "closed_date", "resolution_action_updated_date",
    "agency", "agency_name", "complaint_type", "descriptor", "descriptor_2",
    "status", "borough", "city", "incident_address", "street_name",
    "incident_zip", "address_type", "cross_street_1", "cross_street_2",
    "intersection_street_1", "intersection_street_2", "landmark",
    "location_type", "open_data_channel_type", "resolution_description",
    "due_date", "community_board", "council_district", "police_precinct", "bbl",
    "park_borough", "park_facility_name", "facility_type", "latitude",
    "longitude", "location", "x_coordinate_state_plane",
    "y_coordinate_state_plane", "bridge_highway_direction",
    "bridge_highway_name", "bridge_highway_segment", "road_ramp",
    "taxi_company_borough", "taxi_pick_up_location", "vehicle_type",
)

INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"

# Raw field -> clean column for the 15 columns the clean layer keeps.
KEPT_COLUMNS = (
    ("unique_key", "complaint_id"),
    ("created_date", "created_at"),
    ("closed_date", "closed_at"),
    ("resolution_action_updated_date", "last_updated_at"),
    ("agency", "agency"),
    ("agency_name", "agency_name"),
    ("complaint_type", "complaint_type"),
    ("descriptor", "description"),
    ("borough", "borough"),
    ("status", "status"),
    ("open_data_channel_type", "intake_channel"),
    ("incident_address", "incident_address"),
    ("city", "city"),
    (INGESTED_AT, INGESTED_AT),
    (SOURCE_FILE, SOURCE_FILE),
)

PREPARED_COLUMNS = tuple(clean for _, clean in KEPT_COLUMNS)
TIME_COLUMNS = ("created_at", "closed_at", "last_updated_at")
# Text columns whitespace and placeholder cleaning apply to (all but the times).
TEXT_COLUMNS = tuple(c for c in PREPARED_COLUMNS if c not in TIME_COLUMNS + (INGESTED_AT,))
TITLE_CASE_COLUMNS = ("borough", "city", "intake_channel")
UPPER_CASE_COLUMNS = ("agency",)
CLEAN_COLUMNS = PREPARED_COLUMNS + ("_duration_valid", "response_time_hours")

# Values that mean "no value" once whitespace is cleaned, compared ignoring case.
PLACEHOLDERS = ("", "n/a", "unspecified", "unknown")

# Longest plausible resolution: five years of 365.25 days, in seconds.
MAX_DURATION_SECONDS = 157_788_000

# The complaint type whose daily volume is compared with temperature.
HEATING_TYPE = "HEAT/HOT WATER"

# Label for requests without a borough in the borough comparison.
MISSING_BOROUGH_LABEL = "Unspecified/Missing"

HOURS_DECIMAL = T.DecimalType(10, 2)


def raw_schema() -> T.StructType:
    """The 44 source fields, all nullable text; used to read landed JSON."""
    return T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])


def raw_table_schema() -> T.StructType:
    """The raw table: the 44 source fields plus the two lineage columns."""
    return T.StructType(raw_schema().fields + [
        T.StructField(INGESTED_AT, T.TimestampType(), True),
        T.StructField(SOURCE_FILE, T.StringType(), True),
    ])


def prepared_schema() -> T.StructType:
    """Typed columns after per-row cleaning, before deduplication."""
    types = {"complaint_id": T.LongType(), INGESTED_AT: T.TimestampType(),
             **{c: T.TimestampType() for c in TIME_COLUMNS}}
    return T.StructType([T.StructField(c, types.get(c, T.StringType()), True)
                         for c in PREPARED_COLUMNS])


def clean_schema() -> T.StructType:
    """The clean table's 17 columns."""
    return T.StructType(prepared_schema().fields + [
        T.StructField("_duration_valid", T.BooleanType(), True),
        T.StructField("response_time_hours", HOURS_DECIMAL, True),
    ])
