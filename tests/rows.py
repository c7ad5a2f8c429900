"""Raw rows for tests: one made-up street request, changed as each test needs."""

from __future__ import annotations

import datetime as dt

from civicflow.schema import raw_table_schema

# Made up for the tests.  Fields not named here are null.
REQUEST = {
    "unique_key": "5021",
    "created_date": "2026-03-14T09:30:00.000",
    "agency": "DSNY",
    "complaint_type": "Missed Collection",
    "borough": "QUEENS",
    "_ingested_at": dt.datetime(2026, 4, 2, 6, 15),
    "_source_file": "landing/ingest_date=2026-04-02/part-00003.json.gz",
}


def raw_df(spark, *changes: dict):
    """One raw row for each set of changes."""
    schema = raw_table_schema()
    return spark.createDataFrame(
        [tuple((REQUEST | change).get(name) for name in schema.names) for change in changes], schema)
