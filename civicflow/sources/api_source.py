"""A Spark data source reading a paged request API by time ranges.

``(since, until]`` is cut at midnights (and, with ``range_hours``, further
into ranges of that many hours) into ranges with no gap or overlap; each
range is one input partition, read on an executor by calling a fetch
function page after page, in creation-time then row-id order, until a short
or empty page.  Spreading ranges over executors replaces one long
sequential backfill, and finer ranges keep a busy day from becoming one
long task.  A retried task refetches its range; the later deduplication
absorbs the repeats.

The fetch function is named as ``"module:function"`` so executors can import
it, and is called as ``fetch(start, end, offset, limit)`` with ISO texts,
returning a list of record dicts.  With the ``fetch_arg`` option the named
function is a factory called with that text to build the fetch function.
Rate-limited APIs should cap the number of concurrent tasks (for example by
limiting the executors of the extraction job).

Usage::

    spark.dataSource.register(RequestApiSource)
    spark.read.format("civicflow_requests").option("since", ...)
         .option("until", ...).option("fetch", "mymodule:fetch_page").load()
"""

from __future__ import annotations

import datetime as dt
import importlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from civicflow.schema import RAW_FIELDS

# Source system columns carried beside the 44 request fields.
SYSTEM_FIELDS = ("row_id", "row_created_at", "row_updated_at")


@dataclass
class TimeRange(InputPartition):
    """One ``(start, end]`` range, read by one task."""

    start: str
    end: str


def time_ranges(since: str, until: str, range_hours: int = 24) -> list[tuple[str, str]]:
    """``(since, until]`` cut where the clock's hour is a multiple of ``range_hours``, so always at midnight."""
    first, last = pd.Timestamp(since), pd.Timestamp(until)
    if first >= last:
        return []
    hours = pd.date_range(first.ceil("h"), last, freq="h", inclusive="left")
    cuts = hours[(hours > first) & (hours.hour % range_hours == 0)]
    edges = [t.isoformat() for t in (first, *cuts, last)]
    return list(zip(edges, edges[1:]))


def load_function(path: str):
    """The callable named ``"module:function"``."""
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


class RequestApiReader(DataSourceReader):
    """Plans one partition per time range and pages through each on an executor."""

    def __init__(self, options, schema):
        self.since = options["since"]
        self.until = options["until"]
        self.fetch = options["fetch"]
        self.fetch_arg = options.get("fetch_arg")
        self.page_size = int(options.get("page_size", 50_000))
        self.range_hours = int(options.get("range_hours", 24))
        self.fields = [f.name for f in schema.fields]

    def partitions(self):
        """One input partition per time range of ``(since, until]``."""
        return [TimeRange(s, e) for s, e in time_ranges(self.since, self.until, self.range_hours)]

    def read(self, partition: TimeRange) -> Iterator[tuple]:
        """Rows of one range, page after page, until a short page."""
        fetch = load_function(self.fetch)
        if self.fetch_arg is not None:
            fetch = fetch(self.fetch_arg)
        offset = 0
        while True:
            page = fetch(partition.start, partition.end, offset, self.page_size)
            for record in page:
                yield tuple(_text(record.get(f)) for f in self.fields)
            if len(page) < self.page_size:
                return
            offset += self.page_size


def _text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ", timespec="microseconds")
    if isinstance(value, dict):
        import json
        return json.dumps(value, sort_keys=True)
    return str(value)


class RequestApiSource(DataSource):
    """Reads source records of ``(since, until]`` as text fields, one partition per range."""

    @classmethod
    def name(cls) -> str:
        """Format name for ``spark.read.format``."""
        return "civicflow_requests"

    def schema(self) -> str:
        """System fields and the 44 request fields, all text."""
        return ", ".join(f"{f} string" for f in (*SYSTEM_FIELDS, *RAW_FIELDS))

    def reader(self, schema):
        """The batch reader for these options."""
        return RequestApiReader(self.options, schema)


def api_reader(spark, fetch: str, fetch_arg: str | None = None, page_size: int = 50_000,
               range_hours: int = 24):
    """A ``(since, until) -> DataFrame`` reader of the API, for incremental ingest."""
    spark.dataSource.register(RequestApiSource)

    def read(since: str, until: str):
        reader = (spark.read.format(RequestApiSource.name()).option("since", since)
                  .option("until", until).option("fetch", fetch)
                  .option("page_size", str(page_size)).option("range_hours", str(range_hours)))
        if fetch_arg is not None:
            reader = reader.option("fetch_arg", fetch_arg)
        return reader.load()
    return read
