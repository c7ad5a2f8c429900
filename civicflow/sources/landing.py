"""Landing extracted records as gzip JSON lines, and the extraction cursor.

Landing is append-only: each Spark write adds new files named
``part-<page>-<write id>.c<n>.json.gz`` under ``ingest_date=YYYY-MM-DD``;
the write id is unique per run, so a rerun never overwrites a file, and
``maxRecordsPerFile`` caps a file at one page of records.

The cursor is an append-only table of landed day ranges; the newest is the
state.  A commit is written only after the data it covers has landed, so a
crash between the two re-extracts rows (absorbed by deduplication later)
and never loses any.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from civicflow.config import RunConfig
from civicflow.sources import extraction
from civicflow.sources.extraction import ExtractPlan
from civicflow.session import use_utc


@dataclass(frozen=True)
class DayRange:
    """What an extraction found in one day range: times as text, and the cursor after the range."""
    chunk_start: str
    chunk_end: str
    records: int
    pages: int
    cursor_after: str


@dataclass(frozen=True)
class IngestReport:
    """An extraction run: its bounds and its day ranges, in time order."""
    plan: ExtractPlan
    ranges: list[DayRange]

    @property
    def records(self) -> int:
        """Records landed by the run."""
        return sum(r.records for r in self.ranges)

    @property
    def pages(self) -> int:
        """Pages of records, counted per day range."""
        return sum(r.pages for r in self.ranges)

    @property
    def new_cursor(self) -> str:
        """Where the next run starts: the latest creation time landed, or the old cursor."""
        return self.ranges[-1].cursor_after if self.ranges else self.plan.since

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """One row per day range."""
        rows = spark.createDataFrame([tuple(vars(r).values()) for r in self.ranges],
                                     "chunk_start string, chunk_end string, records bigint, pages bigint, cursor_after string")
        return rows.withColumns({c: F.col(c).cast("timestamp") for c in ("chunk_start", "chunk_end")})


class CursorStore:
    """Extraction state: ``max_created_date`` and the ``start_date`` it belongs to.

    Kept as an append-only table with a row per day range landed, in a
    :class:`TableStore`; the newest row with a creation time is the state, and
    the table tells what each run found.  ``seed`` supplies the state before
    the first commit (for example a state table carried over from an earlier
    system).
    """

    def __init__(self, store, table: str = "extract_cursor", seed: DataFrame | None = None):
        self.store = store
        self.table = table
        self.seed = seed

    def read(self) -> dict | None:
        """The newest committed state, else the seed table's row, else None."""
        row = None
        if self.store.exists(self.table):
            commits = self.store.read(self.table).where(F.col("max_created_date").isNotNull())
            row = commits.orderBy(F.col("committed_at").desc(), F.col("sequence").desc()).first()
        if row is None and self.seed is not None:
            row = self.seed.select("max_created_date", "start_date").first()
        return None if row is None else {"max_created_date": row["max_created_date"],
                                         "start_date": row["start_date"]}

    def commit(self, ranges: list[DayRange], start_date: str, since: str, sequence: int = 0) -> None:
        """Append landed ranges; until a run has found a record, it leaves the state as it was."""
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(now, sequence + n, r.chunk_start, r.chunk_end, r.records, r.pages,
                 None if r.cursor_after == since else r.cursor_after, start_date) for n, r in enumerate(ranges)]
        log = self.store.spark.createDataFrame(
            rows, "committed_at timestamp, sequence bigint, chunk_start string, chunk_end string, "
                  "records bigint, pages bigint, max_created_date string, start_date string")
        self.store.append(self.table, log.coalesce(1))


def land_records(records: DataFrame, landing_root: str, ingest_date: str,
                 page_size: int = 50_000) -> None:
    """Append records as gzip JSON lines under ``ingest_date=<date>``.

    Nested columns such as ``location`` are written as nested objects; null
    fields are omitted, which a reader with the fixed schema reads as null.
    """
    (records.withColumn("ingest_date", F.lit(ingest_date).cast("date"))
            .write.mode("append")
            .partitionBy("ingest_date")
            .option("maxRecordsPerFile", page_size)
            .option("compression", "gzip")
            .json(landing_root))


def read_landed(spark: SparkSession, landing_root: str, schema) -> DataFrame:
    """Landed records with their ingest date and file base name."""
    return (spark.read.schema(schema).option("recursiveFileLookup", "true").json(landing_root)
                 .withColumn("ingest_date",
                             F.regexp_extract(F.col("_metadata.file_path"),
                                              r"ingest_date=(\d{4}-\d{2}-\d{2})", 1).cast("date"))
                 .withColumn("file_name", F.col("_metadata.file_name")))


def ingest_from_source(spark: SparkSession, source, cursor: CursorStore,
                       landing_root: str, config: RunConfig, ingest_date: str | None = None,
                       days_per_commit: int | None = None) -> IngestReport:
    """Extract rows created after the cursor, land them, then advance the cursor.

    ``source`` is a DataFrame of source records, or a callable giving the
    records of ``(since, until]`` (such as :func:`api_source.api_reader`), so
    a paged API is only asked for the ranges being extracted.

    Day ranges are landed ``days_per_commit`` at a time, in time order, and
    committed once their data has landed, so a stopped run resumes from the
    last committed range.  What each range holds is observed while its records
    are written, so the source is read once per batch.  A run that finds
    nothing leaves the cursor as it was.
    """
    use_utc(spark)
    plan = extraction.plan_extract(cursor.read(), config.start_date, config.until)
    step = days_per_commit or config.days_per_commit
    # Text, because collected timestamps shift to the time zone of this process.
    days = [(r["start"], r["end"]) for r in extraction.day_ranges(spark, plan.since, plan.until)
            .orderBy("chunk_start").selectExpr("string(chunk_start) AS start", "string(chunk_end) AS end").collect()]
    days = [(start.replace(" ", "T"), end.replace(" ", "T")) for start, end in days]
    done: list[DayRange] = []
    for first in range(0, len(days), step):
        batch = days[first:first + step]
        since, until = batch[0][0], batch[-1][1]
        records = source(since, until) if callable(source) else source
        rows = extraction.select_interval(records, since, until)
        seen = Observation(f"landed_{first}_{uuid.uuid4().hex[:8]}")
        inside = [f"_created > TIMESTAMP '{start}' AND _created <= TIMESTAMP '{end}'" for start, end in batch]
        observed = rows.observe(
            seen, *[F.expr(f"count_if({day}) AS records_{n}") for n, day in enumerate(inside)],
            *[F.expr(f"max(CASE WHEN {day} THEN struct(_created, created_date) END).created_date AS latest_{n}")
              for n, day in enumerate(inside)])
        land_records(observed.drop("_created"), landing_root, ingest_date or config.as_of[:10], config.page_size)
        found = seen.get
        before = len(done)
        for n, day in enumerate(batch):
            last = done[-1].cursor_after if done else plan.since
            count = found[f"records_{n}"]
            done.append(DayRange(*day, count, -(-count // config.page_size), found[f"latest_{n}"] or last))
        cursor.commit(done[before:], plan.start_date, plan.since, before)
    return IngestReport(plan, done)
