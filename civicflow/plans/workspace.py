"""The folders and tables that one refresh, or a schedule of them, works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicflow.plans.tables import TableStore, new_run_id
from civicflow.schema import INGESTED_AT, SOURCE_FILE, raw_table_schema
from civicflow.session import checkpoint_root, use_utc
from civicflow.sources.landing import CursorStore
from civicflow.streaming.ingest import stream_landed_files


class Workspace:
    """Landed files, raw table, stream checkpoints and published tables below one folder.

    Opened again with the same folder and schema, it continues from what
    earlier runs left there, also in a new session whose catalog knows none of
    its tables.  ``existing_raw`` is a raw table kept elsewhere, which the rows
    streamed here extend.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str,
                 existing_raw: DataFrame | None = None, cursor_seed: DataFrame | None = None):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = TableStore(spark, f"{self.root}/tables", schema=schema)
        self.store.attach()
        self.cursor = CursorStore(self.store, seed=cursor_seed)
        self.landing = f"{self.root}/landing"
        self.raw = f"{self.root}/raw"
        self.existing_raw = existing_raw

    @classmethod
    def fresh(cls, spark: SparkSession, job: str, **options) -> Workspace:
        """A new workspace for a single run, under the shared checkpoint folder."""
        run = new_run_id().lower()
        return cls(spark, f"{checkpoint_root(spark)}/civicflow/{job}/{run}", f"cf_{job}_{run}", **options)

    def checkpoint(self, name: str) -> str:
        """Checkpoint folder of one stream."""
        return f"{self.root}/checkpoints/{name}"

    def raw_rows(self, withdrawn: bool = False) -> DataFrame:
        """The whole raw table: existing rows and those streamed here.

        Rows of withdrawn files are not part of it, except ``withdrawn`` asks for them.
        """
        rows = self.spark.createDataFrame([], raw_table_schema()) if self.existing_raw is None else self.existing_raw
        if self.store.has_files(self.raw):
            rows = rows.unionByName(self.spark.read.schema(raw_table_schema()).parquet(self.raw))
        if self.store.exists("withdrawn_files") and not withdrawn:
            rows = rows.join(self.store.read("withdrawn_files"), SOURCE_FILE, "left_anti").select(*rows.columns)
        return rows

    def withdraw(self, files: DataFrame) -> None:
        """Take files out of the raw table for good, by their names in the source file column.

        Stored rows are not rewritten and stay there for later inquiries.  No
        stream loads the files again, since its checkpoint still knows them.
        """
        if self.store.exists("withdrawn_files"):
            files = files.unionByName(self.store.read("withdrawn_files"))
        self.store.replace("withdrawn_files", files.select(SOURCE_FILE).distinct())

    def stream_landed(self) -> None:
        """Append newly landed files to the raw table, each once, with a later ingest time than all rows in it."""
        newest = self.raw_rows().agg(F.max(INGESTED_AT).cast("string")).first()[0]
        stream_landed_files(self.spark, self.landing, self.raw, self.checkpoint("raw"), after=newest)
