"""Landed JSON files to the raw table through a checkpointed file stream.

The stream reads every ``ingest_date=*`` folder under the landing root with
the fixed raw schema, stamps each row with its batch time and source file,
and appends to the raw table's Parquet folder.  The checkpoint records the
files already read, so a rerun appends nothing and a new file appends only
its rows; ``availableNow`` drains what is there and stops.  The file sink's
commit log makes the appends exactly-once for batch readers of the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicflow.schema import INGESTED_AT, SOURCE_FILE, raw_schema
from civicflow.session import use_utc


def landed_stream(spark: SparkSession, landing_root: str,
                  max_files_per_trigger: int | None = None, after: str | None = None) -> DataFrame:
    """Streaming DataFrame of landed records with lineage columns.

    Rows are stamped with the time of their batch, but later than ``after``,
    whatever the clock says.
    """
    now = F.current_timestamp()
    if after:
        now = F.greatest(now, F.lit(after).cast("timestamp") + F.expr("INTERVAL '0.000001' SECOND"))
    reader = spark.readStream.schema(raw_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.json(f"{landing_root.rstrip('/')}/ingest_date=*")
                  .withColumn(INGESTED_AT, now)
                  .withColumn(SOURCE_FILE, F.col("_metadata.file_path")))


def stream_landed_files(spark: SparkSession, landing_root: str, raw_path: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        after: str | None = None) -> None:
    """Append every unseen landed file to the raw table once, then stop.

    ``after`` is the newest ingest time stored so far, if the raw table is not empty.
    """
    use_utc(spark)
    query = (landed_stream(spark, landing_root, max_files_per_trigger, after)
             .writeStream.format("parquet")
             .option("path", raw_path)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
