"""Latest state per request, and channel counts, maintained over the raw stream.

Each micro-batch is cleaned, cut to its latest version per id (a partial
top-1 before the shuffle), and merged with the stored state by the same
ranking rule as the batch deduplication, so a later-arriving but
lower-ranked version never replaces a higher-ranked one.  The merge is
idempotent: replaying a batch after a failure leaves the state as it was.
Rows with no usable id stream into a rejects folder through a file sink,
whose commit log keeps a replayed batch from appearing twice.  Channel counts are
recounted from the merged state, so a request that changes channel or
creation month moves between groups instead of counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicflow.operators import cleaning, metrics
from civicflow.plans.tables import TableStore
from civicflow.schema import raw_table_schema
from civicflow.session import use_utc
from civicflow.sources.raw import spread_rows


def raw_stream(spark: SparkSession, raw_path: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw table's Parquet folder read as a stream (optionally only matching files), spread over all tasks."""
    reader = spark.readStream.schema(raw_table_schema())
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return spread_rows(reader.parquet(raw_path))


def stream_latest_state(spark: SparkSession, raw_path: str, store: TableStore, checkpoint: str,
                        state_table: str = "latest_state",
                        counts_table: str | None = "channel_counts",
                        file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> None:
    """Drain the raw stream into the latest-state table (and channel counts), then stop.

    Rows without a usable id go through their own checkpointed query to a
    Parquet rejects folder beside the state table; its file sink makes every
    batch visible exactly once, replays included.
    """
    use_utc(spark)
    prepared = cleaning.prepare_records(
        raw_stream(spark, raw_path, file_glob, max_files_per_trigger))

    rejects = (prepared.where(F.col("complaint_id").isNull())
               .writeStream.format("parquet")
               .option("path", f"{store.root}/{state_table}_rejects")
               .option("checkpointLocation", f"{checkpoint}/rejects")
               .trigger(availableNow=True)
               .start())
    _finish(rejects)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        current = store.read(state_table) if store.exists(state_table) else None
        store.replace(state_table, cleaning.merge_latest(current, batch))
        if counts_table:
            store.replace(counts_table, metrics.channel_trends(store.read(state_table)))

    state = (prepared.where(F.col("complaint_id").isNotNull())
             .writeStream.foreachBatch(merge_batch)
             .option("checkpointLocation", f"{checkpoint}/state")
             .trigger(availableNow=True)
             .start())
    _finish(state)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
