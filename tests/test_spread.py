"""Rows of one large row group are worked on by many tasks."""

import pytest
from pyspark.sql import functions as F

from civicflow.sources.raw import read_spread
from civicflow.streaming.latest_state import raw_stream
from tests.rows import raw_df

SETTINGS = {"spark.sql.files.maxPartitionBytes": "4000", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture()
def one_row_group(spark, scratch):
    """A folder with 20,000 raw rows in one row group, which the reader takes for many splits."""
    rows = raw_df(spark, {}).drop("unique_key").crossJoin(spark.range(20_000).select(F.col("id").cast("string").alias("unique_key")))
    rows.coalesce(1).write.parquet(f"{scratch}/raw.parquet")
    before = {name: spark.conf.get(name) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield scratch
    for name, value in before.items():
        spark.conf.set(name, value)


def rows_by_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_a_table_is_dealt_to_all_tasks(spark, one_row_group):
    counts = rows_by_task(read_spread(spark, one_row_group, "raw"))
    assert sum(counts) == 20_000 and len(counts) == 8 and max(counts) < 5_000


def test_a_stream_is_dealt_to_all_tasks(spark, one_row_group):
    counts = []
    query = (raw_stream(spark, f"{one_row_group}/raw.parquet").select("unique_key").writeStream
             .foreachBatch(lambda batch, _: counts.extend(rows_by_task(batch)))
             .option("checkpointLocation", f"{one_row_group}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert sum(counts) == 20_000 and len(counts) == 8 and max(counts) < 5_000
