"""Positions within groups without sending a whole group to one task.

``row_number() OVER (PARTITION BY g ORDER BY k)`` sorts each group in a
single task, so one hot group (a day holding a third of all rows, say)
becomes one huge task.  Here the rows are range-partitioned on the full
ordering key instead, which splits a hot group across many tasks; each task
numbers its rows locally, and a small table of per-(task, group) counts
turns local numbers into positions within the group.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window, functions as F

from civicflow.session import checkpoint_root


def position_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[str],
                           name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row inside its group.

    ``group_cols + order_cols`` must order the rows totally (include a unique
    column), which makes the result independent of input order.  The numbered
    ranges are stored in the shared checkpoint folder when this is called, so
    the counts and the rows always speak of the same ranges.
    """
    keys = [*group_cols, *order_cols]
    if num_partitions is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(num_partitions, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_seq", F.monotonically_increasing_id()))
    path = f"{checkpoint_root(df.sparkSession)}/civicflow/positions/{uuid.uuid4().hex}"
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    # At most (partitions + groups) rows, because every task holds a
    # contiguous key range; adaptive execution broadcasts it when small.
    counts = ranged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = (Window.partitionBy(*group_cols).orderBy("_part")
                    .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    o = offsets.select(F.col("_part").alias("_o_part"),
                       *[F.col(c).alias(f"_o_{c}") for c in group_cols], "_first", "_offset")
    cond = [F.col("_part") == F.col("_o_part")] + [
        F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in group_cols]
    joined = ranged.join(o, cond, "inner")
    position = (F.col("_offset") + F.col("_seq") - F.col("_first")).cast("bigint")
    return joined.select(*df.columns, position.alias(name))
