"""Reading stored tables and landed raw JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicflow.schema import raw_schema


def table_path(data_dir: str, name: str) -> str:
    """Where a table lives in a data folder: one Parquet dataset per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a whole stored table, every row and column unchanged."""
    return spark.read.parquet(table_path(data_dir, name))


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a whole stored table, its rows dealt evenly to all tasks."""
    return spread_rows(read_table(spark, data_dir, name))


def spread_rows(scan: DataFrame) -> DataFrame:
    """Deal the rows of a Parquet scan evenly to all tasks.

    One task reads all of a row group, and a file of any size can be a single
    one.  Without this, that task would also do all of the per-row cleaning.
    Rows are dealt by their place in the file, so a repeated run deals them
    alike and nothing is sorted.
    """
    return scan.repartition(F.col("_metadata.row_index"))


def read_raw_json(spark: SparkSession, *paths: str) -> DataFrame:
    """Read landed JSON-lines files (gzip or plain) with the fixed raw schema.

    All 44 fields are nullable text and nothing is trimmed or converted.  A
    nested object, such as ``location``, arrives as its JSON text; unknown
    fields are ignored, absent ones are null, and a line that is not JSON
    gives a row of nulls.
    """
    return spark.read.schema(raw_schema()).option("mode", "PERMISSIVE").json(list(paths))
