"""Counting tokens per document in flat token files.

A flat file is nothing but token ids, one document after another, each closed by
an end-of-document id; no index says where documents start.  Files are read in
blocks of equal size by many tasks, each of which finds the end ids in its
blocks with one vectorised comparison.  What a block can't know is where the
document began that it continues: a running maximum over the blocks' last end
ids, and a running sum of their numbers, stitch the blocks together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from civicflow.llm.tables import saved


def count_tokens(spark: SparkSession, folder: str, end_id: int, id_bytes: int = 4, block_tokens: int = 4_000_000) -> DataFrame:
    """``file``, ``document`` (its number there, from 0), ``start`` and ``tokens`` of every document.

    Ids are little-endian and ``id_bytes`` long; ``tokens`` leaves out the end
    id, so an empty document has 0.  Tokens behind a file's last end id are one
    more document.  Empty files and folders give no rows.  Only a block is in
    memory at a time, however long its file.  Tasks open files through Arrow,
    which reads local paths, HDFS and the large object stores.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    step = id_bytes * block_tokens
    blocks = files.where("length > 0").select("path", "length", F.explode(
        F.expr(f"sequence(0L, length - 1, {step}L)")).alias("at"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def scan(parts):
        for part in parts:
            for path, length, at in part.itertuples(index=False):
                source, name = fs.FileSystem.from_uri(path)
                with source.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(min(step, length - at), at), f"<u{id_bytes}")
                ends = np.flatnonzero(ids == end_id) + at // id_bytes
                if at + step >= length and (not len(ends) or ends[-1] < length // id_bytes - 1):
                    ends = np.append(ends, length // id_bytes)
                for some in range(0, max(1, len(ends)), 100_000):
                    here = ends[some:some + 100_000]
                    yield pd.DataFrame({"file": path, "part": at + some, "ends": [here]})

    found = saved(blocks.repartition(tasks, "path", "at").mapInPandas(scan, "file string, part bigint, ends array<bigint>"), "ends")
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select("file", "part", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last")).select(
        "file", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open"))
    return (found.join(stitched, ["file", "part"])
                 .select("file", "documents", "open", "ends", F.posexplode("ends").alias("at", "end"))
                 .select("file", (F.col("documents") + F.col("at")).alias("document"),
                         F.when(F.col("at") == 0, F.col("open")).otherwise(F.expr("try_element_at(ends, greatest(at, 1))") + 1).alias("start"),
                         "end")
                 .select("file", "document", "start", (F.col("end") - F.col("start")).alias("tokens")))
