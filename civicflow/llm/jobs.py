"""Ready-to-run corpus jobs over a data folder.

Each job takes a session and a folder holding ``<name>.parquet`` tables, works
on whole tables, and returns one row per document, page or vector (or per piece
or match) with ids and digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from civicflow.llm import (
    conversation_repair, decontamination, embedding_near_dedup, line_dedup, line_quality, packing,
    periodic_runs, repeated_passages, simhash_near_dedup, vector_search, warc,
)
from civicflow.llm.tables import read, saved, work_folder

# Documents that score less are taken for low quality.
GOOD_QUALITY = 0.7


def held_out() -> Column:
    """A fixed quarter of the documents, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> line_quality.LineModel:
    return line_quality.fit(docs, read(spark, data_dir, "labels").where(~held_out()))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that repeat earlier ones, and their number."""
    return line_dedup.remove_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "removed_lines", "text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_near_dedup.near_duplicates(read(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_near_dedup.near_duplicates(read(spark, data_dir, "embeddings"))


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of every document without passages that repeat earlier ones."""
    return repeated_passages.remove_repeated_passages(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in training sequences, with a checksum of each piece."""
    return packing.pack_documents(read(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "batch_id", "step_group")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model trained on labels outside the held-out quarter."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_quality.with_score(docs, quality_model(spark, docs, data_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back, with sizes and digests of their payloads."""
    folder = work_folder(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), folder)
    found = warc.read_archives(spark, folder).select(
        "page_id", "record_type", "refers_to", "digest", F.octet_length("payload").cast("bigint").alias("bytes"))
    found = saved(found, "pages")
    sizes = found.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("bytes").alias("original"))
    return found.join(sizes, "refers_to", "left").select(
        "page_id", F.coalesce("bytes", "original").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the share of each that was found."""
    return decontamination.find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5, scale=256)


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its longest run, and digests of all its runs and of the text without their repetitions."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    # The longest first; of equal ones the first, then that with the shortest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("r"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    return rows.select("doc_id", "n_runs", (-F.col("r.start")).alias("start"), "r.length", (-F.col("r.period")).alias("period"),
                       F.floor(F.col("r.length") * 1000 / -F.col("r.period")).alias("exponent_milli"),
                       "runs_sha256", "collapsed_sha256")


def conversation_audits(conversations: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cheapest edits that mend it, and a digest of the repaired messages."""
    repaired, report = conversation_repair.repair(conversations)
    line = F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text"))
    steps = F.array_sort(F.collect_list(F.struct("place", "part", "edit", line.alias("line"))))
    edits = repaired.groupBy("conv_id").agg(steps.alias("steps")).select(
        "conv_id", F.array_join("steps.edit", "").alias("audit"), F.sha2(F.array_join("steps.line", "\n"), 256).alias("repaired_sha256"))
    return report.join(edits, "conv_id", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
