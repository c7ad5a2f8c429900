"""Writing pages to WARC archives, and reading archives back.

A page is stored as the HTTP response that delivered it, with the body in
chunks.  Responses longer than a segment are cut: the first record is followed
by continuation records that name it as their origin and carry numbers.  Pages
whose payload an earlier page already has become revisit records.

Archives are written and listed by Spark itself: one record a row, and the end
of record that the format asks for as the row separator.
"""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from civicflow.llm.tables import saved

END = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + END


def chunked(payload: bytes, size: int) -> bytes:
    """A payload in HTTP's chunked transfer framing."""
    parts = (payload[i:i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0" + END


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked transfer framing."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 2 + size + 2


def record(fields: dict[str, object], block: bytes) -> bytes:
    """A WARC record without the end that separates it from the next one."""
    lines = [f"{name}: {value}" for name, value in (fields | {"Content-Length": len(block)}).items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + END + block


def records_of(page: dict, segment_bytes: int, chunk_bytes: int):
    """The records that store one page."""
    name = f"<urn:uuid:{uuid4()}>"
    common = {"WARC-Record-ID": name, "WARC-Target-URI": " ".join((page["url"] or "").split()) or None,
              "Page-ID": page["page_id"], "WARC-Payload-Digest": f"sha256:{page['digest']}"}
    if page["original"] is not None:
        yield record({"WARC-Type": "revisit", **common, "Refers-To-Page-ID": page["original"]}, b"")
        return
    block = HTTP_HEAD + chunked(page["payload"], chunk_bytes)
    if len(block) <= segment_bytes:
        yield record({"WARC-Type": "response", **common}, block)
        return
    yield record({"WARC-Type": "response", **common, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = start + segment_bytes >= len(block)
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid4()}>",
                      "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number,
                      "WARC-Segment-Total-Length": len(block) if last else None}, block[start:start + segment_bytes])


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100, segment_bytes: int = 64_000,
                   chunk_bytes: int = 16_000, records_per_file: int = 2_000) -> None:
    """Write ``page_id``, ``url`` and ``html`` (null: empty) of all pages to archives in ``folder``.

    Of pages with equal payloads of ``least_bytes`` or more, that with the
    smallest ``page_id`` is stored and the others refer to it.  Pages without
    an id are always stored.  Other columns are ignored.
    """
    known = pages.select(F.col("page_id").cast("bigint"), "url",
                         F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    known = known.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    # Ids and digests find the copies.  Stored, their list has a known size, and while it is small payloads need no shuffle.
    digests = known.where(F.col("size") >= least_bytes).select("page_id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    revisits = digests.join(firsts, "digest").where("page_id <> original").select("page_id", "digest", "original").distinct()
    stored = known.join(saved(revisits, "revisits"), ["page_id", "digest"], "left")

    def run(batches):
        for batch in batches:
            found, size = [], 0
            for page in batch.to_pylist():
                for one in records_of(page, segment_bytes, chunk_bytes):
                    found.append(one)
                    size += len(one)
                if size > 8_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])
                    found, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    (stored.select("page_id", "url", "digest", "original", F.when(F.col("original").isNull(), F.col("payload")).alias("payload"))
           .mapInArrow(run, "record binary").select(F.col("record").cast("string"))
           .write.option("lineSep", END.decode()).option("maxRecordsPerFile", records_per_file).text(folder))


def records_in(archive: bytes):
    """Yield (header fields, block) of every record of an archive."""
    at = 0
    while (end := archive.find(END, at)) >= 0:
        fields = dict(line.split(": ", 1) for line in archive[at:end].decode().split("\r\n")[1:])
        start, size = end + 4, int(fields["Content-Length"])
        yield fields, archive[start:start + size]
        at = start + size + 4


RECORD = "origin string, number int, total bigint, type string, page_id bigint, refers_to bigint, digest string, block binary"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each page in the archives of a folder.

    ``page_id``, ``record_type`` (response or revisit), ``refers_to`` (the page
    that holds a revisit's payload), ``digest`` and ``payload`` (null for a
    revisit).  Segments are grouped by their origin, put in order and checked
    against the total length and, decoded, against the digest; a record that
    fails raises an error.  A folder without records gives an empty result.
    """
    def parse(batches, segmented):
        whole = lambda text: None if text is None else int(text)
        for batch in batches:
            for archive in batch["content"]:
                rows = [{"origin": f.get("WARC-Segment-Origin-ID", f["WARC-Record-ID"]),
                         "number": int(f.get("WARC-Segment-Number", 1)), "total": whole(f.get("WARC-Segment-Total-Length")),
                         "type": f["WARC-Type"], "page_id": whole(f.get("Page-ID")),
                         "refers_to": whole(f.get("Refers-To-Page-ID")),
                         "digest": f.get("WARC-Payload-Digest", "").removeprefix("sha256:") or None, "block": block}
                        for f, block in records_in(archive.as_py()) if ("WARC-Segment-Number" in f) == segmented]
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("type", pa.string()),
                        ("page_id", pa.int64()), ("refers_to", pa.int64()), ("digest", pa.string()), ("block", pa.binary())])

    @F.udf("binary", useArrow=True)
    def joined(segments, total):
        numbers, blocks = [s["number"] for s in segments], [s["block"] for s in segments]
        block = b"".join(blocks)
        if numbers != list(range(1, len(numbers) + 1)) or total is not None and total != len(block):
            raise ValueError(f"a record's segments {numbers} have {len(block)} bytes of {total}")
        return unchunked(block[block.index(END) + 4:]) if block else None

    archives = spark.read.format("binaryFile").load(folder).select("content")
    single = archives.mapInArrow(lambda batches: parse(batches, False), RECORD).select(
        "origin", F.array(F.struct("number", "block")).alias("segments"), "total", "page_id", "refers_to", "digest",
        F.col("type").alias("record_type"))
    # Only records in segments are grouped; all others stay where they were read.
    joint = archives.mapInArrow(lambda batches: parse(batches, True), RECORD).groupBy("origin").agg(
        F.array_sort(F.collect_list(F.struct("number", "block"))).alias("segments"), F.max("total").alias("total"),
        *[F.max(c).alias(c) for c in ("page_id", "refers_to", "digest")],
        F.max(F.when(F.col("type") != "continuation", F.col("type"))).alias("record_type"))
    read = single.unionByName(joint).withColumn("payload", joined("segments", "total"))
    wrong = F.col("payload").isNotNull() & (F.sha2("payload", 256) != F.col("digest"))
    payload = F.when(wrong, F.raise_error(F.concat(F.lit("wrong digest in record "), "origin")).cast("binary")).otherwise(F.col("payload"))
    return read.select("page_id", "record_type", "refers_to", "digest", payload.alias("payload"))
