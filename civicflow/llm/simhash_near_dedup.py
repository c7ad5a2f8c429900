"""Near-duplicate documents by SimHash over a Gray-ordered index.

Every document gets a 64-bit SimHash of its word shingles.  The distinct
fingerprints are sorted by Gray rank, which keeps codes that share leading
bits together, and cut into blocks of about equal size.  A block is indexed as
a tree: each node holds the bits that all codes below it share, less those its
parent already holds.  A search adds up the differing bits on the way down and
leaves a whole group as soon as the sum passes the limit.  The blocks
themselves are the leaves of one more such tree, which decides the blocks that
a fingerprint has to visit.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from civicflow.llm.components import connected_components, spanning_links
from civicflow.llm.tables import saved

ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)
FANOUT = 16
# Queries searched at once, which bounds the memory of a search.
SEARCH_ROWS = 4096


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's lower-cased (A-Z) word shingles, repeats included.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes.
    A text with fewer words is one shingle; one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    columns = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else None
    shingles = map(b" ".join, zip(*columns)) if columns else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


class GrayIndex:
    """Groups of codes as a tree over their shared bits.

    ``shared`` has the bits on which all codes of a leaf agree, ``pattern``
    their values; a single code shares all 64.  Leaves come in Gray order.
    """

    def __init__(self, shared: np.ndarray, pattern: np.ndarray):
        self.levels = [(shared, pattern)]
        while len(shared) > FANOUT:
            starts = np.arange(0, len(shared), FANOUT)
            ones = np.bitwise_and.reduceat(pattern & shared, starts)
            zeros = np.bitwise_and.reduceat(~pattern & shared, starts)
            shared, pattern = ones | zeros, ones
            self.levels.append((shared, pattern))
        self.levels.reverse()

    def search(self, codes: np.ndarray, max_bits: int):
        """Yield (positions in ``codes``, leaves) that differ in at most ``max_bits`` shared bits."""
        top = len(self.levels[0][0])
        for start in range(0, len(codes), SEARCH_ROWS):
            some = codes[start:start + SEARCH_ROWS]
            query = np.repeat(np.arange(len(some)), top)
            node = np.tile(np.arange(top), len(some))
            bits = np.zeros(len(query), np.uint8)
            above = np.zeros(len(query), np.uint64)
            for depth, (shared, pattern) in enumerate(self.levels):
                if depth:
                    query, bits, above = (np.repeat(x, FANOUT) for x in (query, bits, above))
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    there = node < len(shared)
                    query, node, bits, above = query[there], node[there], bits[there], above[there]
                own = shared[node] & ~above
                bits = bits + np.bitwise_count((some[query] ^ pattern[node]) & own)
                near = bits <= max_bits
                query, node, bits = query[near], node[near], bits[near]
                above = shared[node]
            yield query + start, node


def gray_rank(code):
    """The position of a 64-bit code (a bigint column) in reflected Gray order, as a signed key."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-2**63))


def link_fingerprints(codes: DataFrame, max_bits: int = 2, block_codes: int = 65536) -> DataFrame:
    """Links ``(a, b)`` that connect all codes within ``max_bits`` of each other.

    ``codes`` has distinct bigint codes in ``code``.  Within a block the links
    found are reduced to one star per group, so a large group of near copies
    gives as many links as it has codes, not as many as it has pairs.
    """
    blocks = max(1, -(-codes.count() // block_codes))
    placed = saved(codes.withColumn("rank", gray_rank(F.col("code")))
                        .repartitionByRange(blocks, "rank")
                        .select("code", "rank", F.spark_partition_id().alias("block")), "codes")
    # One row for each block of codes: small enough for every task.
    summary = placed.groupBy("block").agg(
        F.bit_and("code").alias("ones"), F.bit_or("code").alias("any")).orderBy("block").toPandas()
    names = summary["block"].to_numpy()
    ones, any_ = (summary[c].to_numpy(np.int64).view(np.uint64) for c in ("ones", "any"))

    def visit(parts):
        tree = GrayIndex(~(ones ^ any_), ones)
        for part in parts:
            code, home = part["code"].to_numpy(), part["block"].to_numpy()
            for query, leaf in tree.search(code.view(np.uint64), max_bits):
                later = names[leaf] >= home[query]  # each pair of blocks meets once
                query, leaf = query[later], leaf[later]
                yield pd.DataFrame({"block": names[leaf], "code": code[query], "rank": part["rank"].to_numpy()[query],
                                    "member": names[leaf] == home[query]})

    def match(group: pd.DataFrame) -> pd.DataFrame:
        code = group["code"].to_numpy()
        own = group[group["member"]].sort_values("rank")["code"].to_numpy()
        tree = GrayIndex(np.full(len(own), ALL_BITS), own.view(np.uint64))
        a, b = np.empty(0, np.int64), np.empty(0, np.int64)
        for query, leaf in tree.search(code.view(np.uint64), max_bits):
            x, y = code[query], own[leaf]
            other = x != y
            a, b = spanning_links(np.concatenate([a, x[other]]), np.concatenate([b, y[other]]))
        return pd.DataFrame({"a": a, "b": b})

    visits = placed.mapInPandas(visit, "block int, code bigint, rank bigint, member boolean")
    return visits.groupBy("block").applyInPandas(match, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, seed: int = 42) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included.  A null or empty text has fingerprint zero and is
    linked like any other.  Repeated rows stay repeated; a row without an id
    keeps a null ``doc_id``.  Columns other than ``doc_id`` and ``text`` are
    ignored.  An empty table gives an empty result.
    """
    @F.pandas_udf("bigint")
    def code_of(texts: pd.Series) -> pd.Series:
        codes = np.fromiter((fingerprint(t, shingle_words, seed) for t in texts), np.uint64, len(texts))
        return pd.Series(codes.view(np.int64))

    marked = saved(docs.select("doc_id", code_of("text").alias("code")), "fingerprints")
    classes = saved(marked.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    groups = connected_components(link_fingerprints(classes.select("code"), max_bits))
    grouped = classes.join(groups.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "first_id", F.coalesce("component", "code").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("code", "component_id")
    return marked.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, **options) -> DataFrame:
    """The documents left when one of each near-duplicate group, the smallest ``doc_id``, stays.

    Rows without an id can't be told apart and all stay.
    """
    later = near_duplicates(docs, **options).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti")
