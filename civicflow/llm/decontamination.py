"""Documents that contain benchmark items.

An item is found in a document if the document holds at least a given share of
the item's distinct word shingles, wherever they stand and however long the
document is.  Items are partitioned by size, and each partition has its own
number of MinHash values: the item's shingles with the smallest hashes, just so
many that a document without any of them can't hold enough of the others.  So
every document is looked up by all its shingles in a short list, nothing is
missed, and only the items found there are compared in full.
"""

from __future__ import annotations

import re
from itertools import repeat
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from civicflow.llm.words import window_hashes, word_hashes

# Everything in ASCII but letters and digits separates words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
TO_SPACE = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
# Thai to Burmese, Khmer, kana and Han: scripts written without spaces, where each character counts as a word.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
MATCH = "struct<item_id: bigint, containment: double>"
# Slots of the table that rules out most shingles before the exact lookup.
SLOTS = 1 << 20


def words(text: str | None) -> list[bytes]:
    """A text's words, without regard to case and ASCII punctuation."""
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", text)
    return text.encode().translate(TO_SPACE).split()


class ItemIndex:
    """MinHash values of items, and all their shingles to verify what is found."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, share: float, least_bytes: int):
        self.share = share
        split = [(item, words(text)) for item, text in items]
        split = [(item, own) for item, own in split if len(own) >= shingle_words or sum(map(len, own)) >= least_bytes]
        known = sorted({word for _, own in split for word in own})
        # Words of no item count as zero: no shingle with one of them is in an item.
        self.hashes = dict(zip(known, word_hashes(known).tolist()))
        # A shorter item is one shingle as a whole, so documents need shingles of its length too.
        self.lengths = sorted({shingle_words} | {len(own) for _, own in split if len(own) < shingle_words})
        self.items = [(item, np.unique(self.shingles(own, [min(len(own), shingle_words)]))) for item, own in split]
        values, owners = [], []
        for i, (_, own) in enumerate(self.items):
            largest = (1 << len(own).bit_length()) - 1  # of the item's size partition
            count = largest - ceil(share * largest - 1e-9) + 1
            values.append(own[:count])
            owners.append(np.full(len(own[:count]), i))
        self.values = np.concatenate([*values, np.empty(0, np.uint64)])
        self.owners = np.concatenate([*owners, np.empty(0, np.int64)]).astype(np.int64)
        order = np.argsort(self.values, kind="stable")
        self.values, self.owners = self.values[order], self.owners[order]
        self.slots = np.zeros(SLOTS, bool)
        self.slots[self.values & np.uint64(SLOTS - 1)] = True

    def shingles(self, own: list[bytes], lengths: list[int]) -> np.ndarray:
        hashes = np.fromiter(map(self.hashes.get, own, repeat(0)), np.uint64)
        return np.concatenate([window_hashes(hashes, length) for length in lengths])

    def search(self, text: str | None) -> list[tuple[int, float]]:
        """Items in ``text`` with the share of their shingles found."""
        whole = self.shingles(words(text), self.lengths)
        own = whole[self.slots[whole & np.uint64(SLOTS - 1)]]
        first = np.searchsorted(self.values, own, "left")
        after = np.searchsorted(self.values, own, "right")
        if not (after > first).any():
            return []
        spans = {(a, b) for a, b in zip(first.tolist(), after.tolist()) if b > a}
        near = {i for a, b in spans for i in self.owners[a:b].tolist()}
        held = ((i, np.isin(self.items[i][1], whole).mean()) for i in sorted(near))
        return [(self.items[i][0], float(share)) for i, share in held if share >= self.share - 1e-9]


def item_indexes(items: DataFrame, shingle_words: int, share: float, block_chars: int, least_bytes: int) -> list[ItemIndex]:
    """Indexes over blocks of items, each of about ``block_chars`` characters.

    Each block goes to every task, so its size is bounded; a longer item table
    makes more blocks.
    """
    items = items.select("item_id", "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars)
    part = F.pmod(F.xxhash64("text"), F.lit(max(1, blocks)))
    return [ItemIndex([tuple(row) for row in items.where(part == i).collect()], shingle_words, share, least_bytes)
            for i in range(blocks)]


def matches(index: ItemIndex):
    """A function of a text column: the items found in each text."""
    @F.pandas_udf(f"array<{MATCH}>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "containment": c} for i, c in index.search(t)] for t in texts])
    return search


def find_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, share: float = 0.8,
               block_chars: int = 4_000_000, least_bytes: int = 16) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every item found in a document.

    An item with fewer than ``shingle_words`` words is found where all of them
    stand in a row.  If they also have fewer than ``least_bytes`` bytes, they say
    too little to identify a copy and are never found; neither is anything in a
    null or empty text.  In scripts without spaces each character is a word.
    Repeated rows of either table give repeated rows.  Other columns are
    ignored, and an empty table on either side gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    found = texts.limit(0).selectExpr("doc_id", f"cast(null as {MATCH}) as found")
    for index in item_indexes(items, shingle_words, share, block_chars, least_bytes):
        found = found.union(texts.select("doc_id", F.explode(matches(index)("text"))))
    return found.select("doc_id", "found.item_id", "found.containment")


def remove_contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = 5, share: float = 0.8,
                        block_chars: int = 4_000_000, least_bytes: int = 16) -> DataFrame:
    """The documents in which :func:`find_items` finds no item, with all their columns."""
    for index in item_indexes(items, shingle_words, share, block_chars, least_bytes):
        docs = docs.where(F.size(matches(index)("text")) == 0)
    return docs
