"""Removing passages that repeat an earlier document.

A window is a number of consecutive words.  Every word goes that lies in a
window whose words also stand, in the same order, in a document with a smaller
id.  Most windows occur once, so the windows themselves are compared last.

First every text is recompressed: rounds replace runs of one symbol, and then
pairs of neighbours, by new symbols.  A symbol's name is a hash of its parts and
whether two neighbours pair up depends on their names alone, so all tasks agree
on the names without asking each other, and equal passages get equal symbols
inside.  Each window is represented by the highest symbol that its own words
determine.  Only windows whose representative occurs elsewhere go on, and they
are verified by a hash of all their words.

Documents are dealt to blocks of bounded size.  Blocks exchange sorted arrays of
distinct names rather than rows, so a passage that stands in a third of all
documents costs one entry a block.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from civicflow.llm.words import STEP, hash_words, mix, window_hashes

ROUNDS = 2
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
NO_ID = np.iinfo(np.int64).max
# Bytes of text whose arrays are held at once.
SLICE_BYTES = 250_000


def recompress(symbols: np.ndarray, first: np.ndarray, last: np.ndarray, level: int):
    """One round.  Returns the new sequence, and which of its symbols are new.

    ``first`` and ``last`` bound the words that determine a symbol.  A run's
    extent depends on the symbols on either side, so it includes them.
    """
    starts = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
    ends = np.r_[starts[1:], len(symbols)]
    before, after = np.maximum(starts - 1, 0), np.minimum(ends, len(symbols) - 1)
    length = (ends - starts).astype(np.uint64)
    names = np.where(length > 1, mix(symbols[starts] + length * STEP), symbols[starts])
    # A pair must know that neither half belongs to a longer run.
    first, last, run = np.minimum(first[before], first[starts]), np.maximum(last[after], last[starts]), length > 1
    left = (names >> np.uint64(level)) & np.uint64(1) == 0
    pair = np.flatnonzero(left[:-1] & ~left[1:])
    keep = np.ones(len(names), bool)
    keep[pair + 1] = False
    made = run.copy()
    names, last = names.copy(), last.copy()
    names[pair] = mix(names[pair] * STEP + names[pair + 1] + np.uint64(level))
    last[pair] = last[pair + 1]
    made[pair] = True
    return names[keep], first[keep], last[keep], made[keep]


def representatives(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of words, the name of the highest symbol that it determines.

    Of several at that height it is the one with the smallest name, so a few
    symbols represent most windows.  Every word is a symbol too, so there is
    always one.
    """
    count = max(0, len(hashes) - window + 1)
    best = np.full(count, NONE)
    if not count:
        return best
    symbols, first = hashes, np.arange(len(hashes))
    last = first + 1
    for level in range(1, ROUNDS + 1):
        symbols, first, last, made = recompress(symbols, first, last, level)
        low, high = first[made], last[made]
        names = (symbols[made] >> np.uint64(3)) | np.uint64(ROUNDS - level) << np.uint64(61)
        for back in range(window):
            at = low - back
            inside = (at >= 0) & (at < count) & (high - at <= window)
            at = at[inside]  # increasing, so no place comes twice
            best[at] = np.minimum(best[at], names[inside])
    alone = np.flatnonzero(best == NONE)
    words = hashes[alone[:, None] + np.arange(window)].min(axis=1)
    best[alone] = (words >> np.uint64(3)) | np.uint64(ROUNDS) << np.uint64(61)
    return best


def texts_in_slices(ids: list[int | None], texts: list[str | None]):
    """Yield (row and document id of each word, hashes of the words, texts) for groups of texts.

    Each text gets a leading word of its own that no other text has, so no
    window that spans two texts occurs twice.  One more such word closes the
    group, with a row of its own, so that every text has a word behind it and
    its last words get the same symbols wherever it stands.
    """
    start = 0
    while start < len(texts):
        group, size = [], 0
        while start + len(group) < len(texts) and size < SLICE_BYTES:
            group.append((texts[start + len(group)] or "").encode())
            size += len(group[-1])
        hashes, starts = hash_words(b" ".join([*(b"- " + text for text in group), b"-"]))
        leads = np.searchsorted(starts, np.cumsum([0] + [len(text) + 3 for text in group]))
        rows = np.repeat(np.arange(len(leads)), np.diff(leads, append=len(hashes)))
        own = np.array([NO_ID if i is None else i for i in [*ids[start:start + len(group)], None]])
        hashes[leads] = mix(own.view(np.uint64) * STEP + np.arange(start, start + len(leads), dtype=np.uint64))
        yield rows, own[rows], hashes, group
        start += len(group)


def spans_text(rows: np.ndarray, window: int) -> np.ndarray:
    """Whether each window lies in one text, behind its leading word."""
    count = max(0, len(rows) - window + 1)
    leads = np.r_[True, rows[1:] != rows[:-1]][:count]
    return (rows[:count] == rows[window - 1:]) & ~leads


def least_ids(names: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names in order, each with its smallest document id."""
    order = np.lexsort((docs, names))
    names, docs = names[order], docs[order]
    new = np.r_[True, names[1:] != names[:-1]] if len(names) else np.empty(0, bool)
    return names[new], docs[new]


def held(names: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is among the names, which are in order."""
    at = np.searchsorted(names, values)
    return np.r_[names, NONE][at] == values if len(names) else np.zeros(len(values), bool)


def letters(block: int, buckets: int, names: np.ndarray, docs: np.ndarray) -> pa.Table:
    """Sorted names with document ids, one row for each bucket that compares them."""
    bucket = (mix(names + STEP) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    parts = list(zip(np.split(names[order], cuts[1:]), np.split(docs[order], cuts[1:]))) if len(names) else []
    return pa.table({"block": pa.array([block] * len(parts), pa.int64()),
                     "bucket": pa.array(bucket[order][cuts] if parts else [], pa.int64()),
                     "names": pa.array([n.tobytes() for n, _ in parts], pa.binary()),
                     "docs": pa.array([d.tobytes() for _, d in parts], pa.binary())})


LETTER = "block bigint, bucket bigint, names binary, docs binary"


def opened(letters_: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All names and document ids of some letters."""
    names, docs = (b"".join(letters_[c].to_pylist()) for c in ("names", "docs"))
    return np.frombuffer(names, np.uint64), np.frombuffer(docs, np.int64)


def in_several(bucket: pa.Table) -> pa.Table:
    """Answer each block with those of its names that another block has too."""
    names, _ = opened(bucket)
    found, count = np.unique(names, return_counts=True)
    found = found[count > 1]

    def shared(own, docs):
        here = held(found, own)
        return own[here], docs[here]
    return answers(bucket, shared)


def first_elsewhere(bucket: pa.Table) -> pa.Table:
    """Answer each block with those of its names that stand in a smaller document of another block."""
    names, least = least_ids(*opened(bucket))

    def earlier(own, docs):
        first = least[np.searchsorted(names, own)]
        return own[first < docs], first[first < docs]
    return answers(bucket, earlier)


def answers(bucket: pa.Table, answer) -> pa.Table:
    rows = []
    for i in range(len(bucket)):
        one = bucket.slice(i, 1)
        names, docs = answer(*opened(one))
        if len(names):
            rows.append({"block": one["block"][0].as_py(), "bucket": one["bucket"][0].as_py(),
                         "names": names.tobytes(), "docs": docs.tobytes()})
    return pa.Table.from_pylist(rows, bucket.select(["block", "bucket", "names", "docs"]).schema)


def remove_repeated_passages(docs: DataFrame, window: int = 13, block_bytes: int = 16_000_000) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words kept, joined by one space.

    Words are what stands between ASCII white space.  Windows are judged on the
    input, so a passage goes even if the earlier copy loses it too.  A null
    text has no words.  Rows with equal ids don't affect each other; a row
    without an id comes after all others.  Other columns are ignored, and an
    empty table gives an empty result.

    ``block_bytes`` is the text held by one task, and sets the number of
    blocks; windows are compared by 64-bit hashes within hashed buckets.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    placed = docs.select(F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).alias("block"),
                         F.col("doc_id").cast("bigint"), "text")

    def rows_of(block: pa.Table):
        return texts_in_slices(block["doc_id"].to_pylist(), block["text"].to_pylist())

    def symbols(block: pa.Table) -> pa.Table:
        found = [np.unique(representatives(hashes, window)[spans_text(rows, window)])
                 for rows, _, hashes, _ in rows_of(block)]
        names = np.unique(np.concatenate(found))
        return letters(block["block"][0].as_py(), blocks, names, np.zeros(len(names), np.int64))

    def candidates(block: pa.Table, shared: pa.Table) -> pa.Table:
        known = np.sort(opened(shared)[0])

        def keep(hashes, inside):
            inside[inside] = held(known, representatives(hashes, window)[inside])
            return inside
        found = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        for rows, doc, hashes, _ in rows_of(block.sort_by("doc_id")):
            inside = spans_text(rows, window)
            inside[inside] = held(known, representatives(hashes, window)[inside])
            found.append((window_hashes(hashes, window)[inside], doc[:len(inside)][inside]))
        names, ids = map(np.concatenate, zip(*found))
        names, first = np.unique(names, return_index=True)  # of several the first, with the smallest id
        return letters(block["block"][0].as_py() if len(block) else 0, blocks, names, ids[first])

    def cleaned(block: pa.Table, earlier: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        slices = list(rows_of(block))
        inside = [spans_text(rows, window) for rows, *_ in slices]
        # Copies in other blocks come first: they are told only where they have smaller ids.
        other, ids = opened(earlier)
        names = np.concatenate([other, *[window_hashes(s[2], window)[i] for s, i in zip(slices, inside)]])
        ids = np.concatenate([ids, *[s[1][:len(i)][i] for s, i in zip(slices, inside)]])
        _, first, place = np.unique(names, return_index=True, return_inverse=True)
        repeated = (ids[first][place] < ids)[len(other):]
        texts, removed, sizes, done = [], [], [], 0
        for (rows, _, _, group), within in zip(slices, inside):
            at = np.flatnonzero(within)
            repeats, done = at[repeated[done:done + len(at)]], done + len(at)
            cover = np.zeros(len(rows) + 1, np.int64)
            cover[repeats] += 1
            cover[repeats + window] -= 1
            covered = cover[:-1].cumsum() > 0
            cuts = np.flatnonzero(np.diff(rows)) + 1
            for text, gone in zip(group, np.split(covered, cuts)):
                own, gone = text.split(), gone[1:]
                texts.append(b" ".join(compress(own, ~gone) if gone.any() else own).decode())
                removed.append(int(gone.sum()))
                sizes.append(len(own))
        return pa.table({"doc_id": block["doc_id"], "n_words": pa.array(sizes, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.string())})

    texts = placed.groupBy("block")
    shared = texts.applyInArrow(symbols, LETTER).groupBy("bucket").applyInArrow(in_several, LETTER)
    earlier = (texts.cogroup(shared.groupBy("block")).applyInArrow(candidates, LETTER)
                    .groupBy("bucket").applyInArrow(first_elsewhere, LETTER))
    return texts.cogroup(earlier.groupBy("block")).applyInArrow(
        cleaned, "doc_id bigint, n_words bigint, n_removed bigint, text string")
