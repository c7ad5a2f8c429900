"""Passages that repeat themselves, such as a phrase that a broken page prints over and over.

A run is a stretch of words with a period: each word equals the one a period
later.  It covers its period at least four times and cannot be made longer.

Runs are found on a compressed text.  Re-Pair replaces the most frequent pair of
neighbouring symbols by a new one until a single symbol is left.  Every run
crosses the middle of some symbol that contains it whole, so it is enough to
look for runs across the middle of each distinct symbol once, and to translate
what is found to all places where the symbol stands.  A run that a symbol cuts
short lies in the whole one, found in a larger symbol, and is merged into it.

Most texts hold no run.  Only stretches whose pairs of words all stand at a
short distance before as well are compressed; a run lies wholly in such a stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4


def word_ids(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal for equal words only."""
    known: dict[bytes, int] = {}
    return np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))


def candidate_stretches(ids: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint stretches that hold all runs whole.

    In a run of period q, all pairs of words but those of the first period
    stand at most q words before too, which makes 3q - 1 of them in a row.
    Each power of two stands for the periods from half of it.
    """
    pairs = ids[:-1] * (ids.max(initial=0) + 1) + ids[1:]
    order = np.argsort(pairs, kind="stable")
    same = pairs[order[1:]] == pairs[order[:-1]]
    at, distance = order[1:][same], np.diff(order)[same]
    found, reach = [], 1
    while len(at) and reach // 2 * LEAST_PERIODS < len(ids):
        near = np.sort(at[distance <= reach])
        cuts = np.flatnonzero(np.diff(near, prepend=-2, append=len(ids) + 1) != 1)
        first, last = near[cuts[:-1]], near[cuts[1:] - 1]
        long = last - first + 1 >= (LEAST_PERIODS - 1) * (reach // 2 + 1) - 1
        found += zip(np.maximum(first[long] - reach, 0).tolist(), (last[long] + 2).tolist())
        reach *= 2
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def re_pair(ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Rounds of Re-Pair, down to a single symbol: (names, starts, middles, ends) of the symbols made.

    Each round replaces, wherever it stands, any pair more frequent than those
    it overlaps; a pseudo-random rank breaks ties.  So equal stretches get
    equal names.
    """
    symbols, starts = ids, np.arange(len(ids) + 1)
    new = int(ids.max()) + 1
    while len(symbols) > 1:
        _, kind, count = np.unique(symbols[:-1] * new + symbols[1:], return_inverse=True, return_counts=True)
        rank = np.random.default_rng(len(symbols)).permutation(len(count))
        weight = np.r_[-1, count[kind] * len(count) + rank[kind], -1]
        top = np.flatnonzero((weight[1:-1] >= weight[:-2]) & (weight[1:-1] >= weight[2:]))
        # Neighbours of equal weight are one pair overlapping itself: take every other one.
        group = np.maximum.accumulate(np.where(np.diff(top, prepend=-2) != 1, np.arange(len(top)), 0))
        pair = top[(np.arange(len(top)) - group) % 2 == 0]
        names = new + kind[pair]
        yield names, starts[pair], starts[pair + 1], starts[pair + 2]
        symbols = symbols.copy()
        symbols[pair] = names
        keep = np.ones(len(symbols), bool)
        keep[pair + 1] = False
        symbols, starts = symbols[keep], starts[np.r_[keep, True]]
        new += len(count)


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common prefix."""
    size, start, step = min(len(a), len(b)), 0, 16
    while start < size:
        end = min(start + step, size)
        differ = a[start:end] != b[start:end]
        if differ.any():
            return start + int(differ.argmax())
        start, step = end, step * 4
    return size


def repeated_prefixes(ids: np.ndarray) -> Iterator[int]:
    """Each length q, itself without a shorter period, of a prefix that stands twice in a row."""
    half = len(ids) // 2
    at = np.flatnonzero(ids[1:half + 1] == ids[0]) + 1 if half else np.empty(0, np.int64)
    for k in (1, 2, 3):
        at = at[(at <= k) | (ids[np.minimum(at + k, len(ids) - 1)] == ids[min(k, len(ids) - 1)])]
    next_one = 0
    while next_one < len(at):
        q = int(at[next_one])
        match = common(ids, ids[q:])
        if match >= q:
            yield q
            # Up to this length, only multiples of q can repeat.
            next_one = int(np.searchsorted(at, match, "right"))
        else:
            next_one += 1


def runs_across(ids: np.ndarray, middle: int) -> set[tuple[int, int, int]]:
    """(start, end, period) of runs that hold two periods on one side of the middle, as every run across it does."""
    right = [(middle, q) for q in repeated_prefixes(ids[middle:])]
    left = [(middle - 2 * q, q) for q in repeated_prefixes(ids[:middle][::-1])]
    found = set()
    for at, q in right + left:
        start = at - common(ids[:at][::-1], ids[q:at + q][::-1])
        end = at + q + common(ids[at:], ids[at + q:])
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * q):
            found.add((start, end, q))
    return found


def find_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start, then period."""
    found: list[np.ndarray] = []
    for first, last in candidate_stretches(ids):
        part = ids[first:last]
        for names, starts, middles, ends in re_pair(np.unique(part, return_inverse=True)[1]):
            order = np.argsort(names, kind="stable")
            bounds = np.r_[np.flatnonzero(np.diff(names[order], prepend=-1)), len(order)]
            for places in (order[a:b] for a, b in zip(bounds[:-1], bounds[1:])):
                at, middle, end = starts[places[0]], middles[places[0]], ends[places[0]]
                if end - at >= LEAST_WORDS:
                    for start, stop, period in runs_across(part[at:end], int(middle - at)):
                        moved = starts[places] + first
                        found.append(np.stack([np.full(len(moved), period), moved + start, -moved - stop]))
    if not found:
        return []
    period, start, end = np.concatenate(found, axis=1)
    order = np.lexsort((end, start, period))
    whole: list[tuple[int, int, int]] = []
    previous, reached = 0, 0
    for q, s, e in zip(period[order].tolist(), start[order].tolist(), (-end[order]).tolist()):
        if q != previous or e > reached:
            whole.append((s, e - s, q))
            previous, reached = q, e
    return sorted(whole, key=lambda run: (run[0], run[2]))


RESULT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"


def collapse_texts(texts: pd.Series) -> pd.DataFrame:
    """Runs of each text, and the text without their repeated words."""
    runs, kept = [], []
    for text in texts:
        words = (text or "").encode().split()  # bytes split at ASCII white space only
        own = find_runs(word_ids(words)) if len(words) >= LEAST_WORDS else []
        if own:
            drop = np.zeros(len(words) + 1, np.int64)
            for start, length, period in own:
                drop[start + period] += 1
                drop[start + length] -= 1
            words = [w for w, d in zip(words, drop.cumsum().tolist()) if not d]
        runs.append([{"start": s, "length": n, "period": q} for s, n, q in own])
        kept.append(b" ".join(words).decode())
    return pd.DataFrame({"runs": runs, "text": kept})


def collapse_runs(docs: DataFrame) -> DataFrame:
    """All documents with ``text`` reduced to one period of each run, and the ``runs`` of the original.

    Words are separated by ASCII white space and joined by one space again.  A
    run has at least six words and four periods; its start and length count
    words.  A word in several runs stays only if it is in the first period of
    each.  A null or empty text gives an empty one without runs.  An existing
    column ``runs`` is replaced, other columns stay as they are.
    """
    names = [c for c in docs.columns if c not in ("text", "runs")]
    found = docs.withColumn("text", F.pandas_udf(collapse_texts, RESULT)("text"))
    ordered = [F.col("text.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c in (*names, "text")]
    return found.select(*ordered, F.col("text.runs").alias("runs"))
