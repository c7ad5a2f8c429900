"""Hashes of words and of windows of consecutive words."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

# Odd multipliers of a 64-bit mixing function and of the rolling hash.
MIX = np.uint64(0xFF51AFD7ED558CCD)
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; distinct values stay distinct."""
    values = (values ^ (values >> np.uint64(33))) * MIX
    return values ^ (values >> np.uint64(33))


def word_hashes(words: Iterable[str | bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words, in order."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * STEP + hashes[i:i + count]
    return mix(total)


# ASCII white space: the bytes 9 to 13 and 32.
IS_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
# A pseudo-random value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * STEP)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))


def hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text, and where the words start.  Equal words get equal hashes in any text.

    A word's hash is the sum of its bytes' values, each times a power of an odd
    number for its place; dividing by the power of the word's start makes it
    independent of where the word stands.
    """
    codes = np.frombuffer(text, np.uint8)
    edges = np.diff(IS_SPACE[codes], prepend=True, append=True)
    bounds = np.flatnonzero(edges)
    starts, ends = bounds[::2], bounds[1::2]
    powers = np.full(len(codes), STEP)
    powers[:1] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[codes] * powers, out=sums[1:])
    back = np.full(len(codes), BACK)
    back[:1] = 1
    np.multiply.accumulate(back, out=back)
    return mix((sums[ends] - sums[starts]) * back[starts]), starts
