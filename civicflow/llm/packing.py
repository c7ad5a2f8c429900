"""Tokenising documents and packing them into training sequences.

Documents are routed to tiers of sequence lengths (1024, 512, 256 and 128
tokens).  Longer documents first fill whole sequences of the longest tier.
What is left of each document opens a sequence of the shortest tier that holds
it, and the gap behind it is filled with documents from shorter tiers, the
largest that fit first; the last of them is cut to fit.  So all sequences of a
tier are full.  The few tokens left at the end of a batch go into sequences at
smaller powers of two, which need no padding either.

Tasks pack their own documents, so there is no shuffle.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from itertools import accumulate
from struct import pack as pack_ids

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

TIERS = (1024, 512, 256, 128)
END_OF_DOCUMENT = 0
END_OF_TEXT = {"<|endoftext|>": 50256}
# The split pattern that belongs to the rank file.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Between two words with one space between them, where the tokeniser always splits.
WORD_START = re.compile(r"(?<=\S)(?= \S)")


class WordIds(dict):
    """Token ids (little-endian, 32 bits) by word; each word is tokenised when first seen."""

    def __init__(self, encoding: tiktoken.Encoding, before: str = "", most: int = 1_000_000):
        self.encoding, self.before, self.most = encoding, before, most

    def __missing__(self, word: str) -> bytes:
        if self.before and (not word or word[0].isspace()):
            raise SpaceRun
        if "<|" in word:
            ids = self.encoding.encode(self.before + word, allowed_special="all", disallowed_special=())
        else:
            ids = self.encoding.encode_ordinary(self.before + word)
        if len(self) >= self.most:
            self.clear()
        self[word] = found = pack_ids(f"<{len(ids)}I", *ids)
        return found


class SpaceRun(Exception):
    """White space behind a space: the tokeniser may join both, so the words can't be taken singly."""


@lru_cache
def word_ids(rank_file: str) -> tuple[WordIds, WordIds]:
    """Ids of words as they stand, and of words behind a space."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
    return WordIds(encoding), WordIds(encoding, " ")


def token_ids(text: str | None, rank_file: str) -> bytes:
    """A text's token ids as little-endian 32-bit numbers."""
    plain, spaced = word_ids(rank_file)
    first, *others = (text or "").split(" ")
    try:
        return plain[first] + b"".join(map(spaced.__getitem__, others))
    except SpaceRun:
        return b"".join(map(plain.__getitem__, WORD_START.split(text)))


class Pieces:
    """Parts of documents, ``(document, start, length)``, found by length."""

    def __init__(self):
        self.by_length: dict[int, list[tuple[int, int]]] = {}
        self.lengths = 0  # bit n: there are pieces of n tokens

    def add(self, doc: int, start: int, length: int) -> None:
        self.by_length.setdefault(length, []).append((doc, start))
        self.lengths |= 1 << length

    def take(self, most: int) -> tuple[int, int, int] | None:
        """The longest piece of at most ``most`` tokens."""
        length = (self.lengths & ((2 << most) - 1)).bit_length() - 1
        if length <= 0:
            return None
        same = self.by_length[length]
        piece = (*same.pop(), length)
        if not same:
            self.lengths ^= 1 << length
        return piece


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces for documents of the given lengths.  All have lengths at powers of two."""
    longest, rest, sequences = tiers[0], Pieces(), []
    for doc, length in enumerate(lengths):
        whole = length - length % longest
        sequences += [[(doc, start, longest)] for start in range(0, whole, longest)]
        if length > whole:
            rest.add(doc, whole, length - whole)
    while piece := rest.take(longest):
        size = min(t for t in tiers if t >= piece[2])
        sequence, gap = [piece], size - piece[2]
        while gap and (piece := rest.take(gap) or rest.take(longest)):
            doc, start, length = piece
            if length > gap:
                rest.add(doc, start + gap, length - gap)
            sequence.append((doc, start, min(gap, length)))
            gap -= min(gap, length)
        sequences += [sequence] if not gap else at_powers_of_two(sequence)
    return sequences


def at_powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut the last, unfilled sequence into full ones at decreasing powers of two."""
    total, sequences = sum(p[2] for p in pieces), []
    while pieces:
        size = gap = 1 << (total.bit_length() - 1)
        total -= size
        sequence = []
        while gap:
            doc, start, length = pieces.pop(0)
            if length > gap:
                pieces.insert(0, (doc, start + gap, length - gap))
            sequence.append((doc, start, min(gap, length)))
            gap -= min(gap, length)
        sequences.append(sequence)
    return sequences


def step_groups(sizes: list[int], step_tokens: int) -> list[int]:
    """Deal sequences to training steps of about ``step_tokens`` tokens, every tier evenly."""
    steps = max(1, round(sum(sizes) / step_tokens))
    groups = [0] * len(sizes)
    for rank, i in enumerate(sorted(range(len(sizes)), key=lambda i: -sizes[i])):
        turn, place = divmod(rank, steps)
        groups[i] = place if turn % 2 == 0 else steps - 1 - place
    return groups


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, step_tokens: int = 65536) -> DataFrame:
    """One row for each piece of a document in a sequence.

    ``doc_id``; ``start`` and ``length`` of the piece in the document's tokens,
    of which there are ``doc_tokens`` with the end-of-document id 0; ``ids``,
    the piece's little-endian 32-bit ids; ``sequence_id`` and the piece's
    ``offset`` there; ``step_group``, the training step within the batch that
    the first sequence id of ``batch_id`` names.

    ``tokenizer_dir`` (by default the environment's ``TOKENIZER_DIR``) holds
    ``byte_bpe_50k.tiktoken``.  A null or empty text has only the
    end-of-document id.  Repeated rows are packed as often as they come, a null
    ``doc_id`` stays null, other columns are ignored, and an empty table gives
    no rows.  Sequence ids repeat when a task is run again.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    end = pack_ids("<I", END_OF_DOCUMENT)

    def run(batches):
        next_id = TaskContext.get().partitionId() << 36
        for batch in batches:
            ids = [token_ids(text.as_py(), rank_file) + end for text in batch["text"]]
            lengths = [len(x) // 4 for x in ids]
            sequences = pack(lengths)
            groups = step_groups([sum(p[2] for p in s) for s in sequences], step_tokens)
            rows = [(doc, start, length, next_id + i, offset, groups[i])
                    for i, sequence in enumerate(sequences)
                    for offset, (doc, start, length) in zip(offsets(sequence), sequence)]
            for at in range(0, len(rows), 10_000):
                doc, start, length, sequence, offset, group = zip(*rows[at:at + 10_000])
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array(doc)), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                    pa.array([lengths[d] for d in doc], pa.int64()),
                    pa.array([ids[d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, length)], pa.binary()),
                    pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()),
                    pa.array([next_id] * len(doc), pa.int64()), pa.array(group, pa.int64()),
                ], names=["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset",
                          "batch_id", "step_group"])
            next_id += len(sequences)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        run, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
             "sequence_id bigint, offset bigint, batch_id bigint, step_group bigint")


def offsets(sequence: list[tuple[int, int, int]]) -> list[int]:
    """Where each piece of a sequence starts."""
    return list(accumulate((length for _, _, length in sequence[:-1]), initial=0))
