"""Byte-level BPE encoding and decoding with the rank file of a public tokenizer.

Spark's regular expressions split the texts into words. Tasks fold ranked merges over the bytes of each distinct word
once and look repeated words up. Token ids are stored as little-endian unsigned 32-bit integers, the layout of token
files, and decoding concatenates the byte pieces of the ids.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carepulse.llm.hashing import parts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 150_000  # that a task learns before it forgets those not met since the last time it forgot

_BREAK = "\x1f"


class Words(dict):
    """Token ids of words, as bytes; a word is encoded when it is first looked up."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            found = merge(word.encode("utf-8"), self.ranks)
            ids = pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids

    def encode(self, marked: str) -> bytes:
        """Token ids of a text that `_marked` has split."""
        return b"".join(map(self.__getitem__, _split(marked)))


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte pieces and their ranks from a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a word: its neighbouring pieces are merged, lowest rank and leftmost first, while a rank covers them."""
    if word in ranks:
        return [ranks[word]]
    ends = list(range(1, len(word) + 1))  # of the piece that starts at each byte; 0 once it is merged away
    before = list(range(-1, len(word) - 1))
    waiting = [(ranks[word[i : i + 2]], i, i + 2) for i in range(len(word) - 1) if word[i : i + 2] in ranks]
    heapq.heapify(waiting)
    while waiting:
        _, start, end = heapq.heappop(waiting)
        middle = ends[start]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two pieces has been merged with another since
        ends[start], ends[middle] = end, 0
        if end < len(word):
            before[end] = start
            rank = ranks.get(word[start : ends[end]])
            if rank is not None:
                heapq.heappush(waiting, (rank, start, ends[end]))
        if start:
            rank = ranks.get(word[before[start] : end])
            if rank is not None:
                heapq.heappush(waiting, (rank, before[start], end))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def encode(text: Column, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column, as little-endian unsigned 32-bit integers; null counts as empty.

    `ranks` must hold all 256 bytes. Strings of special tokens are ordinary text.
    """
    words = _marked(text, pattern)

    @arrow_udf("binary")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Words(ranks)
        for rows in parts(columns):
            yield pa.array([known.encode(one) for one in rows], pa.binary())

    return encoded(words)


def round_trip(text: Column, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Column:
    """Struct of `ids`, as `encode` gives them, and `decoded`, the bytes that they stand for, in one pass."""
    words = _marked(text, pattern)

    @arrow_udf("struct<ids:binary,decoded:binary>")
    def passed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, pieces = Words(ranks), {rank: piece for piece, rank in ranks.items()}
        for rows in parts(columns):
            ids = [known.encode(one) for one in rows]
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array([_join(one, pieces) for one in ids], pa.binary())],
                ["ids", "decoded"])

    return passed(words)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that a column of `encode` stands for; null stays null."""

    @arrow_udf("binary")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = {rank: piece for piece, rank in ranks.items()}
        for rows in parts(columns):
            yield pa.array([None if one is None else _join(one, pieces) for one in rows], pa.binary())

    return decoded(ids)


def _join(ids: bytes, pieces: dict[int, bytes]) -> bytes:
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _marked(text: Column, pattern: str) -> Column:
    """A text column with its words told apart, for `_split`."""
    text, pattern = F.coalesce(text, F.lit("")), F.lit("(?U)" + pattern)
    # Words are told apart by a break, or by their lengths where the text holds the break itself.
    lengths = F.array_join(F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length), " ")
    return F.when(F.contains(text, F.lit(_BREAK)), F.concat(F.lit("="), lengths, F.lit("="), text)).otherwise(
        F.concat(F.lit("+"), F.regexp_replace(text, pattern, F.lit("$0" + _BREAK))))


def _split(marked: str) -> list[str]:
    if marked[0] == "+":
        return marked[1:].split(_BREAK)[:-1]
    _, lengths, text = marked.split("=", 2)
    ends = np.cumsum([int(length) for length in lengths.split()])
    return [text[start:end] for start, end in zip([0, *ends], ends)]
