"""Byte-level BPE encoding and decoding with a rank queue.

A text is cut into pieces by a split pattern.  Each piece starts as single
bytes, and the neighbouring pair with the lowest merge rank joins first (the
leftmost of equal ranks) until no pair has a rank.
"""

from __future__ import annotations

import base64
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Characters with Unicode's White_Space property.
SPACES = "\t-\r \x85\xa0  -     　"


@cache
def category_ranges(major: str) -> str:
    """Ranges, for use inside a regular expression's brackets, of one Unicode category."""
    member = [unicodedata.category(chr(c))[0] == major for c in range(sys.maxunicode + 1)]
    edges = np.flatnonzero(np.diff(np.array([False, *member, False], dtype=np.int8)))
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.reshape(-1, 2).tolist())


def compile_split(pattern: str) -> re.Pattern:
    """The split pattern for Python's ``re``, which lacks Unicode category classes."""
    classes = {r"\p{L}": category_ranges("L"), r"\p{N}": category_ranges("N"), r"\s": SPACES}
    inside = re.sub(r"\[(\^?)([^\]]*)\]",
                    lambda m: "[" + m[1] + _replace(m[2], classes, "{}") + "]", pattern)
    outside = re.split(r"(\[[^\]]*\])", inside)
    return re.compile("".join(
        part if part.startswith("[") else _replace(part, classes | {r"\S": "^" + SPACES}, "[{}]")
        for part in outside))


def _replace(text: str, classes: dict[str, str], form: str) -> str:
    for name, members in classes.items():
        text = text.replace(name, form.format(members))
    return text


class BytePairs(dict):
    """An encoder and decoder over one table of merge ranks.

    As a dict it maps pieces of text to their packed ids.  It fills itself and
    starts afresh when it holds ``max_pieces``, so its memory stays bounded.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
                 max_pieces: int = 600_000) -> None:
        super().__init__()
        self.ranks = ranks
        self.split = compile_split(pattern).findall
        self.max_pieces = max_pieces
        self.tokens = {rank: token for token, rank in ranks.items()}

    @classmethod
    def from_lines(cls, lines: Iterator[bytes], **options) -> BytePairs:
        """Read a rank file: a base64 token and its rank on each line."""
        pairs = (line.split() for line in lines if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs}, **options)

    def __missing__(self, piece: str) -> bytes:
        ids = self.merge(piece.encode())
        packed = pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 64:
            if len(self) >= self.max_pieces:
                self.clear()
            self[piece] = packed
        return packed

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece.

        Neighbouring pairs wait in one queue by merge rank, then by place, both in
        one number.  A pair that a merge has changed leaves its old entry behind;
        entries are checked when their turn comes.
        """
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        size, rank_of = len(piece), ranks.get
        # A linked list of parts, by start: where each ends, and the part before it.
        end = [*range(1, size + 1), size]
        before = list(range(-1, size))
        waits = [rank_of(piece[i:i + 2], -1) for i in range(size - 1)] + [-1]
        queue = [rank * size + i for i, rank in enumerate(waits) if rank >= 0]
        heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), size)
            if waits[i] != rank:
                continue
            joined = end[i]
            after = end[i] = end[joined]
            before[after] = i
            waits[joined] = waits[i] = -1
            if after < size:
                rank = waits[i] = rank_of(piece[i:end[after]], -1)
                if rank >= 0:
                    heappush(queue, rank * size + i)
            if i:
                left = before[i]
                rank = waits[left] = rank_of(piece[left:after], -1)
                if rank >= 0:
                    heappush(queue, rank * size + left)
        ids, i = [], 0
        while i < size:
            ids.append(ranks[piece[i:end[i]]])
            i = end[i]
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def share_ranks(spark: SparkSession, path: str) -> str:
    """Send a rank file to every executor; returns the name to load it by there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@cache
def shared_encoder(name: str) -> BytePairs:
    """The encoder of a shared rank file, kept by each Python worker between tasks."""
    with open(SparkFiles.get(name), "rb") as lines:
        return BytePairs.from_lines(lines)
