"""SimHash fingerprints of word shingles."""

from __future__ import annotations

import string
from itertools import accumulate

import numpy as np
from xxhash import xxh64_intdigest

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def fingerprint(text: str | None, words_per_shingle: int = 4, seed: int = 42) -> int:
    """64 majority bits over the hashes of a text's word shingles.

    Words are runs without ASCII white space, A-Z lower-cased.  A text of fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    hashes = np.array(
        [xxh64_intdigest(joined[a:b - 1], seed)
         for a, b in zip(starts, ends[words_per_shingle - 1:] or ends[-1:], strict=False)],
        dtype="<u8",
    )
    return majority_bits(hashes)


def majority_bits(hashes: np.ndarray, block: int = 1 << 16) -> int:
    """The number whose bits are set in more than half of ``hashes``."""
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), block):
        part = hashes[start:start + block].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])
