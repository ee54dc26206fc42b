"""Words, fingerprints and shingles of UTF-8 text.

Words are the runs between ASCII white space. All fingerprints are 64 bits and
depend on the bytes only, so every task on every machine gives the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_WORDS = 5
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes | None, lower: bool = True) -> list[bytes]:
    """Words of ``text``; ``lower`` folds A-Z only. None has no words."""
    if not text:
        return []
    return (text.lower() if lower else text).split()


def fingerprints(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    values = (values ^ (values >> np.uint64(31))) * MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * MULTIPLIER
    return values ^ (values >> np.uint64(32))


def sequence_fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every run of ``length`` consecutive items."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for offset in range(length):
        total = mix(total + hashes[offset : offset + count])
    return total


def shingle_set(text: bytes | None, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct fingerprints of the ``length``-word shingles.

    A text with fewer words has its whole sequence as its only shingle, a text
    without words has none.
    """
    tokens = words(text)
    if not tokens:
        return np.zeros(0, np.uint64)
    return np.unique(sequence_fingerprints(fingerprints(tokens), min(length, len(tokens))))


def portions(batches: Iterator[pa.RecordBatch], column: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that the texts in ``column`` add up to about ``size`` bytes each."""
    for batch in batches:
        lengths = np.diff(np.frombuffer(batch.column(column).buffers()[1], np.int32)[batch.column(column).offset :][: batch.num_rows + 1])
        part = np.cumsum(lengths, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)
