"""Find benchmark items inside documents by size-partitioned MinHash containment.

An item is far shorter than the documents that may hold it, so similarity of
whole sets says nothing. Each item is sketched by its smallest shingle hashes
instead, and documents are searched for the sketch. Items are partitioned by
size: the partition sets the sketch length, such that a document containing
the item must hold a known number of its sketch hashes. The search therefore
misses nothing; exact shingle containment then confirms each candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.text import SHINGLE_WORDS, fingerprints, mix, sequence_fingerprints, shingle_set, words

# Shingles of benchmark items that one pass over the documents searches for.
BLOCK_SHINGLES = 2_000_000
FILTER_BITS = 22


def sketch_index(items: list[tuple[int, np.ndarray]], percent: int) -> dict:
    """Sketches of ``(item_id, shingle set)`` pairs as sorted arrays."""
    hashes, owner, needed = [], [], []
    for k, (_, shingles) in enumerate(items):
        size = len(shingles)
        wanted = -(-percent * size // 100)
        largest = (1 << size.bit_length()) - 1
        length = min(size, largest - (-(-percent * largest // 100)) + 1)
        order = np.argsort(mix(shingles + np.uint64(3)), kind="stable")
        hashes.append(shingles[order[:length]])
        owner.append(np.full(length, k))
        needed.append(max(1, length - (size - wanted)))
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    order = np.argsort(hashes, kind="stable")
    seen = np.zeros(1 << FILTER_BITS, bool)
    seen[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
    return {
        "hashes": hashes[order], "owner": owner[order], "needed": np.array(needed), "seen": seen,
        "ids": [i for i, _ in items], "sets": [s for _, s in items],
    }


def contained_items(text: bytes | None, index: dict, percent: int) -> list[tuple[int, int, int]]:
    """``(item_id, shared shingles, item shingles)`` of the items ``text`` contains."""
    tokens = words(text)
    if not tokens:
        return []
    found = sequence_fingerprints(fingerprints(tokens), min(SHINGLE_WORDS, len(tokens)))
    near = np.unique(found[index["seen"][(found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]])
    start, end = (np.searchsorted(index["hashes"], near, side) for side in ("left", "right"))
    at = [k for a, b in zip(start, end) for k in range(a, b)]
    if not at:
        return []
    hits = np.bincount(index["owner"][at], minlength=len(index["needed"]))
    candidates = np.flatnonzero(hits >= index["needed"])
    if not len(candidates):
        return []
    found, result = np.unique(found), []
    for k in candidates:
        wanted = index["sets"][k]
        shared = int(np.isin(wanted, found, assume_unique=True).sum())
        if 100 * shared >= percent * len(wanted):
            result.append((index["ids"][k], shared, len(wanted)))
    return result


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        shingles = shingle_set(text)
        if len(shingles):
            block.append((item_id, shingles))
            size += len(shingles)
        if size >= BLOCK_SHINGLES:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Documents that hold at least ``percent`` of an item's five-word shingles.

    ``docs(doc_id, text)`` are searched whole for every ``benchmark(item_id,
    text)``. Returns one row per pair: ``doc_id``, ``item_id``,
    ``shared_shingles``, ``item_shingles`` and ``containment``.

    Null texts and texts without words match nothing. A text of fewer than five
    words is one shingle, so a shorter item matches only a document that says
    just that. Repeated rows give repeated pairs; null ids are returned as they
    are; other columns are ignored. The benchmark is read in blocks of
    ``BLOCK_SHINGLES`` shingles and each block is sent to the tasks in turn, so
    what is sent is bounded while a benchmark of any size is searched in full.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    schema = "doc_id long, item_id long, shared_shingles long, item_shingles long"

    def search(block: list[tuple[int, np.ndarray]]) -> DataFrame:
        index = spark.sparkContext.broadcast(sketch_index(block, percent))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc_id, *item)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for item in contained_items(text.as_py(), index.value, percent)
                ]
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "shared_shingles", "item_shingles"]
                )

        return texts.mapInArrow(run, schema)

    found = [search(block) for block in _blocks(benchmark)] or [spark.createDataFrame([], schema)]
    return reduce(DataFrame.union, found).withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
