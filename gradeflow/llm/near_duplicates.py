"""Near-duplicate documents by HyperMinHash registers and exact confirmation.

Every document is reduced to a few registers of one byte: each holds the
leading zeros and the first mantissa bits of the smallest shingle hash that
falls into it. Bands of registers bring similar documents together, the
registers estimate their similarity with the chance agreement of short
registers taken out, and full shingle sets confirm every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.blocks import link_groups
from gradeflow.llm.graph import connected_components
from gradeflow.llm.text import MULTIPLIER, mix, shingle_set
from gradeflow.session import new_shared_path

BANDS = 32
ROWS = 6
REGISTERS = BANDS * ROWS
ZERO_BITS = 4
MANTISSA_BITS = 4
# An estimate this many standard deviations below the threshold rules a pair out.
SLACK_DEVIATIONS = 4


def registers(shingles: np.ndarray) -> np.ndarray:
    """One byte per register: leading zeros and mantissa of its smallest hash.

    A register that no shingle falls into copies a filled one; which one depends
    on the register's number only, so equal sets keep equal registers.
    """
    hashes = mix(shingles + np.uint64(1))
    slot = ((hashes >> np.uint64(40)) % np.uint64(REGISTERS)).astype(np.int64)
    value = (hashes & np.uint64((1 << 40) - 1)).astype(np.int64)
    smallest = np.full(REGISTERS, 1 << 40, np.int64)
    np.minimum.at(smallest, slot, value)
    filled = smallest < 1 << 40
    empty = np.flatnonzero(~filled)
    attempt = 1
    while len(empty):
        source = (mix((empty + attempt * REGISTERS).astype(np.uint64)) % np.uint64(REGISTERS)).astype(np.int64)
        found = filled[source]
        smallest[empty[found]] = smallest[source[found]]
        empty, attempt = empty[~found], attempt + 1
    length = np.frexp(np.maximum(smallest, 1).astype(np.float64))[1]
    zeros = np.minimum(40 - length, (1 << ZERO_BITS) - 1)
    below = np.maximum(39 - zeros - MANTISSA_BITS, 0)
    mantissa = (smallest >> below) & ((1 << MANTISSA_BITS) - 1)
    return (zeros << MANTISSA_BITS | mantissa).astype(np.uint8)


def band_keys(own: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of registers."""
    rows = own.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for r in range(ROWS):
        key = key * np.uint64(256) + rows[:, r]
    return mix(key).view(np.int64)


def chance_agreement(size: np.ndarray) -> np.ndarray:
    """Probability that registers of two unrelated sets of ``size`` shingles agree."""
    rate = np.maximum(np.asarray(size, np.float64) / REGISTERS, 1.0)[:, None]
    steps = 1 << MANTISSA_BITS
    edges = np.concatenate([[0.0]] + [(1 + np.arange(steps) / steps) * 2.0 ** -(z + 1) for z in range(15, -1, -1)] + [[1.0]])
    reach = np.exp(-rate * edges[None, :])
    return np.square(reach[:, :-1] - reach[:, 1:]).sum(axis=1)


def similar_registers(threshold: float):
    """Positions whose estimated similarity may reach ``threshold``."""

    def neighbours(arrays, sizes):
        table = np.stack(arrays)
        chance = chance_agreement(sizes)
        slack = SLACK_DEVIATIONS * np.sqrt(threshold * (1 - threshold) / np.minimum(sizes, REGISTERS))

        def linked(a: int) -> np.ndarray:
            agree = (table[a + 1 :] == table[a]).mean(axis=1)
            estimate = (agree - chance[a]) / (1 - chance[a])
            ratio = np.minimum(sizes[a + 1 :], sizes[a]) >= threshold * np.maximum(sizes[a + 1 :], sizes[a])
            return a + 1 + np.flatnonzero((estimate >= threshold - slack[a]) & ratio)

        return linked

    return neighbours


def similar_sets(percent: int):
    """Positions whose full sets have 100 * intersection >= percent * union."""

    def neighbours(arrays, sizes):
        items = np.concatenate(arrays)
        owner = np.repeat(np.arange(len(arrays)), sizes)
        order = np.argsort(items, kind="stable")
        items, owner = items[order], owner[order]

        def linked(a: int) -> np.ndarray:
            start, end = np.searchsorted(items, arrays[a], "left"), np.searchsorted(items, arrays[a], "right")
            count = end - start
            at = np.repeat(start - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            common = np.bincount(owner[at], minlength=len(arrays))
            hit = 100 * common >= percent * (sizes + sizes[a] - common)
            return a + 1 + np.flatnonzero(hit[a + 1 :])

        return linked

    return neighbours


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    return int(mix(shingles * MULTIPLIER + np.uint64(len(shingles))).sum(dtype=np.uint64).view(np.int64))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, node, own, bands = [], [], [], []
        for text in batch.column(1):
            found = shingle_set(text.as_py())
            size.append(len(found))
            if len(found):
                values = registers(found)
                node.append(set_name(found))
                own.append(values.tobytes())
                bands.append(band_keys(values))
            else:
                node.append(None)
                own.append(None)
                bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array(own, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "node", "registers", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()) for text in batch.column(0)]
        names = pa.array([set_name(x) for x in sets], pa.int64())
        data = pa.array([x.tobytes() for x in sets], pa.binary())
        yield pa.RecordBatch.from_arrays([names, data], ["node", "data"])


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Similarity classes of ``docs(doc_id, text)``.

    Two documents are linked when their sets of five-word shingles have
    ``100 * intersection >= percent * union``. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    reachable over links) and ``kept`` (the row carries that id).

    Texts without words and null texts have no shingles and stay alone. A row
    with a null ``doc_id`` joins the class of an equal text only, and a class
    without any id is named null. Repeated rows are equal texts, hence one
    class. Other columns are ignored. Equal sets are merged before any comparison, so a group of
    exact copies costs one comparison, and groups of any size are compared in
    bounded blocks.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    path = new_shared_path(spark, "near-duplicate-registers")
    schema = "doc_id long, n_shingles long, node long, registers binary, bands array<long>"
    texts.mapInArrow(_signatures, schema).write.parquet(path)
    signed = spark.read.schema(schema).parquet(path)

    # One row per distinct set; equal sets have equal registers and bands.
    classes = (
        signed.filter("node is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("registers").alias("data"), F.first("bands").alias("bands"))
    )
    banded = classes.select(F.explode("bands").alias("group"), "node", "size")
    shared = banded.groupBy("group").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low != high")
    members = banded.join(shared.select("group"), "group").withColumn("bytes", F.lit(REGISTERS))
    likely = link_groups(members, classes.select("node", "data"), "u1", similar_registers(percent / 100))
    candidates = connected_components(likely)

    # Full sets are built only for documents that have a likely partner.
    owners = signed.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    chosen = candidates.join(owners, "node").select("doc_id")
    full = texts.join(chosen, "doc_id").select("text").mapInArrow(_sets, "node long, data binary").dropDuplicates(["node"])
    sized = candidates.join(classes, "node").select(F.col("component").alias("group"), "node", "size", (F.col("size") * 8).alias("bytes"))
    confirmed = connected_components(link_groups(sized, full, "u8", similar_sets(percent)))

    named = classes.select("node", "first_id").join(confirmed, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = named.join(smallest, "component").select("node", "component_id")
    found = signed.filter("node is not null").join(lookup, "node").select("doc_id", "n_shingles", "component_id")
    alone = signed.filter("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
