"""Compare the members of groups of any size in bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2_000
BLOCK_BYTES = 16 << 20


def link_groups(members: DataFrame, data: DataFrame, dtype: str, neighbours: Callable) -> DataFrame:
    """Edges ``(a, b)`` that join the linked members of every group.

    ``members`` has ``(group, node, size, bytes)`` and ``data`` has ``(node,
    data)``: binary of about ``bytes`` bytes, read as an array of ``dtype``.
    ``neighbours(arrays, sizes)`` returns a function giving the positions linked
    to one position. A group is cut into slices of about ``BLOCK_ROWS`` members
    and ``BLOCK_BYTES``; every pair of slices is one row of work, so no task
    holds more than two slices of a group. Slices are chosen before the data are
    attached by node, so that the data of a large group never meet in one task.
    Each block joins every member to the smallest member reachable over the
    block's links instead of returning all links: one edge per member, the same
    components.
    """
    shape = members.groupBy("group").agg(
        F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high"), F.sum("bytes").alias("total")
    )
    slices = F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("total") / BLOCK_BYTES)).cast("int")
    shape = shape.filter("low != high").select("group", slices.alias("slices"))
    own = F.pmod(F.xxhash64("node", F.lit(7)), F.col("slices")).cast("int")
    placed = (
        members.join(shape, "group")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select("group", "node", "size", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    work = placed.join(data, "node").groupBy("group", "i", "j").agg(
        F.sort_array(F.collect_list(F.struct("node", "size", "data"))).alias("items")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for k in range(batch.num_rows):
                items = batch.column(0)[k].values
                nodes = items.field("node").to_numpy()
                arrays = [np.frombuffer(x.as_buffer(), dtype) for x in items.field("data")]
                linked = neighbours(arrays, items.field("size").to_numpy())
                part = np.arange(len(nodes))
                for a in range(len(nodes)):
                    for other in np.unique(part[linked(a)]):
                        part[part == other] = part[a]
                order = np.lexsort((nodes, part))
                _, first, place = np.unique(part[order], return_index=True, return_inverse=True)
                left.append(nodes[order])
                right.append(nodes[order][first][place])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (left, right)], ["a", "b"])

    return work.select("items").mapInArrow(run, "a long, b long").filter("a != b").distinct()
