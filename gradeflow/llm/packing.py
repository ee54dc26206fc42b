"""Pack documents into fixed-length training sequences by best fit."""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_DOCUMENTS = 2_000


def word_count(column: str) -> Column:
    """Words of a text between ASCII white space; 0 for null."""
    return F.when(F.col(column).isNull(), 0).otherwise(
        F.size(F.filter(F.split(column, r"[\x20\x09-\x0D]+"), lambda word: word != ""))
    )


def best_fit(items: list[tuple[int, int]], capacity: int) -> list[int]:
    """Bin of each ``(length, marks)`` item; bins never hold two items sharing a mark.

    ``marks`` is a bitmap of the item's source and duplicate cluster. Bins are
    ordered by the room they have left. The search starts at the tightest bin
    that has room and moves to its successors until one shares no mark.
    """
    bins: list[tuple[int, int]] = []
    held: list[int] = []
    place = []
    for length, marks in items:
        at = bisect_left(bins, (length, -1))
        while at < len(bins) and held[bins[at][1]] & marks:
            at += 1
        if at < len(bins):
            room, chosen = bins.pop(at)
        else:
            room, chosen = capacity, len(held)
            held.append(0)
        held[chosen] |= marks
        insort(bins, (room - length, chosen))
        place.append(chosen)
    return place


def pack(docs: DataFrame, capacity: int = 2048, length: Column | None = None, cluster: Column | None = None) -> DataFrame:
    """Sequence and place of every piece of ``docs(doc_id, text, source)``.

    A document longer than ``capacity`` is cut into full pieces and a rest. No
    sequence holds two pieces of one source or of one duplicate cluster.
    ``length`` defaults to the number of words and ``cluster`` to the text.
    Returns one row per piece: ``doc_id``, ``piece``, ``n_tokens``,
    ``sequence_id`` and ``position`` (tokens before it in the sequence).

    Null and empty texts get one row with no tokens and no sequence. A null
    source conflicts with nothing. Repeated rows are packed like any others;
    other columns are ignored. Documents are packed in shards of about
    ``SHARD_DOCUMENTS``, chosen by hash, so a source or cluster of any size is
    spread over all shards and the result does not depend on the input order.
    """
    length = word_count("text") if length is None else length
    cluster = F.xxhash64("text") if cluster is None else cluster
    shards = max(1, -(-docs.count() // SHARD_DOCUMENTS))
    sized = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("source").alias("source"),
        F.col("source").isNotNull().alias("sourced"),
        cluster.cast("long").alias("cluster"),
        length.cast("long").alias("n_tokens"),
    ).withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(shards)))

    def run(table: pa.Table) -> pa.Table:
        rows = sorted(
            zip(*(table.column(c).to_pylist() for c in ("n_tokens", "doc_id", "cluster", "source", "sourced"))),
            key=lambda r: (-(r[0] or 0), r[1] is None, r[1] or 0, r[2] or 0),
        )
        bits: dict[tuple[str, int], int] = {}
        pieces, items = [], []
        for tokens, doc_id, group, source, sourced in rows:
            marks = 0
            for key in [("cluster", group)] * (group is not None) + [("source", source)] * sourced:
                marks |= 1 << bits.setdefault(key, len(bits))
            full, rest = divmod(tokens or 0, capacity)
            for piece, size in enumerate([capacity] * full + [rest] * bool(rest)):
                pieces.append((doc_id, piece, size))
                items.append((size, marks))
            if not tokens:
                pieces.append((doc_id, 0, 0))
                items.append((0, 0))
        order = sorted((k for k, item in enumerate(items) if item[0]), key=lambda k: -items[k][0])
        base = table.column("shard")[0].as_py() << 32
        sequence, position, used = [None] * len(items), [None] * len(items), {}
        for k, chosen in zip(order, best_fit([items[k] for k in order], capacity)):
            sequence[k], position[k] = base + chosen, used.get(chosen, 0)
            used[chosen] = position[k] + items[k][0]
        columns = [*(zip(*pieces)), sequence, position]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["doc_id", "piece", "n_tokens", "sequence_id", "position"])

    return sized.groupBy("shard").applyInArrow(run, "doc_id long, piece long, n_tokens long, sequence_id long, position long")
