"""Remove passages that an earlier document holds, found by recompression.

The words of a text are its first symbols. Rounds replace runs of one symbol
and pairs of neighbouring symbols by new symbols, whose names are fingerprints
of what they replace: equal passages get equal names wherever they stand, on
any machine, but for a few symbols at their edges. Each symbol remembers the
stretch of words that its making depended on. A passage that holds this whole
stretch holds the symbol, so every window of words shares its highest such
symbol with all other occurrences of the window. Windows are compared in full
only around symbols that several documents share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.text import MULTIPLIER, fingerprints, mix, portions, sequence_fingerprints, words
from gradeflow.session import new_shared_path

WINDOW_WORDS = 50
ROUNDS = 8


def symbol_levels(names: np.ndarray, wall: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(name, low, high)`` of the symbols of every level, lowest first.

    ``low:high`` is the stretch of words a symbol depends on. ``wall`` marks
    separators between texts, which never join a symbol.
    """
    low = np.arange(len(names))
    high = low + 1
    levels = [(names[~wall], low[~wall], high[~wall])]
    # Runs of one word become one symbol; to know a run is whole takes its neighbours.
    start = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | wall[1:]]))
    end = np.concatenate([start[1:], [len(names)]])
    count = (end - start).astype(np.uint64)
    wall = wall[start]
    names = np.where(count > 1, mix(names[start] + count * MULTIPLIER), names[start])
    low, high = np.where(wall, start, start - 1), np.where(wall, end, end + 1)
    levels.append((names[~wall], low[~wall], high[~wall]))
    for number in range(ROUNDS):
        left = (mix(names + np.uint64(number + 11)) & np.uint64(1)).astype(bool)
        before, after = np.concatenate([low[:1], low[:-1]]), np.concatenate([high[1:], high[-1:]])
        joins = np.zeros(len(names), bool)
        joins[:-1] = left[:-1] & ~left[1:] & ~wall[:-1] & ~wall[1:]
        taken = np.concatenate([[False], joins[:-1]])
        following = np.concatenate([names[1:], names[-1:]])
        names = np.where(joins, mix(mix(names) + following), names)
        # A left symbol waits for its successor, a right one for its predecessor.
        low = np.where(left | wall, low, before)
        high = np.where(left & ~wall, after, high)
        stays = ~taken
        names, low, high, wall = names[stays], low[stays], high[stays], wall[stays]
        levels.append((names[~wall], low[~wall], high[~wall]))
    return levels


def stretch_fingerprints(names: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Fingerprint of the words in each ``low:high``, the same wherever they stand."""
    factor = int(MULTIPLIER)
    up, down = (
        np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(len(names), f, np.uint64), dtype=np.uint64)])
        for f in (factor, pow(factor, -1, 1 << 64))
    )
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(names) * up[:-1], dtype=np.uint64)])
    return mix((sums[high] - sums[low]) * down[low] + (high - low).astype(np.uint64))


def window_symbols(levels, words_: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each window start, a name for the first symbol of the highest level it holds.

    The name covers the words the symbol depends on, which the window holds too,
    so short symbols that many texts share by chance are told apart.
    """
    chosen = np.zeros(len(starts), np.uint64)
    low_end, high_end = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    open_ = np.arange(len(starts))
    for names, low, high in reversed(levels):
        at = np.searchsorted(low, starts[open_])
        inside = at < len(low)
        inside[inside] = high[at[inside]] <= starts[open_[inside]] + length
        found, at = open_[inside], at[inside]
        chosen[found], low_end[found], high_end[found] = names[at], low[at], high[at]
        open_ = open_[~inside]
        if not len(open_):
            break
    return mix(chosen + stretch_fingerprints(words_, low_end, high_end))


def _digest(kept: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(kept)).hexdigest()


def _describe(length: int):
    """Per text: its size, digest and sequence name, and its windows by shared symbol."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2):
            own, digests = [], []
            for text in batch.column(2):
                tokens = words(text.as_py(), lower=False)
                own.append(fingerprints(tokens))
                digests.append(_digest(tokens))
            sizes = np.array([len(x) for x in own])
            wall_at = np.cumsum(sizes + 1) - 1
            total = np.zeros(int((sizes + 1).sum()), np.uint64)
            wall = np.zeros(len(total), bool)
            wall[wall_at] = True
            total[~wall] = np.concatenate(own)
            total[wall] = np.arange(len(own), dtype=np.uint64)
            first = wall_at - sizes
            windows = np.maximum(sizes - length + 1, 0)
            starts = np.repeat(first - np.concatenate([[0], np.cumsum(windows)[:-1]]), windows) + np.arange(windows.sum())
            symbols = window_symbols(symbol_levels(total, wall), total, starts, length)
            owner = np.repeat(np.arange(len(own)), windows)
            new = np.ones(len(symbols), bool)
            new[1:] = (symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1])
            turn = np.flatnonzero(new)
            stop = np.append(turn[1:], len(symbols))[: len(turn)]
            offsets = np.searchsorted(owner[turn], np.arange(len(own) + 1))
            spans = pa.StructArray.from_arrays(
                [
                    pa.array(symbols[turn].view(np.int64), pa.int64()),
                    pa.array((starts[turn] - first[owner[turn]]).astype(np.int32), pa.int32()),
                    pa.array((stop - turn).astype(np.int32), pa.int32()),
                ],
                ["symbol", "start", "count"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
                ],
                ["doc_id", "mark", "n_words", "sha256", "spans"],
            )

    return run


def _windows(length: int):
    """Fingerprint of every window that a shared symbol points to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                spans = batch.column(3)[row].values
                start, count = (spans.field(c).to_numpy() for c in ("start", "count"))
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                tokens = words(batch.column(2)[row].as_py(), lower=False)
                found = sequence_fingerprints(fingerprints(tokens), length)[at].view(np.int64)
                ids, marks = (pa.array(np.full(len(at), batch.column(c)[row].as_py()), batch.column(c).type) for c in (0, 1))
                yield pa.RecordBatch.from_arrays([ids, marks, pa.array(at.astype(np.int32)), pa.array(found)], ["doc_id", "mark", "start", "window"])

    return run


def _remove(length: int):
    """Texts without the words that the given windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2):
            removed, digests, texts = [], [], []
            for text, windows in zip(batch.column(2), batch.column(3)):
                tokens = words(text.as_py(), lower=False)
                starts = windows.values.to_numpy()
                change = np.bincount(starts, minlength=len(tokens) + 1) - np.bincount(starts + length, minlength=len(tokens) + 1)
                kept = [tokens[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(len(tokens) - len(kept))
                digests.append(_digest(kept))
                texts.append(b" ".join(kept).decode("utf-8", "replace"))
            columns = [pa.array(removed, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["doc_id", "mark", "removed", "rest", "text"])

    return run


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """``docs(doc_id, text)`` without passages that a smaller ``doc_id`` holds.

    A word goes if any window of ``length`` consecutive words that covers it
    also stands in a document with a smaller id. Windows are judged on the
    input. Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_sha256`` (of the kept words joined by one space) and
    ``kept_text`` (those words; null where nothing was removed and the text
    stands as it is).

    Null texts have no words. Texts shorter than a window and rows with a null
    ``doc_id`` lose nothing. Repeats within one document, and between rows that
    share a ``doc_id``, stay. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("mark"), F.col("text").cast("binary").alias("text"))
    key = ["doc_id", "mark"]  # the mark tells apart texts that share an id

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = new_shared_path(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    spans = "array<struct<symbol: long, start: int, count: int>>"
    described = stored(texts.mapInArrow(_describe(length), f"doc_id long, mark int, n_words long, sha256 string, spans {spans}"), "passage-symbols")

    # A whole copy of an earlier document needs no search.
    meta = described.select(*key, "n_words", "sha256")
    firsts = meta.filter(F.col("n_words") >= length).groupBy("sha256").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    copies = (
        meta.join(firsts.filter("first_id < last_id"), "sha256").filter("doc_id > first_id").select(*key).distinct()
    )
    copies = stored(copies, "passage-copies")

    placed = (
        described.filter("doc_id is not null").select(*key, "spans").join(copies, key, "left_anti").select(*key, F.explode("spans").alias("s")).select(*key, "s.*")
    )
    shared = placed.groupBy("symbol").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high").select("symbol")
    near = placed.join(shared, "symbol").groupBy(*key).agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    suspects = stored(texts.join(near, key).dropDuplicates(key), "passage-suspects")

    windows = stored(suspects.mapInArrow(_windows(length), "doc_id long, mark int, start int, window long"), "passage-windows")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    later = windows.join(earliest, "window").filter("doc_id > low").groupBy(*key).agg(F.collect_list("start").alias("starts"))
    cut = (
        suspects.select(*key, "text").join(later, key).mapInArrow(_remove(length), "doc_id long, mark int, removed long, rest string, text string")
    )
    whole = copies.join(meta, key).dropDuplicates(key).select(*key, F.col("n_words").alias("removed"), F.sha2(F.lit(""), 256).alias("rest"), F.lit("").alias("text"))
    return (
        meta.join(cut.union(whole), key, "left")
        .select(
            "doc_id", "n_words",
            F.coalesce("removed", F.lit(0)).alias("n_removed"),
            F.coalesce("rest", "sha256").alias("kept_sha256"),
            F.col("text").alias("kept_text"),
        )
    )
