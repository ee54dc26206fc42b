"""Repair the order of roles in conversations at the least cost and render them.

Legal conversations may open with a system turn; user and assistant then take
turns, the user first. An automaton reads the stored turns and pays for each
change: joining a turn to the one before, putting an empty turn in between, or
giving a turn another role. Costs of a stretch of turns form a small table from
state to state, and tables of consecutive stretches combine, so one long
conversation is repaired by many tasks at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.operators.joins import broadcast_if_small
from gradeflow.session import shared_dir

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
JOIN, INSERT, RELABEL = 1, 2, 3
NEVER = 1 << 40
# A conversation of up to this many bytes is read by one task.
WHOLE_BYTES = 1 << 20
# What a turn counts besides its text.
TURN_BYTES = 64


def moves(role: str | None) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest ``(cost, change)`` from each state to each state on reading ``role``."""
    found: dict[tuple[int, int], tuple[int, str]] = {}

    def offer(before: int, after: int, cost: int, change: str) -> None:
        cost += RELABEL * (role != ROLES[after - 1])
        if (cost, change) < found.get((before, after), (NEVER, "")):
            found[before, after] = cost, change

    for before in range(4):
        for after in FOLLOWS[before]:
            offer(before, after, 0, "keep")
            for second in FOLLOWS[after]:
                offer(before, second, INSERT, "insert")
        if before != START:
            offer(before, before, JOIN, "join")
    return found


MOVES = {role: moves(role) for role in (*ROLES, None)}


def costs(roles: list[str | None], start: list[int]) -> tuple[list[int], list[list[tuple[int, str]]]]:
    """Least cost of ending in each state, and how each step got there."""
    steps = []
    for role in roles:
        best, how = [NEVER] * 4, [(0, "")] * 4
        for (before, after), (cost, change) in MOVES.get(role, MOVES[None]).items():
            if start[before] + cost < best[after]:
                best[after], how[after] = start[before] + cost, (before, change)
        start = best
        steps.append(how)
    return start, steps


def from_state(state: int) -> list[int]:
    return [0 if s == state else NEVER for s in range(4)]


def render(turns: list[tuple[str | None, str | None]], enter: int, leave: int | None) -> tuple[str, int, int]:
    """Text, cost and rendered turns of a stretch read from ``enter`` to ``leave`` (None: the cheapest end)."""
    final, steps = costs([role for role, _ in turns], from_state(enter))
    state = min(range(4), key=final.__getitem__) if leave is None else leave
    cost, path = final[state], []
    for how in reversed(steps):
        before, change = how[state]
        path.append((before, state, change))
        state = before
    pieces, count = [], 0
    for (_, text), (before, after, change) in zip(turns, reversed(path)):
        if change == "join":
            pieces.append("\n" + (text or ""))
            continue
        if change == "insert":
            between = next(s for s in FOLLOWS[before] if after in FOLLOWS[s])
            pieces.append(("\n" if before else "") + f"<|{ROLES[between - 1]}|>\n")
            before, count = between, count + 1
        pieces.append(("\n" if before else "") + f"<|{ROLES[after - 1]}|>\n" + (text or ""))
        count += 1
    return "".join(pieces), cost, count


def format_conversations(turns: DataFrame, whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """Rendered, legal conversations from ``turns(conv_id, turn, role, text)``.

    Turns are read by ``turn``; equal numbers are ordered by role and a hash of
    the text. Returns ``conv_id``, ``part``, ``n_turns`` (rendered), ``cost`` of the
    repairs and ``text``. A conversation of up to ``whole_bytes`` is one row with part
    0. Longer ones may be held by several tasks; their parts' texts, joined in
    order, are the whole.

    Null and unknown roles are relabelled, null texts are empty, rows with a
    null ``conv_id`` form one conversation, repeated rows are turns of their own
    (joined to each other), and other columns are ignored.
    """
    spark = turns.sparkSession
    own = turns.select("conv_id", "turn", "role", "text").withColumns({"mark": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    order = ["conv_id", "turn", "role", "mark", "row"]
    shared_dir(spark)
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(TURN_BYTES))
    long = own.groupBy("conv_id").agg(size.alias("size")).filter(F.col("size") > whole_bytes).select(F.col("conv_id").alias("long_id"), F.lit(True).alias("long"))
    # Only long conversations are cut between turns. Few ids are sent to the turns;
    # many are stored, which lets Spark split the join where a conversation is long.
    own = own.join(broadcast_if_small(long.checkpoint()), F.col("conv_id").eqNullSafe(F.col("long_id")), "left")
    cuts = [F.when(F.col("long"), F.col(name)) for name in order[1:]]
    # The checkpoint fixes which task holds which turns for both passes below.
    placed = own.repartitionByRange("conv_id", *cuts).sortWithinPartitions(*order).select("conv_id", "role", "text").checkpoint()

    def stretches(batches: Iterator[pa.RecordBatch]):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        return groupby(rows, key=lambda row: row[0])

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cost tables of the first and the last conversation of a task, which others may share."""
        first = last = None
        for conv_id, rows in stretches(batches):
            roles = [row[1] for row in rows]
            last = (conv_id, roles)
            first = first or last
        found = [] if first is None else [first] if first is last else [first, last]
        task = TaskContext.get().partitionId()
        tables = [[costs(roles, from_state(s))[0] for s in range(4)] for _, roles in found]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([task] * len(found), pa.int64()), pa.array([c for c, _ in found], pa.int64()),
                pa.array([sum(t, []) for t in tables], pa.list_(pa.int64())),
            ],
            ["task", "conv_id", "costs"],
        )

    # Two rows per task at most.
    ends = placed.select("conv_id", "role").mapInArrow(edges, "task long, conv_id long, costs array<long>").collect()
    ways: dict[tuple[int, int | None], tuple[int, int, int]] = {}
    runs: dict[int | None, list] = {}
    for end in sorted(ends, key=lambda e: e["task"]):
        runs.setdefault(end["conv_id"], []).append(end)
    for conv_id, run in runs.items():
        if len(run) > 1:
            best, back = from_state(START), []
            for end in run:
                options = [[(best[s] + end["costs"][4 * s + t], s) for s in range(4)] for t in range(4)]
                back.append([min(o)[1] for o in options])
                best = [min(o)[0] for o in options]
            state = min(range(4), key=best.__getitem__)
            for part in range(len(run) - 1, -1, -1):
                ways[run[part]["task"], conv_id] = (part, back[part][state], state)
                state = back[part][state]
    shared = spark.sparkContext.broadcast(ways)

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        names = ["conv_id", "part", "n_turns", "cost", "text"]
        types = [pa.int64()] * 4 + [pa.string()]
        done, size = [], 0

        def pack():
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

        for conv_id, rows in stretches(batches):
            part, enter, leave = shared.value.get((task, conv_id), (0, START, None))
            text, cost, count = render([row[1:] for row in rows], enter, leave)
            done.append((conv_id, part, count, cost, text))
            size += len(text)
            if size >= 4 << 20:
                yield pack()
                done, size = [], 0
        if done:
            yield pack()

    return placed.mapInArrow(rendered, "conv_id long, part long, n_turns long, cost long, text string")
