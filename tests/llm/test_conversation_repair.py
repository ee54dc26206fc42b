"""Conversation repair against a search over whole edit strings. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from gradeflow.llm import conversation_repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """Cost, letters and result: whole candidates in the order of cost, then letters."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, place, last, done = heapq.heappop(heap)
        if (place, last) in seen:
            continue
        seen.add((place, last))
        if place > len(rows):
            return cost, letters, done
        if place == len(rows) and last in ("", "a"):
            heapq.heappush(heap, (cost, letters, place + 1, last, done))
        for role in ("user", "assistant"):
            if role[0] in FOLLOWS[last]:
                heapq.heappush(heap, (cost + 5, letters + "I", place, role[0], (*done, (role, ""))))
        if place == len(rows):
            continue
        role, text, fault = rows[place]
        heapq.heappush(heap, (cost + 2, letters + "D", place + 1, last, done))
        if fault in ("blank", "duplicate"):
            continue
        kept = cost + 5 * (fault == "truncated")
        if role[:1] and role[:1] in FOLLOWS[last]:
            heapq.heappush(heap, (kept, letters + "K", place + 1, role[:1], (*done, (role, text))))
        for other in ("user", "assistant"):
            if other[0] in FOLLOWS[last]:
                heapq.heappush(heap, (kept + 1, letters + "R", place + 1, other[0], (*done, (other, text))))


def by_hand(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, rows = set(), []
    for _, role, text in turns:
        bare = re.sub("[\x20\x09-\x0d]", "", text)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = [t for t, *_ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [sum(f == kind for *_, f in rows) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, letters, done = cheapest(rows)
    return (gaps, *faults, illegal, cost, letters, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in done).encode()).hexdigest())


@pytest.mark.parametrize("stretch", [3, 4096])
def test_reports_equal_a_whole_search(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    rng = random.Random(stretch)
    rows = []
    for conv_id in [None, *range(120)]:
        for turn in range(rng.randrange(1, 14)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "No!", f"Well {turn}.", f"Well {turn}. \n", "cut off", "", " \t", None, f"é {turn}?"])
            rows.append((conv_id, rng.choice([turn, turn, turn + 1, None]), role, text, "x", 1))
    rows += [(500, 1, "user", "Long. " * 50_000, "x", 1)] * 2
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, kind string, position long")
    turns = {}
    for conv_id, turn, role, text, *_ in rows:
        turns.setdefault(conv_id, []).append((turn, " " if role is None else role, " " if text is None else text))
    found = {r[0]: tuple(r)[1:] for r in conversation_repair.report(table).collect()}
    assert found == {conv_id: by_hand(own) for conv_id, own in turns.items()}


def test_repaired_turns_can_be_used_as_rows(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "assistant", "How are you?"), (1, 2, "user", "cut"), (2, 5, "user", "Hi.")]
    edits = conversation_repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    kept = edits.filter("edit <> 'D'").orderBy("conv_id", "position", "step").select("conv_id", "role", "text")
    assert [tuple(r) for r in kept.collect()] == [(1, "user", "Hello."), (1, "assistant", "How are you?")]
    assert edits.filter(F.col("conv_id") == 2).select("edit").collect() == [("D",)]
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.report(empty).count() == 0
