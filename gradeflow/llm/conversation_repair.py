"""Repair damaged conversations at the least cost, however long they are.

A whole conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. Blank and repeated turns must
go, cut-off turns are expensive to keep. Every turn is kept (K), given another
role (R) or deleted (D), and empty turns are inserted (I). Of all cheapest ways
the one whose letters sort first is taken.

A reader of the turns is in one of four states. The cheapest way is found by
meeting in the middle: costs from the start and costs to the end give the state
half-way, and both halves are solved in the same manner, so memory holds only
vectors of four costs. A stretch of turns acts like one turn from state to
state. Long conversations are therefore cut into stretches that separate tasks
summarise and solve.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.positions import number_rows

START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
READ = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# Cost of ending in each state: turns still to insert.
ENDS = {START: 0, ASSISTANT: 0, USER: INSERT, SYSTEM: 2 * INSERT}
# Turns that one stretch holds.
STRETCH = 4096
BLANK = r"^[\x20\x09-\x0D]*\z"
COMPLETE = r"[.!?][\x20\x09-\x0D]*\z"

# From a state to others: the cost, and a key that sorts equally cheap ways from
# one state by their letters.
Table = dict[int, dict[int, tuple[int, object]]]


def turn_table(role: str, fault: str) -> Table:
    """Ways past one turn: cost and letters. ``role`` is its initial, ``fault`` d (must go), t (cut off) or empty."""
    table: Table = {}
    keep = CUT_OFF if fault == "t" else 0
    for before in range(4):
        state, ways = before, []
        for inserted in range(3):
            paid, letters = inserted * INSERT, "I" * inserted
            ways.append((state, paid + DELETE, letters + "D"))
            if fault != "d":
                ways.append((NEXT[state], paid + keep + RELABEL, letters + "R"))
                if (state, role) in READ:
                    ways.append((READ[state, role], paid + keep, letters + "K"))
            state = NEXT[state]
        table[before] = {}
        for after, cost, letters in ways:
            table[before][after] = min(table[before].get(after, (cost, letters)), (cost, letters))
    return table


# One letter per kind of turn, as stretches store them.
TURNS = {letter: turn_table(role, fault) for letter, (role, fault) in zip("suaoSUAOx", [(r, f) for f in ("", "t") for r in "sua?"] + [("?", "d")])}


def forward(tables: list[Table], start: int) -> dict[int, tuple[int, int]]:
    """Least cost of each state after ``tables``, and the rank of its letters among the states."""
    best = {start: (0, 0)}
    for table in tables:
        found: dict[int, tuple[int, int, object]] = {}
        for before, (paid, rank) in best.items():
            for after, (cost, letters) in table[before].items():
                offer = (paid + cost, rank, letters)
                found[after] = min(found.get(after, offer), offer)
        order = sorted(found, key=lambda state: found[state][1:])
        best = {state: (found[state][0], rank) for rank, state in enumerate(order)}
    return best


def backward(tables: list[Table], ends: dict[int, int]) -> dict[int, int]:
    """Least cost from each state before ``tables`` to the end."""
    for table in reversed(tables):
        ends = {s: min(c + ends[t] for t, (c, _) in ways.items() if t in ends) for s, ways in table.items() if ends.keys() & ways.keys()}
    return ends


def crossings(tables: list[Table], start: int, ends: dict[int, int]) -> list[int]:
    """States after each of ``tables`` on the cheapest way, of equals the one whose letters sort first."""
    if len(tables) == 1:
        ways = tables[0][start]
        return [min((t for t in ways if t in ends), key=lambda t: (ways[t][0] + ends[t], ways[t][1]))]
    half = len(tables) // 2
    reached, left = forward(tables[:half], start), backward(tables[half:], ends)
    middle = min((s for s in reached if s in left), key=lambda s: (reached[s][0] + left[s], reached[s][1]))
    return crossings(tables[:half], start, {middle: 0}) + crossings(tables[half:], middle, ends)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each stretch as one table: cost and rank from state to state, -1 where there is no way."""
    for batch in batches:
        tables = []
        for turns in batch.column(2).to_pylist():
            found = [forward([TURNS[t] for t in turns], s) for s in range(4)]
            tables.append([value for ways in found for t in range(4) for value in ways.get(t, (-1, -1))])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tables, pa.list_(pa.int64()))], ["owner", "stretch", "ways"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """States in which a conversation enters and leaves each of its stretches."""
    for batch in batches:
        owners, places, enters, leaves = [], [], [], []
        for owner, stretches in zip(*(column.to_pylist() for column in batch.columns)):
            tables = []
            for stretch in stretches:
                flat = stretch["ways"]
                tables.append({s: {t: tuple(flat[8 * s + 2 * t :][:2]) for t in range(4) if flat[8 * s + 2 * t] >= 0} for s in range(4)})
            states = [START, *crossings(tables, START, ENDS)]
            owners += [owner] * len(stretches)
            places += range(len(stretches))
            enters += states[:-1]
            leaves += states[1:]
        yield pa.RecordBatch.from_pydict({"owner": owners, "stretch": places, "enter": enters, "leave": leaves}, pa.schema([("owner", pa.string()), ("stretch", pa.int64()), ("enter", pa.int32()), ("leave", pa.int32())]))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letters for every turn of a stretch, and the state in which it is met."""
    for batch in batches:
        letters, states = [], []
        for turns, enter, leave, last in zip(*(batch.column(k).to_pylist() for k in range(2, 6))):
            tables = [TURNS[t] for t in turns]
            met = [enter, *crossings(tables, enter, {leave: 0})]
            own = [table[s][t][1] for table, s, t in zip(tables, met, met[1:])]
            if last:
                own[-1] += "I" * (ENDS[leave] // INSERT)
            letters.append(own)
            states.append(met[:-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(letters, pa.list_(pa.string())), pa.array(states, pa.list_(pa.int32()))],
            ["owner", "stretch", "letters", "states"],
        )


def _steps(letters: str, state: int, role: str) -> list[tuple[str, str | None]]:
    """Each letter with the role that it gives a turn (None: the turn's own)."""
    steps = []
    for letter in letters:
        given = None
        if letter in "IR":
            state = NEXT[state]
            given = ROLES[state]
        elif letter == "K":
            state = READ[state, role]
        steps.append((letter, given))
    return steps


STEPS = "array<struct<edit:string,role:string>>"


def repair(turns: DataFrame) -> DataFrame:
    """Every edit that makes the conversations of ``turns(conv_id, turn, role, text)`` whole, in order.

    One row per kept, relabelled, deleted or inserted turn: ``conv_id``,
    ``position`` of the stored turn (from 0), ``step`` within it, ``edit`` (K, R, D
    or I), ``fault`` of the stored turn (blank, duplicate, truncated or null),
    ``turn``, ``old_role``, ``role`` and ``text`` (empty where inserted). Without the
    deleted rows these are the repaired conversations.

    Turns are read by ``turn``, nulls first, then by role and text. A null role or
    text reads as one space; a role counts by its first letter. Rows with a null
    ``conv_id`` form one conversation, repeated rows are duplicates, and other
    columns are ignored.
    """
    own = turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("owner"), "conv_id", "turn",
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    rows = number_rows(own.withColumn("mark", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)), "owner", ["turn", "role", "text"])
    first = rows.groupBy("owner", "mark").agg(F.min("position").alias("position")).select("owner", "position", F.lit(True).alias("first"))
    fault = (
        F.when(F.col("text").rlike(BLANK), "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("text").rlike(COMPLETE), "truncated")
    )
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    # Stored, as the turns are read once to choose the edits and once to apply them.
    judged = rows.join(first, ["owner", "position"], "left").withColumn("fault", fault).withColumn("kind", kind)
    judged = judged.drop("mark", "first").checkpoint()

    stretch = F.floor(F.col("position") / STRETCH).alias("stretch")
    ordered = F.array_sort(F.collect_list(F.struct("position", "kind")))
    stretches = judged.groupBy("owner", stretch).agg(ordered.alias("turns"), F.max("total").alias("total"))
    stretches = stretches.select("owner", "stretch", F.array_join("turns.kind", "").alias("turns"), "total")
    summaries = stretches.select("owner", "stretch", "turns").mapInArrow(_summaries, "owner string, stretch long, ways array<long>")
    whole = summaries.groupBy("owner").agg(F.array_sort(F.collect_list(F.struct("stretch", "ways"))).alias("stretches"))
    meetings = whole.mapInArrow(_meetings, "owner string, stretch long, enter int, leave int")
    last = (F.col("stretch") + 1) * STRETCH >= F.col("total")
    chosen = (
        stretches.join(meetings, ["owner", "stretch"]).select("owner", "stretch", "turns", "enter", "leave", last.alias("last"))
        .mapInArrow(_edits, "owner string, stretch long, letters array<string>, states array<int>")
        .select("owner", "stretch", F.posexplode(F.arrays_zip("letters", "states")).alias("place", "way"))
        .select("owner", (F.col("stretch") * STRETCH + F.col("place")).alias("position"), "way.letters", "way.states")
    )
    # Few letters, states and roles exist, so the steps are looked up.
    known = {
        (ways[t][1] + end, s, r): _steps(ways[t][1] + end, s, r)
        for letter, table in TURNS.items() for s, ways in table.items() for t in ways for r in [letter.lower()]
        for end in ("", "I" * (ENDS[t] // INSERT))
    }
    steps = turns.sparkSession.createDataFrame([(*key, value) for key, value in known.items()], f"letters string, states int, initial string, steps {STEPS}")
    edited = judged.withColumn("initial", F.lower("kind")).join(chosen, ["owner", "position"]).join(F.broadcast(steps), ["letters", "states", "initial"])
    edited = edited.select("*", F.posexplode("steps").alias("step", "done"))
    inserted = F.col("done.edit") == "I"
    return edited.select(
        "conv_id", "position", "step", "done.edit", F.when(~inserted, F.col("fault")).alias("fault"), "turn",
        F.when(~inserted, F.col("role")).alias("old_role"), F.coalesce("done.role", "role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )


COSTS = {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Reader:
    """What is known of one conversation while its edits pass by."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.low = self.high = self.initial = None
        self.distinct = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.digest, self.started = hashlib.sha256(), False

    def read(self, edit: str, fault: str | None, turn: int | None, old_role: str | None, role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.digest.update(("\n" * self.started + f"{role}:{text}").encode())
            self.started = True
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.high:
            self.low = turn if self.low is None else self.low
            self.high = turn
            self.distinct += 1
        if self.initial is not None:
            self.illegal += self.initial + old_role[:1] not in ("su", "ua", "au")
        self.initial = old_role[:1]

    def row(self) -> tuple:
        gaps = self.high - self.low + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: what was wrong, what the repair costs, and the digest of the result.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated``
    the faults, ``illegal`` the pairs of neighbouring turns that may not follow each
    other. ``audit`` has one letter per edit and ``repaired_sha256`` is taken of the
    repaired ``role:text`` lines. A digest is read in order, so one task passes over
    each conversation, turn by turn; its memory does not grow with the texts.
    """
    names = [field.split()[0] for field in REPORT.split(", ")]
    types = [pa.string() if field.endswith("string") else pa.int64() for field in REPORT.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            done = []
            for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if reader is None or reader.conv_id != conv_id:
                    if reader:
                        done.append(reader.row())
                    reader = _Reader(conv_id)
                reader.read(*edit)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
        if reader:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(reader.row(), types)], names)

    edits = repair(turns).repartition("conv_id").sortWithinPartitions("conv_id", "position", "step")
    return edits.select("conv_id", "edit", "fault", "turn", "old_role", "role", "text").mapInArrow(read, REPORT)
