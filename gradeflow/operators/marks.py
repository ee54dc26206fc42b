"""Operators on stored marks rows: repair, catalogue lookups, versions, copies, edits.

All operators take and return DataFrames and keep every input row unless their
purpose is to pick one row per group. Picking is done with aggregations over
ordered structs (``max(struct(order..., payload...))``), which Spark evaluates
with map-side partial aggregation, so a hot group (one subject holding a large
share of all rows) never lands whole in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradeflow import policy
from gradeflow.functions import clean_name, is_withheld_result, norm_code, strip
from gradeflow.operators.joins import broadcast_if_small
from gradeflow.session import shared_dir

MARK_VALUES = ("internal_marks", "external_marks", "total_marks", "result")


def repair_marks(marks: DataFrame) -> DataFrame:
    """Fill the gaps of printed marks the way grading expects them.

    A blank external mark becomes 0. A withheld row (result exactly ``W``)
    gets external 0 and total = internal. Otherwise the printed total is kept
    even when it is not internal + external or exceeds 100, and a missing total
    becomes internal + external. A missing result becomes ``Unknown``.
    """
    external = F.coalesce(F.col("external_marks"), F.lit(0))
    withheld = is_withheld_result(F.col("result"))
    return marks.withColumns(
        {
            "external_marks": F.when(withheld, F.lit(0)).otherwise(external).cast("int"),
            "total_marks": F.when(withheld, F.col("internal_marks"))
            .otherwise(F.coalesce(F.col("total_marks"), F.col("internal_marks") + external))
            .cast("int"),
            "result": F.coalesce(F.col("result"), F.lit(policy.RESULT_UNKNOWN)),
        }
    )


def clean_subject_names(marks: DataFrame, max_length: int = 100) -> DataFrame:
    """Add ``clean_name``: the subject name as plain ASCII words, truncated."""
    return marks.withColumn("clean_name", clean_name(F.col("subject_name"), max_length))


def catalogue_credits(subjects: DataFrame) -> DataFrame:
    """One row per normalised code: the credits of its lowest-id catalogue row."""
    return subjects.groupBy(norm_code(F.col("subject_code")).alias("code_key")).agg(
        F.min_by("credits", "id").alias("catalogue_credits")
    )


def attach_credits(marks: DataFrame, subjects: DataFrame) -> DataFrame:
    """Add ``credits``: the catalogue credits of the row's subject, 0 when unknown.

    Codes match after stripping and upper-casing on both sides; scheme and
    semester play no part. The catalogue is a dimension of fixed size, so it is
    broadcast after a size check and the marks are never shuffled for it.
    """
    catalogue = broadcast_if_small(catalogue_credits(subjects), bound=subjects)
    keyed = marks.withColumn("code_key", norm_code(F.col("subject_code")))
    return (
        keyed.join(catalogue, "code_key", "left")
        .withColumn("credits", F.coalesce(F.col("catalogue_credits"), F.lit(0)).cast("int"))
        .drop("code_key", "catalogue_credits")
    )


def unknown_subjects(marks: DataFrame, subjects: DataFrame) -> DataFrame:
    """Each normalised marks code without a catalogue row, with its spread.

    Columns: subject_code, n_rows, n_students (distinct usn), first_seen.
    """
    catalogue = broadcast_if_small(
        subjects.select(norm_code(F.col("subject_code")).alias("code_key")).distinct(), bound=subjects
    )
    keyed = marks.withColumn("code_key", norm_code(F.col("subject_code")))
    return (
        keyed.join(catalogue, "code_key", "left_anti")
        .groupBy(F.col("code_key").alias("subject_code"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("usn").alias("n_students"),
            F.min("loaded_at").alias("first_seen"),
        )
    )


def number_in_order(rows: DataFrame, key: str, after: int) -> DataFrame:
    """Add ``position``: ``after`` plus the row's place in ascending order of the unique ``key``.

    Rows are split into ranges of the key and numbered within each range from
    the count of the ranges before it, so no task sees all rows. The ranges are
    checkpointed: drawn anew they could differ. Only one count per range
    reaches the driver.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    placed = rows.repartitionByRange(key).withColumn("part", F.spark_partition_id()).checkpoint()
    offsets = []
    for part, count in sorted(placed.groupBy("part").count().collect()):
        offsets.append((part, after))
        after += count
    before = F.broadcast(spark.createDataFrame(offsets, "part int, before long"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(key))
    return placed.join(before, "part").withColumn("position", F.col("before") + place).drop("part", "before")


def register_subjects(subjects: DataFrame, marks: DataFrame) -> DataFrame:
    """The catalogue extended with every marks code it lacks.

    Each new code gets id = the catalogue's greatest id + its position in
    ascending code order, the stripped name, scheme (as year) and semester of
    its lowest-id marks row, and NULL credits. Running it again on its own
    output adds nothing.
    """
    catalogue_codes = subjects.select(norm_code(F.col("subject_code")).alias("code_key")).distinct()
    first_use = (
        marks.withColumn("code_key", norm_code(F.col("subject_code")))
        .join(broadcast_if_small(catalogue_codes, bound=subjects), "code_key", "left_anti")
        .groupBy("code_key")
        .agg(F.min(F.struct("id", "subject_name", "scheme", "semester")).alias("first"))
    )
    max_id = subjects.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    new_rows = number_in_order(first_use, "code_key", max_id).select(
        F.col("position").alias("id"),
        F.col("code_key").alias("subject_code"),
        strip(F.col("first.subject_name")).alias("subject_name"),
        F.lit(None).cast("int").alias("credits"),
        F.col("first.scheme").alias("year"),
        F.col("first.semester").alias("semester"),
    )
    return subjects.select(*new_rows.columns).unionByName(new_rows)


def latest_marks(marks: DataFrame) -> DataFrame:
    """Current marks: per (usn, semester, normalised code) the newest run's row.

    The newest is the greatest run_id, then loaded_at, then id. Values are
    returned as stored, with ``versions`` = distinct runs of the group.
    """
    winner = F.max(F.struct("run_id", "loaded_at", "id", *MARK_VALUES)).alias("w")
    return (
        marks.groupBy(
            "usn",
            F.coalesce(F.col("semester"), F.lit(0)).alias("semester"),
            norm_code(F.col("subject_code")).alias("subject_code"),
        )
        .agg(winner, F.count_distinct("run_id").alias("versions"))
        .select(
            "usn",
            "semester",
            "subject_code",
            F.col("w.id").alias("id"),
            F.col("w.run_id").alias("run_id"),
            *[F.col(f"w.{c}").alias(c) for c in MARK_VALUES],
            "versions",
        )
    )


def dedupe_marks(marks: DataFrame) -> DataFrame:
    """Copy groups: rows equal (NULLs equal) in all columns but id and loaded_at.

    One row per group with the lowest id, the loaded_at of that row and
    ``copies`` = rows in the group. Groups of one are kept, so the ids listed
    are exactly the de-duplicated table.
    """
    content = [c for c in marks.columns if c not in ("id", "loaded_at")]
    return (
        marks.groupBy(*content)
        .agg(F.min(F.struct("id", "loaded_at")).alias("keep"), F.count(F.lit(1)).alias("copies"))
        .select(F.col("keep.id").alias("id"), *content, F.col("keep.loaded_at").alias("loaded_at"), "copies")
    )


def latest_edits(edits: DataFrame) -> DataFrame:
    """The winning edit of each mark id: the greatest edit_seq."""
    return edits.groupBy("mark_id").agg(F.max(F.struct("edit_seq", *MARK_VALUES)).alias("e"))


def apply_corrections(marks: DataFrame, edits: DataFrame) -> DataFrame:
    """Marks with their latest hand edit applied; nothing is recomputed.

    An edit replaces internal, external, total and result, NULLs included.
    Adds ``edited`` and ``edit_seq``. Edits naming no marks id are ignored.
    """
    winners = latest_edits(edits)
    joined = marks.join(winners, marks["id"] == winners["mark_id"], "left")
    edited = F.col("e").isNotNull()
    replaced = {c: F.when(edited, F.col(f"e.{c}")).otherwise(marks[c]) for c in MARK_VALUES}
    return joined.withColumns(
        {**replaced, "edited": edited, "edit_seq": F.col("e.edit_seq")}
    ).drop("mark_id", "e")


def orphan_edits(marks: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits that name no existing marks row, for the corrections report."""
    return edits.join(marks.select(F.col("id").alias("mark_id")), "mark_id", "left_anti")
