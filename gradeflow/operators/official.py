"""Official results: what counts for a student once corrections and revaluations are in.

A cohort run grades the cards of one upload. The operators here look across
runs instead: one row counts per subject, whatever the number of cards,
revaluations and hand edits behind it. Choosing it is an aggregation over
ordered structs, so marks are combined in each task before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.functions import half_up_ratio, is_fail_result, norm_code, sgpa
from gradeflow.operators.grading import classify_student, dense_rank_within, grade_marks
from gradeflow.operators.marks import apply_corrections
from gradeflow.session import shared_dir

COURSE_FIELDS = ("subject_name", "semester", "total_marks", "result", "credits", "grade_point", "credit_points")


def official_results(marks: DataFrame, edits: DataFrame, subjects: DataFrame) -> DataFrame:
    """One graded and ranked row per student and semester.

    Hand edits are applied first. Of each subject of a student's semester one
    row counts: that of the newest run, there an edited row before others, then
    the one loaded last. A revaluation thus replaces only the subjects it holds,
    and a card stored twice counts once. Ranks compare all students of a
    department, scheme and semester, failed ones included. Letter case and edge
    spaces of seat numbers and codes make no difference.
    """
    shared_dir(marks.sparkSession)
    graded = grade_marks(apply_corrections(marks, edits), subjects)
    values = ("department", "scheme", "student_name", "credits", "credit_points", "result")
    counted = graded.groupBy(
        norm_code(F.col("usn")).alias("usn"),
        F.coalesce("semester", F.lit(0)).cast("int").alias("semester"),
        norm_code(F.col("subject_code")).alias("subject_code"),
    ).agg(F.max(F.struct("run_id", "edited", "loaded_at", "id", *values)).alias("row"))
    person = F.max(F.struct("row.id", "row.department", "row.scheme", "row.student_name")).alias("person")
    totals = counted.groupBy("usn", "semester").agg(
        person,
        F.count(F.lit(1)).alias("n_subjects"),
        F.sum(F.col("row.credits").cast("long")).alias("total_credits"),
        F.sum(F.col("row.credit_points").cast("long")).alias("credit_points"),
        F.bool_or(is_fail_result(F.col("row.result"))).alias("has_fail"),
    )
    averaged = totals.select("*", "person.department", "person.scheme", "person.student_name").withColumn(
        "sgpa", sgpa(F.col("credit_points"), F.col("total_credits"))
    )
    # Ranks read the totals again, so they are stored once.
    classed = classify_student(averaged.drop("person")).checkpoint()
    return dense_rank_within(classed, ["department", "scheme", "semester"], "sgpa")


def audit_grades(official: DataFrame, ledger: DataFrame, history: DataFrame) -> DataFrame:
    """Stored semester averages beside the official ones.

    One row per student and semester that any of the three sources knows.
    ``status`` is ``no_marks`` without an official average, ``missing`` where the
    ledger or the history has none, ``stale`` where one of them differs, else
    ``agrees``. The newest history row counts. Where several spellings of a seat
    number meet in the ledger, the normalised spelling counts, then the first.
    """
    names = ("marks_sgpa", "ledger_sgpa", "history_sgpa")
    seat = norm_code(F.col("usn"))
    spelling = F.struct((F.col("usn") != seat).alias("respelled"), "usn")
    stored = ledger.groupBy(seat.alias("seat"), "semester").agg(F.min_by("sgpa", spelling).alias("sgpa"))
    recorded = history.groupBy(seat.alias("seat"), "semester").agg(F.max_by("sgpa", "id").alias("sgpa"))
    sources = (official.withColumnRenamed("usn", "seat"), stored, recorded)
    rows = None
    for name, source in zip(names, sources):
        values = [F.col("sgpa").alias(n) if n == name else F.lit(None).cast("decimal(4,2)").alias(n) for n in names]
        part = source.select(F.col("seat").alias("usn"), "semester", *values)
        rows = part if rows is None else rows.unionByName(part)
    found = rows.groupBy("usn", "semester").agg(*(F.max(n).alias(n) for n in names))
    current, in_ledger, in_history = map(F.col, names)
    status = (
        F.when(current.isNull(), "no_marks")
        .when(in_ledger.isNull() | in_history.isNull(), "missing")
        .when((in_ledger != current) | (in_history != current), "stale")
        .otherwise("agrees")
    )
    return found.withColumn("status", status)


def transcripts(marks: DataFrame, subjects: DataFrame) -> DataFrame:
    """One transcript per student: each subject once, at its latest attempt.

    The latest attempt has the greatest announced_date (NULL oldest), then
    run_id, then id. ``courses`` is in ascending code order. Credits are earned
    where the attempt has credit points. ``cgpa`` is the credit-weighted mean
    grade point, rounded half up, 0.00 without credits.
    """
    graded = grade_marks(marks, subjects).withColumn("semester", F.coalesce("semester", F.lit(0)).cast("int"))
    attempts = graded.groupBy("usn", norm_code(F.col("subject_code")).alias("subject_code")).agg(
        F.max(F.struct("announced_date", "run_id", "id", *COURSE_FIELDS)).alias("last"),
        F.max(F.struct("id", "student_name")).alias("named"),
    )
    credits = F.col("last.credits").cast("long")
    course = F.struct("subject_code", *(f"last.{name}" for name in COURSE_FIELDS))
    students = attempts.groupBy("usn").agg(
        F.max("named")["student_name"].alias("student_name"),
        F.array_sort(F.collect_list(course)).alias("courses"),
        F.sum(credits).alias("total_credits"),
        F.sum(F.when(F.col("last.credit_points") > 0, credits).otherwise(0)).alias("earned_credits"),
        F.count_if(is_fail_result(F.col("last.result"))).alias("n_failed"),
        F.sum(F.col("last.credit_points").cast("long")).alias("points"),
    )
    cgpa = half_up_ratio(F.col("points") * 100, F.col("total_credits")).cast("decimal(4,2)")
    return students.withColumn("cgpa", cgpa).drop("points")
