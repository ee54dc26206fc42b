"""Grading: grade points, semester averages, classes, ranks and result sheets.

Scale notes. Per-student sums are one hash aggregation with map-side partial
aggregation. Ranks within a cohort run are dense ranks of a value with a small
domain (an SGPA has at most 1,001 values), so they are computed on the table of
distinct (group, value) pairs and joined back: no task ever sorts a whole
cohort, however many students it has. Per-group counts that are stamped back
on rows use an aggregation and a join rather than an unbounded window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradeflow import policy
from gradeflow.functions import grade_point, is_fail_result, sgpa, student_class, subject_class
from gradeflow.operators.marks import attach_credits, repair_marks
from gradeflow.schemas import COHORT_RUN, STUDENT_KEY
from gradeflow.session import new_stored_path, shared_dir

SUBJECT_FIELDS = (
    "subject_code",
    "subject_name",
    "internal_marks",
    "external_marks",
    "total_marks",
    "result",
    "credits",
    "grade_point",
    "credit_points",
)


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps one copy of each key."""
    renamed = right.withColumnsRenamed({k: f"__key_{i}" for i, k in enumerate(keys)})
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"__key_{i}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__key_{i}" for i in range(len(keys))])


def dense_rank_within(df: DataFrame, group_cols, value_col: str, rank_col: str = "rank") -> DataFrame:
    """Add the dense rank of ``value_col`` (highest first) within ``group_cols``.

    Ranks are computed on the distinct (group, value) pairs and joined back, so
    the sort is bounded by the value domain, never by the group's row count.
    """
    values = df.select(*group_cols, value_col).distinct()
    order = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc_nulls_last())
    ranked = values.withColumn(rank_col, F.dense_rank().over(order).cast("int"))
    return null_safe_join(df, ranked, [*group_cols, value_col], "left")


def grade_marks(marks: DataFrame, subjects: DataFrame) -> DataFrame:
    """Repair, credit and grade every marks row.

    Adds ``credits``, ``grade_point`` (from the repaired total) and
    ``credit_points`` = credits x grade point, 0 for a failed (``F``) row.
    An ``F`` row still shows its band's grade point.
    """
    credited = attach_credits(repair_marks(marks), subjects)
    gp = grade_point(F.col("total_marks"))
    return credited.withColumns(
        {
            "grade_point": gp,
            "credit_points": F.when(is_fail_result(F.col("result")), F.lit(0))
            .otherwise(F.col("credits") * gp)
            .cast("int"),
        }
    )


def classify_subject(repaired: DataFrame) -> DataFrame:
    """Add ``subject_class`` (FCD, FC, SC or Fail) to repaired marks rows."""
    return repaired.withColumn("subject_class", subject_class(F.col("total_marks"), F.col("result")))


def semester_gpa(graded: DataFrame, with_subjects: bool = False, more: tuple[Column, ...] = ()) -> DataFrame:
    """One row per student of a cohort run and card semester, with SGPA.

    The key is (department, scheme, cohort_semester, run_id, semester, usn,
    student_name) with a NULL semester read as 0; two spellings of a name are
    two students and rows stored twice count twice. Failed credits stay in the
    denominator. With ``with_subjects`` the graded rows are kept as a
    ``subjects`` list in card order (path, row_pos, id). ``more`` are further
    aggregates of a student's rows.
    """
    rows = graded.withColumn("semester", F.coalesce(F.col("semester"), F.lit(0)).cast("int"))
    aggs = [
        F.sum(F.col("credits").cast("long")).alias("total_credits"),
        F.sum(F.col("credit_points").cast("long")).alias("credit_points"),
        F.sum(F.col("total_marks").cast("long")).alias("total_marks"),
        F.bool_or(is_fail_result(F.col("result"))).alias("has_fail"),
        *more,
    ]
    if with_subjects:
        aggs.append(F.collect_list(F.struct("path", "row_pos", "id", F.struct(*SUBJECT_FIELDS).alias("subject"))).alias("_rows"))
        # The subject list keeps every row, so combining rows before the
        # shuffle saves no bytes; shuffle the rows by student instead and
        # build the lists in parallel after the exchange.
        rows = rows.repartition(*STUDENT_KEY)
    out = rows.groupBy(*STUDENT_KEY).agg(*aggs).withColumn(
        "sgpa", sgpa(F.col("credit_points"), F.col("total_credits"))
    )
    if with_subjects:
        out = out.withColumn("subjects", F.sort_array("_rows")["subject"]).drop("_rows")
    return out


def classify_student(gpa: DataFrame) -> DataFrame:
    """Add ``percentage``, ``total_cgp`` and ``class`` to semester_gpa rows.

    percentage = rounded SGPA x 10; total_cgp = total credits x rounded SGPA
    (not the sum of subject points); class fails on any ``F``.
    """
    percentage = (F.col("sgpa") * 10).cast("decimal(5,1)")
    return gpa.withColumns(
        {
            "percentage": percentage,
            "total_cgp": (F.col("total_credits").cast("decimal(20,0)") * F.col("sgpa")).cast("decimal(12,2)"),
            "class": student_class(percentage, F.col("has_fail")),
        }
    )


def rank_students(gpa: DataFrame) -> DataFrame:
    """Add ``rank``: dense rank of SGPA, highest first, within each cohort run.

    Failed students are ranked too and all card semesters of a run are pooled.
    """
    return dense_rank_within(gpa, list(COHORT_RUN), "sgpa")


def grade_cohorts(marks: DataFrame, subjects: DataFrame, with_subjects: bool = False) -> DataFrame:
    """Grade every cohort run end to end: SGPA, class and rank per student.

    Ranks read the averages again. With ``with_subjects`` the students are
    therefore stored once, in columns, so that ranking reads a few of these and
    the marks are scanned, credited and shuffled only once.
    """
    students = classify_student(semester_gpa(grade_marks(marks, subjects), with_subjects=with_subjects))
    if with_subjects:
        stored = new_stored_path(marks.sparkSession, "students")
        students.write.parquet(stored)
        students = marks.sparkSession.read.schema(students.schema).parquet(stored)
    return rank_students(students)


def grade_folders(marks: DataFrame, subjects: DataFrame) -> DataFrame:
    """Grade every cohort folder as a whole: the rows of all its runs count together.

    One row per student of a (department, scheme, cohort_semester), as in
    ``grade_cohorts`` but without a run, and with ``n_cards``, the distinct card
    files behind the row.
    """
    pooled = grade_marks(marks, subjects).withColumn("run_id", F.lit(None).cast("long"))
    cards = F.size(F.collect_set("path")).cast("long").alias("n_cards")
    # Ranks read the totals again, so they are stored once.
    shared_dir(marks.sparkSession)
    return rank_students(classify_student(semester_gpa(pooled, more=(cards,))).checkpoint()).drop("run_id")


def toppers(ranked: DataFrame, k: int = policy.TOPPER_RANKS) -> DataFrame:
    """Students with rank <= k in their cohort run, ties included."""
    return ranked.filter(F.col("rank") <= k)


def failed_students(classified: DataFrame) -> DataFrame:
    """Students whose overall class is Fail, with the number failed in their run."""
    failed = classified.filter(F.col("class") == policy.STUDENT_FAIL)
    per_run = failed.groupBy(*COHORT_RUN).agg(F.count(F.lit(1)).alias("n_failed_in_run"))
    return null_safe_join(failed, per_run, list(COHORT_RUN), "inner")


def result_sheet(marks: DataFrame, subjects: DataFrame) -> DataFrame:
    """One sheet row per student and cohort run: subjects in card order, then totals."""
    return grade_cohorts(marks, subjects, with_subjects=True)
