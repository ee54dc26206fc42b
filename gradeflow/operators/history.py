"""Grade history: SGPA versions, the cumulative ledger and CGPA reports.

The ledger is keyed by (usn, semester). Merges are a union followed by one
grouped aggregation (a single shuffle on the key, with partial aggregation),
never a row-by-row update. Per-student figures are window sums over the
student's few semesters, so the ledger is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradeflow.functions import half_up_ratio

LEDGER_COLUMNS = ("usn", "student_name", "department", "semester", "scheme", "sgpa", "total_credits", "cgpa")
UPDATE_ORDER = ("run_id", "department", "scheme", "cohort_semester", "student_name")


SGPA_HISTORY_COLUMNS = ("run_id", "department", "scheme", "cohort_semester", "usn", "semester", "student_name", "sgpa")


def sgpa_history_rows(gpa: DataFrame) -> DataFrame:
    """History rows of one or more grading runs: one per semester_gpa row."""
    return gpa.select(
        "run_id",
        "department",
        "scheme",
        "cohort_semester",
        "usn",
        F.coalesce(F.col("semester"), F.lit(0)).cast("int").alias("semester"),
        "student_name",
        "sgpa",
    )


def upsert_ledger(ledger: DataFrame, results: DataFrame) -> DataFrame:
    """Merge graded results into the ledger keyed by (usn, semester).

    Updates apply in order of run_id, department, scheme, cohort_semester and
    student_name. An existing key takes sgpa, total_credits and department from
    its last update and keeps its stored name, scheme and cgpa. A new key takes
    name and scheme from its first update, the rest from its last, and a NULL
    cgpa. Keys without updates are unchanged. Applying the same results twice
    gives the same snapshot.
    """
    order = F.struct(*[F.col(c) for c in UPDATE_ORDER])
    updates = results.select(
        "usn",
        F.coalesce(F.col("semester"), F.lit(0)).cast("int").alias("semester"),
        F.lit(None).cast("struct<student_name:string,department:string,scheme:int,cgpa:decimal(4,2)>").alias("stored"),
        F.struct(order.alias("o"), F.col("student_name"), F.col("scheme")).alias("first_u"),
        F.struct(
            order.alias("o"),
            F.col("sgpa"),
            F.col("total_credits").cast("int").alias("total_credits"),
            F.col("department"),
        ).alias("last_u"),
    )
    stored = ledger.select(
        "usn",
        "semester",
        F.struct("student_name", "department", "scheme", "cgpa").alias("stored"),
        F.lit(None).cast(updates.schema["first_u"].dataType).alias("first_u"),
        F.lit(None).cast(updates.schema["last_u"].dataType).alias("last_u"),
        F.struct(F.col("sgpa"), F.col("total_credits")).alias("stored_grade"),
    )
    merged = (
        stored.unionByName(updates, allowMissingColumns=True)
        .groupBy("usn", "semester")
        .agg(
            F.max("stored").alias("stored"),
            F.max("stored_grade").alias("stored_grade"),
            F.min("first_u").alias("first_u"),
            F.max("last_u").alias("last_u"),
        )
    )
    has_stored = F.col("stored").isNotNull()
    has_update = F.col("last_u").isNotNull()
    return merged.select(
        "usn",
        F.when(has_stored, F.col("stored.student_name")).otherwise(F.col("first_u.student_name")).alias("student_name"),
        F.when(has_update, F.col("last_u.department")).otherwise(F.col("stored.department")).alias("department"),
        "semester",
        F.when(has_stored, F.col("stored.scheme")).otherwise(F.col("first_u.scheme")).alias("scheme"),
        F.when(has_update, F.col("last_u.sgpa")).otherwise(F.col("stored_grade.sgpa")).alias("sgpa"),
        F.when(has_update, F.col("last_u.total_credits"))
        .otherwise(F.col("stored_grade.total_credits"))
        .alias("total_credits"),
        F.col("stored.cgpa").alias("cgpa"),
    )


def cumulative_gpa(ledger: DataFrame, upto: int) -> DataFrame:
    """Ledger rows with cgpa restamped for semesters up to ``upto``.

    For a row with semester <= upto, cgpa = sum(sgpa x credits) / sum(credits)
    over the student's rows with semester <= upto in any department, exact and
    rounded half up to two decimals, 0.00 without credits. Later rows keep
    their stored cgpa.
    """
    covered = F.col("semester") <= upto
    credits = F.when(covered, F.col("total_credits").cast("long"))
    # A student has a handful of semesters, so the window stays small.
    student = Window.partitionBy("usn")
    points = F.sum((F.col("sgpa") * 100).cast("long") * credits).over(student)
    cgpa = half_up_ratio(points, F.sum(credits).over(student)).try_cast("decimal(4,2)")
    return ledger.withColumn("cgpa", F.when(covered, F.when(F.col("usn").isNotNull(), cgpa)).otherwise(F.col("cgpa")))


def running_cgpa(ledger: DataFrame) -> DataFrame:
    """Ledger rows with cgpa restamped as the average up to and including each row's semester.

    The average covers the student's rows in any department, semester 0
    included; it is exact, rounded half up, and 0.00 without credits.
    """
    credits = F.col("total_credits").cast("long")
    so_far = Window.partitionBy("usn").orderBy("semester").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    points = F.sum((F.col("sgpa") * 100).cast("long") * credits).over(so_far)
    cgpa = half_up_ratio(points, F.sum(credits).over(so_far)).try_cast("decimal(4,2)")
    return ledger.withColumn("cgpa", F.when(F.col("usn").isNotNull(), cgpa))


def cgpa_report(ledger: DataFrame, upto: int) -> DataFrame:
    """Student x semester SGPA table for semesters 1..upto with the cumulative GPA.

    One row per (department, scheme, usn, student_name) of the restamped rows
    with semester <= upto; a renamed student gives two rows. A semester with
    no row is NULL (shown as N/A).
    """
    stamped = cumulative_gpa(ledger, upto).filter(F.col("semester") <= upto)
    per_semester = [F.max(F.when(F.col("semester") == i, F.col("sgpa"))).alias(f"sem_{i}") for i in range(1, upto + 1)]
    return stamped.groupBy("department", "scheme", "usn", "student_name").agg(
        *per_semester, F.max("cgpa").alias("cgpa")
    )


def latest_sgpa(history: DataFrame) -> DataFrame:
    """Newest recording per (usn, semester): the greatest id wins, not the best."""
    return (
        history.groupBy("usn", "semester")
        .agg(F.max(F.struct("id", "student_name", "sgpa")).alias("w"), F.count(F.lit(1)).alias("versions"))
        .select(
            "usn",
            "semester",
            F.col("w.id").alias("id"),
            F.col("w.student_name").alias("student_name"),
            F.col("w.sgpa").alias("sgpa"),
            "versions",
        )
    )


def student_history(history: DataFrame, students: DataFrame) -> DataFrame:
    """Latest SGPA per semester of the given students, with one display name.

    The display name is the name on the student's lowest-semester row whose
    name is neither NULL nor empty.
    """
    latest = latest_sgpa(history).join(students.select("usn").distinct(), "usn", "left_semi")
    # A student has a handful of semesters, so the window stays small.
    named_semester = F.when(F.col("student_name") != "", F.col("semester"))
    display_name = F.min_by("student_name", named_semester).over(Window.partitionBy("usn"))
    return latest.withColumn("display_name", display_name).select("usn", "semester", "sgpa", "display_name")


def sgpa_trend(history: DataFrame) -> DataFrame:
    """Change of each latest SGPA from the student's previous recorded semester.

    Runs on latest_sgpa output, which has one row per (usn, semester): the
    window per student is bounded by the number of semesters.
    """
    latest = latest_sgpa(history).filter(F.col("semester") >= 1)
    prev = Window.partitionBy("usn").orderBy("semester")
    return latest.select(
        "usn",
        "semester",
        "sgpa",
        F.lag("semester").over(prev).alias("prev_semester"),
        F.lag("sgpa").over(prev).alias("prev_sgpa"),
    ).withColumn("change", (F.col("sgpa") - F.col("prev_sgpa")).cast("decimal(5,2)"))
