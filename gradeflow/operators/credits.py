"""Credits that the catalogue lacks, taken from the syllabus documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.functions import is_fail_result, norm_code, sgpa
from gradeflow.functions.text import LINE_BREAK, NON_WS, WS
from gradeflow.operators.grading import grade_marks, semester_gpa
from gradeflow.operators.joins import broadcast_if_small
from gradeflow.operators.marks import catalogue_credits, register_subjects
from gradeflow.schemas import STUDENT_KEY

CODE_LABEL = "Course Code"
CREDITS_LINE = rf"(?:{LINE_BREAK})CREDITS[ \t\xA0]+([0-9]{{1,2}})[ \t\xA0]*(?={LINE_BREAK}|\z)"


def printed_credits(syllabi: DataFrame) -> DataFrame:
    """Credits printed for each normalised code, by the newest syllabus that prints them.

    A print is the label ``Course Code`` with a code, followed by a line
    ``CREDITS n`` before the next label. The first print of a syllabus counts.
    """
    parts = syllabi.select("uploaded_at", "syllabus_id", F.posexplode(F.split("text", CODE_LABEL)).alias("part", "print"))
    prints = parts.filter("part > 0").select(
        norm_code(F.regexp_extract("print", rf"\A{WS}+({NON_WS}+)", 1)).alias("code_key"),
        F.regexp_extract("print", CREDITS_LINE, 1).try_cast("int").alias("printed"),
        F.struct("uploaded_at", "syllabus_id", -F.col("part")).alias("age"),
    )
    found = prints.filter("code_key <> '' and printed is not null")
    return found.groupBy("code_key").agg(F.max_by("printed", "age").alias("printed"))


def lacking_codes(marks: DataFrame, subjects: DataFrame) -> DataFrame:
    """Normalised marks codes for which the catalogue gives no credits, as ``code_key``."""
    known = catalogue_credits(subjects).filter("catalogue_credits is not null")
    codes = marks.select(norm_code(F.col("subject_code")).alias("code_key")).distinct()
    return codes.join(known, "code_key", "left_anti")


def fill_catalogue(subjects: DataFrame, marks: DataFrame, found: DataFrame) -> DataFrame:
    """The catalogue with the credits ``found(code_key, printed)`` filled in.

    Codes without a catalogue row get one, named as in their first marks row.
    Of a code's rows, the one that grading reads is filled; credits that are
    there stay.
    """
    keyed = marks.withColumn("code_key", norm_code(F.col("subject_code")))
    extended = register_subjects(subjects, keyed.join(found, "code_key", "left_semi").drop("code_key"))
    read = extended.groupBy(norm_code(F.col("subject_code")).alias("code_key")).agg(F.min("id").alias("id"))
    filled = extended.join(read.join(found, "code_key").select("id", "printed"), "id", "left")
    return filled.withColumn("credits", F.coalesce("credits", "printed")).select(*subjects.columns)


def credit_changes(marks: DataFrame, subjects: DataFrame, found: DataFrame) -> DataFrame:
    """Students of a cohort run whose total credits change with ``found(code_key, printed)``.

    Both averages come from one pass over the marks: a filled subject had no
    credits before, so its new ones add to the old sums.
    """
    graded = grade_marks(marks, subjects).withColumn("code_key", norm_code(F.col("subject_code")))
    more = graded.join(broadcast_if_small(found, bound=found), "code_key", "left")
    added = F.coalesce("printed", F.lit(0)).cast("long")
    points = F.when(is_fail_result(F.col("result")), F.lit(0)).otherwise(added * F.col("grade_point"))
    totals = semester_gpa(more, more=(F.sum(added).alias("added"), F.sum(points).alias("added_points")))
    credits, earned = F.col("total_credits") + F.col("added"), F.col("credit_points") + F.col("added_points")
    return totals.filter("added <> 0").select(
        *STUDENT_KEY,
        F.col("total_credits").alias("old_credits"),
        credits.alias("new_credits"),
        F.col("sgpa").alias("old_sgpa"),
        sgpa(earned, credits).alias("new_sgpa"),
    )
