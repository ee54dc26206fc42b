"""Roster reconciliation: graded results against the enrolled students.

Results are the distinct (usn, student_name) pairs of marks; keys compare
exactly (case and spaces matter) and NULL names match nothing. Each check is
a distinct aggregation plus one equi-join or anti-join, all shuffled on usn;
the roster is a dimension that AQE broadcasts when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.session import shared_dir

GROUP = ("department", "scheme")


def result_pairs(marks: DataFrame) -> DataFrame:
    return marks.select("usn", "student_name").distinct()


def _mismatches(pairs: DataFrame, roster: DataFrame) -> DataFrame:
    roster_names = (
        roster.filter(F.col("student_name").isNotNull())
        .select("usn", F.col("student_name").alias("roster_name"))
        .distinct()
    )
    return (
        pairs.join(roster_names, "usn", "inner")
        .filter(F.col("student_name") != F.col("roster_name"))
        .select("usn", "student_name", "roster_name")
    )


def name_mismatches(marks: DataFrame, roster: DataFrame) -> DataFrame:
    """Result pairs whose usn is on the roster under a different non-NULL name."""
    return _mismatches(result_pairs(marks), roster)


def unregistered_students(marks: DataFrame, roster: DataFrame) -> DataFrame:
    """Result pairs whose usn is on no roster row, with their marks row count."""
    return (
        marks.groupBy("usn", "student_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .join(roster.select("usn").distinct(), "usn", "left_anti")
    )


def _missing(pairs: DataFrame, roster: DataFrame) -> DataFrame:
    seen = pairs.select("usn").distinct()
    groups = roster.join(seen, "usn", "left_semi").select(*GROUP).distinct()
    cond = roster["department"].eqNullSafe(groups["department"]) & roster["scheme"].eqNullSafe(groups["scheme"])
    candidates = (
        roster.filter(F.col("student_name").isNotNull())
        .join(groups, cond, "left_semi")
        .select("usn", "student_name", *GROUP)
        .distinct()
    )
    return candidates.join(pairs, ["usn", "student_name"], "left_anti")


def missing_results(marks: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster students of active groups whose (usn, name) pair has no results.

    A group is active when some roster usn of it has results; a group with a
    NULL department is a group of its own. A misspelt student is reported
    here as well as a name mismatch.
    """
    return _missing(result_pairs(marks), roster)


def reconcile_roster(marks: DataFrame, roster: DataFrame) -> DataFrame:
    """All findings in one report: kind, usn, student_name, roster_name.

    The marks are reduced once, to their distinct (usn, student_name) pairs
    (about one row per student), which are checkpointed to the shared folder;
    the three findings read that table, so the fact table is scanned and
    shuffled once instead of once per finding.
    """
    shared_dir(marks.sparkSession)
    pairs = result_pairs(marks).checkpoint()
    mismatch = _mismatches(pairs, roster).select(F.lit("name_mismatch").alias("kind"), "usn", "student_name", "roster_name")
    unregistered = pairs.join(roster.select("usn").distinct(), "usn", "left_anti").select(
        F.lit("unregistered").alias("kind"), "usn", "student_name", F.lit(None).cast("string").alias("roster_name")
    )
    missing = _missing(pairs, roster).select(
        F.lit("missing").alias("kind"), "usn", "student_name", F.lit(None).cast("string").alias("roster_name")
    )
    return mismatch.unionByName(unregistered).unionByName(missing).distinct()


def headcount_check(marks: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct students with marks against roster rows, per (department, scheme).

    Both sides are aggregated to one row per group and combined by a union and
    a second aggregation, so a NULL department stays a group of its own.
    """
    extracted = marks.groupBy(*GROUP).agg(
        F.count_distinct("usn").alias("n_extracted"), F.lit(0).cast("long").alias("n_roster")
    )
    listed = roster.groupBy(*GROUP).agg(
        F.lit(0).cast("long").alias("n_extracted"), F.count(F.lit(1)).alias("n_roster")
    )
    return (
        extracted.unionByName(listed)
        .groupBy(*GROUP)
        .agg(F.sum("n_extracted").alias("n_extracted"), F.sum("n_roster").alias("n_roster"))
        .withColumn("difference", F.col("n_roster") - F.col("n_extracted"))
    )
