"""Exam slots, forecasts, filled credits and the grade audit: what must hold for any data.

The marks and averages altered below are made up for the tests.
"""

import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from gradeflow.operators import credits, history, official, planning, reports
from gradeflow.plans import jobs
from gradeflow.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("folder, block", [("odd", 2_000), ("odd", 40)])
def test_exam_slots_are_the_first_free_ones_in_planning_order(spark, folder, block):
    marks = read_table(spark, os.path.join(data_root(), folder), "marks")
    got = {r.subject_code: (r.n_students, r.n_clashes, r.slot) for r in planning.resit_timetable(marks, block).collect()}

    students = {}
    for row in reports.pending_backlogs(marks.withColumn("usn", F.upper(F.trim("usn")))).collect():
        students.setdefault(row.usn, set()).add(row.subject_code)
    size, clashes = {}, {}
    for codes in students.values():
        for code in codes:
            size[code] = size.get(code, 0) + 1
            clashes.setdefault(code, set())
        for a, b in combinations(codes, 2):
            clashes[a].add(b)
            clashes[b].add(a)
    slots = {}
    for code in sorted(size, key=lambda c: (-size[c], c.encode())):
        used = {slots.get(other) for other in clashes[code]}
        slots[code] = next(s for s in range(1, len(size) + 2) if s not in used)
    assert got == {code: (size[code], len(clashes[code]), slots[code]) for code in size}


def test_no_exam_slots_without_open_failures(spark, sf0001):
    assert planning.resit_timetable(read_table(spark, sf0001, "marks").filter("result <> 'F'")).count() == 0


def test_forecast_beats_or_matches_the_previous_average(spark):
    rows = planning.forecast_sgpa(read_table(spark, os.path.join(data_root(), "sf0.1"), "sgpa_history"))
    total = planning.forecast_errors(rows).agg(
        *(F.sum(F.col(c) * F.col("n_students")) / F.sum("n_students") for c in ("predicted_error", "prev_sgpa_error"))
    )
    forecast, previous = total.first()
    assert forecast <= previous + 0.01
    assert rows.filter("predicted is null or predicted < 0 or predicted > 10").count() == 0


def test_forecast_ignores_the_students_own_later_results(spark, sf001):
    stored = read_table(spark, sf001, "sgpa_history").filter("semester between 1 and 8")
    usn = stored.groupBy("usn").agg(F.count_distinct("semester").alias("n")).orderBy(F.desc("n"), "usn").first().usn
    changed = stored.withColumn("sgpa", F.when((F.col("usn") == usn) & (F.col("semester") >= 3), F.lit(1)).otherwise(F.col("sgpa")).cast("decimal(4,2)"))
    own = (F.col("usn") == usn) & (F.col("semester") <= 3)
    before, after = (sorted(planning.forecast_sgpa(h).filter(own).select("semester", "predicted").collect()) for h in (stored, changed))
    assert before and before == after


def test_forecast_without_anything_to_learn_repeats_the_average(spark, sf001):
    stored = read_table(spark, sf001, "sgpa_history").filter("semester = 4 and sgpa is not null")
    rows = planning.forecast_sgpa(stored).collect()
    assert rows and all(r.actual is None and r.predicted == pytest.approx(float(r.prev_sgpa)) for r in rows)
    assert planning.forecast_sgpa(stored.limit(0)).count() == 0


def test_filled_catalogue_leaves_nothing_to_fill(spark, sf001, scratch):
    marks, subjects, syllabi = (read_table(spark, sf001, name) for name in ("marks", "subjects", "syllabi"))
    changes = jobs.fill_missing_credits(marks, subjects, syllabi, f"{scratch}/first")
    assert changes.count() > 0
    filled = spark.read.parquet(f"{scratch}/first/catalogue")
    assert jobs.fill_missing_credits(marks, filled, syllabi, f"{scratch}/second").count() == 0
    assert filled.join(subjects.filter("credits is not null"), ["id", "credits"], "left_semi").count() == subjects.filter("credits is not null").count()


def test_credits_are_read_from_their_own_print(spark):
    text = "Course Code x1\nSEE 5\nCREDITS\nCourse Code X2\nCREDITS 03\nCREDITS 9\nCourse Code X2\nCREDITS 4\nsee CREDITS 7"
    syllabi = spark.createDataFrame([(1, 5, text), (2, 4, "Course Code X1\nCREDITS 2"), (3, 9, "CREDITS 1")], "syllabus_id long, uploaded_at long, text string")
    assert sorted(map(tuple, credits.printed_credits(syllabi).collect())) == [("X1", 2), ("X2", 3)]


def test_recorded_official_results_pass_the_audit(spark, sf001):
    found = official.official_results(*(read_table(spark, sf001, name) for name in ("marks", "mark_edits", "subjects")))
    ledger = history.upsert_ledger(read_table(spark, sf001, "ledger"), found.withColumn("run_id", F.lit(10**6).cast("long")).withColumn("cohort_semester", F.col("semester")))
    stored = read_table(spark, sf001, "sgpa_history").select("id", "usn", "semester", "sgpa")
    recorded = stored.unionByName(found.select((F.monotonically_increasing_id() + 10**12).alias("id"), "usn", "semester", "sgpa"))
    statuses = {r.status for r in official.audit_grades(found, ledger, recorded).select("status").distinct().collect()}
    assert "agrees" in statuses and statuses <= {"agrees", "no_marks"}
