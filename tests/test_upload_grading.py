"""From the upload manifest to grades, against the same rules in plain Python."""

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from gradeflow import policy
from gradeflow.operators import cards as card_ops
from gradeflow.plans import jobs
from gradeflow.sources import sinks
from gradeflow.sources.tables import read_table

BANDS = [(90, 10), (80, 9), (70, 8), (60, 7), (55, 6), (50, 5), (40, 4)]


def current_files(uploads):
    """(path, run, time) of the newest accepted submission of every file."""
    newest = {}
    for u in uploads:
        if u.department and u.scheme is not None and u.cohort_semester is not None and u.file_name.lower().endswith(".pdf"):
            path = f"uploads/{u.department}/{u.scheme}/{u.cohort_semester}/{u.file_name}"
            newest[path] = max(newest.get(path, (u.uploaded_at, u.upload_id, 0)), (u.uploaded_at, u.upload_id, u.run_id))
    return {(path, run, at) for path, (at, _, run) in newest.items()}


def by_hand(uploads, marks, subjects):
    credits = {}
    for s in sorted(subjects, key=lambda s: s.id):
        credits.setdefault(s.subject_code.strip().upper(), s.credits or 0)
    files, students = current_files(uploads), defaultdict(lambda: [0, 0, 0, False, set()])
    for m in marks:
        if (m.path, m.run_id, m.uploaded_at) not in files:
            continue
        total = m.internal_marks if m.result == "W" else m.total_marks if m.total_marks is not None else m.internal_marks + (m.external_marks or 0)
        points = next((p for floor, p in BANDS if floor <= total <= 100), 0)
        credit = credits.get(m.subject_code.strip().upper(), 0)
        row = students[m.department, m.scheme, m.cohort_semester, m.semester, m.usn, m.student_name]
        row[0] += credit
        row[1] += 0 if m.result == "F" else credit * points
        row[2] += total
        row[3] |= m.result == "F"
        row[4].add(m.path)
    sgpa = {key: Decimal(format(r[1] / r[0], ".2f") if r[0] else "0.00") for key, r in students.items()}
    folders = defaultdict(set)
    for key, value in sgpa.items():
        folders[key[:3]].add(value)
    return {
        (*key, len(r[4]), *r[:4], sgpa[key], 1 + sum(value > sgpa[key] for value in folders[key[:3]])) for key, r in students.items()
    }


def test_grades_follow_the_manifest(spark, sf001, scratch):
    manifest, cards, subjects = (read_table(spark, sf001, name) for name in ("uploads", "cards", "subjects"))
    graded = jobs.grade_uploads(manifest, cards, subjects, scratch)
    names = ["department", "scheme", "cohort_semester", "semester", "usn", "student_name", "n_cards", "total_credits", "credit_points", "total_marks", "has_fail", "sgpa", "rank"]
    marks = card_ops.card_marks(cards).collect()
    expected = by_hand(manifest.collect(), marks, subjects.collect())
    assert expected and {tuple(r) for r in graded.select(*names).collect()} == expected
    # Every admitted file either gave marks or is listed.
    files = current_files(manifest.collect())
    silent = {(r.path, r.run_id, r.uploaded_at) for r in sinks.read_cohort_table(spark, f"{scratch}/without_marks").collect()}
    assert silent == files - {(m.path, m.run_id, m.uploaded_at) for m in marks}


def test_a_withdrawn_folder_loses_its_sheet(spark, sf0001, scratch):
    manifest, cards, subjects = (read_table(spark, sf0001, name) for name in ("uploads", "cards", "subjects"))
    first = jobs.grade_uploads(manifest, cards, subjects, scratch)
    folder = first.select("department", "scheme", "cohort_semester").first()
    before = first.count()
    # The folder's files come again under an extension that is not admitted, made up for this test.
    inside = (F.col("department") == folder.department) & (F.col("scheme") == folder.scheme) & (F.col("cohort_semester") == folder.cohort_semester)
    again = manifest.filter(inside).withColumn("file_name", F.lit("card.zip"))
    after = jobs.grade_uploads(again, cards, subjects, scratch)
    assert after.filter(inside).isEmpty() and 0 < after.count() < before
    assert policy.CARD_ROOT == "uploads/"
