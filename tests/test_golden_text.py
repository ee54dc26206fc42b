"""Hand-worked cases for card extraction and syllabus segmentation.

All card and syllabus texts below are made up for the tests.
"""

import datetime as dt

from gradeflow.operators import cards as card_ops
from gradeflow.schemas import CARDS

# Made-up result card: one malformed line (two-letter result) and a name with '/'.
CARD = """University Seat Number : 1XX22AI001
Student Name : ASHA
Semester : 3
BCS301 MATHEMATICS 45 47 92 P 2024-03-01
21CS32 DATA STRUCTURES 38  68 W 2024-03-01
BCS303 NETWORKS 20 0 20 NE 2024-03-01
BCS304 I/O SYSTEMS 40 41 81 P 2024-03-01
"""


def _cards(spark, texts):
    ts = dt.datetime(2024, 3, 5)
    rows = [(f"uploads/AIML/2022/3/U{i}_1.pdf", "AIML", 2022, 3, 1, ts, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, CARDS)


def test_strict_extraction(spark):
    rows = card_ops.card_marks(_cards(spark, [CARD]), strict=True).orderBy("row_pos").collect()
    got = [(r.subject_code, r.subject_name, r.internal_marks, r.external_marks, r.total_marks, r.result) for r in rows]
    assert got == [
        ("BCS301", "MATHEMATICS", 45, 47, 92, "P"),
        ("21CS32", "DATA STRUCTURES", 38, None, 68, "W"),
        ("BCS304", "IO SYSTEMS", 40, 41, 81, "P"),
    ]
    assert {(r.usn, r.student_name, r.semester) for r in rows} == {("1XX22AI001", "ASHA", 3)}
    rejected = card_ops.rejected_lines(_cards(spark, [CARD])).collect()
    assert [r.line.split()[0] for r in rejected] == ["BCS303"]


def test_lenient_extraction_reproduces_quirks(spark):
    rows = card_ops.card_marks(_cards(spark, [CARD]), strict=False).orderBy("row_pos").collect()
    got = [(r.subject_code, r.internal_marks, r.total_marks) for r in rows]
    assert got == [("BCS301", 45, 92), ("CS32", 38, 68), ("BCS303", 40, 81)]
    assert rows[2].subject_name.startswith("NETWORKS") and rows[2].subject_name.endswith("IO SYSTEMS")


def test_headers_defaults(spark):
    texts = [
        "Student Name :  RAVI KUMAR  \nSemester : 3th\n",
        "University Seat Number : 1AB\nSemester : III\n",
        "garbage",
    ]
    rows = {r.path: r for r in card_ops.card_headers(_cards(spark, texts)).collect()}
    got = [(rows[p].usn, rows[p].student_name, rows[p].semester) for p in sorted(rows)]
    assert got == [("Unknown", "RAVI KUMAR", 3), ("1AB", "Unknown", 0), ("Unknown", "Unknown", 0)]


def test_ingest_audit_counts(spark):
    cards = _cards(spark, [CARD, "nothing here", None])
    row = card_ops.ingest_audit(cards).first()
    assert (row.n_files, row.n_unreadable, row.n_empty, row.n_rows, row.n_rejected) == (3, 1, 1, 3, 1)


# Made-up syllabus text following the printed layout.
SYLLABUS = """DATA STRUCTURES
Course Code 21CS32
Module-1 algorithm, recursion and Algorithm basics
DIGITAL DESIGN
CREDITS
Course Code 21CS33
Module-1 gates and recursion
Course Code 21CSL35
recursion lab, see 21CS32 for algorithm notes
PHYSICS
Course Code 21PHY12
algorithm
"""
