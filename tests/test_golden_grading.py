"""Hand-worked cases for grading, ranking, counts and roster checks."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from gradeflow.operators import grading, marks as mark_ops, reconcile, reports
from gradeflow.schemas import MARKS, ROSTER, SUBJECTS

COHORT = dict(department="AIML", scheme=2022, cohort_semester=3, run_id=1)
# (usn, name, code, internal, external, total, result) as printed on the cards.
LINES = [
    ("U1", "ASHA", "BCS301", 45, 47, 92, "P"),
    ("U1", "ASHA", "BCS302", 40, 41, 81, "P"),
    ("U1", "ASHA", "BCSL305", 48, 42, 90, "P"),
    ("U2", "BALA", "BCS301", 44, 46, 90, "P"),
    ("U2", "BALA", "BCS302", 45, 44, 89, "P"),
    ("U2", "BALA", "BCSL305", 50, 50, 100, "P"),
    ("U3", "CHITRA", "BCS301", 48, 47, 95, "P"),
    ("U3", "CHITRA", "BCS302", 40, 12, 52, "F"),
    ("U3", "CHITRA", "BCSL305", 40, 40, 80, "P"),
    ("U4", "DEV", "BCS301", 38, 30, 68, "W"),
    ("U4", "DEV", "BCS302", 35, 35, 70, "P"),
    ("U4", "DEV", "BCSL305", 30, 30, 60, "P"),
    ("U4", "DEV", "BXX399", 40, 40, 80, "P"),
    ("U5", "ESHA", "BCS301", 20, 0, 20, "A"),
    ("U5", "ESHA", "BCS302", 20, 20, 40, "P"),
    ("U5", "ESHA", "BCSL305", 25, 30, 55, "P"),
]


@pytest.fixture(scope="module")
def marks(spark):
    rows = []
    for i, (usn, name, code, im, em, tm, res) in enumerate(LINES):
        rows.append(
            Row(
                id=i + 1,
                **COHORT,
                path=f"{usn}_1.pdf",
                row_pos=i,
                usn=usn,
                student_name=name,
                semester=3,
                subject_code=code,
                subject_name="COURSE",
                internal_marks=im,
                external_marks=em,
                total_marks=tm,
                result=res,
                announced_date=dt.date(2024, 3, 1),
                loaded_at=dt.datetime(2024, 3, 2),
            )
        )
    return spark.createDataFrame(rows, MARKS)


@pytest.fixture(scope="module")
def subjects(spark):
    return spark.createDataFrame(
        [(1, "BCS301", "MATHS", 4, 2022, 3), (2, "BCS302", "DATA", 3, 2022, 3), (3, "BCSL305", "LAB", 1, 2022, 3)],
        SUBJECTS,
    )


def test_one_cohort_grades(marks, subjects):
    got = {r.usn: r for r in grading.grade_cohorts(marks, subjects).collect()}
    expected = {
        "U1": (77, Decimal("9.62"), Decimal("76.96"), 263, "First Class with Distinction (FCD)", 1),
        "U2": (77, Decimal("9.62"), Decimal("76.96"), 279, "First Class with Distinction (FCD)", 1),
        "U3": (49, Decimal("6.12"), Decimal("48.96"), 227, "Fail", 2),
        "U4": (31, Decimal("3.88"), Decimal("31.04"), 248, "Second Class (SC)", 3),
        "U5": (18, Decimal("2.25"), Decimal("18.00"), 115, "Fail", 4),
    }
    for usn, (cp, sgpa, cgp, total, cls, rank) in expected.items():
        r = got[usn]
        assert (r.credit_points, r.sgpa, r.total_cgp, r.total_marks, r["class"], r["rank"]) == (
            cp,
            sgpa,
            cgp,
            total,
            cls,
            rank,
        ), usn
        assert r.total_credits == 8


def test_toppers_and_failed(marks, subjects):
    ranked = grading.grade_cohorts(marks, subjects)
    assert sorted(r.usn for r in grading.toppers(ranked).collect()) == ["U1", "U2", "U3", "U4"]
    failed = grading.failed_students(ranked).collect()
    assert sorted(r.usn for r in failed) == ["U3", "U5"]
    assert {r.n_failed_in_run for r in failed} == {2}


def test_unknown_subject_reported(marks, subjects):
    rows = mark_ops.unknown_subjects(marks, subjects).collect()
    assert [(r.subject_code, r.n_rows, r.n_students) for r in rows] == [("BXX399", 1, 1)]


def test_subject_distribution_both_modes(marks):
    live = {r.subject_code: r for r in reports.subject_distribution(marks).collect()}
    assert (live["BCS301"].n_fcd, live["BCS301"].n_fc, live["BCS301"].n_sc, live["BCS301"].n_fail) == (3, 0, 1, 1)
    assert (live["BCSL305"].n_fcd, live["BCSL305"].n_fc, live["BCSL305"].n_sc, live["BCSL305"].n_fail) == (3, 1, 1, 0)
    assert all(r.n_withheld == 0 for r in live.values())
    split = {r.subject_code: r for r in reports.subject_distribution(marks, withheld_bucket=True).collect()}
    assert (split["BCS301"].n_sc, split["BCS301"].n_withheld) == (0, 1)
    for r in split.values():
        assert r.n_fcd + r.n_fc + r.n_sc + r.n_fail + r.n_withheld == r.n_total


@pytest.mark.parametrize(
    "total,point",
    [(34, 0), (35, 0), (39, 0), (40, 4), (49, 4), (50, 5), (54, 5), (55, 6), (59, 6), (60, 7), (69, 7),
     (70, 8), (79, 8), (80, 9), (89, 9), (90, 10), (100, 10), (101, 0)],
)
def test_band_edges(spark, total, point):
    from pyspark.sql import functions as F

    from gradeflow.functions import grade_point

    assert spark.range(1).select(grade_point(F.lit(total)).alias("g")).first().g == point


def test_sgpa_rounds_binary_value_half_even(spark):
    from pyspark.sql import functions as F

    from gradeflow.functions import sgpa

    # 77/8 = 9.625 exactly (ties to even), 2.675 as a double is just below (rounds down).
    cases = [(77, 8, "9.62"), (49, 8, "6.12"), (107, 40, "2.67"), (0, 0, "0.00"), (95, 10, "9.50")]
    for cp, tc, want in cases:
        got = spark.range(1).select(sgpa(F.lit(cp), F.lit(tc)).alias("s")).first().s
        assert got == Decimal(want), (cp, tc)
        if tc:
            assert float(got) == round(cp / tc, 2)


def test_roster_checks(spark, marks):
    roster = spark.createDataFrame(
        [
            ("U1", "ASHA", "AIML", 2022),
            ("U2", "BALA K", "AIML", 2022),
            ("U3", "CHITRA", "AIML", 2022),
            ("U4", "DEV", "AIML", 2022),
            ("U6", "FARAH", "AIML", 2022),
            ("U7", "GITA", "ISE", 2022),
        ],
        ROSTER,
    )
    assert [r.usn for r in reconcile.name_mismatches(marks, roster).collect()] == ["U2"]
    assert [r.usn for r in reconcile.unregistered_students(marks, roster).collect()] == ["U5"]
    assert sorted(r.usn for r in reconcile.missing_results(marks, roster).collect()) == ["U2", "U6"]
    heads = {(r.department, r.scheme): r for r in reconcile.headcount_check(marks, roster).collect()}
    assert (heads[("AIML", 2022)].n_extracted, heads[("AIML", 2022)].n_roster) == (5, 5)
    kinds = sorted((r.kind, r.usn) for r in reconcile.reconcile_roster(marks, roster).collect())
    assert kinds == [("missing", "U2"), ("missing", "U6"), ("name_mismatch", "U2"), ("unregistered", "U5")]
