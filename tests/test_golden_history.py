"""Hand-worked cases for the ledger merge, cumulative GPA and SGPA history."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gradeflow.operators import history
from gradeflow.schemas import LEDGER, SGPA_HISTORY


@pytest.fixture()
def ledger(spark):
    return spark.createDataFrame(
        [
            ("U1", "ASHA", "AIML", 1, 2022, Decimal("8.00"), 20, None),
            ("U1", "ASHA", "AIML", 2, 2022, Decimal("8.25"), 20, None),
            ("U1", "ASHA", "AIML", 3, 2022, Decimal("9.62"), 8, None),
        ],
        LEDGER,
    )


def test_cumulative_half_up(ledger):
    upto2 = {r.semester: r.cgpa for r in history.cumulative_gpa(ledger, 2).collect()}
    assert upto2[1] == Decimal("8.13") and upto2[2] == Decimal("8.13") and upto2[3] is None
    upto3 = {r.semester: r.cgpa for r in history.cumulative_gpa(ledger, 3).collect()}
    assert set(upto3.values()) == {Decimal("8.37")}


def test_cgpa_report_gaps(ledger):
    row = history.cgpa_report(ledger, 4).first()
    assert (row.sem_1, row.sem_2, row.sem_3, row.sem_4) == (Decimal("8.00"), Decimal("8.25"), Decimal("9.62"), None)
    assert row.cgpa == Decimal("8.37")


def _update(spark, **kw):
    base = dict(
        department="ISE", scheme=2023, cohort_semester=2, run_id=5, semester=2, usn="U1",
        student_name="ASHA R", sgpa=Decimal("9.00"), total_credits=22,
    )
    base.update(kw)
    schema = (
        "department string, scheme int, cohort_semester int, run_id bigint, semester int, usn string, "
        "student_name string, sgpa decimal(4,2), total_credits bigint"
    )
    return spark.createDataFrame([tuple(base.values())], schema)


def test_upsert_updates_only_grade_fields(spark, ledger):
    merged = {r.semester: r for r in history.upsert_ledger(ledger, _update(spark)).collect()}
    r = merged[2]
    assert (r.student_name, r.scheme) == ("ASHA", 2022)
    assert (r.department, r.sgpa, r.total_credits) == ("ISE", Decimal("9.00"), 22)
    assert merged[1].sgpa == Decimal("8.00")


def test_upsert_new_key_and_idempotence(spark, ledger):
    updates = _update(spark, semester=4).unionByName(_update(spark, semester=4, run_id=6, sgpa=Decimal("7.50")))
    once = history.upsert_ledger(ledger, updates)
    new = once.filter(F.col("semester") == 4).first()
    assert (new.student_name, new.scheme, new.sgpa, new.cgpa) == ("ASHA R", 2023, Decimal("7.50"), None)
    twice = history.upsert_ledger(once, updates)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_latest_not_best(spark):
    hist = spark.createDataFrame(
        [(1, "U1", 2, "ASHA", Decimal("8.50"), None), (2, "U1", 2, "ASHA", Decimal("8.25"), None)], SGPA_HISTORY
    )
    row = history.latest_sgpa(hist).first()
    assert (row.sgpa, row.versions, row.id) == (Decimal("8.25"), 2, 2)


def test_student_history_display_name(spark):
    hist = spark.createDataFrame(
        [
            (1, "U1", 0, "", Decimal("1.00"), None),
            (2, "U1", 1, None, Decimal("2.00"), None),
            (3, "U1", 2, "ASHA", Decimal("3.00"), None),
            (4, "U1", 3, "ASHA R", Decimal("4.00"), None),
            (5, "U9", 1, "NOBODY", Decimal("5.00"), None),
        ],
        SGPA_HISTORY,
    )
    roster = spark.createDataFrame([("U1", "ASHA", "AIML", 2022), ("U1", "ASHA", "AIML", 2022)], "usn string, student_name string, department string, scheme int")
    rows = history.student_history(hist, roster).orderBy("semester").collect()
    assert [r.semester for r in rows] == [0, 1, 2, 3]
    assert {r.display_name for r in rows} == {"ASHA"}
