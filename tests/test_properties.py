"""Properties of grading and history on generated input (Hypothesis).

Every example is small and made up: marks rows of a few students in two
cohort runs, with codes from a small catalogue (one code missing from it), any
totals from 0 to 110, NULL externals and totals, and result letters including
F and W; or ledger rows and graded results for the ledger merge. Each
property is checked against a plain-Python reading of the rules.
"""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gradeflow.operators import grading, history, reports
from gradeflow.schemas import LEDGER, MARKS, SUBJECTS
from tests.compare import spark_rows

CATALOGUE = [(1, "BCS301", "MATHS", 4, 2022, 3), (2, "BCS302", "DSA", 3, 2022, 3), (3, "BCSL305", "LAB", 1, 2022, 3)]
CODES = ["BCS301", "BCS302", "BCSL305", "BXX399"]
CREDITS = {c[1]: c[3] for c in CATALOGUE}
BANDS = [(90, 100, 10), (80, 89, 9), (70, 79, 8), (60, 69, 7), (55, 59, 6), (50, 54, 5), (40, 49, 4)]

line = st.tuples(
    st.sampled_from(["U1", "U2", "U3"]),
    st.sampled_from(CODES),
    st.integers(0, 50),
    st.one_of(st.none(), st.integers(0, 60)),
    st.one_of(st.none(), st.integers(0, 110)),
    st.one_of(st.none(), st.sampled_from(["P", "F", "W", "A"])),
    st.sampled_from([1, 2]),
)
EXAMPLES = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _marks(spark, lines):
    rows = [
        (i, "CSE", 2022, 3, run, f"/{run}/{usn}.pdf", i, usn, f"NAME {usn}", 3, code, "S", internal, external, total,
         result, None, None)
        for i, (usn, code, internal, external, total, result, run) in enumerate(lines)
    ]
    return spark.createDataFrame(rows, MARKS)


def _expected_sgpa(lines):
    """Per (run, usn): Python's round of credit points / credits, as the rules state."""
    sums = {}
    for usn, code, internal, external, total, result, run in lines:
        ext = 0 if result == "W" else (external or 0)
        tot = internal if result == "W" else (total if total is not None else internal + ext)
        credits = CREDITS.get(code, 0)
        point = next((p for lo, hi, p in BANDS if lo <= tot <= hi), 0)
        c, cp = sums.get((run, usn), (0, 0))
        sums[(run, usn)] = (c + credits, cp + (0 if result == "F" else credits * point))
    return {k: (round(cp / c, 2) if c else 0.0) for k, (c, cp) in sums.items()}


@EXAMPLES
@given(st.lists(line, min_size=1, max_size=14))
def test_sgpa_in_range_and_rounded_like_python(spark, lines):
    graded = grading.grade_cohorts(_marks(spark, lines), spark.createDataFrame(CATALOGUE, SUBJECTS))
    got = {(r.run_id, r.usn): r.sgpa for r in graded.collect()}
    assert all(Decimal(0) <= v <= Decimal(10) for v in got.values())
    assert {k: float(v) for k, v in got.items()} == _expected_sgpa(lines)


@EXAMPLES
@given(st.lists(line, min_size=1, max_size=14))
def test_class_counts_add_up(spark, lines):
    marks = _marks(spark, lines)
    for withheld in (False, True):
        counts = reports.subject_distribution(marks, withheld_bucket=withheld).collect()
        assert sum(r.n_total for r in counts) == len(lines)
        for r in counts:
            assert r.n_fcd + r.n_fc + r.n_sc + r.n_fail + r.n_withheld == r.n_total


@EXAMPLES
@given(st.lists(line, min_size=1, max_size=14), st.integers(1, 7))
def test_partitioning_changes_nothing(spark, lines, parts):
    marks = _marks(spark, lines)
    subjects = spark.createDataFrame(CATALOGUE, SUBJECTS)
    once = sorted(grading.grade_cohorts(marks, subjects).collect())
    spread = sorted(grading.grade_cohorts(marks.repartition(parts), subjects.repartition(parts)).collect())
    assert once == spread


sgpa_row = st.tuples(st.integers(1, 8), st.integers(0, 1000), st.integers(0, 30))


@EXAMPLES
@given(st.lists(sgpa_row, min_size=1, max_size=8, unique_by=lambda r: r[0]))
def test_cgpa_lies_between_extreme_sgpas(spark, semesters):
    rows = [("U1", "ASHA", "CSE", s, 2022, Decimal(h) / 100, c, None) for s, h, c in semesters]
    ledger = spark.createDataFrame(rows, LEDGER)
    stamped = history.cumulative_gpa(ledger, upto=8).filter(F.col("semester") <= 8).collect()
    credited = [Decimal(h) / 100 for _, h, c in semesters if c > 0]
    for r in stamped:
        if credited:
            assert min(credited) <= r.cgpa <= max(credited)
        else:
            assert r.cgpa == 0


RESULTS = (
    "department string, scheme int, cohort_semester int, run_id bigint, semester int, usn string, "
    "student_name string, sgpa decimal(4,2), total_credits bigint"
)
ledger_row = st.tuples(st.sampled_from(["U1", "U2"]), st.integers(0, 3), st.integers(0, 1000), st.integers(0, 25))
result_row = st.tuples(
    st.sampled_from(["U1", "U2", "U3"]),
    st.one_of(st.none(), st.integers(0, 3)),
    st.integers(1, 3),
    st.sampled_from(["ASHA", "Asha"]),
    st.integers(0, 1000),
    st.integers(0, 25),
)


@EXAMPLES
@given(
    st.lists(ledger_row, max_size=6, unique_by=lambda r: (r[0], r[1])),
    st.lists(result_row, min_size=1, max_size=8),
)
def test_upsert_twice_changes_nothing(spark, ledger_rows, result_rows):
    ledger = spark.createDataFrame(
        [(u, "NAME", "CSE", s, 2022, Decimal(h) / 100, c, None) for u, s, h, c in ledger_rows], LEDGER
    )
    results = spark.createDataFrame(
        [("CSE", 2022, 3, run, s, u, name, Decimal(h) / 100, c) for u, s, run, name, h, c in result_rows], RESULTS
    )
    once = history.upsert_ledger(ledger, results)
    twice = history.upsert_ledger(once, results)
    columns = sorted(once.columns)
    assert spark_rows(once.select(*columns)) == spark_rows(twice.select(*columns))
    keys = {(u, s) for u, s, *_ in ledger_rows} | {(u, s or 0) for u, s, *_ in result_rows}
    assert once.count() == len(keys)
