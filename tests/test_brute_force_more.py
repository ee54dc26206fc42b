"""More queries against plain-Python readings of their rules, and a report round trip.

Approximate counts and quartiles are checked against exact values with the
tolerances they promise; extraction, quarantine and section queries against
the rules restated in ``tests.brute``.
"""

import os
from collections import Counter, defaultdict

import pytest

from gradeflow.operators import grading
from gradeflow.plans import named_queries
from gradeflow.schemas import COHORT_RUN, STUDENT_KEY
from gradeflow.sources import sinks
from gradeflow.sources.tables import read_table
from tests import brute
from tests.compare import norm, spark_rows
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_students_within_promise(spark, folder):
    root = os.path.join(data_root(), folder)
    students, rows = defaultdict(set), Counter()
    for r in read_table(spark, root, "marks").select("department", "scheme", "usn").collect():
        students[(r.department, r.scheme)].add(r.usn)
        rows[(r.department, r.scheme)] += 1
    got = {(r.department, r.scheme): r for r in named_queries.approx_distinct_students(spark, root).collect()}
    assert set(got) == set(students)
    for key, usns in students.items():
        exact = len(usns)
        assert got[key].n_rows == rows[key]
        if exact < 100:
            assert got[key].n_students == exact
        else:
            assert abs(got[key].n_students - exact) <= 0.05 * exact


def _rank_ok(values, value, fraction):
    n = len(values)
    return any(v == value and abs(i - fraction * n) <= 0.01 * n + 1 for i, v in enumerate(values))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_median_totals_within_promise(spark, folder):
    root = os.path.join(data_root(), folder)
    totals = defaultdict(list)
    for r in read_table(spark, root, "marks").collect():
        _, total, _ = brute.repaired(r.internal_marks, r.external_marks, r.total_marks, r.result)
        totals[r.subject_code.strip().upper()].append(total)
    got = {r.subject_code: r for r in named_queries.approx_median_totals(spark, root).collect()}
    assert set(got) == set(totals)
    for code, values in totals.items():
        values.sort()
        row = got[code]
        assert row.n_rows == len(values)
        for value, fraction in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert _rank_ok(values, value, fraction), (code, value, fraction)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_cards_and_quarantine(spark, folder):
    root = os.path.join(data_root(), folder)
    credits = {}
    for s in sorted(read_table(spark, root, "subjects").collect(), key=lambda s: s.id):
        credits.setdefault(s.subject_code.strip().upper(), s.credits)
    want, rejected = Counter(), Counter()
    for c in read_table(spark, root, "cards").collect():
        if c.text is None:
            continue
        usn, name, sem = brute.header(c.text)
        for pos, code, sname, im, em, tm, res, date in brute.marks(c.text, strict=True):
            ext, total, result = brute.repaired(im, em, tm, res)
            row = (c.department, c.scheme, c.cohort_semester, c.run_id, c.path, c.uploaded_at, pos, usn, name, sem,
                   code, sname, im, ext, total, result, date, credits.get(code.strip().upper()) or 0)
            want[tuple(norm(v) for v in row)] += 1
        n_rejected = brute.audit_card(c.text)[1]
        if n_rejected:
            rejected[norm((c.path, c.run_id, c.uploaded_at))] += n_rejected
    assert spark_rows(named_queries.ingest_cards(spark, root)) == want
    lines = named_queries.rejected_card_lines(spark, root).collect()
    assert Counter(norm((r.path, r.run_id, r.uploaded_at)) for r in lines) == rejected


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedupe_sections(spark, folder):
    root = os.path.join(data_root(), folder)
    want = Counter()
    for s in read_table(spark, root, "syllabi").collect():
        for code, pos, title, section in brute.deduped(s.text):
            want[(s.syllabus_id, code, pos, title, section)] += 1
    assert spark_rows(named_queries.dedupe_sections(spark, root)) == want


def test_written_sheets_read_back_as_ledger_updates(spark, sf0001, scratch):
    marks, subjects = read_table(spark, sf0001, "marks"), read_table(spark, sf0001, "subjects")
    sheet = grading.grade_cohorts(marks, subjects, with_subjects=True)
    sinks.write_partitioned(sheet, f"{scratch}/result_sheet", list(COHORT_RUN))
    back = sinks.read_report_results(spark, scratch)
    want = grading.grade_cohorts(marks, subjects).select(*STUDENT_KEY, "sgpa", "total_credits")
    assert spark_rows(back.select(*want.columns)) == spark_rows(want)
