"""Card and syllabus queries against plain-Python restatements of their rules."""

import os
from collections import Counter

import pytest

from gradeflow.plans import named_queries
from gradeflow.sources.tables import read_table
from tests import brute
from tests.compare import norm, spark_rows
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _cards(spark, root):
    return read_table(spark, root, "cards").collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_card_headers(spark, folder):
    root = os.path.join(data_root(), folder)
    want = Counter(
        norm((c.path, c.run_id, c.uploaded_at, *brute.header(c.text))) for c in _cards(spark, root) if c.text is not None
    )
    assert spark_rows(named_queries.card_headers(spark, root)) == want


@pytest.mark.parametrize("strict", [True, False])
@pytest.mark.parametrize("folder", FOLDERS)
def test_card_marks(spark, folder, strict):
    root = os.path.join(data_root(), folder)
    want = Counter()
    for c in _cards(spark, root):
        if c.text is None:
            continue
        usn, name, sem = brute.header(c.text)
        for pos, code, sname, im, em, tm, res, date in brute.marks(c.text, strict):
            want[norm((c.path, c.run_id, c.uploaded_at, pos, usn, name, sem, code, sname, im, em, tm, res, date))] += 1
    query = named_queries.card_marks if strict else named_queries.card_marks_lenient
    assert spark_rows(query(spark, root)) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_audit(spark, folder):
    root = os.path.join(data_root(), folder)
    acc = {}
    for c in _cards(spark, root):
        key = (c.department, c.scheme, c.cohort_semester, c.run_id)
        files, unreadable, empty, rows, rejected = acc.get(key, (0, 0, 0, 0, 0))
        if c.text is None:
            unreadable += 1
        else:
            n, r = brute.audit_card(c.text)
            rows += n
            rejected += r
            empty += n == 0
        acc[key] = (files + 1, unreadable, empty, rows, rejected)
    want = Counter(norm((*k, *v)) for k, v in acc.items())
    assert spark_rows(named_queries.ingest_audit(spark, root)) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_syllabus_sections_and_titles(spark, folder):
    root = os.path.join(data_root(), folder)
    syllabi = read_table(spark, root, "syllabi").collect()
    sections, titles, kept = Counter(), Counter(), Counter()
    for s in syllabi:
        for pos, code, section, title in brute.mentions(s.text):
            sections[(s.syllabus_id, pos, code, section)] += 1
            titles[(s.syllabus_id, pos, code, title)] += 1
        for code, sem, pos, title, _ in brute.kept_subjects(s.text):
            kept[(s.syllabus_id, code, sem, pos, title)] += 1
    assert spark_rows(named_queries.syllabus_sections(spark, root)) == sections
    assert spark_rows(named_queries.section_titles(spark, root)) == titles
    assert spark_rows(named_queries.subject_semester(spark, root)) == kept
