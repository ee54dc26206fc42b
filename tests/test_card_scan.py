"""Subject-line scanning on odd and very long card texts. All card texts here are made up for the tests."""

import random
import time

import pytest

from gradeflow.operators.cards import card_marks, ingest_audit
from tests import brute

SCHEMA = (
    "path string, department string, scheme int, cohort_semester int, run_id long, uploaded_at timestamp, text string"
)
PARTS = [
    " ", " ", " ", "  ", "   ", "\n", " ", "CS32", "21CS32", "a1b2c3", "7", "12", "34", "46", "P", "W", "PW", "F",
    "2023-01-15", "12023-01-1", "2023-02-31", "NAME", "é", "-", "#", "_", ".", "", " 12 34 46 P 2023-01-15",
    " 12  46 P 2023-01-15", "21MA11 SUMS 40 41 81 P 2023-01-15",
]


def _cards(spark, texts):
    rows = [(str(i), "CS", 21, 3, i, None, text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("strict", [True, False])
def test_random_texts_match_the_plain_rule(spark, strict):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(20_000)]
    fields = ("subject_code", "subject_name", "internal_marks", "external_marks", "total_marks", "result", "announced_date")
    found = [[] for _ in texts]
    for row in card_marks(_cards(spark, texts), strict).select("run_id", "row_pos", *fields).collect():
        found[row.run_id].append(tuple(row)[1:])
    limit = 2**31
    wanted = [
        [(m[0], m[1], m[2], *(n if n is None or n < limit else None for n in m[3:6]), *m[6:]) for m in brute.marks(text, strict)]
        for text in texts
    ]
    assert sum(map(len, wanted)) > 1_000
    assert [sorted(rows) for rows in found] == wanted


def test_random_texts_are_audited_by_the_plain_rule(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(5_000)]
    found = {r.run_id: (r.n_rows, r.n_rejected) for r in ingest_audit(_cards(spark, texts)).collect()}
    assert found == {i: brute.audit_card(text) for i, text in enumerate(texts)}


def test_long_runs_take_seconds(spark):
    n = 100_000
    line = "\n21CS32 LOGIC 40 41 81 P 2023-01-15"
    runs = [" " * n, "A" * n, "7" * n, "A1" * (n // 2), "CS32 " * (n // 5), "CS32 X 12" + " " * n, "CS32 X 1 " * (n // 9), "CS32" + " 1" * (n // 2)]
    cards = _cards(spark, [run + "." + line for run in runs])
    start = time.monotonic()
    assert [r.subject_code for r in card_marks(cards).collect()] == ["21CS32"] * len(runs)
    assert [r.subject_code for r in card_marks(cards, strict=False).collect()] == ["CS32"] * len(runs)
    assert all(r.n_rows == 1 for r in ingest_audit(cards).collect())
    assert time.monotonic() - start < 60
