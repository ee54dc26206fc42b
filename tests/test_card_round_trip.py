"""Round trip: marks rendered as result-card text and extracted give the same rows.

The cards are made up for the test (Hypothesis): a header, then one line per
subject in the printed layout, with blank external cells, multi-word names,
every result letter and an optional banner line. Extraction must return each
rendered line once, in order, with the printed values.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gradeflow.operators import cards as card_ops
from gradeflow.schemas import CARDS

word = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", min_size=1, max_size=9)
subject = st.tuples(
    st.sampled_from(["BCS301", "BCSL305", "21CS32", "21CSL38", "BXX399", "BPCK109"]),
    st.lists(word, min_size=1, max_size=4).map(" ".join),
    st.integers(0, 50),
    st.one_of(st.none(), st.integers(0, 60)),
    st.integers(0, 110),
    st.sampled_from(["P", "F", "W", "A", "X"]),
    st.dates(dt.date(2021, 1, 1), dt.date(2026, 12, 31)),
)
card = st.tuples(
    st.lists(subject, min_size=1, max_size=6),
    st.integers(1, 8),
    st.booleans(),
)


def _render(usn, name, semester, lines, banner):
    head = ["PROVISIONAL RESULTS OF THE SEMESTER EXAMINATION"] if banner else []
    head += [f"University Seat Number : {usn}", f"Student Name : {name}", f"Semester : {semester}"]
    body = [
        f"{code} {sname} {internal} {'' if external is None else external} {total} {result} {date.isoformat()}"
        for code, sname, internal, external, total, result, date in lines
    ]
    return "\n".join(head + body)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(card, min_size=1, max_size=4))
def test_rendered_cards_extract_to_their_rows(spark, generated):
    rows, want = [], {}
    for i, (lines, semester, banner) in enumerate(generated):
        path = f"uploads/CSE/2022/3/1AK22CS{i:03d}_1.pdf"
        usn, name = f"1AK22CS{i:03d}", f"STUDENT {i}"
        rows.append((path, "CSE", 2022, 3, 1, dt.datetime(2024, 5, 1), _render(usn, name, semester, lines, banner)))
        for pos, (code, sname, internal, external, total, result, date) in enumerate(lines):
            want[(path, pos)] = (usn, name, semester, code, sname, internal, external, total, result, date)
    cards = spark.createDataFrame(rows, CARDS)
    got = {
        (r.path, r.row_pos): (
            r.usn, r.student_name, r.semester, r.subject_code, r.subject_name, r.internal_marks,
            r.external_marks, r.total_marks, r.result, r.announced_date,
        )
        for r in card_ops.card_marks(cards).collect()
    }
    assert got == want
    assert card_ops.rejected_lines(cards).count() == 0
