"""Secret scan against plain regular expressions and made-up tokens. No credential here is real."""

import random
import re

from gradeflow.llm import secret_scan

NAMES = "(?:password|passwd|secret|token|api_?key)"
ASSIGN = re.compile(rf"""(?i:{NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def by_hand(text):
    """Spans of the known forms, in the order of their starts."""
    text = text or ""
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(spans)


def known(row):
    return [tuple(s) for s in row.secrets if s.kind != "random"]


def test_known_forms_stand_where_plain_patterns_find_them(spark):
    rng = random.Random(3)
    # Made-up pieces that nearly are secrets, put together at random.
    parts = ["password", "Token", "API_KEY", "apikey", "=", ": ", '"', "'", " ", "\n", "é", "𝄞", "AKIA", "ABCD1234EFGH", "0a1b2c3d", "deadbeef", "x.y-z", "_/+="]
    texts = [None, "", "=", "secret", "𝄞" * 50 + "token=abcdefgh", "token=token:abcdefghij", "f" * 100_000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(400)]
    rows = [(k, text, 5) for k, text in enumerate(texts)] + [(None, "passwd=hunter2hunter2", 5)] * 2
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, row long")).collect()
    assert len(found) == len(rows)
    expected = {k: by_hand(text) for k, text, _ in rows}
    assert any(expected.values())
    for row in found:
        assert known(row) == expected[row.doc_id], row.doc_id


def test_random_tokens_have_even_chances_and_words_none(spark):
    rng = random.Random(4)
    rows = []
    for name, symbols in secret_scan.ENCODINGS:
        rows += [(name, "".join(rng.choice(symbols) for _ in range(size))) for size in (24, 40, 100) for _ in range(200)]
    syllables = ["ing", "the", "er", "tion", "ver", "ein", "lich", "que"]
    rows += [("word", "".join(rng.choice(syllables) for _ in range(10))) for _ in range(200)] + [("word", "z" * 40), ("word", "ab" * 20)]
    judged = secret_scan.randomness(spark.createDataFrame(rows, "kind string, token string")).toPandas()
    for kind, own in judged.groupby("kind"):
        if kind == "word":
            assert (own.p < 0.01).mean() > 0.95
        else:
            assert (own.p < 0.01).mean() < 0.05 and 0.3 < (own.p < 0.5).mean() < 0.7, kind


def test_random_tokens_are_found_among_words(spark):
    rng = random.Random(5)
    symbols = dict(secret_scan.ENCODINGS)["base64"]
    rows, places = [], {}
    for k in range(300):
        # A made-up key in every third text; the others hold a long word.
        key = "".join(rng.choice(symbols) for _ in range(40)) if k % 3 == 0 else "".join(rng.choice(["An", "der", "ung", "lich"]) for _ in range(14))
        rows.append((k, f"see {key} here"))
        places[k] = (4, 4 + len(key))
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    hits = {row.doc_id for row in found if [(s.start, s.end) for s in row.secrets] == [places[row.doc_id]]}
    assert all(len(row.secrets) == (row.doc_id in hits) for row in found)
    assert not [k for k in hits if k % 3] and len(hits) >= 90


def test_an_empty_table_has_an_empty_result(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert secret_scan.find_secrets(empty).count() == 0
