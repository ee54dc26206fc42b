"""Near duplicates, repeated passages and lines, and benchmark leaks against brute force."""

import hashlib
import random

import pytest

from gradeflow.llm.benchmark_leaks import find_leaks
from gradeflow.llm.line_windows import remove_repeated_lines
from gradeflow.llm.near_duplicates import near_duplicates
from gradeflow.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, node string, component long, n_words string"


def frame(spark, rows):
    """Documents with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], SCHEMA)


def made_up_texts(seed: int, count: int = 120) -> list[tuple[int, str]]:
    """Invented word sequences: originals, exact and edited copies, shared passages, odd texts."""
    rng = random.Random(seed)
    lexicon = [f"w{k}" for k in range(400)]
    texts = [[rng.choice(lexicon) for _ in range(rng.choice([3, 8, 60, 90, 200]))] for _ in range(count // 3)]
    passage = [rng.choice(lexicon) for _ in range(70)]
    while len(texts) < count:
        copy = list(rng.choice(texts))
        kind = rng.random()
        if kind < 0.5:
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(lexicon)
        elif kind < 0.8:
            at = rng.randrange(len(copy))
            copy[at:at] = passage[rng.randrange(15) :]
        texts.append(copy)
    texts += [["a"] * 300, ["a"] * 80 + ["b"], ["x", "y"] * 60, ["x", "y"] * 30 + ["z"]]
    rng.shuffle(texts)
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    return rows + [(5000, None), (5001, ""), (5002, " \t\n"), (5003, "W1 w2 É"), (5004, "w1 w2 É")]


def shingles(text, length=5):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[k : k + length]) for k in range(max(1, len(tokens) - length + 1))} if tokens else set()


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_match_all_pairs(spark, seed):
    rows = made_up_texts(seed)
    sets = {i: shingles(t) for i, t in rows}
    smallest = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]) and smallest[b] < smallest[a]:
                    smallest[a], changed = smallest[b], True
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame(spark, rows)).collect()}
    assert found == {i: (len(sets[i]), smallest[i], smallest[i] == i) for i in sets}


@pytest.mark.parametrize("seed", [3, 4])
def test_passages_match_every_window(spark, seed):
    rows = made_up_texts(seed)
    first, expected = {}, {}
    for i, text in rows:
        tokens = (text or "").encode().split()
        gone = set()
        for k in range(len(tokens) - 49):
            if first.setdefault(tuple(tokens[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        kept = b" ".join(t for k, t in enumerate(tokens) if k not in gone)
        expected[i] = (len(tokens), len(gone), hashlib.sha256(kept).hexdigest())
    result = remove_repeated_passages(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in result} == expected
    assert any(r.n_removed for r in result)
    assert all((r.kept_text is None) == (r.n_removed == 0) for r in result)


def test_lines_match_every_window(spark):
    rng = random.Random(5)
    rows = [(k, "\n".join(rng.choice(["a", "b", " b", "c", "", "d\t"]) for _ in range(rng.randrange(12)))) for k in range(40)]
    seen, expected = set(), {}
    for i, text in rows:
        lines = text.split("\n")
        full = [k for k, line in enumerate(lines) if line.strip()]
        gone = set()
        for k in range(len(full) - 2):
            window = tuple(lines[j].strip() for j in full[k : k + 3])
            if window in seen:
                gone.update(full[k : k + 3])
            seen.add(window)
        expected[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    docs = frame(spark, [*rows, (None, "a\nb\nc"), (99, None)])
    result = remove_repeated_lines(docs)
    found = {r.doc_id: r.text for r in result.collect()}
    assert found == expected | {None: "a\nb\nc", 99: None}
    assert set(docs.columns) < set(result.columns)


def test_leaks_match_set_containment(spark):
    rng = random.Random(6)
    lexicon = [f"w{k}" for k in range(200)]
    items = [(k, " ".join(rng.choice(lexicon) for _ in range(rng.choice([3, 6, 20, 60])))) for k in range(30)]
    docs = []
    for k in range(150):
        words = [rng.choice(lexicon) for _ in range(rng.choice([2, 30, 900]))]
        part = rng.choice(items)[1].upper().split()
        for _ in range(rng.randrange(4)):
            part[rng.randrange(len(part))] = "changed"
        docs.append((k, " ".join(words[:10] + part + words[10:] if k % 2 else words)))
    docs += [(900, None), (901, ""), (902, items[0][1]), (None, items[1][1])]
    benchmark = spark.createDataFrame([*items, (77, None), (78, "")], "item_id long, text string")
    expected = {
        (i, j) for i, t in docs for j, item in items if 100 * len(shingles(t) & shingles(item)) >= 80 * len(shingles(item))
    }
    result = find_leaks(frame(spark, docs), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in result} == expected
    assert find_leaks(frame(spark, docs), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeated_passages, remove_repeated_lines])
def test_empty_tables_and_repeated_rows(spark, operator):
    assert operator(frame(spark, [])).count() == 0
    text = "\n".join(f"line {k} of a text made up for this test" for k in range(20))
    result = operator(frame(spark, [(1, text), (1, text), (2, text), (1, "another text"), (None, text)]))
    assert result.count() == 5
