"""Difficulty model: separable vocabulary, hold-out accuracy, scoring and ranking."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gradeflow.operators import difficulty as diff
from gradeflow.schemas import TERMS

HARD = ["algorithm", "recursion", "eigenvalue", "convolution", "backpropagation", "cryptography"]
EASY = ["introduction", "basics", "overview", "summary", "notes", "lab"]


@pytest.fixture(scope="module")
def terms(spark):
    rows = [(w, 1) for w in HARD for _ in range(20)] + [(w, 0) for w in EASY for _ in range(20)]
    # Invalid rows, to be quarantined.
    rows += [(None, 1), ("   ", 0), ("word", None), ("other", 7)]
    return spark.createDataFrame(rows, TERMS)


@pytest.fixture(scope="module")
def model(terms):
    return diff.train_difficulty_model(terms)


def test_validation_and_counts(spark, terms):
    assert diff.invalid_terms(terms).count() == 4
    counts = {(r.word, r.label): r.n for r in diff.clean_terms(terms).collect()}
    assert counts[("algorithm", 1)] == 20 and counts[("basics", 0)] == 20
    assert diff.check_terms(terms) == {1: 120, 0: 120}
    with pytest.raises(ValueError):
        diff.check_terms(terms.filter(F.col("label") == 1))


def test_term_counts(spark):
    docs = spark.createDataFrame([("Data data x",), ("DATA_1 é",), (None,)], "text string")
    got = {r.token: (r.n_docs, r.n_occurrences) for r in diff.term_counts(docs).collect()}
    assert got == {"data": (1, 2), "data_1": (1, 1)}


def test_separable_vocabulary_learned(model, terms):
    preds = {r.token: r.predicted for r in diff.vocabulary_predictions(model, terms).collect()}
    assert all(preds[w] == 1 for w in HARD)
    assert all(preds[w] == 0 for w in EASY)
    ev = diff.evaluate_model(model).first()
    assert ev.n_train + ev.n_test == 240
    assert 0.1 < ev.n_test / 240 < 0.3
    assert ev.accuracy == 1.0


def test_unfinished_training_is_reported(terms, caplog):
    diff.train_difficulty_model(terms, max_iter=1)
    assert "still improving after 1 passes" in caplog.text
