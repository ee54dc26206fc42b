"""Queries follow their tables, and jobs keep every step's output."""

import os

from pyspark.sql import functions as F

from gradeflow.operators import cards as card_ops
from gradeflow.operators import difficulty
from gradeflow.plans import jobs, named_queries


def test_model_follows_changed_labels(spark, sf0001, scratch):
    terms = spark.read.parquet(f"{sf0001}/terms.parquet").filter("label in (0, 1)")
    found = []
    for labels in (terms, terms.withColumn("label", 1 - F.col("label"))):
        labels.write.mode("overwrite").parquet(f"{scratch}/terms.parquet")
        found.append({r.token: r.predicted for r in named_queries.train_difficulty_model(spark, scratch).collect()})
    assert found[0].keys() == found[1].keys() and found[0] != found[1]


def test_saved_model_scores_as_before(spark, sf0001, scratch):
    terms = spark.read.parquet(f"{sf0001}/terms.parquet")
    model = difficulty.train_difficulty_model(terms)
    model.save(f"{scratch}/model")
    again = difficulty.DifficultyModel.load(f"{scratch}/model")
    both = [{r.token: r.predicted for r in difficulty.vocabulary_predictions(m, terms).collect()} for m in (model, again)]
    assert both[0] == both[1]


def test_private_use_character_is_no_subject_line(spark, sf0001):
    cards = spark.read.parquet(f"{sf0001}/cards.parquet")
    # Text corrupted on purpose for this test.
    marked = cards.withColumn("text", F.concat("text", F.lit("\n\ue000 and 21XX99 no marks \ue000 2024-01-01")))
    columns = ["department", "scheme", "cohort_semester", "run_id", "n_rows", "n_rejected"]
    plain, odd = ({tuple(r)[:4]: tuple(r)[4:] for r in card_ops.ingest_audit(c).select(columns).collect()} for c in (cards, marked))
    assert {k: v[0] for k, v in plain.items()} == {k: v[0] for k, v in odd.items()}
    line = "21XX99 no marks \ue000 2024-01-01"
    rejected = card_ops.rejected_lines(cards.filter("text is not null").limit(3).withColumn("text", F.lit(line)))
    assert [r.line for r in rejected.collect()] == [line] * 3


def test_card_ingestion_writes_its_quarantine(spark, sf0001, scratch):
    cards, subjects = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("cards", "subjects"))
    written = jobs.ingest_card_files(cards, subjects, f"{scratch}/marks", f"{scratch}/quarantine")
    assert written.count() == card_ops.ingest_cards(cards, subjects).count() > 0
    assert os.path.isdir(f"{scratch}/quarantine")
    assert spark.read.parquet(f"{scratch}/quarantine").count() == card_ops.rejected_lines(cards).count() > 0
