"""Columns named like those that an operator uses inside do not disturb it."""

from pyspark.sql import functions as F

from gradeflow.llm.language import identify, train
from gradeflow.llm.line_windows import remove_repeated_lines

# Made-up extra columns.
EXTRA = ["share", "count", "rank", "word", "covered", "covered_id", "first", "id", "row", "lines", "n_lines", "h", "g", "w", "l", "at"]


def test_languages_and_lines_with_clashing_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    wide = docs.withColumns({name: F.lit(f"own {name}") for name in EXTRA})
    names = ["doc_id", "lang_pred", "score"]
    plain, own = (sorted(map(tuple, identify(d, train(d)).select(*names).collect())) for d in (docs, wide))
    assert plain == own
    found = remove_repeated_lines(wide)
    assert found.filter(" or ".join(f"{name} <> 'own {name}'" for name in EXTRA if name != "n_lines")).isEmpty()
    names = ["doc_id", "text", "lang", "n_chars", "n_lines", "n_removed"]
    plain = remove_repeated_lines(docs)
    assert plain.exceptAll(found.select(*plain.columns)).isEmpty() and plain.filter("n_removed > 0").count() > 0


def test_overlapping_repeats_leave_one_line(spark):
    docs = spark.createDataFrame([(1, "same\n" * 5 + "end")], "doc_id long, text string")
    row = remove_repeated_lines(docs).first()
    assert (row.text, row.n_lines, row.n_removed) == ("same\nend", 6, 4)
