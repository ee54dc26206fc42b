"""Sources: the labelled-terms CSV reader and the document file catalogue."""

import os

import pytest
from pyspark.sql import functions as F

from gradeflow.plans import jobs
from gradeflow.sources import documents
from gradeflow.sources.tables import key_ranges, read_labelled_terms


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_terms_with_either_header_or_none(spark, scratch):
    # Made-up labelled words.
    _write(f"{scratch}/a/terms.csv", "algorithm,1\nrecursion,1\nloop,0\ngraph,x\n")
    _write(f"{scratch}/b/terms.csv", "Text,Label\nrecursion,1\nloop,0\n")
    _write(f"{scratch}/c/terms.csv", "algorithm,1\nrecursion,1\n")
    _write(f"{scratch}/d/terms.csv", "word,difficulty\nloop,0\n")
    got_a = sorted(tuple(r) for r in read_labelled_terms(spark, f"{scratch}/a").collect())
    assert got_a == [("graph", None), ("loop", 0), ("recursion", 1)]
    got_b = sorted(tuple(r) for r in read_labelled_terms(spark, f"{scratch}/b").collect())
    assert got_b == [("loop", 0), ("recursion", 1)]
    got_c = sorted(tuple(r) for r in read_labelled_terms(spark, f"{scratch}/c", header=False).collect())
    assert got_c == [("algorithm", 1), ("recursion", 1)]
    assert read_labelled_terms(spark, f"{scratch}/a").columns == ["text", "label"]
    with pytest.raises(ValueError):
        read_labelled_terms(spark, f"{scratch}/d")


def test_file_catalog_lists_without_reading(spark, scratch):
    # Made-up card files in two cohort folders; one has no '_' in its name.
    for rel in ["CSE/2021/3/1AB21CS001_sem3.pdf", "CSE/2021/3/1AB21CS002.PDF", "ECE/2022/5/1AB22EC007_x.pdf"]:
        _write(f"{scratch}/uploads/{rel}", "card")
    _write(f"{scratch}/uploads/CSE/2021/3/notes.txt", "not a card")
    rows = documents.file_catalog(spark, f"{scratch}/uploads").collect()
    got = sorted((r.department, r.scheme, r.cohort_semester, r.file_name, r.usn, r.size) for r in rows)
    assert got == [
        ("CSE", 2021, 3, "1AB21CS001_sem3.pdf", "1AB21CS001", 4),
        ("CSE", 2021, 3, "1AB21CS002.PDF", "1AB21CS002", 4),
        ("ECE", 2022, 5, "1AB22EC007_x.pdf", "1AB22EC007", 4),
    ]
    one = documents.file_catalog(spark, f"{scratch}/uploads", cohort=("ECE", 2022, 5)).collect()
    assert [r.usn for r in one] == ["1AB22EC007"]
    plan = documents.file_catalog(spark, f"{scratch}/uploads")._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan


def test_every_key_is_in_one_range(spark):
    keys = [None, -(10**12), -1, 0, 1, 7, 99, 100, 101, 10**12]
    rows = spark.createDataFrame([(k,) for k in keys], "id long")
    for low, high, tasks in [(0, 100, 4), (0, 100, 1), (5, 5, 8), (0, 2, 64), (-50, 1000, 7)]:
        ranges = key_ranges("id", low, high, tasks)
        assert 1 <= len(ranges) <= tasks
        found = [r.id for condition in ranges for r in rows.filter(condition).collect()]
        assert sorted(found, key=str) == sorted(keys, key=str)
    assert len(key_ranges("id", 0, 100, 4)) == 4


def test_subfolders_of_a_cohort_are_no_cards(spark, scratch):
    for rel in ["CSE/2021/3/a_1.pdf", "CSE/2021/3/scans/b_1.pdf", "CSE/2021/old/c_1.pdf"]:
        _write(f"{scratch}/uploads/{rel}", "card")
    _write(f"{scratch}/uploads/CSE/2021/3/empty_1.pdf", "")
    found = {r.path.rsplit("/", 1)[1]: bytes(r.content) for r in documents.scan_documents(spark, f"{scratch}/uploads").collect()}
    assert found == {"a_1.pdf": b"card", "empty_1.pdf": b""}


def test_files_are_listed_in_tasks(spark, scratch):
    for rel in ["CSE/2021/3/a b%20_1.pdf", "CSE/2021/3/scans/b_1.pdf", "CSE/2021/old/c_1.pdf", "CSE/2021/4/_d.pdf", "CSE/2021/4/e.txt"]:
        _write(f"{scratch}/uploads/{rel}", "card")
    _write(f"{scratch}/uploads/CSE/2021/4/empty_1.PDF", "")
    listed = documents.scan_documents(spark, f"{scratch}/uploads", content=False)
    assert "MapInArrow" in listed._jdf.queryExecution().executedPlan().toString()
    assert sorted(listed.collect()) == sorted(documents.scan_documents(spark, f"{scratch}/uploads").drop("content").collect())
    assert sorted((r.path.rsplit("/", 1)[1], r.length) for r in listed.collect()) == [("a b%20_1.pdf", 4), ("empty_1.PDF", 0)]


def test_head_counts_read_new_runs_only(spark, scratch):
    marks = spark.range(6000).selectExpr("'A' department", "2021 scheme", "id % 3 run_id", "concat('S', id % 2000) usn")
    old = jobs.refresh_head_counts(marks.filter("run_id < 2"), f"{scratch}/sketches").first()
    assert abs(old.n_students - 2000) < 100 and old.n_rows == 4000
    # Rows of known runs fail when read, so only the new run can have been.
    usn = F.when(F.col("run_id") < 2, F.raise_error(F.lit("read again")).cast("string")).otherwise(F.col("usn"))
    new = jobs.refresh_head_counts(marks.withColumn("usn", usn), f"{scratch}/sketches").first()
    assert abs(new.n_students - 2000) < 100 and new.n_rows == 6000
    assert jobs.refresh_head_counts(marks, f"{scratch}/sketches").first() == new
