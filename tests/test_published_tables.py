"""Published tables: reruns replace what they stand for, readers see whole versions, nothing is deleted."""

import os

import pytest
from pyspark.sql import functions as F

from gradeflow.operators import cards as card_ops
from gradeflow.plans import jobs
from gradeflow.schemas import COHORT_RUN
from gradeflow.sources import sinks
from gradeflow.sources.tables import read_table
from tests.compare import spark_rows

SCHEMA = "value int, department string, run_id long"


def files(folder):
    return {os.path.join(base, name) for base, _, names in os.walk(folder) for name in names}


def test_a_rerun_without_rows_reads_as_empty(spark, scratch):
    table, rows = f"{scratch}/table", [(1, "a", 1), (2, "a", 2), (3, None, 2), (4, "b", 2)]
    first = spark.createDataFrame(rows, SCHEMA)
    sinks.publish(first, table, ["department", "run_id"])
    before = files(table)

    def read():
        return sorted(r.value for r in sinks.read_cohort_table(spark, table, first.schema).collect())

    assert read() == [1, 2, 3, 4]
    # Runs a/2 and NULL/2 are written again, without rows; b/2 gets another one.
    again = spark.createDataFrame([(5, "b", 2)], SCHEMA)
    sinks.publish(again, table, ["department", "run_id"], covers=first.filter("run_id = 2"))
    assert read() == [1, 5]
    sinks.publish(again.limit(0), table, ["department", "run_id"], covers=again)
    assert read() == [1]
    sinks.publish(first, table, ["department", "run_id"])
    assert read() == [1, 2, 3, 4]
    assert before <= files(table)


def test_an_unfinished_write_changes_nothing(spark, scratch):
    table, first = f"{scratch}/table", spark.createDataFrame([(1, "a", 1)], SCHEMA)
    sinks.publish(first, table, ["run_id"])
    broken = first.withColumn("value", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        sinks.publish(broken, table, ["run_id"])
    assert spark_rows(sinks.read_cohort_table(spark, table, first.schema)) == spark_rows(first)
    sinks.publish(first.withColumn("run_id", F.lit(2).cast("long")), table, ["run_id"])
    assert sinks.read_cohort_table(spark, table, first.schema).count() == 2


def test_a_run_without_marks_loses_its_reports(spark, sf0001, scratch):
    marks, subjects = read_table(spark, sf0001, "marks"), read_table(spark, sf0001, "subjects")
    runs = marks.select(*COHORT_RUN).distinct().orderBy(*COHORT_RUN).limit(3).checkpoint()
    marks = marks.join(runs, list(COHORT_RUN), "left_semi")
    gone = runs.first().run_id
    out = (f"{scratch}/reports", f"{scratch}/history")
    jobs.grade_and_report(spark, marks, subjects, *out)
    rerun = jobs.grade_and_report(spark, marks.filter(F.col("run_id") != gone), subjects, *out, runs=runs)
    for table in (rerun.sheet, rerun.counts, rerun.toppers, rerun.history):
        assert table.filter(F.col("run_id") == gone).isEmpty() and not table.isEmpty()


def test_corrected_cards_leave_the_quarantine(spark, sf0001, scratch):
    cards, subjects = read_table(spark, sf0001, "cards"), read_table(spark, sf0001, "subjects")
    rejected = card_ops.rejected_lines(cards).select("run_id").distinct().limit(2).checkpoint()
    cards = cards.join(rejected, "run_id", "left_semi")
    paths = (f"{scratch}/marks", f"{scratch}/quarantine")
    jobs.ingest_card_files(cards, subjects, *paths)
    assert not sinks.read_cohort_table(spark, paths[1]).isEmpty()
    # The same cards arrive again without any text, made up for this test.
    blank = cards.withColumn("text", F.lit(""))
    assert jobs.ingest_card_files(blank, subjects, *paths).isEmpty()
    assert sinks.read_cohort_table(spark, paths[1]).isEmpty()
