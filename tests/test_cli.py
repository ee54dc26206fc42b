"""The command line runs jobs and named queries into the given locations."""

from gradeflow.__main__ import main
from gradeflow.operators import grading
from gradeflow.sources import sinks
from gradeflow.sources.tables import read_table


def test_query_and_grade_commands(spark, sf0001, scratch):
    assert main(["query", "toppers", "--tables", sf0001, "--out", f"{scratch}/toppers"]) == 0
    assert spark.read.parquet(f"{scratch}/toppers").filter("rank > 3").count() == 0
    assert main(["grade", "--tables", sf0001, "--reports", f"{scratch}/reports", "--history", f"{scratch}/hist"]) == 0
    expected = grading.grade_cohorts(read_table(spark, sf0001, "marks"), read_table(spark, sf0001, "subjects")).count()
    assert sinks.read_report(spark, f"{scratch}/reports", "result_sheet").count() == expected
    assert main(["ledger", "--tables", sf0001, "--snapshot", f"{scratch}/ledger"]) == 0
    snapshot = spark.read.parquet(f"{scratch}/ledger")
    assert snapshot.count() == snapshot.select("usn", "semester").distinct().count()


def test_admit_and_difficulty_commands(spark, sf0001, scratch):
    assert main(["admit", "--tables", sf0001, "--log", f"{scratch}/log", "--admitted", f"{scratch}/admitted"]) == 0
    n_uploads = read_table(spark, sf0001, "uploads").count()
    assert sinks.read_cohort_table(spark, f"{scratch}/log").count() == n_uploads
    args = ["difficulty", "--tables", sf0001, "--model", f"{scratch}/model", "--history", f"{scratch}/hist", "--run-id", "3"]
    assert main(args) == 0
    history = sinks.read_cohort_table(spark, f"{scratch}/hist")
    assert history.count() == 6 * read_table(spark, sf0001, "syllabi").count()
    assert {r.run_id for r in history.select("run_id").distinct().collect()} == {3}


def test_refresh_command_and_empty_state(spark, sf0001, scratch):
    from gradeflow.schemas import CARDS
    from gradeflow.streaming import refresh
    from tests.compare import spark_rows

    subjects = read_table(spark, sf0001, "subjects")
    spark.createDataFrame([], CARDS).write.parquet(f"{scratch}/incoming/empty")
    args = ["refresh", "--tables", sf0001, "--cards", f"{scratch}/incoming/*", "--state", f"{scratch}/state",
            "--checkpoint", f"{scratch}/ckpt"]
    assert main(args) == 0
    assert refresh.read_results(spark, f"{scratch}/state", subjects).count() == 0
    cards = read_table(spark, sf0001, "cards")
    cards.write.parquet(f"{scratch}/incoming/batch1")
    assert main(args) == 0
    got = refresh.read_results(spark, f"{scratch}/state", subjects)
    want = refresh.grade_cards(cards, subjects)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)
