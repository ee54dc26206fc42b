"""Streams equal the batch run and survive a restart from their checkpoint."""

import os

from pyspark.sql import functions as F

from gradeflow.operators import reports, uploads
from gradeflow.sources.tables import read_table
from gradeflow.streaming import monitors, refresh
from tests.compare import spark_rows

GRADE_COLS = [
    "department", "scheme", "cohort_semester", "run_id", "semester", "usn", "student_name",
    "total_credits", "credit_points", "total_marks", "has_fail", "sgpa", "rank",
]


def test_refresh_equals_batch_across_restart(spark, sf0001, scratch):
    cards = read_table(spark, sf0001, "cards")
    subjects = read_table(spark, sf0001, "subjects")
    runs = sorted(r.run_id for r in cards.select("run_id").distinct().collect())
    cut = runs[len(runs) // 2]
    src = f"{scratch}/incoming"
    cards.filter(F.col("run_id") <= cut).write.parquet(f"{src}/part1")
    args = (spark, f"{src}/*", subjects, f"{scratch}/state", f"{scratch}/ckpt")
    refresh.start_refresh(*args, max_files_per_trigger=2).awaitTermination()
    # More cards arrive; the job restarts from its checkpoint.
    cards.filter(F.col("run_id") > cut).write.parquet(f"{src}/part2")
    refresh.start_refresh(*args, max_files_per_trigger=2).awaitTermination()
    got = refresh.read_results(spark, f"{scratch}/state").select(*GRADE_COLS)
    want = refresh.grade_cards(cards, subjects).select(*GRADE_COLS)
    assert spark_rows(got) == spark_rows(want)


def test_upload_monitor_restart_no_double_count(spark, sf0001, scratch):
    manifest = read_table(spark, sf0001, "uploads")
    ids = sorted(r.upload_id for r in manifest.select("upload_id").collect())
    cut = ids[len(ids) // 2]
    src = f"{scratch}/manifest"
    manifest.filter(F.col("upload_id") <= cut).write.parquet(f"{src}/a")
    args = (spark, f"{src}/*", f"{scratch}/counts", f"{scratch}/ckpt")
    monitors.start_upload_monitor(*args).awaitTermination()
    manifest.filter(F.col("upload_id") > cut).write.parquet(f"{src}/b")
    monitors.start_upload_monitor(*args).awaitTermination()
    got = monitors.read_counts(spark, f"{scratch}/counts")
    assert spark_rows(got) == spark_rows(uploads.upload_window_counts(manifest).select(*got.columns))
    # Each trigger wrote its own version; earlier versions are kept, not removed.
    assert len([d for d in os.listdir(f"{scratch}/counts") if d.startswith("batch_id=")]) >= 2


def test_late_arrivals_stream_equals_batch(spark, sf0001, scratch):
    marks = read_table(spark, sf0001, "marks")
    src = f"{scratch}/marks"
    # Rows arrive in load order, in three files.
    marks.repartitionByRange(3, "loaded_at").write.parquet(src)
    monitors.start_late_arrivals_monitor(spark, src, f"{scratch}/late", f"{scratch}/ckpt", max_files_per_trigger=1).awaitTermination()
    got = monitors.read_counts(spark, f"{scratch}/late")
    want = reports.late_arrivals(marks).select(*got.columns)
    assert spark_rows(got) == spark_rows(want)
    assert os.path.isdir(f"{scratch}/ckpt")


def test_late_cards_regrade_their_run(spark, sf0001, scratch):
    cards = read_table(spark, sf0001, "cards")
    subjects = read_table(spark, sf0001, "subjects")
    # Every run's cards arrive in two parts, so the second part regrades runs graded before.
    late = F.abs(F.hash("path")) % 2 == 1
    src = f"{scratch}/incoming"
    cards.filter(~late).write.parquet(f"{src}/part1")
    args = (spark, f"{src}/*", subjects, f"{scratch}/state", f"{scratch}/ckpt")
    refresh.start_refresh(*args).awaitTermination()
    cards.filter(late).write.parquet(f"{src}/part2")
    refresh.start_refresh(*args).awaitTermination()
    got = refresh.read_results(spark, f"{scratch}/state").select(*GRADE_COLS)
    want = refresh.grade_cards(cards, subjects).select(*GRADE_COLS)
    assert spark_rows(got) == spark_rows(want)


def test_upload_monitor_on_an_empty_manifest(spark, scratch):
    from gradeflow.plans import named_queries
    from gradeflow.schemas import UPLOADS

    spark.createDataFrame([], UPLOADS).write.parquet(f"{scratch}/tables/uploads.parquet")
    got = named_queries.upload_window_counts(spark, f"{scratch}/tables")
    assert got.count() == 0
    assert got.columns == ["window_start", "department", "scheme", "cohort_semester", "n_files", "n_pdf"]


def test_untouched_runs_are_not_rewritten(spark, sf0001, scratch):
    cards = read_table(spark, sf0001, "cards")
    subjects = read_table(spark, sf0001, "subjects")
    runs = sorted(r.run_id for r in cards.select("run_id").distinct().collect())
    newest = runs[-1]
    src = f"{scratch}/incoming"
    cards.filter(F.col("run_id") != newest).write.parquet(f"{src}/part1")
    args = (spark, f"{src}/*", subjects, f"{scratch}/state", f"{scratch}/ckpt")
    refresh.start_refresh(*args).awaitTermination()

    def result_files():
        found = {}
        for folder, _, files in os.walk(f"{scratch}/state/results"):
            for name in files:
                if name.endswith(".parquet"):
                    found[os.path.join(folder, name)] = os.stat(os.path.join(folder, name)).st_mtime_ns
        return found

    before = result_files()
    cards.filter(F.col("run_id") == newest).write.parquet(f"{src}/part2")
    refresh.start_refresh(*args).awaitTermination()
    after = result_files()
    # Every file of the earlier runs is still there, untouched; the new run added its own.
    assert all(after.get(path) == stamp for path, stamp in before.items())
    assert any(f"run_id={newest}" in path for path in set(after) - set(before))


def test_stored_rows_replace_the_text_of_earlier_cards(spark, sf0001, scratch):
    cards = read_table(spark, sf0001, "cards").filter("text is not null")
    subjects = read_table(spark, sf0001, "subjects")
    late = F.abs(F.hash("path")) % 2 == 1
    refresh.refresh_batch(spark, cards.filter(~late), 0, subjects, f"{scratch}/state")
    stored = spark.read.parquet(f"{scratch}/state/marks_rows")
    assert "text" not in stored.columns
    before = {name for _, _, names in os.walk(f"{scratch}/state/marks_rows") for name in names}
    refresh.refresh_batch(spark, cards.filter(late), 1, subjects, f"{scratch}/state")
    # Rows of the first cards were read, not extracted and written again.
    assert before <= {name for _, _, names in os.walk(f"{scratch}/state/marks_rows") for name in names}
    # A batch that is replayed after a failure leaves one copy of its rows.
    refresh.refresh_batch(spark, cards.filter(late), 1, subjects, f"{scratch}/state")
    got = refresh.read_results(spark, f"{scratch}/state").select(*GRADE_COLS)
    assert spark_rows(got) == spark_rows(refresh.grade_cards(cards, subjects).select(*GRADE_COLS))
    # Cards without subject lines change nothing.
    refresh.refresh_batch(spark, cards.withColumn("text", F.lit("")), 2, subjects, f"{scratch}/state")
    assert spark_rows(refresh.read_results(spark, f"{scratch}/state").select(*GRADE_COLS)) == spark_rows(got)
