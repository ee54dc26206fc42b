"""Jobs with side effects: reports, history, snapshots, model, uploads, documents."""

import os

import pytest
from pyspark.sql import functions as F

from gradeflow.functions import norm_code
from gradeflow.operators import grading, history, marks as mark_ops
from gradeflow.operators import reports as reports_ops
from gradeflow.plans import jobs
from gradeflow.sources import documents, sinks
from gradeflow.sources.tables import read_table


def test_grade_and_report_is_idempotent(spark, sf0001, scratch):
    marks, subjects = read_table(spark, sf0001, "marks"), read_table(spark, sf0001, "subjects")
    out = jobs.grade_and_report(spark, marks, subjects, f"{scratch}/reports", f"{scratch}/history")
    n_sheet, n_hist = out.sheet.count(), out.history.count()
    assert n_sheet == grading.grade_cohorts(marks, subjects).count() == n_hist
    assert out.toppers.filter(F.col("rank") > 3).count() == 0
    again = jobs.grade_and_report(spark, marks, subjects, f"{scratch}/reports", f"{scratch}/history")
    assert again.sheet.count() == n_sheet and again.history.count() == n_hist
    # A rerun of one cohort run replaces only that run's partitions.
    one_run = marks.filter(F.col("run_id") == marks.agg(F.min("run_id")).first()[0])
    jobs.grade_and_report(spark, one_run, subjects, f"{scratch}/reports", f"{scratch}/history")
    assert sinks.read_cohort_table(spark, f"{scratch}/history").count() == n_hist
    back = sinks.read_report_results(spark, f"{scratch}/reports")
    assert back.count() == n_sheet and set(back.columns) >= {"usn", "semester", "sgpa", "total_credits"}


def test_ledger_snapshot_never_overwrites_input(spark, sf0001, scratch):
    ledger = read_table(spark, sf0001, "ledger")
    results = grading.grade_cohorts(read_table(spark, sf0001, "marks"), read_table(spark, sf0001, "subjects"))
    src = os.path.join(sf0001, "ledger.parquet")
    with pytest.raises(ValueError):
        jobs.refresh_ledger(ledger, results, src, source_paths=[src])
    jobs.refresh_ledger(ledger, results, f"{scratch}/ledger_v2")
    snap = spark.read.parquet(f"{scratch}/ledger_v2")
    assert snap.count() == snap.select("usn", "semester").distinct().count()
    # Folding the same results into the new snapshot changes nothing.
    jobs.refresh_ledger(snap, results, f"{scratch}/ledger_v3")
    v3 = spark.read.parquet(f"{scratch}/ledger_v3")
    assert sorted(snap.collect()) == sorted(v3.collect())


def test_admit_and_log(spark, sf0001, scratch):
    judged = jobs.admit_and_log(read_table(spark, sf0001, "uploads"), f"{scratch}/log", f"{scratch}/admitted")
    accepted = judged.filter("accepted").count()
    assert spark.read.parquet(f"{scratch}/admitted").count() == accepted
    assert spark.read.parquet(f"{scratch}/log").count() == judged.count()


def test_dedupe_and_catalogue_snapshots(spark, sf0001, scratch):
    marks, subjects = read_table(spark, sf0001, "marks"), read_table(spark, sf0001, "subjects")
    jobs.write_deduplicated_marks(marks, f"{scratch}/marks_dedup")
    deduped = spark.read.parquet(f"{scratch}/marks_dedup")
    content = [c for c in marks.columns if c not in ("id", "loaded_at")]
    assert deduped.count() == marks.select(*content).distinct().count()
    to_regrade = jobs.extend_catalogue(subjects, marks, f"{scratch}/subjects_v2")
    extended = spark.read.parquet(f"{scratch}/subjects_v2")
    assert extended.count() > subjects.count()
    assert to_regrade.count() > 0
    # Registering again on the extended catalogue adds nothing.
    from gradeflow.operators.marks import register_subjects

    assert register_subjects(extended, marks).count() == extended.count()


def test_difficulty_job_saves_model_and_history(spark, sf0001, scratch):
    from pyspark.ml import PipelineModel

    out = jobs.run_syllabus_difficulty(
        read_table(spark, sf0001, "terms"), read_table(spark, sf0001, "syllabi"), f"{scratch}/model", f"{scratch}/hist", 7
    )
    assert 0.0 <= out.accuracy <= 1.0
    assert PipelineModel.load(f"{scratch}/model") is not None
    hist = spark.read.parquet(f"{scratch}/hist")
    assert hist.count() == 6 * read_table(spark, sf0001, "syllabi").count()
    assert {r.run_id for r in hist.select("run_id").distinct().collect()} == {7}


def test_extract_text_records_failures(spark, scratch):
    # Made-up documents: two plain-text files and one that is not valid UTF-8.
    folder = f"{scratch}/uploads/AIML/2022/3"
    os.makedirs(folder)
    for name, data in [("U1_1.pdf", b"page one"), ("U2_1.PDF", "é text".encode()), ("U3_1.pdf", b"\xff\xfe")]:
        with open(f"{folder}/{name}", "wb") as fh:
            fh.write(data)
    with open(f"{folder}/notes.txt", "wb") as fh:
        fh.write(b"ignored")
    files = documents.scan_documents(spark, f"{scratch}/uploads")
    out = {os.path.basename(r.path): r for r in documents.extract_text(files).collect()}
    assert sorted(out) == ["U1_1.pdf", "U2_1.PDF", "U3_1.pdf"]
    assert out["U1_1.pdf"].text == "page one" and out["U1_1.pdf"].error is None
    assert out["U2_1.PDF"].text == "é text"
    assert out["U3_1.pdf"].text is None and "UnicodeDecodeError" in out["U3_1.pdf"].error
    assert {(r.department, r.scheme, r.cohort_semester) for r in out.values()} == {("AIML", 2022, 3)}


def test_history_rows_keep_runs_apart(spark, sf0001):
    gpa = grading.semester_gpa(grading.grade_marks(read_table(spark, sf0001, "marks"), read_table(spark, sf0001, "subjects")))
    rows = history.sgpa_history_rows(gpa)
    key = ["run_id", "department", "scheme", "cohort_semester", "usn", "semester", "student_name"]
    assert rows.count() == rows.select(*key).distinct().count()


def test_validate_terms_quarantines_and_fails_without_a_label(spark, scratch):
    from gradeflow.schemas import TERMS

    # Made-up labelled words: one valid row per label and three invalid rows.
    rows = [("Proof", 1), ("loop", 0), (None, 1), ("   ", 0), ("graph", 7)]
    terms = spark.createDataFrame(rows, TERMS)
    counted = jobs.validate_terms(terms, f"{scratch}/quarantine")
    assert sorted((r.word, r.label, r.n) for r in counted.collect()) == [("loop", 0, 1), ("proof", 1, 1)]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect())
    assert reasons == ["bad_label", "empty_text", "null_text"]
    one_label = spark.createDataFrame([("proof", 1), ("lemma", 1), (None, 0)], TERMS)
    with pytest.raises(ValueError):
        jobs.validate_terms(one_label, f"{scratch}/quarantine2")


def test_card_lines_quarantined_with_their_path(spark, sf0001, scratch):
    from gradeflow.operators import cards as card_ops

    cards = read_table(spark, sf0001, "cards")
    extracted = jobs.extract_card_marks(cards, f"{scratch}/quarantine")
    assert extracted.count() == card_ops.card_marks(cards).count()
    quarantined = sinks.read_cohort_table(spark, f"{scratch}/quarantine")
    n_lines = quarantined.count()
    assert n_lines == card_ops.rejected_lines(cards).count()
    assert quarantined.filter(F.col("path").isNull()).count() == 0
    # Extracting the same runs again replaces their quarantined lines.
    jobs.extract_card_marks(cards, f"{scratch}/quarantine").count()
    assert sinks.read_cohort_table(spark, f"{scratch}/quarantine").count() == n_lines


def test_recording_a_run_twice_keeps_one_copy(spark, sf0001, scratch):
    gpa = grading.semester_gpa(grading.grade_marks(read_table(spark, sf0001, "marks"), read_table(spark, sf0001, "subjects")))
    first = jobs.record_sgpa_runs(spark, gpa, f"{scratch}/hist").count()
    assert first == gpa.count()
    newest = gpa.agg(F.max("run_id")).first()[0]
    again = jobs.record_sgpa_runs(spark, gpa.filter(F.col("run_id") == newest), f"{scratch}/hist")
    assert again.count() == first


def test_corrections_report_orphan_edits(spark, sf0001, scratch):
    marks, edits = read_table(spark, sf0001, "marks"), read_table(spark, sf0001, "mark_edits")
    corrected = jobs.correct_marks(marks, edits, f"{scratch}/orphans")
    assert corrected.count() == marks.count()
    orphans = spark.read.parquet(f"{scratch}/orphans")
    ids = {r.id for r in marks.select("id").collect()}
    expected = {r.edit_seq for r in edits.collect() if r.mark_id not in ids}
    assert {r.edit_seq for r in orphans.collect()} == expected


def test_saved_model_reloads_with_its_vocabulary(spark, sf0001, scratch):
    from pyspark.ml import PipelineModel

    from gradeflow.operators import difficulty as diff

    terms = read_table(spark, sf0001, "terms")
    model = diff.train_difficulty_model(terms)
    saved = jobs.save_difficulty_model(spark, model, terms, f"{scratch}/model")
    assert saved.count() == len(model.vocabulary)
    reloaded = PipelineModel.load(f"{scratch}/model/pipeline")
    assert reloaded.stages[1].vocabulary == model.vocabulary


def test_job_queries_write_under_the_shared_folder(spark, sf0001):
    from gradeflow.plans import named_queries
    from gradeflow.session import shared_dir

    base = shared_dir(spark).replace("file:", "")
    before = set(os.listdir(base))
    graded = named_queries.grade_cohorts(spark, sf0001)
    assert graded.count() > 0
    made = sorted(set(os.listdir(base)) - before)
    assert len(made) == 1 and made[0].startswith("grading-")
    assert sorted(os.listdir(f"{base}/{made[0]}/reports")) == ["result_counts", "result_sheet", "toppers"]


def test_upload_monitor_streams_the_stored_table(spark, sf0001):
    from gradeflow.operators import uploads
    from gradeflow.plans import named_queries
    from tests.compare import spark_rows

    got = named_queries.upload_window_counts(spark, sf0001)
    want = uploads.upload_window_counts(read_table(spark, sf0001, "uploads")).select(*got.columns)
    assert spark_rows(got) == spark_rows(want)


def test_job_queries_on_empty_marks(spark, sf0001, scratch):
    from gradeflow.plans import named_queries

    read_table(spark, sf0001, "marks").limit(0).write.parquet(f"{scratch}/tables/marks.parquet")
    read_table(spark, sf0001, "subjects").write.parquet(f"{scratch}/tables/subjects.parquet")
    for name in ("grade_cohorts", "result_sheet", "record_sgpa_run"):
        assert getattr(named_queries, name)(spark, f"{scratch}/tables").count() == 0, name


def test_csv_report_export_reads_back_by_name(spark, sf0001, scratch):
    marks, subjects = read_table(spark, sf0001, "marks"), read_table(spark, sf0001, "subjects")
    sheet = grading.grade_cohorts(marks, subjects, with_subjects=True)
    counts = reports_ops.subject_distribution(marks)
    top = grading.toppers(sheet).select("department", "scheme", "cohort_semester", "run_id", "usn", "sgpa", "rank")
    sinks.write_report(sheet, counts, top, f"{scratch}/csv", fmt="csv")
    back = spark.read.option("header", True).option("multiLine", True).csv(f"{scratch}/csv/result_sheet")
    assert back.count() == sheet.count()
    row = back.orderBy("usn", "semester", "run_id").first()
    want = sheet.filter(
        (F.col("usn") == row.usn)
        & (F.col("run_id") == int(row.run_id))
        & (F.col("semester") == int(row.semester))
        & (F.col("student_name") == row.student_name)
        & (F.col("department") == row.department)
    ).first()
    assert float(row.sgpa) == float(want.sgpa)
    for i, subject in enumerate(want.subjects, 1):
        assert row[f"subject_code_{i}"] == subject.subject_code
        assert int(row[f"total_marks_{i}"]) == subject.total_marks
    labelled = spark.read.option("header", True).csv(f"{scratch}/csv/result_counts")
    assert labelled.count() == counts.count()
    assert labelled.filter("n_fail_label != concat(n_fail, '/', n_total)").isEmpty()


def test_second_manifest_keeps_earlier_admissions(spark, sf0001, scratch):
    manifest = read_table(spark, sf0001, "uploads")
    runs = [r.run_id for r in jobs.uploads.admit_uploads(manifest).filter("accepted").select("run_id").distinct().orderBy("run_id").limit(2).collect()]
    admitted = f"{scratch}/admitted-twice"
    # Both manifests are filed under one cohort, made up for the test.
    one_cohort = manifest.withColumns({"department": F.lit("CSE"), "scheme": F.lit(2021), "cohort_semester": F.lit(3)})
    counts = []
    for run in runs:
        log = jobs.admit_and_log(one_cohort.filter(F.col("run_id") == run), f"{scratch}/log-twice", admitted)
        counts.append(log.filter((F.col("run_id") == run) & F.col("accepted")).count())
    assert all(counts)
    assert spark.read.parquet(admitted).count() == sum(counts)


def test_importing_the_same_sheets_twice_changes_nothing(spark, sf0001, scratch):
    root = f"{scratch}/sheets"
    sheet = grading.grade_cohorts(read_table(spark, sf0001, "marks").limit(500), read_table(spark, sf0001, "subjects"))
    sinks.write_partitioned(sheet, f"{root}/result_sheet", ["department", "scheme", "cohort_semester", "run_id"])
    once = jobs.import_result_sheets(spark, read_table(spark, sf0001, "ledger"), root, f"{scratch}/ledger-1")
    twice = jobs.import_result_sheets(spark, once, root, f"{scratch}/ledger-2")
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_new_codes_are_numbered_in_order_over_many_ranges(spark):
    codes = spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("code"))
    found = mark_ops.number_in_order(codes, "code", 70).orderBy("code").collect()
    assert [r.position for r in found] == list(range(71, 5071))


def test_a_result_sheet_reads_the_marks_once(spark, sf0001):
    marks, subjects = read_table(spark, sf0001, "marks"), read_table(spark, sf0001, "subjects")
    sheet = grading.grade_cohorts(marks, subjects, with_subjects=True)
    assert sheet.count() and not set(sheet.inputFiles()) & set(marks.inputFiles())


def test_codes_are_compared_without_any_blanks_around_them(spark):
    blanks = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    rows = spark.createDataFrame([(f"{b}{b}x{b}1 {b}", f"X{b}1") for b in blanks], "code string, expected string")
    assert rows.filter(norm_code(F.col("code")) != F.col("expected")).count() == 0
