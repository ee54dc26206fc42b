"""End-to-end jobs with their side effects: reports, history, snapshots, models.

Each job takes input DataFrames and output locations and writes its tables,
together with the quarantines and reports its checks produce. Jobs whose
result a caller continues with return it as written (read back). Large
intermediates are written once and read back before they fan out into several
outputs, which both avoids recomputing the grading plan per output and cuts
the lineage a lost executor would replay.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions import norm_code
from gradeflow.operators import cards as card_ops
from gradeflow.operators import credits as credit_ops
from gradeflow.operators import difficulty as diff
from gradeflow.operators import grading, history, marks as mark_ops, planning, reports, syllabus, uploads, workbooks
from gradeflow.policy import CARD_ROOT
from gradeflow.schemas import COHORT, COHORT_RUN, STUDENT_KEY
from gradeflow.session import shared_dir
from gradeflow.sources import sinks
from gradeflow.sources.tables import path_exists


@dataclass
class GradingOutputs:
    sheet: DataFrame
    counts: DataFrame
    toppers: DataFrame
    history: DataFrame


def grade_and_report(
    spark: SparkSession,
    marks: DataFrame,
    subjects: DataFrame,
    report_root: str,
    history_path: str,
    runs: DataFrame | None = None,
) -> GradingOutputs:
    """Grade every cohort run in ``marks`` and write its reports and history.

    Writes, partitioned by cohort and run: the result sheet, the subject result
    counts and the top-3 toppers under ``report_root``; appends the SGPA rows
    to ``history_path`` partitioned by run. Rerunning a run replaces exactly
    its partitions. ``runs`` names the cohort runs that the marks stand for, so
    that a run whose marks are all gone loses its reports; without it only runs
    with marks are replaced. The sheet is written first and the toppers and history are
    read from it, so the grading plan runs once. The other three tables do not
    need each other and are written at the same time.
    """
    sheet = grading.grade_cohorts(marks, subjects, with_subjects=True)
    root = report_root.rstrip("/")
    sinks.publish(sheet, f"{root}/result_sheet", COHORT_RUN, runs)
    written = sinks.read_cohort_table(spark, f"{root}/result_sheet", sheet.schema)
    counts = reports.subject_distribution(marks)
    top = grading.toppers(written).select(*STUDENT_KEY, "sgpa", "rank")
    hist = history.sgpa_history_rows(written)
    tables = [
        (counts, f"{root}/result_counts", COHORT_RUN, runs),
        (top, f"{root}/toppers", COHORT_RUN, runs),
        (hist, history_path, ["run_id"], runs),
    ]
    with ThreadPoolExecutor(len(tables)) as pool:
        for write in [pool.submit(inheritable_thread_target(spark)(sinks.publish), *table) for table in tables]:
            write.result()
    return GradingOutputs(
        sheet=written,
        counts=sinks.read_cohort_table(spark, f"{root}/result_counts", counts.schema),
        toppers=sinks.read_cohort_table(spark, f"{root}/toppers", top.schema),
        history=sinks.read_cohort_table(spark, history_path, hist.schema),
    )


def write_result_sheet(spark: SparkSession, sheet: DataFrame, root: str) -> DataFrame:
    """Write the result sheet partitioned by cohort and return it as written.

    Rewriting a cohort replaces that cohort's previous sheet and leaves every
    other cohort's sheet in place.
    """
    sinks.publish(sheet, root, COHORT)
    return sinks.read_cohort_table(spark, root, sheet.schema)


def record_sgpa_runs(spark: SparkSession, gpa: DataFrame, history_path: str) -> DataFrame:
    """Append the SGPA rows of every graded run to the history, one partition per run.

    A retried run rewrites only its own partition, so recording a run twice
    leaves one copy of its rows and never touches older versions.
    """
    rows = history.sgpa_history_rows(gpa)
    sinks.append_history(rows, history_path, "run_id")
    return sinks.read_cohort_table(spark, history_path, rows.schema)


def merge_ledger(
    spark: SparkSession, ledger: DataFrame, results: DataFrame, snapshot_path: str, source_paths=()
) -> DataFrame:
    """Merge graded results into the ledger and write the merged snapshot to a new location."""
    merged = history.upsert_ledger(ledger, results).select(*history.LEDGER_COLUMNS)
    sinks.write_snapshot(merged, snapshot_path, source_paths)
    return spark.read.parquet(snapshot_path)


def refresh_ledger(ledger: DataFrame, results: DataFrame, snapshot_path: str, upto: int = 8, source_paths=()) -> None:
    """Fold graded results into the ledger, restamp CGPA and write a new snapshot."""
    merged = history.upsert_ledger(ledger, results)
    stamped = history.cumulative_gpa(merged, upto).select(*history.LEDGER_COLUMNS)
    sinks.write_snapshot(stamped, snapshot_path, source_paths)


def import_result_sheets(
    spark: SparkSession, ledger: DataFrame, report_root: str, snapshot_path: str, source_paths=()
) -> DataFrame:
    """Merge every written result sheet into the ledger and stamp the average after each semester.

    The merged ledger is written to a new location and returned as written.
    Importing the same sheets into it again changes nothing.
    """
    merged = history.upsert_ledger(ledger, sinks.read_report_results(spark, report_root))
    sinks.write_snapshot(history.running_cgpa(merged).select(*history.LEDGER_COLUMNS), snapshot_path, source_paths)
    return spark.read.parquet(snapshot_path)


def correct_marks(marks: DataFrame, edits: DataFrame, orphan_report_path: str) -> DataFrame:
    """Marks with hand edits applied; edits that name no mark are written to a report."""
    mark_ops.orphan_edits(marks, edits).write.mode("errorifexists").parquet(orphan_report_path)
    return mark_ops.apply_corrections(marks, edits)


def extract_card_marks(cards: DataFrame, quarantine_path: str, strict: bool = True) -> DataFrame:
    """Printed marks rows of every card; rejected lines go to a quarantine table.

    The quarantine is partitioned by upload run and keeps each line's card
    path and line number, so a re-extracted run replaces its own lines only.
    """
    sinks.append_history(card_ops.rejected_lines(cards), quarantine_path, covers=cards)
    return card_ops.card_marks(cards, strict=strict)


def validate_terms(terms: DataFrame, quarantine_path: str) -> DataFrame:
    """Check the labelled terms, quarantine invalid rows and count the valid ones.

    Fails when no valid row remains or one of the two labels is absent, since
    no classifier can be trained then. Invalid rows are written with their
    reason.
    """
    diff.check_terms(terms)
    diff.invalid_terms(terms).write.mode("errorifexists").parquet(quarantine_path)
    return diff.clean_terms(terms)


def save_difficulty_model(spark: SparkSession, model: diff.DifficultyModel, terms: DataFrame, root: str) -> DataFrame:
    """Save the fitted pipeline and its vocabulary with each token's label.

    The pipeline (tokenizer, vocabulary, SVM) goes to ``root/pipeline`` for
    reuse by later scoring runs; the vocabulary table to ``root/vocabulary``.
    """
    base = root.rstrip("/")
    model.save(f"{base}/pipeline")
    diff.vocabulary_predictions(model, terms).write.mode("errorifexists").parquet(f"{base}/vocabulary")
    return spark.read.parquet(f"{base}/vocabulary")


def append_difficulty_summary(spark: SparkSession, summary: DataFrame, history_path: str, run_id: int) -> DataFrame:
    """Append one analysis run's per-syllabus, per-semester summaries to the history."""
    versioned = summary.withColumn("run_id", F.lit(run_id).cast("long"))
    sinks.append_history(versioned, history_path, "run_id")
    return sinks.read_cohort_table(spark, history_path, versioned.schema).filter(F.col("run_id") == run_id)


def admit_and_log(manifest: DataFrame, log_path: str, admitted_path: str) -> DataFrame:
    """Judge the manifest, log every batch's decisions and file accepted rows.

    The log is partitioned by run (one partition per upload batch); accepted
    files are recorded, from the written log, under their cohort and run, so a
    later manifest leaves the cohort's earlier admissions in place. Returns the
    log as written.
    """
    judged = uploads.admit_uploads(manifest)
    sinks.append_history(judged, log_path, "run_id")
    logged = sinks.read_cohort_table(judged.sparkSession, log_path, judged.schema)
    runs = manifest.select(F.col("run_id").alias("judged_run")).distinct()
    accepted = logged.join(runs, F.col("run_id").eqNullSafe(F.col("judged_run")), "left_semi").filter(F.col("accepted"))
    sinks.publish(accepted, admitted_path, COHORT_RUN, manifest)
    return logged


def grade_uploads(manifest: DataFrame, cards: DataFrame, subjects: DataFrame, root: str) -> DataFrame:
    """From the upload manifest to grades: every cohort folder as it now stands.

    The manifest decides which stored card versions are read: those of accepted
    files that no newer file of the same name has replaced. Their marks are
    graded over all runs of a folder. Writes under ``root``: ``results`` per
    cohort folder, replacing the folder's previous sheet; ``quarantine``, card
    lines that do not parse, and ``without_marks``, admitted files that gave no
    marks, both per run. Returns the results as written.
    """
    spark, base, file = cards.sparkSession, root.rstrip("/"), ["path", "run_id", "uploaded_at"]
    shared_dir(spark)
    admitted = uploads.admit_uploads(manifest).filter("accepted").withColumn("path", F.concat(F.lit(CARD_ROOT), "target_path"))
    current = cards.join(admitted.select(*file), file, "left_semi")
    # Each card is extracted once; its rows are read for the grades and to find files without any.
    marks = card_ops.card_marks(current, strict=True).withColumn("id", F.lit(None).cast("long")).checkpoint()
    sinks.append_history(card_ops.rejected_lines(current), f"{base}/quarantine", covers=manifest)
    silent = admitted.select("upload_id", *file).join(marks.select(*file), file, "left_anti")
    sinks.append_history(silent, f"{base}/without_marks", covers=manifest)
    graded = grading.grade_folders(marks, subjects)
    sinks.publish(graded, f"{base}/results", COHORT, covers=manifest)
    return sinks.read_cohort_table(spark, f"{base}/results", graded.schema)


def backfill_difficulty(
    syllabi: DataFrame, runs: DataFrame, weights_path: str, history_path: str, run_id: int
) -> DataFrame:
    """Analyse every syllabus semester that has no saved analysis, with a saved model.

    ``weights_path`` holds a model saved as ``difficulty.WordWeights``; nothing is
    trained. Only syllabi with pending semesters are parsed. The new analyses
    are appended to the difficulty history under ``run_id`` and returned as
    written.
    """
    spark, pair = syllabi.sparkSession, ["syllabus_id", "semester"]
    shared_dir(spark)
    pending = diff.pending_analyses(syllabi, runs).checkpoint()
    waiting = syllabi.join(pending, "syllabus_id", "left_semi")
    subjects = syllabus.syllabus_subjects(waiting).join(pending, pair, "left_semi")
    ranked = diff.rank_difficulty(diff.score_difficulty(subjects, diff.WordWeights.load(spark, weights_path)))
    summary = diff.difficulty_summary(ranked, waiting).join(pending, pair, "left_semi")
    return append_difficulty_summary(spark, summary, history_path, run_id)


def export_workbooks(marks: DataFrame, subjects: DataFrame, root: str) -> DataFrame:
    """Write every cohort run's workbook as flat files and return its cells.

    ``root/cells`` holds the sheets as rows, ``root/files`` one CSV file per sheet
    (more for very long ones, each with the header), both per cohort run. A
    rerun replaces the run's workbook.
    """
    spark, base = marks.sparkSession, root.rstrip("/")
    shared_dir(spark)
    sheet = grading.grade_cohorts(marks, subjects, with_subjects=True)
    cells = workbooks.workbook_cells(sheet, reports.subject_distribution(marks))
    sinks.publish(cells, f"{base}/cells", COHORT_RUN)
    written = sinks.read_cohort_table(spark, f"{base}/cells", cells.schema)
    sinks.publish(workbooks.sheet_files(written), f"{base}/files", [*COHORT_RUN, "sheet", "part"], fmt="text")
    return written


def refresh_head_counts(marks: DataFrame, sketches_path: str) -> DataFrame:
    """Approximate head counts of all runs, reading the marks of new runs only.

    ``sketches_path`` keeps one student sketch per department, scheme and run.
    Runs that have none yet are sketched and added; the counts come from merging
    all sketches. A run graded again is dropped from the table by publishing it
    anew.
    """
    spark = marks.sparkSession
    runs = marks.select("run_id").distinct()
    if path_exists(spark, sketches_path):
        runs = runs.join(sinks.live_partitions(spark, sketches_path), "run_id", "left_anti")
    first, last = runs.agg(F.min("run_id"), F.max("run_id")).first()
    # The range reaches the scan, which skips files and row groups of older runs.
    new = marks.filter(F.col("run_id").between(first, last)).join(runs, "run_id", "left_semi")
    sketches = reports.student_sketches(new)
    if first is not None or not path_exists(spark, sketches_path):
        sinks.append_history(sketches, sketches_path)
    return reports.approx_distinct_students(sinks.read_cohort_table(spark, sketches_path, sketches.schema))


def write_deduplicated_marks(marks: DataFrame, path: str) -> None:
    """Write one copy of every stored row (the lowest id of each copy group)."""
    deduped = mark_ops.dedupe_marks(marks).drop("copies")
    sinks.write_snapshot(deduped.select(*marks.columns), path)


def extend_catalogue(subjects: DataFrame, marks: DataFrame, path: str) -> DataFrame:
    """Write the catalogue with new codes added; return cohort runs to regrade."""
    extended = mark_ops.register_subjects(subjects, marks)
    sinks.write_snapshot(extended, path)
    new_codes = extended.join(subjects.select("id"), "id", "left_anti").select(
        F.col("subject_code").alias("code_key")
    )
    keyed = marks.withColumn("code_key", norm_code(F.col("subject_code")))
    return keyed.join(new_codes, "code_key", "left_semi").select(*COHORT_RUN).distinct()


def fill_missing_credits(marks: DataFrame, subjects: DataFrame, syllabi: DataFrame, root: str) -> DataFrame:
    """Fill in catalogue credits from the syllabi, regrade, and return the students this changes.

    Writes under ``root``: ``catalogue``, the filled catalogue as a new version;
    ``without_credits``, the codes that still lack credits; ``changes``, the
    returned rows; ``result_sheet``, the new sheets of the changed cohort runs,
    replacing the runs' former ones. Run again with the filled catalogue it
    returns no rows.
    """
    spark, base = marks.sparkSession, root.rstrip("/")
    shared_dir(spark)
    lacking = credit_ops.lacking_codes(marks, subjects).join(credit_ops.printed_credits(syllabi), "code_key", "left").checkpoint()
    found = lacking.filter("printed is not null")
    sinks.write_snapshot(credit_ops.fill_catalogue(subjects, marks, found), f"{base}/catalogue")
    sinks.write_snapshot(lacking.filter("coalesce(printed, 0) = 0").select("code_key"), f"{base}/without_credits")
    sinks.write_snapshot(credit_ops.credit_changes(marks, subjects, found), f"{base}/changes")
    changes = spark.read.parquet(f"{base}/changes")
    runs = changes.select(*COHORT_RUN).distinct()
    stale = grading.null_safe_join(marks, runs, COHORT_RUN, "left_semi")
    sheet = grading.grade_cohorts(stale, spark.read.parquet(f"{base}/catalogue"), with_subjects=True)
    sinks.publish(sheet, f"{base}/result_sheet", COHORT_RUN, runs)
    return changes


def forecast_averages(history_rows: DataFrame, root: str) -> DataFrame:
    """Write the forecast of semester averages, and its errors beside those of the previous average."""
    spark, base = history_rows.sparkSession, root.rstrip("/")
    sinks.write_snapshot(planning.forecast_sgpa(history_rows), f"{base}/forecast")
    forecast = spark.read.parquet(f"{base}/forecast")
    sinks.write_snapshot(planning.forecast_errors(forecast), f"{base}/errors")
    return forecast


def correct_and_regrade(marks: DataFrame, edits: DataFrame, subjects: DataFrame, corrected_path: str) -> DataFrame:
    """Write the corrected marks as a new version and regrade from it."""
    corrected = mark_ops.apply_corrections(marks, edits)
    sinks.write_snapshot(corrected, corrected_path)
    written = corrected.sparkSession.read.parquet(corrected_path)
    return grading.grade_cohorts(written, subjects)


def ingest_card_files(cards: DataFrame, subjects: DataFrame, marks_path: str, quarantine_path: str) -> DataFrame:
    """Cards to repaired marks rows and quarantined lines, per upload run; returns the written rows."""
    rows = card_ops.ingest_cards(cards, subjects)
    sinks.append_history(rows, marks_path, covers=cards)
    sinks.append_history(card_ops.rejected_lines(cards), quarantine_path, covers=cards)
    return sinks.read_cohort_table(cards.sparkSession, marks_path, rows.schema)


@dataclass
class DifficultyOutputs:
    ranked: DataFrame
    summary: DataFrame
    accuracy: float
    model_path: str


def run_syllabus_difficulty(
    terms: DataFrame,
    syllabi: DataFrame,
    model_path: str,
    history_path: str,
    run_id: int,
    model: diff.DifficultyModel | None = None,
) -> DifficultyOutputs:
    """Train, save and evaluate the classifier, then rank every syllabus.

    Validates the labelled terms, saves the fitted pipeline to ``model_path``,
    writes its hold-out accuracy to ``<model_path>_evaluation`` and appends one summary per syllabus and
    semester to the difficulty history under ``run_id``. A model already
    fitted on the same terms may be passed to skip the training.
    """
    diff.check_terms(terms)
    if model is None:
        model = diff.train_difficulty_model(terms)
    model.save(model_path)
    evaluation = diff.evaluate_model(model)
    sinks.write_snapshot(evaluation, f"{model_path}_evaluation")
    accuracy = terms.sparkSession.read.parquet(f"{model_path}_evaluation").first()["accuracy"]
    scored = diff.score_difficulty(syllabus.syllabus_subjects(syllabi), model)
    # Read by the summary and by the caller: stored once, without the section texts.
    ranked = diff.rank_difficulty(scored.drop("section")).checkpoint()
    summary = diff.difficulty_summary(ranked, syllabi).withColumn("run_id", F.lit(run_id).cast("long"))
    sinks.append_history(summary, history_path, "run_id")
    return DifficultyOutputs(ranked=ranked, summary=summary, accuracy=accuracy, model_path=model_path)
