"""Named queries over a folder of stored tables.

Each function takes ``(spark, root)``, where ``root`` is a folder holding the
tables as ``<name>.parquet``, and returns a DataFrame with the documented
columns. The functions wire tables into operators and select the output
columns; the work itself lives in ``gradeflow.operators``.

Queries that stand for a whole job (grading, history, corrections, uploads,
the difficulty analysis) also carry out the job's writes, through
``gradeflow.plans.jobs``: every call writes into a fresh folder under the
session's shared folder (``spark.checkpoint.dir``) and returns what it wrote,
read back, so the result is computed once and its lineage is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.operators import cards as card_ops
from gradeflow.operators import difficulty as diff
from gradeflow.operators import grading, history, marks as mark_ops, official, planning, reconcile, reports, syllabus, uploads
from gradeflow.plans import jobs
from gradeflow.schemas import COHORT, COHORT_RUN, STUDENT_KEY
from gradeflow.session import new_shared_path, shared_dir
from gradeflow.sources import sinks
from gradeflow.sources.tables import read_table, stream_table, table_path
from gradeflow.streaming import monitors

GPA_COLUMNS = (*STUDENT_KEY, "total_credits", "credit_points", "total_marks", "has_fail", "sgpa")
GRADE_COLUMNS = (*GPA_COLUMNS, "total_cgp", "percentage", "class", "rank")
CARD_ROW_COLUMNS = (
    "path",
    "run_id",
    "uploaded_at",
    "row_pos",
    "usn",
    "student_name",
    "semester",
    "subject_code",
    "subject_name",
    "internal_marks",
    "external_marks",
    "total_marks",
    "result",
    "announced_date",
)
LEDGER_COLUMNS = history.LEDGER_COLUMNS
COUNT_COLUMNS = (*COHORT_RUN, "subject_code", "n_total", "n_fcd", "n_fc", "n_sc", "n_fail", "n_withheld")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _graded(spark, root, with_subjects=False) -> DataFrame:
    return grading.grade_cohorts(_t(spark, root, "marks"), _t(spark, root, "subjects"), with_subjects=with_subjects)


def _gpa(spark, root) -> DataFrame:
    return grading.semester_gpa(grading.grade_marks(_t(spark, root, "marks"), _t(spark, root, "subjects")))


def _totals(spark, root) -> DataFrame:
    """Semester totals of every student, stored once: ranks and counts read them again."""
    shared_dir(spark)
    return _gpa(spark, root).checkpoint()


def _out(spark, name: str) -> str:
    """A fresh output folder for one run of a job."""
    return new_shared_path(spark, name)


# ------------------------------------------------------------------ cards


def card_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded ``.pdf`` card path once, with cohort, usn and newest upload."""
    return card_ops.card_catalog(_t(spark, root, "cards")).select(
        "path", "department", "scheme", "cohort_semester", "usn", "versions", "latest_upload", "latest_run_id"
    )


def card_headers(spark: SparkSession, root: str) -> DataFrame:
    """Seat number, name and semester from the header of every readable card."""
    return card_ops.card_headers(_t(spark, root, "cards")).select(
        "path", "run_id", "uploaded_at", "usn", "student_name", "semester"
    )


def card_marks(spark: SparkSession, root: str) -> DataFrame:
    """Printed marks rows of every card; malformed lines are quarantined with their card path."""
    extracted = jobs.extract_card_marks(_t(spark, root, "cards"), _out(spark, "card_line_quarantine"), strict=True)
    return extracted.select(*CARD_ROW_COLUMNS)


def card_marks_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Printed marks rows under the original permissive line rule."""
    return card_ops.card_marks(_t(spark, root, "cards"), strict=False).select(*CARD_ROW_COLUMNS)


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per upload batch: files, unreadable, empty, rows extracted, lines rejected."""
    return card_ops.ingest_audit(_t(spark, root, "cards")).select(
        *COHORT_RUN, "n_files", "n_unreadable", "n_empty", "n_rows", "n_rejected"
    )


def ingest_cards(spark: SparkSession, root: str) -> DataFrame:
    """Readable cards as typed, repaired and credited marks rows.

    The rows are written per upload run, and the lines that do not parse are
    quarantined beside them; the rows are returned as written.
    """
    out = _out(spark, "ingested_cards")
    written = jobs.ingest_card_files(
        _t(spark, root, "cards"), _t(spark, root, "subjects"), f"{out}/marks", f"{out}/quarantine"
    )
    return written.select(
        *COHORT_RUN,
        "path",
        "uploaded_at",
        "row_pos",
        "usn",
        "student_name",
        "semester",
        "subject_code",
        "subject_name",
        "internal_marks",
        "external_marks",
        "total_marks",
        "result",
        "announced_date",
        "credits",
    )


def rejected_card_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined card lines: look like subject lines but do not parse."""
    return card_ops.rejected_lines(_t(spark, root, "cards")).select("path", "run_id", "uploaded_at", "line_no", "line")


def admit_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each submitted file; log every batch and file the accepted ones."""
    out = _out(spark, "uploads")
    logged = jobs.admit_and_log(_t(spark, root, "uploads"), f"{out}/log", f"{out}/admitted")
    return logged.select(
        "upload_id", "run_id", "file_name", "target_path", "accepted", "reject_reason"
    )


def grade_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Grades of every cohort folder from its admitted files, over all runs.

    Runs the whole job from the upload manifest: card lines that do not parse
    are quarantined, admitted files without marks listed, and a folder's
    previous result sheet is replaced.
    """
    graded = jobs.grade_uploads(_t(spark, root, "uploads"), _t(spark, root, "cards"), _t(spark, root, "subjects"), _out(spark, "upload_grading"))
    return graded.select(
        *COHORT, "semester", "usn", "student_name", "n_cards", "total_credits", "credit_points", "total_marks",
        "has_fail", "sgpa", "percentage", "class", "rank",
    )


def upload_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files submitted per UTC day and cohort, counted by the streaming monitor.

    The uploads table is read as a stream and drained (available-now
    trigger); the counts table the monitor maintains is returned. Its
    checkpoint lets a restarted monitor resume without counting a file twice.
    """
    out = _out(spark, "upload_monitor")
    manifest = stream_table(spark, root, "uploads")
    monitors.monitor_uploads(manifest, f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    counts_schema = uploads.upload_window_counts(_t(spark, root, "uploads")).schema
    return monitors.read_counts(spark, f"{out}/counts", counts_schema).select(
        "window_start", "department", "scheme", "cohort_semester", "n_files", "n_pdf"
    )


# ------------------------------------------------------------------ marks


def clean_subject_names(spark: SparkSession, root: str) -> DataFrame:
    """Stored subject names as plain ASCII of at most 100 characters."""
    return mark_ops.clean_subject_names(_t(spark, root, "marks")).select("id", "subject_name", "clean_name")


def repair_marks(spark: SparkSession, root: str) -> DataFrame:
    """Stored marks with gaps filled as grading expects."""
    return mark_ops.repair_marks(_t(spark, root, "marks")).select(
        "id", "internal_marks", "external_marks", "total_marks", "result"
    )


def register_subjects(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue plus a new row for every unknown marks code.

    Writes the extended catalogue and, beside it, the cohort runs whose marks
    use a new code and so need regrading.
    """
    out = _out(spark, "catalogue")
    to_regrade = jobs.extend_catalogue(_t(spark, root, "subjects"), _t(spark, root, "marks"), f"{out}/subjects")
    to_regrade.write.parquet(f"{out}/regrade_needed")
    return spark.read.parquet(f"{out}/subjects").select(
        "id", "subject_code", "subject_name", "credits", "year", "semester"
    )


def latest_marks(spark: SparkSession, root: str) -> DataFrame:
    """Current marks: the newest run's row per student, semester and subject."""
    return mark_ops.latest_marks(_t(spark, root, "marks"))


def dedupe_marks(spark: SparkSession, root: str) -> DataFrame:
    """Lowest id and copy count of every group of stored copies.

    Writes the de-duplicated marks table (one row per copy group, with its
    copy count) and returns the kept ids from it.
    """
    path = _out(spark, "marks_deduplicated")
    mark_ops.dedupe_marks(_t(spark, root, "marks")).write.parquet(path)
    return spark.read.parquet(path).select("id", "copies")


def attach_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credits of every marks row's subject, 0 when unknown."""
    return mark_ops.attach_credits(_t(spark, root, "marks"), _t(spark, root, "subjects")).select(
        "id", "subject_code", "credits"
    )


def unknown_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Marks codes with no catalogue row, with how widely they occur."""
    return mark_ops.unknown_subjects(_t(spark, root, "marks"), _t(spark, root, "subjects")).select(
        "subject_code", "n_rows", "n_students", "first_seen"
    )


def apply_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Stored marks with the latest hand edit of each row applied; orphan edits are reported."""
    corrected = jobs.correct_marks(
        _t(spark, root, "marks"), _t(spark, root, "mark_edits"), _out(spark, "orphan_edits")
    )
    return corrected.select("id", "internal_marks", "external_marks", "total_marks", "result", "edited", "edit_seq")


def orphan_edits(spark: SparkSession, root: str) -> DataFrame:
    """Hand edits that name no stored marks row."""
    return mark_ops.orphan_edits(_t(spark, root, "marks"), _t(spark, root, "mark_edits"))


# ------------------------------------------------------------------ grading


def grade_marks(spark: SparkSession, root: str) -> DataFrame:
    """Grade point and credit points of every repaired marks row."""
    return grading.grade_marks(_t(spark, root, "marks"), _t(spark, root, "subjects")).select(
        "id", "total_marks", "credits", "grade_point", "credit_points"
    )


def classify_subject(spark: SparkSession, root: str) -> DataFrame:
    """Per-subject class of every repaired marks row."""
    return grading.classify_subject(mark_ops.repair_marks(_t(spark, root, "marks"))).select(
        "id", "total_marks", "subject_class"
    )


def semester_gpa(spark: SparkSession, root: str) -> DataFrame:
    """Semester grade point average of every student in every cohort run."""
    return _gpa(spark, root).select(*GPA_COLUMNS)


def classify_student(spark: SparkSession, root: str) -> DataFrame:
    """Overall class, percentage and reported total points per student."""
    return grading.classify_student(_gpa(spark, root)).select(
        *STUDENT_KEY, "sgpa", "percentage", "total_cgp", "class"
    )


def rank_students(spark: SparkSession, root: str) -> DataFrame:
    """Dense SGPA rank of every student within the cohort run."""
    return grading.rank_students(_totals(spark, root)).select(*STUDENT_KEY, "sgpa", "rank")


def toppers(spark: SparkSession, root: str) -> DataFrame:
    """Top three ranks of every cohort run, ties included, ordered by rank then name."""
    ranked = grading.rank_students(_totals(spark, root))
    return (
        grading.toppers(ranked)
        .select(*STUDENT_KEY, "sgpa", "rank")
        .orderBy(*COHORT_RUN, "rank", "student_name", "usn", "semester")
    )


def failed_students(spark: SparkSession, root: str) -> DataFrame:
    """Students classed Fail, with the number failed in their cohort run."""
    return grading.failed_students(grading.classify_student(_totals(spark, root))).select(
        *STUDENT_KEY, "sgpa", "n_failed_in_run"
    )


def grade_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Per student of every cohort run: credits, points, SGPA, class and rank.

    Runs the grading job: writes the result sheet, subject result counts and
    toppers per cohort run and appends the SGPA history, then returns the
    graded students from the written sheet.
    """
    out = _out(spark, "grading")
    written = jobs.grade_and_report(
        spark, _t(spark, root, "marks"), _t(spark, root, "subjects"), f"{out}/reports", f"{out}/sgpa_history"
    )
    return written.sheet.select(*GRADE_COLUMNS)


def result_sheet(spark: SparkSession, root: str) -> DataFrame:
    """One result-sheet row per student: subjects in card order, totals, class, rank.

    The sheet is written partitioned by cohort, replacing a cohort's previous
    sheet, and returned as written.
    """
    written = jobs.write_result_sheet(spark, _graded(spark, root, with_subjects=True), _out(spark, "result_sheet"))
    return written.select(
        *STUDENT_KEY,
        "subjects",
        "total_cgp",
        "total_credits",
        "sgpa",
        "total_marks",
        "percentage",
        "class",
        "rank",
    )


def regrade_after_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Grades recomputed from stored marks with hand corrections applied.

    The corrected marks are written as a new version of the table first and
    graded from there.
    """
    regraded = jobs.correct_and_regrade(
        _t(spark, root, "marks"), _t(spark, root, "mark_edits"), _t(spark, root, "subjects"), _out(spark, "marks_corrected")
    )
    return regraded.select(*GRADE_COLUMNS)


def cohort_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort run's workbook as flat sheets: results, counts per subject and toppers.

    The sheets are also written as CSV files that a spreadsheet can open.
    """
    cells = jobs.export_workbooks(_t(spark, root, "marks"), _t(spark, root, "subjects"), _out(spark, "workbooks"))
    return cells.select(*COHORT_RUN, "sheet", "is_header", "cells")


# ------------------------------------------------------------------ official results


def _official(spark, root) -> DataFrame:
    return official.official_results(*(_t(spark, root, name) for name in ("marks", "mark_edits", "subjects")))


def official_results(spark: SparkSession, root: str) -> DataFrame:
    """Official result of every student and semester, over all runs, with hand corrections."""
    return _official(spark, root).select(
        "usn", "semester", "department", "scheme", "student_name", "n_subjects", "total_credits", "credit_points", "has_fail", "sgpa", "class", "rank"
    )


def audit_grades(spark: SparkSession, root: str) -> DataFrame:
    """Averages in the ledger and the history beside the official ones, with a status."""
    return official.audit_grades(_official(spark, root), _t(spark, root, "ledger"), _t(spark, root, "sgpa_history"))


def transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Transcript of every student: each subject at its latest attempt, credits and overall average."""
    return official.transcripts(_t(spark, root, "marks"), _t(spark, root, "subjects"))


def fill_missing_credits(spark: SparkSession, root: str) -> DataFrame:
    """Students whose average changes once missing credits are taken from the syllabi.

    Writes the filled catalogue, the codes still without credits and the new
    result sheets.
    """
    tables = (_t(spark, root, name) for name in ("marks", "subjects", "syllabi"))
    return jobs.fill_missing_credits(*tables, _out(spark, "filled_credits"))


# ------------------------------------------------------------------ planning


def failure_chains(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of subjects with the rate of later failures after an earlier fail and pass."""
    return planning.failure_chains(_t(spark, root, "marks"))


def resit_timetable(spark: SparkSession, root: str) -> DataFrame:
    """Exam slot of every subject with open failures; no student has two exams at once."""
    return planning.resit_timetable(_t(spark, root, "marks"))


def forecast_sgpa(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of each student's next semester average; its errors are reported beside it."""
    return jobs.forecast_averages(_t(spark, root, "sgpa_history"), _out(spark, "sgpa_forecast"))


# ------------------------------------------------------------------ reports


def subject_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Result-count sheet: rows per class for each subject of each cohort run."""
    return reports.subject_distribution(_t(spark, root, "marks")).select(*COUNT_COLUMNS)


def subject_distribution_withheld(spark: SparkSession, root: str) -> DataFrame:
    """Result-count sheet with withheld rows counted apart."""
    return reports.subject_distribution(_t(spark, root, "marks"), withheld_bucket=True).select(*COUNT_COLUMNS)


def subject_toppers(spark: SparkSession, root: str) -> DataFrame:
    """Rows with the top three totals of each subject and cohort run, ties included."""
    return reports.subject_toppers(_t(spark, root, "marks")).select(
        "id", *COHORT_RUN, "subject_code", "usn", "student_name", "total_marks", "rank"
    )


def subject_trends(spark: SparkSession, root: str) -> DataFrame:
    """Mean total and pass rate per subject and scheme, and change from the previous scheme."""
    return reports.subject_trends(_t(spark, root, "marks"))


def cohort_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard line per cohort run."""
    return reports.cohort_summary(grading.classify_student(_gpa(spark, root))).select(
        *COHORT_RUN, "n_students", "mean_sgpa", "n_fcd", "n_fc", "n_sc", "n_fail", "pass_rate", "top_sgpa"
    )


def department_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    """Pass rate per cohort over its newest run."""
    return reports.department_pass_rates(grading.classify_student(_gpa(spark, root)))


def pending_backlogs(spark: SparkSession, root: str) -> DataFrame:
    """Failed subjects not yet cleared, judged by the latest attempt."""
    return reports.pending_backlogs(_t(spark, root, "marks"))


def subject_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    """Per subject: students who never failed it, cleared it or still have it open."""
    return reports.subject_bottlenecks(_t(spark, root, "marks"))


def batch_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per admitted batch and semester: students enrolled, seen, never failed and without open backlogs."""
    return reports.batch_progress(_t(spark, root, "roster"), _t(spark, root, "marks"))


def difficulty_vs_results(spark: SparkSession, root: str) -> DataFrame:
    """Saved difficulty rankings compared with the marks that students got."""
    return reports.difficulty_vs_results(_t(spark, root, "difficulty_runs"), _t(spark, root, "marks")).select(
        "syllabus_id", "semester", "subject_code", "predicted_rank", "n_rows", "mean_total", "fail_rate", "actual_rank", "rank_gap"
    )


def revaluation_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each new run of a cohort changed for its students, and failures cleared."""
    return reports.revaluation_changes(_t(spark, root, "marks"))


def student_backlog_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per student: pending backlogs, the credits they carry and the oldest one."""
    return reports.student_backlog_summary(_t(spark, root, "marks"), _t(spark, root, "subjects")).select(
        "usn", "n_backlogs", "backlog_credits", "failed_attempts", "oldest_last_date", "codes"
    )


def subject_pass_history(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort subject's pass rate in its first and newest run, and the change."""
    return reports.subject_pass_history(_t(spark, root, "marks"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded more than 60 days after announcement, per cohort run."""
    return reports.late_arrivals(_t(spark, root, "marks")).select(
        *COHORT_RUN, "n_rows", "n_undated", "n_late", "max_delay_days"
    )


def approx_distinct_students(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct students per department and scheme (exact when small).

    Student sketches are stored per run and merged into the counts.
    """
    return jobs.refresh_head_counts(_t(spark, root, "marks"), _out(spark, "student_sketches"))


def approx_median_totals(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of repaired totals per subject."""
    return reports.approx_median_totals(_t(spark, root, "marks"))


# ------------------------------------------------------------------ history


def record_sgpa_run(spark: SparkSession, root: str) -> DataFrame:
    """SGPA history rows of every graded run, appended to a history partitioned by run."""
    written = jobs.record_sgpa_runs(spark, _gpa(spark, root), _out(spark, "sgpa_history"))
    return written.select(*history.SGPA_HISTORY_COLUMNS)


def upsert_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with every graded result merged in, written as a new snapshot."""
    return jobs.merge_ledger(
        spark,
        _t(spark, root, "ledger"),
        _gpa(spark, root),
        _out(spark, "ledger"),
        source_paths=[table_path(root, "ledger")],
    ).select(*LEDGER_COLUMNS)


def import_result_sheets(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after importing every written result sheet, with the average after each semester.

    Writes the graded sheets per cohort run, reads them back by column name
    and merges them into a new ledger snapshot.
    """
    out = _out(spark, "sheet_import")
    sinks.write_partitioned(_graded(spark, root), f"{out}/reports/result_sheet", list(COHORT_RUN))
    return jobs.import_result_sheets(
        spark, _t(spark, root, "ledger"), f"{out}/reports", f"{out}/ledger", source_paths=[table_path(root, "ledger")]
    ).select(*LEDGER_COLUMNS)


def cumulative_gpa(spark: SparkSession, root: str) -> DataFrame:
    """CGPA up to semester 6 stamped on every ledger row it covers."""
    return history.cumulative_gpa(_t(spark, root, "ledger"), upto=6).select("usn", "semester", "cgpa")


def cgpa_report(spark: SparkSession, root: str) -> DataFrame:
    """Student x semester SGPA report for semesters 1-6 with CGPA."""
    return history.cgpa_report(_t(spark, root, "ledger"), upto=6)


def cgpa_history(spark: SparkSession, root: str) -> DataFrame:
    """Ledger snapshot after merging graded results and restamping CGPA up to 8.

    The snapshot is written to a new location, never over the ledger it was
    computed from, and returned as written.
    """
    path = _out(spark, "ledger")
    jobs.refresh_ledger(
        _t(spark, root, "ledger"), _gpa(spark, root), path, upto=8, source_paths=[table_path(root, "ledger")]
    )
    return spark.read.parquet(path).select(*LEDGER_COLUMNS)


def latest_sgpa(spark: SparkSession, root: str) -> DataFrame:
    """Newest recorded SGPA per student and semester."""
    return history.latest_sgpa(_t(spark, root, "sgpa_history"))


def student_history(spark: SparkSession, root: str) -> DataFrame:
    """SGPA history of every enrolled student with one display name, in order."""
    return history.student_history(_t(spark, root, "sgpa_history"), _t(spark, root, "roster")).orderBy(
        "usn", "semester"
    )


def sgpa_trend(spark: SparkSession, root: str) -> DataFrame:
    """Change of each student's newest SGPA from the previous semester."""
    return history.sgpa_trend(_t(spark, root, "sgpa_history"))


# ------------------------------------------------------------------ roster


def name_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Result names that differ from the roster name of the same seat number."""
    return reconcile.name_mismatches(_t(spark, root, "marks"), _t(spark, root, "roster"))


def unregistered_students(spark: SparkSession, root: str) -> DataFrame:
    """Students with results whose seat number is not on the roster."""
    return reconcile.unregistered_students(_t(spark, root, "marks"), _t(spark, root, "roster")).select(
        "usn", "student_name", "n_rows"
    )


def missing_results(spark: SparkSession, root: str) -> DataFrame:
    """Roster students with no result in groups that produced results."""
    return reconcile.missing_results(_t(spark, root, "marks"), _t(spark, root, "roster")).select(
        "usn", "student_name", "department", "scheme"
    )


def reconcile_roster(spark: SparkSession, root: str) -> DataFrame:
    """All roster findings in one report."""
    return reconcile.reconcile_roster(_t(spark, root, "marks"), _t(spark, root, "roster"))


def headcount_check(spark: SparkSession, root: str) -> DataFrame:
    """Distinct students with marks against roster rows per department and scheme."""
    return reconcile.headcount_check(_t(spark, root, "marks"), _t(spark, root, "roster")).select(
        "department", "scheme", "n_extracted", "n_roster", "difference"
    )


# ------------------------------------------------------------------ syllabus


def syllabus_sections(spark: SparkSession, root: str) -> DataFrame:
    """One section per subject-code mention of every syllabus."""
    return syllabus.syllabus_sections(_t(spark, root, "syllabi"))


def section_titles(spark: SparkSession, root: str) -> DataFrame:
    """Printed title of every subject-code mention."""
    return syllabus.section_titles(_t(spark, root, "syllabi"))


def dedupe_sections(spark: SparkSession, root: str) -> DataFrame:
    """One section per code per syllabus, titles used once."""
    syllabi = _t(spark, root, "syllabi")
    return syllabus.with_sections(syllabus.dedupe_sections(syllabus.section_titles(syllabi)), syllabi).select(
        "syllabus_id", "subject_code", "mention_pos", "title", "section"
    )


def subject_semester(spark: SparkSession, root: str) -> DataFrame:
    """Kept syllabus subjects of semesters 3-8 with their semester."""
    mentions = syllabus.section_titles(_t(spark, root, "syllabi"))
    return syllabus.subject_semester(syllabus.dedupe_sections(mentions)).select(
        "syllabus_id", "subject_code", "semester", "mention_pos", "title"
    )


def clean_terms(spark: SparkSession, root: str) -> DataFrame:
    """Valid labelled words counted per label; invalid rows are quarantined with a reason."""
    return jobs.validate_terms(_t(spark, root, "terms"), _out(spark, "terms_quarantine"))


def invalid_terms(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined labelled rows with the reason."""
    return diff.invalid_terms(_t(spark, root, "terms"))


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token vocabulary of the labelled words with document and occurrence counts."""
    return diff.term_counts(_t(spark, root, "terms"))


def _model(spark, root):
    terms = _t(spark, root, "terms")
    diff.check_terms(terms)
    return diff.train_difficulty_model(terms)


def train_difficulty_model(spark: SparkSession, root: str) -> DataFrame:
    """Label the trained classifier gives every vocabulary token.

    Saves the fitted pipeline and the vocabulary table, and returns the
    vocabulary as saved.
    """
    terms = _t(spark, root, "terms")
    saved = jobs.save_difficulty_model(spark, _model(spark, root), terms, _out(spark, "difficulty_model"))
    return saved.select("token", "predicted")


def evaluate_model(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out accuracy of the word difficulty classifier."""
    return diff.evaluate_model(_model(spark, root))


def _scored(spark, root):
    subjects = syllabus.syllabus_subjects(_t(spark, root, "syllabi"))
    return diff.score_difficulty(subjects, _model(spark, root))


def score_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Word count and difficulty score of every kept syllabus subject."""
    return _scored(spark, root).select("syllabus_id", "subject_code", "semester", "word_count", "score")


def rank_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Subjects of each syllabus semester ranked hardest first."""
    return diff.rank_difficulty(_scored(spark, root)).select(
        "syllabus_id", "semester", "subject_code", "title", "score", "rank"
    )


def _next_analysis_run(spark, root) -> int:
    """Run id for a new analysis: one past the newest stored analysis run."""
    return _t(spark, root, "difficulty_runs").agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0] + 1


def syllabus_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Difficulty job result: every kept subject with words, score and rank.

    Runs the whole job: validates the terms, saves the trained model, reports
    hold-out accuracy and appends one summary per syllabus and semester to
    the difficulty history under a new run id.
    """
    out = _out(spark, "difficulty")
    result = jobs.run_syllabus_difficulty(
        _t(spark, root, "terms"),
        _t(spark, root, "syllabi"),
        f"{out}/model",
        f"{out}/history",
        _next_analysis_run(spark, root),
    )
    return result.ranked.select("syllabus_id", "semester", "subject_code", "title", "word_count", "score", "rank")


def difficulty_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hardest, easiest and ranked list per syllabus and semester 3-8.

    The summaries are appended to the difficulty history under a new run id
    and returned as written.
    """
    ranked = diff.rank_difficulty(_scored(spark, root))
    summary = diff.difficulty_summary(ranked, _t(spark, root, "syllabi"))
    written = jobs.append_difficulty_summary(
        spark, summary, _out(spark, "difficulty_history"), _next_analysis_run(spark, root)
    )
    return written.select(*summary.columns)


def backfill_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Analyses of every syllabus semester that has none yet, scored with a saved model.

    The classifier is trained and saved as a table of word weights first. The
    analyses are scored from the loaded table and appended to the difficulty
    history.
    """
    out = _out(spark, "difficulty_backfill")
    diff.WordWeights.of(spark, _model(spark, root)).save(f"{out}/weights")
    written = jobs.backfill_difficulty(
        _t(spark, root, "syllabi"), _t(spark, root, "difficulty_runs"), f"{out}/weights", f"{out}/history", _next_analysis_run(spark, root)
    )
    return written.select(
        "syllabus_id", "semester", F.size("subjects").alias("n_subjects"), "most_code", "most_name", "least_code", "least_name", "subjects"
    )


def stored_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """The newest saved analysis per syllabus and semester."""
    return diff.stored_difficulty(_t(spark, root, "difficulty_runs"))

