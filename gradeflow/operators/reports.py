"""Report operators over marks and graded results.

Every report is a grouped aggregation, so Spark combines partial results on
the map side before the shuffle and a subject or cohort holding a large share
of all rows costs no more than its partial aggregates. Ranks use a
distinct-value table (see ``grading.dense_rank_within``) and previous-scheme
comparisons run on the already aggregated per-scheme table, which has at most
one row per scheme for each code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradeflow import policy
from gradeflow.functions import is_fail_result, is_withheld_result, norm_code, utc_date
from gradeflow.operators.difficulty import stored_difficulty
from gradeflow.operators.grading import classify_subject, dense_rank_within
from gradeflow.operators.joins import broadcast_if_small
from gradeflow.operators.marks import catalogue_credits, repair_marks
from gradeflow.schemas import COHORT, COHORT_RUN

# Binary logarithm of the slots of a head-count sketch.
SKETCH_BITS = 14

CLASS_COUNTS = (("n_fcd", "FCD"), ("n_fc", "FC"), ("n_sc", "SC"), ("n_fail", "Fail"))


def subject_distribution(marks: DataFrame, withheld_bucket: bool = False) -> DataFrame:
    """Rows per class for each subject (code as stored) of each cohort run.

    By default withheld rows are classed on their repaired total and
    ``n_withheld`` is 0. With ``withheld_bucket`` a row whose result is ``W`` is
    counted only in ``n_withheld``.
    """
    classed = classify_subject(repair_marks(marks))
    withheld = is_withheld_result(F.col("result")) if withheld_bucket else F.lit(False)
    counts = [
        F.count_if(~withheld & (F.col("subject_class") == label)).alias(name) for name, label in CLASS_COUNTS
    ]
    return classed.groupBy(*COHORT_RUN, "subject_code").agg(
        F.count(F.lit(1)).alias("n_total"), *counts, F.count_if(withheld).alias("n_withheld")
    )


def with_ratio_labels(distribution: DataFrame) -> DataFrame:
    """Add the sheet's ``n/total`` strings for each class column."""
    names = [name for name, _ in CLASS_COUNTS] + ["n_withheld"]
    return distribution.withColumns(
        {f"{n}_label": F.concat_ws("/", F.col(n).cast("string"), F.col("n_total").cast("string")) for n in names}
    )


def subject_toppers(marks: DataFrame, k: int = policy.TOPPER_RANKS) -> DataFrame:
    """Rows ranked in the top ``k`` distinct totals of their subject and cohort run."""
    group = [*COHORT_RUN, "subject_code"]
    ranked = dense_rank_within(repair_marks(marks), group, "total_marks")
    return ranked.filter(F.col("rank") <= k)


def subject_trends(marks: DataFrame) -> DataFrame:
    """Mean total and pass rate per (normalised code, scheme), and the change
    from the previous scheme that taught the same code."""
    classed = classify_subject(repair_marks(marks)).withColumn("subject_code", norm_code(F.col("subject_code")))
    per_scheme = classed.groupBy("subject_code", "scheme").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("total_marks").alias("mean_total"),
        F.avg((F.col("subject_class") != policy.SUBJECT_FAIL).cast("double")).alias("pass_rate"),
    )
    # per_scheme has one row per scheme of a code: the window is bounded by the
    # number of schemes, not by the marks.
    prev = Window.partitionBy("subject_code", F.col("scheme").isNull()).orderBy("scheme")
    return per_scheme.withColumns(
        {
            "prev_scheme": F.lag("scheme").over(prev),
            "prev_mean": F.lag("mean_total").over(prev),
            "prev_pass": F.lag("pass_rate").over(prev),
        }
    ).select(
        "subject_code",
        "scheme",
        "n_rows",
        "mean_total",
        "pass_rate",
        F.when(F.col("scheme").isNotNull(), F.col("prev_scheme")).alias("prev_scheme"),
        F.when(F.col("scheme").isNotNull(), F.col("mean_total") - F.col("prev_mean")).alias("delta_mean"),
        F.when(F.col("scheme").isNotNull(), F.col("pass_rate") - F.col("prev_pass")).alias("delta_pass_rate"),
    )


def cohort_summary(graded: DataFrame) -> DataFrame:
    """Dashboard line per cohort run: students, mean SGPA, classes, pass rate."""
    counts = [
        F.count_if(F.col("class") == F.lit(label)).alias(name)
        for name, label in (
            ("n_fcd", policy.STUDENT_CLASS_FLOORS[0][0]),
            ("n_fc", policy.STUDENT_CLASS_FLOORS[1][0]),
            ("n_sc", policy.STUDENT_CLASS_FLOORS[2][0]),
            ("n_fail", policy.STUDENT_FAIL),
        )
    ]
    return (
        graded.groupBy(*COHORT_RUN)
        .agg(
            F.count(F.lit(1)).alias("n_students"),
            (F.sum("sgpa").cast("double") / F.count("sgpa")).alias("mean_sgpa"),
            *counts,
            F.max("sgpa").alias("top_sgpa"),
        )
        .withColumn("pass_rate", 1 - F.col("n_fail") / F.col("n_students"))
    )


def department_pass_rates(graded: DataFrame) -> DataFrame:
    """Pass rate per cohort, counting only the newest run of each cohort."""
    per_run = graded.groupBy(*COHORT_RUN).agg(
        F.count(F.lit(1)).alias("n_students"),
        F.count_if(F.col("class") != policy.STUDENT_FAIL).alias("n_passed"),
    )
    newest = per_run.groupBy(*COHORT).agg(F.max(F.struct("run_id", "n_students", "n_passed")).alias("r"))
    return newest.select(
        *COHORT,
        F.col("r.run_id").alias("run_id"),
        F.col("r.n_students").alias("n_students"),
        F.col("r.n_passed").alias("n_passed"),
        (F.col("r.n_passed") / F.col("r.n_students")).alias("pass_rate"),
    )


def subject_attempts(marks: DataFrame) -> DataFrame:
    """Attempts, failed attempts and the latest attempt per student and normalised code.

    The latest attempt has the greatest announced_date (NULL oldest), then
    run_id, then id.
    """
    fail = is_fail_result(F.col("result"))
    return marks.groupBy("usn", norm_code(F.col("subject_code")).alias("subject_code")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(fail).alias("failed_attempts"),
        F.max(F.struct("announced_date", "run_id", "id", fail.alias("failed"))).alias("last"),
    )


def batch_progress(roster: DataFrame, marks: DataFrame) -> DataFrame:
    """Per admitted batch and semester: students enrolled, seen, never failed and without open backlogs.

    A batch is a (department, scheme) of the roster. Each student's marks become
    three bitmaps with a bit per semester (of the upload folder): has rows, has a
    failure, has a subject whose latest attempt so far is a failure. The last two
    counts take only students with rows in every semester up to this one. Marks
    are shuffled once, combined per student, subject and semester beforehand.
    """
    semesters = range(1, policy.PROGRESS_SEMESTERS + 1)
    fail = is_fail_result(F.col("result"))
    attempt = F.struct("announced_date", "run_id", "id", fail.alias("failed"))
    per_semester = [F.max(F.when(F.col("cohort_semester") == s, attempt)).alias(f"last_{s}") for s in semesters]
    failures = [F.bool_or((F.col("cohort_semester") == s) & fail).alias(f"fail_{s}") for s in semesters]
    subjects = marks.filter(F.col("cohort_semester").isin(*semesters)).groupBy(
        "usn", norm_code(F.col("subject_code")).alias("subject_code")
    ).agg(*per_semester, *failures)

    def bitmap(flag):
        """Bit s of the student's map is set where ``flag(s)`` holds for any subject."""
        bits = [F.when(flag(s), F.lit(1 << s)).otherwise(0) for s in semesters]
        return F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), bits))

    def open_after(s):
        upto = [F.col(f"last_{k}") for k in range(1, s + 1)]
        return F.coalesce((F.greatest(*upto) if s > 1 else upto[0])["failed"], F.lit(False))

    students = subjects.groupBy("usn").agg(
        bitmap(lambda s: F.col(f"last_{s}").isNotNull()).alias("seen"),
        bitmap(lambda s: F.coalesce(F.col(f"fail_{s}"), F.lit(False))).alias("failed"),
        bitmap(open_after).alias("open"),
    )
    batches = roster.filter(F.col("department").isNotNull()).select("department", "scheme", "usn").distinct()
    counts = []
    for s in semesters:
        upto = sum(1 << k for k in range(1, s + 1))
        unbroken = F.col("seen").bitwiseAND(F.lit(upto)) == upto
        counts.append(
            F.struct(
                F.lit(s).alias("semester"),
                F.count(F.lit(1)).alias("n_enrolled"),
                F.count_if(F.col("seen").bitwiseAND(F.lit(1 << s)) != 0).alias("n_appeared"),
                F.count_if(unbroken & (F.col("failed").bitwiseAND(F.lit(upto)) == 0)).alias("n_never_failed"),
                F.count_if(unbroken & (F.col("open").bitwiseAND(F.lit(1 << s)) == 0)).alias("n_clear"),
            )
        )
    progress = batches.join(students, "usn", "left").groupBy("department", "scheme").agg(F.array(*counts).alias("counts"))
    return progress.select("department", "scheme", F.inline("counts"))


def difficulty_vs_results(runs: DataFrame, marks: DataFrame) -> DataFrame:
    """Saved difficulty rankings beside the marks that students got.

    One row per syllabus, semester and subject of the newest saved analyses.
    ``actual_rank`` counts the subjects of the same list with a lower mean total,
    so 1 is the hardest and ties share a rank; ``rank_gap`` is its distance from
    the predicted rank. Both are NULL for subjects without results. Marks are
    reduced to one row per subject before anything is joined.
    """
    lists = stored_difficulty(runs).select("syllabus_id", "semester", F.explode("subjects").alias("subject"))
    predicted = (
        lists.filter(F.col("subject.code").isNotNull())
        .groupBy("syllabus_id", "semester", norm_code(F.col("subject.code")).alias("subject_code"))
        .agg(F.min("subject.rank").alias("predicted_rank"))
    )
    results = repair_marks(marks).groupBy(norm_code(F.col("subject_code")).alias("subject_code")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("total_marks").alias("mean_total"),
        (F.count_if(is_fail_result(F.col("result"))) / F.count(F.lit(1))).alias("fail_rate"),
    )
    # One syllabus semester holds the subjects of one document's semester.
    harder = Window.partitionBy("syllabus_id", "semester").orderBy(F.col("mean_total").asc_nulls_last())
    actual = F.when(F.col("mean_total").isNotNull(), F.rank().over(harder)).cast("int")
    compared = predicted.join(results, "subject_code", "left").withColumn("actual_rank", actual)
    return compared.withColumns(
        {"n_rows": F.coalesce("n_rows", F.lit(0)), "rank_gap": F.col("actual_rank") - F.col("predicted_rank")}
    )


def subject_bottlenecks(marks: DataFrame) -> DataFrame:
    """Per subject: students who never failed it, cleared it after failing, or still have it open.

    ``clear_rate`` is the share of failing students whose latest attempt
    passed, NULL when nobody failed.
    """
    failed_once, open_now = F.col("failed_attempts") > 0, F.col("last.failed")
    counts = subject_attempts(marks).groupBy("subject_code").agg(
        F.count(F.lit(1)).alias("n_students"),
        F.count_if(~failed_once).alias("n_never_failed"),
        F.count_if(failed_once & ~open_now).alias("n_cleared"),
        F.count_if(open_now).alias("n_open"),
    )
    return counts.withColumn("clear_rate", F.try_divide(F.col("n_cleared"), F.col("n_cleared") + F.col("n_open")))


def revaluation_changes(marks: DataFrame) -> DataFrame:
    """Subjects whose repaired total or result differs from the cohort's previous run with them.

    The row with the greatest id stands for a student's subject in a run.
    ``outcome`` is ``cleared`` when only the previous result was a fail,
    ``failed`` when only the new one is, else ``changed``.
    """
    key = [*COHORT, "usn", "subject_code"]
    standing = (
        repair_marks(marks.filter(F.col("run_id").isNotNull()))
        .withColumn("subject_code", norm_code(F.col("subject_code")))
        .groupBy(*key, "run_id")
        .agg(F.max(F.struct("id", "total_marks", "result")).alias("row"))
    )
    # One row per run of a student's subject: the window holds a few rows.
    previous = F.lag(F.struct("run_id", "row")).over(Window.partitionBy(*key).orderBy("run_id"))
    compared = standing.withColumn("prev", previous).filter(F.col("prev").isNotNull()).select(
        *COHORT_RUN,
        "usn",
        "subject_code",
        F.col("prev.run_id").alias("prev_run_id"),
        F.col("prev.row.total_marks").alias("prev_total"),
        F.col("row.total_marks").alias("total_marks"),
        F.col("prev.row.result").alias("prev_result"),
        F.col("row.result").alias("result"),
    )
    same = F.col("prev_total").eqNullSafe(F.col("total_marks")) & (F.col("prev_result") == F.col("result"))
    was, now = is_fail_result(F.col("prev_result")), is_fail_result(F.col("result"))
    outcome = F.when(was & ~now, "cleared").when(now & ~was, "failed").otherwise("changed")
    return compared.filter(~same).withColumn("outcome", outcome)


def pending_backlogs(marks: DataFrame) -> DataFrame:
    """Subjects whose latest attempt is a fail, per student and normalised code."""
    return subject_attempts(marks).filter(F.col("last.failed")).select(
        "usn",
        "subject_code",
        "attempts",
        "failed_attempts",
        F.col("last.announced_date").alias("last_date"),
        F.col("last.run_id").alias("last_run_id"),
    )


def with_delay_days(marks: DataFrame) -> DataFrame:
    """Add ``delay_days``: whole days from announcement to the UTC load date."""
    return marks.withColumn("delay_days", F.datediff(utc_date(F.col("loaded_at")), F.col("announced_date")))


def late_arrivals(marks: DataFrame, late_after_days: int = policy.LATE_LOAD_DAYS) -> DataFrame:
    """Per cohort run: rows, undated rows, rows loaded late and the worst delay.

    Works unchanged on a streaming DataFrame: with no watermark every row is
    counted whenever it arrives.
    """
    delayed = with_delay_days(marks)
    return delayed.groupBy(*COHORT_RUN).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("announced_date").isNull()).alias("n_undated"),
        F.count_if(F.col("delay_days") > late_after_days).alias("n_late"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    )


def student_sketches(marks: DataFrame) -> DataFrame:
    """Per (department, scheme, run): a sketch of the distinct students, and the number of rows.

    Sketches of different runs merge, so head counts over any runs need no
    second look at their marks. A sketch takes a few KB at most and is exact for
    small counts; beyond, its relative error is about 1 %.
    """
    return marks.groupBy("department", "scheme", "run_id").agg(
        F.hll_sketch_agg("usn", F.lit(SKETCH_BITS)).alias("students"), F.count(F.lit(1)).alias("n_rows")
    )


def approx_distinct_students(sketches: DataFrame) -> DataFrame:
    """Approximate distinct students per (department, scheme), from the sketches of their runs."""
    return sketches.groupBy("department", "scheme").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("students")), F.lit(0)).alias("n_students"), F.sum("n_rows").alias("n_rows")
    )


def approx_median_totals(marks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of repaired totals per normalised subject code.

    ``percentile_approx`` returns actual totals whose rank error is at most
    n / ``accuracy`` and merges partial sketches, so a hot subject is
    summarised map-side.
    """
    repaired = repair_marks(marks).withColumn("subject_code", norm_code(F.col("subject_code")))
    q = F.percentile_approx("total_marks", [0.25, 0.5, 0.75], accuracy)
    return repaired.groupBy("subject_code").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q")).select(
        "subject_code",
        "n_rows",
        F.col("q")[0].cast("int").alias("q1"),
        F.col("q")[1].cast("int").alias("median"),
        F.col("q")[2].cast("int").alias("q3"),
    )


def student_backlog_summary(marks: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per student with pending backlogs: how many, the credits they carry, since when.

    Built on ``pending_backlogs``: n_backlogs = subjects whose latest attempt
    failed; backlog_credits = their catalogue credits (0 for an unknown code);
    failed_attempts = failed rows over those subjects; oldest_last_date = the
    earliest latest-attempt date (NULL when none is dated); codes = the
    subject codes in ascending order. The per-subject table is grouped by
    student, so a student with many rows costs one partial aggregate per task.
    """
    catalogue = broadcast_if_small(catalogue_credits(subjects), bound=subjects)
    pending = pending_backlogs(marks).join(catalogue, F.col("subject_code") == F.col("code_key"), "left")
    return pending.groupBy("usn").agg(
        F.count(F.lit(1)).alias("n_backlogs"),
        F.sum(F.coalesce(F.col("catalogue_credits"), F.lit(0)).cast("long")).alias("backlog_credits"),
        F.sum("failed_attempts").alias("failed_attempts"),
        F.min("last_date").alias("oldest_last_date"),
        F.array_sort(F.collect_list("subject_code")).alias("codes"),
    )


def subject_pass_history(marks: DataFrame) -> DataFrame:
    """Follow each subject of a cohort across its runs (revaluations, late cards).

    Per (department, scheme, cohort_semester, normalised subject code): the
    number of runs that graded it; the first and the newest run with their
    row counts, failed rows (result exactly 'F') and pass rates; and the change
    in pass rate from the first run to the newest. Runs are first reduced to
    per-run counts, a table of at most one row per run and subject.
    """
    fail = is_fail_result(F.col("result"))
    per_run = marks.groupBy(*COHORT_RUN, norm_code(F.col("subject_code")).alias("subject_code")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(fail).alias("n_failed")
    )
    run = F.struct("run_id", "n_rows", "n_failed")
    history = per_run.groupBy(*COHORT, "subject_code").agg(
        F.count(F.lit(1)).alias("n_runs"), F.min(run).alias("first"), F.max(run).alias("newest")
    )

    def rate(side: str):
        return (F.lit(1.0) - F.col(f"{side}.n_failed") / F.col(f"{side}.n_rows")).alias(f"{side}_pass_rate")

    first_rate, newest_rate = rate("first"), rate("newest")
    return history.select(
        *COHORT,
        "subject_code",
        "n_runs",
        F.col("first.run_id").alias("first_run_id"),
        first_rate,
        F.col("newest.run_id").alias("newest_run_id"),
        F.col("newest.n_rows").alias("n_rows"),
        F.col("newest.n_failed").alias("n_failed"),
        newest_rate,
    ).withColumn("pass_rate_change", F.col("newest_pass_rate") - F.col("first_pass_rate"))
