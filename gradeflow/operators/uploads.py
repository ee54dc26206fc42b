"""Upload manifest: admission of submitted files and per-day counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow import policy
from gradeflow.functions.text import ends_with_ci
from gradeflow.operators.grading import null_safe_join

TARGET_KEY = ("department", "scheme", "cohort_semester", "file_name")


def admit_uploads(uploads: DataFrame) -> DataFrame:
    """Accept or reject each submitted file and assign its cohort folder.

    reject_reason, first that applies: ``missing_field`` (department NULL or
    empty, scheme or semester NULL), ``bad_extension`` (not ``.pdf`` in any
    case), ``replaced`` (a newer accepted submission of the same file to the
    same folder exists: later uploaded_at, then higher upload_id). The newest
    submission per target is found with one aggregation joined back, so a file
    submitted very many times is still combined map-side.
    """
    missing = (
        F.col("department").isNull()
        | (F.col("department") == "")
        | F.col("scheme").isNull()
        | F.col("cohort_semester").isNull()
    )
    bad_ext = ~ends_with_ci(F.col("file_name"), policy.CARD_EXTENSION)
    staged = uploads.withColumn(
        "_early_reason",
        F.when(missing, F.lit("missing_field")).when(bad_ext, F.lit("bad_extension")),
    )
    newest = (
        staged.filter(F.col("_early_reason").isNull())
        .groupBy(*TARGET_KEY)
        .agg(F.max(F.struct("uploaded_at", "upload_id"))["upload_id"].alias("_newest_id"))
    )
    judged = null_safe_join(staged, newest, list(TARGET_KEY), "left")
    reason = F.coalesce(
        F.col("_early_reason"),
        F.when(F.col("upload_id") != F.col("_newest_id"), F.lit("replaced")),
    )
    target = F.when(
        ~missing,
        F.concat_ws(
            "/",
            F.col("department"),
            F.col("scheme").cast("string"),
            F.col("cohort_semester").cast("string"),
            F.col("file_name"),
        ),
    )
    return judged.select(
        "upload_id",
        "department",
        "scheme",
        "cohort_semester",
        "run_id",
        "file_name",
        "uploaded_at",
        target.alias("target_path"),
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
    )


def upload_window_counts(uploads: DataFrame) -> DataFrame:
    """Files submitted per UTC calendar day and cohort, and how many are PDFs.

    Works on a batch or a streaming DataFrame. Day windows are aligned to UTC
    midnight; NULL cohort fields form their own groups. No watermark is set,
    so a late row still updates its day.
    """
    day = F.window(F.col("uploaded_at"), "1 day")
    return (
        uploads.groupBy(day.alias("w"), "department", "scheme", "cohort_semester")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_if(ends_with_ci(F.col("file_name"), policy.CARD_EXTENSION)).alias("n_pdf"),
        )
        .select(F.col("w.start").alias("window_start"), "department", "scheme", "cohort_semester", "n_files", "n_pdf")
    )
