"""Incremental grading as result cards arrive.

Cards arrive as files. Each micro-batch (``foreachBatch``):

1. extracts its cards' marks rows and stores them, partitioned by cohort and
   batch id (dynamic overwrite of the batch's own partitions, so a replayed
   batch after a restart or lost executor rewrites the same rows);
2. finds the cohort runs the batch touched;
3. regrades those cohort runs only, from the rows stored for them by this and
   all earlier batches, reading the stored table pruned to their cohorts;
4. replaces those cohort runs' partitions of the results table.

A card's text is read once, when it arrives; a later card of the same run
costs a pass over short typed rows. Grades and ranks are defined within one
cohort run, so after every batch the results table equals a batch grading of
all cards seen, and untouched runs, including the older runs of a touched
cohort, are never recomputed. A late card, whether of a new run or of one
graded before, only causes its run to be regraded, so no watermark applies. A
batch of empty files changes nothing. The checkpoint records which files were
processed, making the whole job restartable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradeflow.operators import cards as card_ops
from gradeflow.operators import grading
from gradeflow.schemas import CARDS, COHORT, COHORT_RUN
from gradeflow.sources import sinks
from gradeflow.sources.tables import path_exists


def grade_cards(cards: DataFrame, subjects: DataFrame) -> DataFrame:
    """Batch definition of the results: grade every card's extracted marks."""
    return grading.grade_cohorts(card_ops.card_marks(cards, strict=True), subjects)


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, subjects: DataFrame, state_root: str) -> None:
    """Process one micro-batch of newly arrived cards (see module docstring)."""
    root = state_root.rstrip("/")
    rows_path, results_path = f"{root}/marks_rows", f"{root}/results"
    arrived = card_ops.card_marks(batch.select(*CARDS.fieldNames()), strict=True).withColumn("batch_id", F.lit(batch_id).cast("long"))
    sinks.write_partitioned(arrived, rows_path, [*COHORT, "batch_id"])
    stored = sinks.read_cohort_table(spark, rows_path, arrived.schema)
    touched = stored.filter(F.col("batch_id") == batch_id).select(*COHORT_RUN).distinct()
    if touched.isEmpty():
        # No card of the batch has a subject line: no result changed.
        return
    rows = stored.join(touched, list(COHORT_RUN), "left_semi").drop("batch_id")
    sinks.write_partitioned(grading.grade_cohorts(rows, subjects), results_path, list(COHORT_RUN))


def start_refresh(
    spark: SparkSession,
    source_dir: str,
    subjects: DataFrame,
    state_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental grading stream over Parquet card files in ``source_dir``."""
    reader = spark.readStream.schema(CARDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: refresh_batch(spark, df, bid, subjects, state_root))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_results(spark: SparkSession, state_root: str, subjects: DataFrame | None = None) -> DataFrame:
    """Current graded results of the incremental job.

    Passing the catalogue fixes the schema from the grading plan, so a job
    that has graded nothing yet reads as an empty table.
    """
    path = f"{state_root.rstrip('/')}/results"
    if subjects is None:
        return sinks.read_cohort_table(spark, path)
    schema = grade_cards(spark.createDataFrame([], CARDS), subjects).schema
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return sinks.read_cohort_table(spark, path, schema)
