"""Live monitors over arriving tables: uploads per day and late-loaded marks.

The aggregations are the same functions the batch reports use. They run with
no watermark, so a row is counted whenever it arrives, however late; state is
one row per (day, cohort) or per cohort run, which stays small. Each trigger
emits the complete aggregate, written as a new version of the output table
(partition ``batch_id``); a trigger replayed after a failure rewrites only its
own version, and nothing else in the output folder is ever removed. A restart
from the checkpoint resumes from the stored state and never double counts.
``read_counts`` returns the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gradeflow.operators import reports, uploads
from gradeflow.schemas import MARKS, UPLOADS
from gradeflow.sources import sinks


VERSION = "batch_id"


def _write_version(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_partitioned(batch.withColumn(VERSION, F.lit(batch_id).cast("long")), path, [VERSION])

    return write


def read_counts(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The newest complete counts a monitor wrote to ``path``.

    A monitor whose source had no rows yet has written no version; with
    ``schema`` given that reads as an empty table instead of an error.
    """
    try:
        newest = sinks.latest_partition(spark, path, VERSION)
    except FileNotFoundError:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{path.rstrip('/')}/{VERSION}={newest}")


def _start(agg: DataFrame, output_path: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_write_version(output_path))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_upload_monitor(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Count submitted files per UTC day and cohort as manifest files arrive."""
    reader = spark.readStream.schema(UPLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return monitor_uploads(reader.parquet(source_dir), output_path, checkpoint_dir, available_now)


def monitor_uploads(
    manifest_stream: DataFrame, output_path: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the per-day, per-cohort upload counts over a streaming manifest."""
    return _start(uploads.upload_window_counts(manifest_stream), output_path, checkpoint_dir, available_now)


def start_late_arrivals_monitor(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Track rows loaded long after announcement, per cohort run, as marks arrive."""
    reader = spark.readStream.schema(MARKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    agg = reports.late_arrivals(reader.parquet(source_dir))
    return _start(agg, output_path, checkpoint_dir, available_now)
