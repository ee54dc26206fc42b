"""Writers and readers for report tables, versioned history and snapshots.

Reports and history are published tables: every write adds a folder of its own
(``version=N``), partitioned by cohort or run, and then a list of the partitions
that count from now on, each with the version that holds it. Readers follow the
newest complete list. A rerun thus replaces exactly the partitions it stands
for, also those it has no rows for any more, a reader never sees half a write,
and nothing is deleted. Snapshots (the ledger, the
catalogue, de-duplicated marks) always go to a new location, never over the
table they were computed from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gradeflow.operators.grading import null_safe_join
from gradeflow.operators.joins import broadcast_if_small
from gradeflow.operators.reports import with_ratio_labels
from gradeflow.schemas import COHORT, COHORT_RUN, STUDENT_KEY
from gradeflow.sources.tables import file_system, path_exists

REPORT_TABLES = ("result_sheet", "result_counts", "toppers")


def write_partitioned(df: DataFrame, path: str, partition_cols, fmt: str = "parquet") -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for.

    The rows are first rebalanced on the partition columns, so each output
    partition is written by few tasks (few files) while AQE still splits a
    partition that is too large across several tasks. A table that does not
    exist yet is written directly; replacing partitions of an existing one
    goes through dynamic partition overwrite, whose commit moves every
    written partition once more.
    """
    writer = df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if not path_exists(df.sparkSession, path):
        writer.mode("errorifexists").save(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)


# Folder of a published table that holds its lists of live partitions. Spark's
# readers pass over names that start with an underscore.
LIVE = "_live"
VERSION = "version"


def _versions(spark: SparkSession, folder: str) -> dict[int, bool]:
    """Versions in ``folder``, each with whether its write was completed."""
    fs, parent = file_system(spark, folder)
    if not fs.exists(parent):
        return {}
    found = {}
    for status in fs.listStatus(parent):
        name, _, value = status.getPath().getName().partition("=")
        if name == VERSION:
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            found[int(value)] = fs.exists(done)
    return found


def live_partitions(spark: SparkSession, path: str) -> DataFrame | None:
    """Live partitions of a published table with the version that holds each; None for any other table."""
    folder = f"{path.rstrip('/')}/{LIVE}"
    complete = [version for version, done in _versions(spark, folder).items() if done]
    return spark.read.parquet(f"{folder}/{VERSION}={max(complete)}") if complete else None


def publish(df: DataFrame, path: str, partition_cols, covers: DataFrame | None = None, fmt: str = "parquet") -> int:
    """Write ``df`` as the new content of the partitions it stands for; returns the version.

    These are the partitions with rows in ``df``, and all listed in ``covers``
    (a row per partition, more columns and repeated rows do no harm). A
    covered partition without rows reads as empty from now on. All others keep
    their content. A write that fails leaves the table as it was, and of two
    writes at the same time one fails.
    """
    spark, base, keys = df.sparkSession, path.rstrip("/"), list(partition_cols)
    version = max([-1, *_versions(spark, base), *_versions(spark, f"{base}/{LIVE}")]) + 1
    before = live_partitions(spark, base)
    folder = f"{base}/{VERSION}={version}"
    writer = df.hint("rebalance", *keys).write.partitionBy(*keys).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.mode("errorifexists").save(folder)

    own = StructType([StructField(key, df.schema[key].dataType) for key in keys])
    reader = spark.read.schema(df.schema).format(fmt)
    live = reader.load(folder).select(*keys).distinct().to(own).withColumn("held_by", F.lit(version))
    if before is not None:
        replaced = live.select(*keys)
        if covers is not None:
            # An empty string names the same partition folder as NULL.
            named = [F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType == StringType() else F.col(f.name) for f in own]
            replaced = replaced.union(covers.select(*named).to(own)).distinct()
        live = null_safe_join(before, replaced, keys, "left_anti").unionByName(live)
    live.coalesce(1).write.mode("errorifexists").parquet(f"{base}/{LIVE}/{VERSION}={version}")
    return version


def append_history(df: DataFrame, path: str, version_col: str = "run_id", covers: DataFrame | None = None) -> None:
    """Add runs to a history table; recording a run again replaces only it."""
    publish(df, path, [version_col], covers)


def write_snapshot(df: DataFrame, path: str, source_paths=()) -> None:
    """Write a table snapshot to a new location, refusing its own inputs."""
    clean = path.rstrip("/")
    if any(clean == p.rstrip("/") for p in source_paths):
        raise ValueError(f"snapshot would overwrite its input: {path}")
    df.write.mode("errorifexists").parquet(path)


def flatten_sheet(sheet: DataFrame) -> DataFrame:
    """Result sheet with one group of columns per subject, for spreadsheets.

    The i-th subject of a student in card order fills ``subject_code_i``,
    ``subject_name_i`` and so on, up to the sheet's longest list; unused
    columns are NULL. Subject names keep their line breaks, which CSV quotes:
    Spark reads such a file back with ``multiLine``.
    """
    longest = sheet.agg(F.coalesce(F.max(F.size("subjects")), F.lit(0)).alias("n")).first()["n"]
    fields = sheet.schema["subjects"].dataType.elementType.names
    groups = [F.get("subjects", F.lit(i))[f].alias(f"{f}_{i + 1}") for i in range(longest) for f in fields]
    return sheet.select("*", *groups).drop("subjects")


def write_report(
    sheet: DataFrame, counts: DataFrame, toppers: DataFrame, root: str, fmt: str = "parquet", covers: DataFrame | None = None
) -> None:
    """Replace each written cohort run's three report tables under ``root``.

    The tables are partitioned by cohort and run, so one cohort's rerun
    replaces that cohort's sheets only; runs named in ``covers`` are replaced
    even where no rows are left. CSV sheets have a group of columns per
    subject, and counts also as ``n/total`` labels.
    """
    parts = list(COHORT_RUN)
    if fmt == "csv":
        sheet, counts = flatten_sheet(sheet), with_ratio_labels(counts)
    for name, df in zip(REPORT_TABLES, (sheet, counts, toppers)):
        publish(df, f"{root.rstrip('/')}/{name}", parts, covers, fmt)


# Types of the partition columns, which partition discovery would otherwise guess.
PARTITION_TYPES = {
    "department": "string",
    "scheme": "int",
    "cohort_semester": "int",
    "run_id": "bigint",
    "batch_id": "bigint",
}


def latest_partition(spark: SparkSession, path: str, column: str) -> int:
    """Greatest integer value of ``column`` among the partition folders of ``path``.

    Only the folder listing is read, not the data.
    """
    fs, folder = file_system(spark, path)
    if not fs.exists(folder):
        raise FileNotFoundError(f"no table at {path}")
    prefix = f"{column}="
    values = [
        int(name[len(prefix):])
        for name in (status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory())
        if name.startswith(prefix)
    ]
    if not values:
        raise FileNotFoundError(f"no {column} partition under {path}")
    return max(values)


def read_cohort_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a partitioned table back with its partition columns correctly typed.

    A writer that knows the table's schema passes it: the partition columns
    then take their types from it, and a table written from no rows (a folder
    without data files) reads as empty instead of failing schema inference.
    """
    reader = spark.read.option("recursiveFileLookup", "false")
    if schema is not None:
        df = reader.schema(schema).parquet(path)
    else:
        df = reader.parquet(path)
        df = df.withColumns({c: F.col(c).cast(t) for c, t in PARTITION_TYPES.items() if c in df.columns})
    live = live_partitions(spark, path)
    if live is None or VERSION not in df.columns:
        # Not a published table, or one that no rows were written to yet.
        return df
    keys = [c for c in live.columns if c != "held_by"]
    current = null_safe_join(df, broadcast_if_small(live.withColumnRenamed("held_by", VERSION)), [VERSION, *keys], "left_semi")
    return current.drop(VERSION)


def read_report(spark: SparkSession, root: str, table: str, cohort: tuple | None = None) -> DataFrame:
    """Read one report table back; naming a cohort prunes to its partitions."""
    df = read_cohort_table(spark, f"{root.rstrip('/')}/{table}")
    if cohort is not None:
        for col, value in zip(COHORT, cohort):
            df = df.filter(F.col(col) == value)
    return df


def read_report_results(spark: SparkSession, root: str, cohort: tuple | None = None) -> DataFrame:
    """Result-sheet rows as ledger updates: the grading key, SGPA and credits.

    Columns are selected by name, so sheets with different subject counts
    read back the same way.
    """
    sheet = read_report(spark, root, "result_sheet", cohort)
    return sheet.select(*STUDENT_KEY, "sgpa", "total_credits")
