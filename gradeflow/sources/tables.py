"""Readers for the stored tables.

Tables are Parquet datasets named ``<root>/<name>.parquet`` (a file or a
folder of part files). Reading applies the table's explicit schema by name, so
a reordered or widened file still yields the columns the operators expect, and
Catalyst prunes every column a query does not use before the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    schema = TABLES[name]
    return spark.read.parquet(table_path(root, name)).to(schema)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and ``path`` as a Hadoop path."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path`` on its (shared) file system."""
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path)


def _is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one stored table as a stream of its files, with its declared schema.

    A table stored as a folder is streamed as that folder; a table stored as a
    single file is streamed from its parent folder, filtered to its file name,
    because a file stream needs a folder to watch. Files added later are
    picked up by the next trigger.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def read_labelled_terms(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read a CSV of labelled training words as the ``terms`` table (text, label).

    With a header, the columns are ``text`` and ``label`` (any letter case),
    or ``algorithm`` and ``1``: the names a headerless file gets when its
    first row, the word "algorithm" labelled 1, is taken for a header. Either
    pair is renamed to (text, label); a file with neither fails. With
    ``header=False`` every row is data and the first two columns are taken.
    A label that is not an integer becomes NULL, for validation to reject. Texts
    keep their blanks, quotes and line breaks; an empty text is NULL.
    """
    # Quoted line breaks need whole files; label files are small.
    reader = spark.read.option("multiLine", True).option("escape", '"')
    if not header:
        raw = reader.option("header", False).csv(path)
        if len(raw.columns) < 2:
            raise ValueError(f"labelled terms need two columns, found {len(raw.columns)}")
        text, label = raw.columns[:2]
    else:
        raw = reader.option("header", True).csv(path)
        lower = {c.lower(): c for c in raw.columns}
        pairs = [("text", "label"), ("algorithm", "1")]
        found = next(((lower[t], lower[v]) for t, v in pairs if t in lower and v in lower), None)
        if found is None:
            raise ValueError(f"labelled terms need text and label columns, found {raw.columns}")
        text, label = found
    return raw.select(
        F.nullif(F.col(f"`{text}`"), F.lit("")).alias("text"), F.col(f"`{label}`").try_cast("int").alias("label")
    ).to(TABLES["terms"])


def key_ranges(key: str, low: int, high: int, tasks: int) -> list[str]:
    """``tasks`` SQL conditions on an integer ``key``, of which every row meets exactly one.

    ``low`` and ``high`` only even out the shares: keys beyond them belong to the
    first and the last range, and rows without a key to the first.
    """
    width = max(1, -(-(high - low + 1) // max(1, tasks)))
    cuts = list(range(low + width, high + 1, width))[: max(1, tasks) - 1]
    if not cuts:
        return ["1 = 1"]
    inner = [f"{key} >= {start} AND {key} < {end}" for start, end in zip(cuts, cuts[1:])]
    return [f"{key} < {cuts[0]} OR {key} IS NULL", *inner, f"{key} >= {cuts[-1]}"]


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    properties: dict | None = None,
    key: str | None = None,
    tasks: int = 64,
) -> DataFrame:
    """Read a stored table from a relational database with its declared schema.

    With an integer ``key`` column the table is read by up to ``tasks`` tasks, one
    key range each; its least and greatest key are asked for first. Without one a
    single task reads it all. Filters and projections applied afterwards are
    pushed into the database queries by Spark's JDBC source.
    """
    own = {str(k): str(v) for k, v in (properties or {}).items()}
    if key is None:
        return spark.read.jdbc(url, table, properties=own).to(TABLES[name])
    ends = f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}) ends"
    low, high = spark.read.jdbc(url, ends, properties=own).first()
    ranges = ["1 = 1"] if low is None else key_ranges(key, int(low), int(high), tasks)
    return spark.read.jdbc(url, table, predicates=ranges, properties=own).to(TABLES[name])


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).marks``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
