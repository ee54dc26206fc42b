"""Document corpora: file scans and decoding binary documents to text.

The decoder (PDF, plain text, ...) is a per-document function supplied by the
caller. Decoding runs in ``mapInArrow``: Spark partitions the files, each
Python worker receives Arrow batches of (path, content) and returns Arrow
batches of (path, pages, text, error), so there is no per-row serialisation
and a decoder failure becomes an ``error`` value instead of failing the job.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from gradeflow.schemas import COHORT
from gradeflow.sources.tables import file_system

# The decoding functions run in Python workers. Shipping this module's
# functions by value lets a worker run them without gradeflow on its path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COHORT_FOLDERS = r"([^/]+)/([0-9]+)/([0-9]+)/[^/]+$"


def utf8_decoder(content: bytes) -> list[str]:
    """Plain-text documents: the whole file is one page of UTF-8 text."""
    return [content.decode("utf-8")]


def _list_folders(batches: Iterator[pa.RecordBatch], ending: str) -> Iterator[pa.RecordBatch]:
    """Path, time and size of the files in each folder, given as its path and its URI."""
    for batch in batches:
        for folder, uri in zip(*(column.to_pylist() for column in batch.columns)):
            store, place = fs.FileSystem.from_uri(uri)
            found = [f for f in store.get_file_info(fs.FileSelector(place)) if f.type == fs.FileType.File and f.base_name.lower().endswith(ending)]
            found = [f for f in found if f.base_name[0] not in "_."]
            yield pa.RecordBatch.from_pydict(
                {
                    "path": pa.array([f"{folder}/{f.base_name}" for f in found], pa.string()),
                    "modified": pa.array([f.mtime_ns // 1_000_000 for f in found], pa.int64()),
                    "length": pa.array([f.size for f in found], pa.int64()),
                }
            )


def _list_files(spark: SparkSession, folders: str, extension: str) -> DataFrame:
    """Path, modification time and length of the files in all folders that match a glob, empty ones too.

    Names that start with ``_`` or ``.`` are passed over, as by Spark's readers.
    Only the folders are listed here, their files in tasks; a store that Python
    cannot open is listed through Hadoop instead.
    """
    store, pattern = file_system(spark, folders)
    found = [s.getPath() for s in store.globStatus(pattern) or [] if s.isDirectory()]
    places = [(path.toString(), path.toUri().toString()) for path in found]
    schema, ending = "path string, modified long, length long", f".{extension.lower()}"
    try:
        fs.FileSystem.from_uri(places[0][1] if places else "file:///")
        listed = spark.createDataFrame(places, "folder string, uri string").mapInArrow(lambda batches: _list_folders(batches, ending), schema)
    except (pa.ArrowException, OSError):
        files = [s for path in found for s in store.listStatus(path) if s.isFile()]
        rows = [(s.getPath().toString(), s.getModificationTime(), s.getLen()) for s in files]
        name = F.lower(F.substring_index("path", "/", -1))
        listed = spark.createDataFrame(rows, schema).filter(name.endswith(ending) & ~name.rlike("^[_.]"))
    return listed.select("path", F.timestamp_millis("modified").alias("modificationTime"), "length")


def scan_documents(
    spark: SparkSession, root: str, extension: str = "pdf", cohort: tuple | None = None, content: bool = True
) -> DataFrame:
    """Files with the given extension (any letter case) directly in cohort folders.

    Folders are laid out ``<root>/<department>/<scheme>/<semester>/<file>``.
    Naming a cohort puts it into the path glob, so other cohorts' folders are
    never listed. Empty files count, with empty content. Without ``content`` the
    files are listed only, which takes no look at each single file.
    """
    folder = "/".join(str(p) for p in cohort) if cohort else "*/*/*"
    folder, names = f"{root.rstrip('/')}/{folder}", "*." + "".join(f"[{c.lower()}{c.upper()}]" for c in extension)
    files = _list_files(spark, folder, extension)
    if content:
        # Spark's file sources leave files without content out of their listing.
        empty = files.filter("length = 0").withColumn("content", F.lit(b""))
        filled = spark.read.format("binaryFile").option("pathGlobFilter", names).load(folder)
        files = filled.unionByName(empty)
    parts = [F.regexp_extract(F.col("path"), COHORT_FOLDERS, i) for i in (1, 2, 3)]
    # Spark also lists subfolders, whose files belong to no cohort.
    return files.filter(F.col("path").rlike(COHORT_FOLDERS)).select(
        "path",
        parts[0].alias(COHORT[0]),
        parts[1].try_cast("int").alias(COHORT[1]),
        parts[2].try_cast("int").alias(COHORT[2]),
        "modificationTime",
        "length",
        *(["content"] if content else []),
    )


def file_catalog(spark: SparkSession, root: str, extension: str = "pdf", cohort: tuple | None = None) -> DataFrame:
    """List the documents of cohort folders without reading them.

    One row per file with the extension (any letter case): path, cohort,
    file name, the student key a result card carries in its name (the name up
    to its first ``_``, or the name without extension when it has none), size
    and modification time. Only the folders are listed; no file is opened.
    """
    files = scan_documents(spark, root, extension, cohort, content=False)
    name = F.substring_index(F.col("path"), "/", -1)
    stem = F.regexp_replace(name, rf"(?i)\.{extension}\z", "")
    return files.select(
        "path",
        *COHORT,
        name.alias("file_name"),
        F.when(F.contains(name, F.lit("_")), F.substring_index(name, "_", 1)).otherwise(stem).alias("usn"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified_at"),
    )


def _decode_batches(decoder: Callable[[bytes], list[str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content").to_pylist()
            out_pages, out_text, out_error = [], [], []
            for content in contents:
                if content is None:
                    out_pages.append(None)
                    out_text.append(None)
                    out_error.append("no content")
                    continue
                try:
                    pages = decoder(content)
                    out_pages.append(pages)
                    out_text.append("".join(pages))
                    out_error.append(None)
                except Exception as exc:
                    out_pages.append(None)
                    out_text.append(None)
                    out_error.append(f"{type(exc).__name__}: {exc}")
            keep = [i for i, name in enumerate(batch.schema.names) if name != "content"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in keep]
                + [
                    pa.array(out_pages, pa.list_(pa.string())),
                    pa.array(out_text, pa.string()),
                    pa.array(out_error, pa.string()),
                ],
                names=[batch.schema.names[i] for i in keep] + ["pages", "text", "error"],
            )

    return run


def extract_text(files: DataFrame, decoder: Callable[[bytes], list[str]] = utf8_decoder) -> DataFrame:
    """One text row per document: pages, their concatenation, and any error.

    ``files`` needs a ``content`` column; every other column is carried
    through unchanged. Pages are joined with no separator.
    """
    kept = StructType([f for f in files.schema.fields if f.name != "content"])
    out_schema = StructType(
        kept.fields
        + [
            StructField("pages", ArrayType(StringType(), True), True),
            StructField("text", StringType(), True),
            StructField("error", StringType(), True),
        ]
    )
    return files.mapInArrow(_decode_batches(decoder), out_schema)
