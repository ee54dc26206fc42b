"""Turn the stored documents into packed training sequences.

Every stage reads what the stage before it kept and returns the columns of
``documents``; the last returns the place of every document in a sequence.
Tables may be empty and any column null. Rows that share a ``doc_id`` or have
none are documents of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm.benchmark_leaks import find_leaks
from gradeflow.llm.language import UNKNOWN, identify, train
from gradeflow.llm.line_windows import remove_repeated_lines
from gradeflow.llm.near_duplicates import near_duplicates
from gradeflow.llm.packing import pack
from gradeflow.session import new_shared_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def by_row(stage: Stage) -> Stage:
    """Let a stage that decides by ``doc_id`` decide by row.

    Where ids are missing or shared, the stage reads a stored copy whose rows are
    numbered in the order of their ids, those without one last.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        uses = docs.groupBy("doc_id").count().agg(F.max("count").alias("most"), F.count_if(F.isnull("doc_id")).alias("missing")).first()
        if (uses["most"] or 0) < 2 and not uses["missing"]:
            return stage(spark, docs, root)
        order = {"__missing": F.isnull("doc_id"), "__id": F.col("doc_id"), "__mark": F.xxhash64("text"), "__row": F.monotonically_increasing_id()}
        placed = docs.withColumns(order).repartitionByRange(*order).sortWithinPartitions(*order)
        numbered = placed.withColumn("doc_id", F.monotonically_increasing_id()).drop("__missing", "__mark", "__row")
        path = new_shared_path(spark, "numbered-documents")
        numbered.write.parquet(path)
        result = stage(spark, spark.read.schema(numbered.schema).parquet(path), root)
        return result.withColumn("doc_id", F.col("__id")).select(*docs.columns)

    return run


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are in no language; name the language where it is missing.

    Without any labelled document no language can be named, so every text with a
    letter stays as it is.
    """
    model = train(docs)
    if not model:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    marked = identify(docs, model)
    return marked.filter(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


@by_row
def remove_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut repeated passages of lines; documents that consist of nothing else go."""
    cut = remove_repeated_lines(docs)
    return cut.filter("n_removed = 0 or n_removed < n_lines").select(*docs.columns)


@by_row
def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Texts that share four fifths of their shingles are near copies: trained on
    together they teach next to nothing that one of them does not.
    """
    kept = near_duplicates(docs, percent=80).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


@by_row
def remove_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document its place in the training sequences."""
    return pack(docs)


STAGES = [
    ("language", identify_languages),
    ("lines", remove_lines),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", remove_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``root/documents.parquet``, storing what each returns."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        result = stage(spark, docs, root)
        path = new_shared_path(spark, f"corpus-{name}")
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
