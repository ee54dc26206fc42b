"""Corpus operators applied to stored tables: each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm import archives, benchmark_leaks, chat, language, line_windows, packing, pitman_yor
from gradeflow.llm import near_duplicates as nd
from gradeflow.llm import nearest_vectors as nearest
from gradeflow.llm import repeated_passages as passages
from gradeflow.llm import secret_scan
from gradeflow.session import new_shared_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(column: str, folds: int) -> Column:
    """Fold 0..folds-1 of an id; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds, F.lit(0))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Similarity class of every document; the smallest id of a class is kept."""
    return nd.near_duplicates(_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the later occurrences of repeated three-line passages."""
    return line_windows.remove_repeated_lines(_table(spark, root, "documents"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of it they hold."""
    return benchmark_leaks.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from three of four folds."""
    docs = _table(spark, root, "documents")
    held_out = _fold("doc_id", 4) == 2
    model = language.train(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequence and place of every piece of every document."""
    return packing.pack(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of earlier ones are gone."""
    return passages.remove_repeated_passages(_table(spark, root, "documents")).drop("kept_text")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document, learnt from six of seven folds."""
    docs = _table(spark, root, "documents")
    held_out = _fold("doc_id", 7) == 2
    scored = pitman_yor.score_texts(docs.withColumn("training", ~held_out))
    return scored.withColumn("held_out", ~F.col("training")).drop("training")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Five best matches, by inner product in 1/256 steps, of every fiftieth vector."""
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    vectors = _table(spark, root, "embeddings").filter(finite).select("vec_id", scaled.alias("values"))
    return nearest.top_matches(vectors.filter("vec_id % 50 = 0"), vectors)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    folder = new_shared_path(spark, "page-archives")
    archives.write_archives(_table(spark, root, "pages"), folder)
    return archives.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation with its roles repaired, as one text."""
    return chat.format_conversations(_table(spark, root, "conversations"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts per known form, and where they and other random tokens stand."""
    found = secret_scan.find_secrets(_table(spark, root, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, ("assign", "access", "hex"))
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
