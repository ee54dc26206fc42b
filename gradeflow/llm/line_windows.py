"""Remove repeated passages of three or more lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.session import shared_dir

WINDOW_LINES = 3


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of repeated line windows removed.

    A window is three consecutive non-blank lines, compared without surrounding
    blanks. The first occurrence of a window is the one with the least ``doc_id``
    and then position. Every line that any later occurrence covers goes, also
    where it overlaps a first one: of five equal lines in a row one is left.
    Blank lines are never compared and never removed.

    Returns every input row with its columns unchanged but for ``text`` and,
    where present, ``n_chars`` (the new length), plus ``n_lines`` and
    ``n_removed`` (non-blank lines before, and lines removed). Input columns of
    these two names are replaced. Null texts stay null with no lines; texts of
    fewer than three lines and rows with a null ``doc_id`` are returned as they
    are. Rows that repeat a ``doc_id`` and a text count as one document.
    """
    shared_dir(docs.sparkSession)
    texts = docs.filter("doc_id is not null and text is not null").select("doc_id", F.split("text", "\n").alias("lines"))
    numbered = F.transform("lines", lambda line, i: F.struct(i.alias("at"), F.trim(F.regexp_replace(line, r"[\t\r]", " ")).alias("line")))
    hashed = F.transform(
        F.filter(numbered, lambda x: x["line"] != ""),
        lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["line"]).alias("h"), F.xxhash64(x["line"], F.lit(1)).alias("g")),
    )
    # Two independent 64-bit hashes name a window.
    window = F.transform(
        F.sequence(F.lit(0), F.size("l") - WINDOW_LINES),
        lambda i: F.struct(
            *(F.get("l", i + k)["at"].alias(f"at{k}") for k in range(WINDOW_LINES)),
            F.xxhash64(*(F.get("l", i + k)["h"] for k in range(WINDOW_LINES))).alias("h"),
            F.xxhash64(*(F.get("l", i + k)["g"] for k in range(WINDOW_LINES))).alias("g"),
        ),
    )
    windows = (
        texts.select("doc_id", hashed.alias("l"))
        .filter(F.size("l") >= WINDOW_LINES)
        .select("doc_id", F.explode(window).alias("w"))
        .select("doc_id", "w.*")
    )
    first = (
        windows.groupBy("h", "g")
        .agg(F.min(F.struct("doc_id", "at0")).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("h", "g", "first")
        # Stored, so that Spark can split the join below where one window is very common.
        .checkpoint()
    )
    covered = (
        windows.join(first, ["h", "g"])
        .filter((F.col("doc_id") != F.col("first.doc_id")) | (F.col("at0") != F.col("first.at0")))
        .select("doc_id", F.explode(F.array(*(f"at{k}" for k in range(WINDOW_LINES)))).alias("at"))
        .groupBy(F.col("doc_id").alias("covered_id"))
        .agg(F.collect_set("at").alias("covered"))
    )
    # The input row is one column, so its names cannot clash with those used here.
    rows = docs.select(F.col("doc_id").alias("id"), F.col("text"), F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"))
    unnamed = rows.filter("id is null").withColumns({"covered_id": F.lit(None).cast("long"), "covered": F.lit(None).cast("array<int>")})
    marked = rows.filter("id is not null").join(covered, F.col("id") == F.col("covered_id"), "left").unionByName(unnamed)

    lines = F.split("text", "\n")
    removed = F.coalesce(F.size("covered"), F.lit(0))
    kept = F.filter(lines, lambda _, i: ~F.array_contains("covered", i))
    count = F.size(F.filter(lines, lambda line: F.trim(F.regexp_replace(line, r"[\t\r]", " ")) != ""))
    text = F.when(removed > 0, F.array_join(kept, "\n")).otherwise(F.col("text"))
    changed = {"text": text, "n_lines": F.when(F.col("text").isNull(), 0).otherwise(count).cast("long"), "n_removed": removed.cast("long")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(removed > 0, F.length(text).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    names = [*docs.columns, *(name for name in ("n_lines", "n_removed") if name not in docs.columns)]
    return marked.select(*(changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in names))
