"""Result-card text to marks rows.

A card's decoded text has header lines (``University Seat Number : X``,
``Student Name : X``, ``Semester : N``) and one line per subject: code, name,
internal, external (may be blank), total, a one-letter result and an ISO date.

Extraction runs entirely in JVM regular expressions. All subject-line matches
of a card come from one left-to-right scan (``regexp_extract_all``), are
exploded with their position, and each match string is re-matched anchored to
split it into fields. Cards are independent rows, so the work partitions
with the input files and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow import policy
from gradeflow.functions import delete_chars, leading_int, strip
from gradeflow.functions.text import ISO_DATE, NON_WS, WS, WS_CHARS
from gradeflow.operators.marks import attach_credits, repair_marks

# Header labels: words separated by whitespace, optional whitespace around ':'.
USN_LABEL = rf"(?iu)University{WS}+Seat{WS}+Number{WS}*:"
NAME_LABEL = rf"(?iu)Student{WS}+Name{WS}*:"
SEMESTER_LABEL = rf"(?iu)Semester{WS}*:"


def _subject_line(code: str, name_char: str) -> str:
    """Pattern of one subject line, with a group per entry of ``FIELDS``.

    Runs of blanks, digits and letters are taken whole, so every way of reading
    a line is tried once. A name of blanks only leaves its group unset.
    """
    return (
        rf"({code})(?:{WS}++((?:{name_char})+?)(?<!{WS}){WS}++|{WS}{{3,}}+)([0-9]++){WS}++"
        rf"(?:([0-9]++){WS}++|(?<={WS}{{2}}))([0-9]++){WS}++([A-Z]){WS}++({ISO_DATE})"
    )


def _scan(start: str, code: str, name_char: str) -> str:
    """Pattern that finds subject lines (group 1) in time linear in the text.

    Where a code starts no subject line, no later code can start one before
    the name is cut off, so that whole stretch is matched without group 1 and
    never searched again. ``\\G`` lets a code start right after a match.
    """
    return rf"(?:\G|{start})(?:({_subject_line(code, name_char)})|{code}{WS}(?:{name_char})*+)"


NAME_CHAR = rf"[\p{{L}}\p{{N}}_{WS_CHARS}#-]"

# Subject line, strict form: the code may start with digits (21CS32 is kept
# whole) and the name may wrap lines but never runs past a date, so a
# malformed line is rejected instead of swallowing the next line's marks.
STRICT_CODE = r"[0-9]*+[A-Za-z]++[0-9]++[A-Za-z]*+"
STRICT_NAME_CHAR = rf"(?!{ISO_DATE}){NAME_CHAR}"
STRICT_LINE = _subject_line(STRICT_CODE, STRICT_NAME_CHAR)
STRICT_SCAN = _scan(r"(?<![0-9A-Za-z])|(?<![0-9])(?=[0-9])", STRICT_CODE, STRICT_NAME_CHAR)

# Subject line, permissive form of the original results job: the code starts
# at a letter, so a leading 21 is dropped, and the lazy name may run into the
# next line when a line does not fit.
LENIENT_CODE = r"[A-Za-z]++[0-9]++[A-Za-z]*+"
LENIENT_LINE = _subject_line(LENIENT_CODE, NAME_CHAR)
LENIENT_SCAN = _scan(r"(?<![A-Za-z])", LENIENT_CODE, NAME_CHAR)

# Private-use character (U+E000) marking the end of each accepted subject line.
MATCH_END = "\ue000"

FIELDS = (
    "subject_code",
    "subject_name",
    "internal_marks",
    "external_marks",
    "total_marks",
    "result",
    "announced_date",
)


def clean_card_text(text):
    return delete_chars(text, policy.CARD_DELETED_CHARS)


def header_fields(text) -> dict:
    """Column expressions for usn, student_name and semester of cleaned text.

    Missing seat number or name gives ``Unknown``; the semester is the leading
    digits of the first token after its label, 0 when absent.
    """
    usn = F.regexp_extract(text, rf"{USN_LABEL}{WS}*({NON_WS}+)", 1)
    name_present = text.rlike(NAME_LABEL)
    name = strip(F.regexp_extract(text, rf"{NAME_LABEL}([^\n]*)", 1))
    sem_token = F.regexp_extract(text, rf"{SEMESTER_LABEL}{WS}*({NON_WS}+)", 1)
    return {
        "usn": F.when(usn != "", usn).otherwise(F.lit(policy.RESULT_UNKNOWN)),
        "student_name": F.when(name_present, name).otherwise(F.lit(policy.RESULT_UNKNOWN)),
        "semester": F.coalesce(leading_int(sem_token), F.lit(0)).cast("int"),
    }


def card_headers(cards: DataFrame) -> DataFrame:
    """Header of every card with text: usn, student_name, semester."""
    readable = cards.filter(F.col("text").isNotNull()).withColumn("_clean", clean_card_text(F.col("text")))
    return readable.withColumns(header_fields(F.col("_clean"))).drop("_clean")


def _split_match(match, pattern: str) -> dict:
    anchored = rf"\A(?:{pattern})\z"

    def group(i):
        return F.regexp_extract(match, anchored, i)

    return {
        "subject_code": group(1),
        "subject_name": strip(group(2)),
        "internal_marks": group(3).try_cast("int"),
        "external_marks": group(4).try_cast("int"),
        "total_marks": group(5).try_cast("int"),
        "result": group(6),
        "announced_date": F.try_to_date(group(7), "yyyy-MM-dd"),
    }


def card_marks(cards: DataFrame, strict: bool = True) -> DataFrame:
    """One printed, unrepaired marks row per subject line of every readable card.

    Keeps all card columns except the text, adds the header fields, ``row_pos``
    (match order from 0) and the subject fields. ``strict=False`` applies the
    original permissive rule for comparison with old stored marks.
    """
    pattern, scan = (STRICT_LINE, STRICT_SCAN) if strict else (LENIENT_LINE, LENIENT_SCAN)
    readable = cards.filter(F.col("text").isNotNull()).withColumn("_clean", clean_card_text(F.col("text")))
    with_header = readable.withColumns(header_fields(F.col("_clean")))
    exploded = with_header.select(
        *[c for c in with_header.columns if c not in ("text", "_clean")],
        F.posexplode(F.array_remove(F.regexp_extract_all(F.col("_clean"), F.lit(scan), 1), "")).alias("row_pos", "_match"),
    )
    return exploded.withColumns(_split_match(F.col("_match"), pattern)).withColumn(
        "row_pos", F.col("row_pos").cast("int")
    ).drop("_match")


def _marked(text):
    """Cleaned text with MATCH_END inserted after every accepted subject line.

    A MATCH_END that the card itself holds becomes U+FFFD, which no line rule accepts either.
    Stretches that the scan skips are marked too at first; only subject lines end in a date.
    """
    scanned = F.regexp_replace(F.translate(clean_card_text(text), MATCH_END, "\ufffd"), STRICT_SCAN, "$0" + MATCH_END)
    return F.regexp_replace(scanned, f"(?<!{ISO_DATE}){MATCH_END}", "")


def _is_rejected(line):
    bare = F.replace(line, F.lit(MATCH_END), F.lit(""))
    looks_like_subject = bare.rlike(rf"{ISO_DATE}{WS}*\z") & bare.rlike(r"\A[\p{L}\p{N}]")
    return looks_like_subject & ~F.contains(line, F.lit(MATCH_END))


def rejected_lines(cards: DataFrame) -> DataFrame:
    """Quarantine: lines that look like subject lines but give no marks row.

    A line is rejected when it starts with a letter or digit, ends (after
    trailing whitespace) in an ISO date and holds the end of no accepted match.
    """
    lines = cards.filter(F.col("text").isNotNull()).select(
        "path",
        "run_id",
        "uploaded_at",
        F.posexplode(
            F.arrays_zip(
                F.split(clean_card_text(F.col("text")), "\n", -1).alias("line"),
                F.split(_marked(F.col("text")), "\n", -1).alias("marked"),
            )
        ).alias("line_no", "both"),
    )
    return lines.filter(_is_rejected(F.col("both.marked"))).select(
        "path", "run_id", "uploaded_at", "line_no", F.col("both.line").alias("line")
    )


def ingest_audit(cards: DataFrame) -> DataFrame:
    """Per upload batch: files, unreadable files, files with no lines, rows, rejects.

    Each card is measured in place (match ends counted in the marked text,
    rejected lines counted with an array filter), then one aggregation per
    batch sums the measures.
    """
    marked = _marked(F.col("text"))
    n_matches = F.coalesce(F.length(marked) - F.length(F.replace(marked, F.lit(MATCH_END), F.lit(""))), F.lit(0))
    n_rejected = F.coalesce(F.size(F.filter(F.split(marked, "\n", -1), _is_rejected)), F.lit(0))
    per_card = cards.select(
        "department",
        "scheme",
        "cohort_semester",
        "run_id",
        F.col("text").isNull().alias("_unreadable"),
        n_matches.alias("_rows"),
        n_rejected.alias("_rejected"),
    )
    return per_card.groupBy("department", "scheme", "cohort_semester", "run_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if("_unreadable").alias("n_unreadable"),
        F.count_if(~F.col("_unreadable") & (F.col("_rows") == 0)).alias("n_empty"),
        F.sum(F.col("_rows").cast("long")).alias("n_rows"),
        F.sum(F.col("_rejected").cast("long")).alias("n_rejected"),
    )


def ingest_cards(cards: DataFrame, subjects: DataFrame) -> DataFrame:
    """Readable cards to typed, repaired marks rows with catalogue credits.

    Unreadable cards (NULL text) give no rows; lines that do not parse are
    left to ``rejected_lines``. The result has the stored marks columns (except
    id and loaded_at) plus ``uploaded_at`` and ``credits``, ready for grading.
    """
    rows = card_marks(cards, strict=True)
    return attach_credits(repair_marks(rows), subjects)


def card_catalog(cards: DataFrame) -> DataFrame:
    """One row per uploaded ``.pdf`` card path (any letter case).

    usn is the file name up to its first ``_`` (the name without extension
    when there is none); versions, latest upload time and latest run per path.
    """
    name = F.substring_index(F.col("path"), "/", -1)
    pdf = F.lower(name).endswith(policy.CARD_EXTENSION)
    stem = F.regexp_replace(name, r"(?i)\.pdf\z", "")
    usn = F.when(F.contains(name, F.lit("_")), F.substring_index(name, "_", 1)).otherwise(stem)
    return (
        cards.filter(pdf)
        .groupBy("path")
        .agg(
            F.max("department").alias("department"),
            F.max("scheme").alias("scheme"),
            F.max("cohort_semester").alias("cohort_semester"),
            F.count(F.lit(1)).alias("versions"),
            F.max("uploaded_at").alias("latest_upload"),
            F.max("run_id").alias("latest_run_id"),
        )
        .withColumn("usn", usn)
    )
