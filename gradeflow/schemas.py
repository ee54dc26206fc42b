"""Explicit schemas of the stored tables. Columns are always selected by name."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


COHORT = ("department", "scheme", "cohort_semester")
COHORT_RUN = (*COHORT, "run_id")
STUDENT_KEY = (*COHORT_RUN, "semester", "usn", "student_name")

SGPA_TYPE = DecimalType(4, 2)

SUBJECTS = _schema(
    ("id", LongType()),
    ("subject_code", StringType()),
    ("subject_name", StringType()),
    ("credits", IntegerType()),
    ("year", IntegerType()),
    ("semester", IntegerType()),
)

ROSTER = _schema(
    ("usn", StringType()),
    ("student_name", StringType()),
    ("department", StringType()),
    ("scheme", IntegerType()),
)

MARKS = _schema(
    ("id", LongType()),
    ("department", StringType()),
    ("scheme", IntegerType()),
    ("cohort_semester", IntegerType()),
    ("run_id", LongType()),
    ("path", StringType()),
    ("row_pos", IntegerType()),
    ("usn", StringType()),
    ("student_name", StringType()),
    ("semester", IntegerType()),
    ("subject_code", StringType()),
    ("subject_name", StringType()),
    ("internal_marks", IntegerType()),
    ("external_marks", IntegerType()),
    ("total_marks", IntegerType()),
    ("result", StringType()),
    ("announced_date", DateType()),
    ("loaded_at", TimestampType()),
)

CARDS = _schema(
    ("path", StringType()),
    ("department", StringType()),
    ("scheme", IntegerType()),
    ("cohort_semester", IntegerType()),
    ("run_id", LongType()),
    ("uploaded_at", TimestampType()),
    ("text", StringType()),
)

UPLOADS = _schema(
    ("upload_id", LongType()),
    ("department", StringType()),
    ("scheme", IntegerType()),
    ("cohort_semester", IntegerType()),
    ("run_id", LongType()),
    ("file_name", StringType()),
    ("uploaded_at", TimestampType()),
)

SGPA_HISTORY = _schema(
    ("id", LongType()),
    ("usn", StringType()),
    ("semester", IntegerType()),
    ("student_name", StringType()),
    ("sgpa", SGPA_TYPE),
    ("recorded_at", TimestampType()),
)

LEDGER = _schema(
    ("usn", StringType()),
    ("student_name", StringType()),
    ("department", StringType()),
    ("semester", IntegerType()),
    ("scheme", IntegerType()),
    ("sgpa", SGPA_TYPE),
    ("total_credits", IntegerType()),
    ("cgpa", SGPA_TYPE),
)

MARK_EDITS = _schema(
    ("edit_seq", LongType()),
    ("mark_id", LongType()),
    ("internal_marks", IntegerType()),
    ("external_marks", IntegerType()),
    ("total_marks", IntegerType()),
    ("result", StringType()),
    ("edited_at", TimestampType()),
)

SYLLABI = _schema(
    ("syllabus_id", LongType()),
    ("department", StringType()),
    ("scheme", IntegerType()),
    ("file_name", StringType()),
    ("uploaded_at", TimestampType()),
    ("text", StringType()),
)

TERMS = _schema(("text", StringType()), ("label", IntegerType()))

RANKED_SUBJECT = StructType(
    [
        StructField("code", StringType(), True),
        StructField("name", StringType(), True),
        StructField("rank", IntegerType(), True),
    ]
)

DIFFICULTY_RUNS = _schema(
    ("analysis_id", LongType()),
    ("run_id", LongType()),
    ("syllabus_id", LongType()),
    ("semester", IntegerType()),
    ("most_code", StringType()),
    ("most_name", StringType()),
    ("least_code", StringType()),
    ("least_name", StringType()),
    ("subjects", ArrayType(RANKED_SUBJECT, True)),
    ("analysed_at", TimestampType()),
)

DOCUMENTS = _schema(("path", StringType()), ("content", BinaryType()))

TABLES = {
    "subjects": SUBJECTS,
    "roster": ROSTER,
    "marks": MARKS,
    "cards": CARDS,
    "uploads": UPLOADS,
    "sgpa_history": SGPA_HISTORY,
    "ledger": LEDGER,
    "mark_edits": MARK_EDITS,
    "syllabi": SYLLABI,
    "terms": TERMS,
    "difficulty_runs": DIFFICULTY_RUNS,
}
