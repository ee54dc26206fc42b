"""Workbooks of cohort runs as flat sheets: rows of text cells, and CSV files.

A run's result sheet has a group of columns per subject, as many groups as its
longest subject list. Widths therefore differ between runs, and cells are kept
as one list per line, headed by the list of column names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.operators.grading import null_safe_join, toppers
from gradeflow.operators.reports import CLASS_COUNTS
from gradeflow.schemas import COHORT_RUN

RESULT_SHEET, RESULTS_COUNT, TOPPERS = "Result Sheet", "Results Count", "Top 3 Toppers"
STUDENT_HEADER = ("Semester", "University Seat Number", "Student Name")
SUBJECT_HEADER = ("Subject Code", "Subject Name", "Internal Marks", "External Marks", "Total Marks", "Result", "Credit", "Grade Point", "C*GP")
TOTAL_HEADER = ("Total C*GP", "Total Credits", "SGPA", "Total Marks", "%", "Result", "Rank")
COUNT_HEADER = ("Subject Code", "FCD", "FC", "SC", "Fail", "Withheld")
TOPPER_HEADER = (*STUDENT_HEADER, "SGPA", "Rank")
# Lines that one file of a sheet may hold, about.
FILE_LINES = 10_000


def _texts(*values: Column | str) -> Column:
    return F.array(*((F.col(v) if isinstance(v, str) else v).cast("string") for v in values))


def _names(names: tuple[str, ...]) -> Column:
    return F.array(*map(F.lit, names))


def _sheet(lines: DataFrame, name: str, is_header: bool, cells: Column) -> DataFrame:
    return lines.select(*COHORT_RUN, F.lit(name).alias("sheet"), F.lit(is_header).alias("is_header"), cells.alias("cells"))


def workbook_cells(sheet: DataFrame, counts: DataFrame) -> DataFrame:
    """All sheets of all cohort runs, from graded students with ``subjects`` and from subject counts.

    One row per line with its ``cells`` as text, and one per sheet with
    ``is_header`` and the column names. Cells beyond a student's last subject are
    NULL.
    """
    runs = sheet.groupBy(*COHORT_RUN).agg(F.max(F.size("subjects")).alias("width"))
    wide = null_safe_join(sheet, runs, list(COHORT_RUN))
    places = F.sequence(F.lit(1), F.col("width"))
    fields = sheet.schema["subjects"].dataType.elementType.names
    subjects = F.flatten(F.transform(places, lambda i: F.array(*(F.get("subjects", i - 1)[f].cast("string") for f in fields))))
    percent = F.concat(F.col("percentage").cast("decimal(6,2)").cast("string"), F.lit("%"))
    sgpa = F.col("sgpa").cast("decimal(4,2)")
    totals = _texts(F.col("total_cgp").cast("decimal(12,2)"), "total_credits", sgpa, "total_marks", percent, "class", "rank")
    student = _texts("semester", "usn", "student_name")
    groups = F.flatten(F.transform(places, lambda i: F.array(*(F.concat_ws(" ", F.lit(name), i) for name in SUBJECT_HEADER))))
    labels = [F.concat_ws("/", name, "n_total") for name in (*(name for name, _ in CLASS_COUNTS), "n_withheld")]
    parts = [
        _sheet(runs, RESULT_SHEET, True, F.concat(_names(STUDENT_HEADER), groups, _names(TOTAL_HEADER))),
        _sheet(wide, RESULT_SHEET, False, F.concat(student, subjects, totals)),
        _sheet(runs, RESULTS_COUNT, True, _names(COUNT_HEADER)),
        _sheet(counts, RESULTS_COUNT, False, _texts("subject_code", *labels)),
        _sheet(runs, TOPPERS, True, _names(TOPPER_HEADER)),
        _sheet(toppers(sheet), TOPPERS, False, F.concat(student, _texts(sgpa, "rank"))),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def _csv_line(cells: Column) -> Column:
    """Quoted cells joined by commas; NULL is an empty cell without quotes."""
    quoted = F.transform(cells, lambda c: F.coalesce(F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')), F.lit("")))
    return F.array_join(quoted, ",")


def sheet_files(cells: DataFrame, file_lines: int = FILE_LINES) -> DataFrame:
    """The text of every CSV file of the workbooks, the header first and lines in the order of their cells.

    A sheet of more than ``file_lines`` lines is dealt over several ``part`` files,
    so that no task gathers more.
    """
    key = [*COHORT_RUN, "sheet"]
    heads = cells.filter("is_header").select(*key, _csv_line(F.col("cells")).alias("head"))
    lines = cells.filter("not is_header")
    sizes = lines.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / file_lines).alias("parts"))
    heads = null_safe_join(heads, sizes, key, "left")
    # Runs and sheets are few next to their lines.
    placed = null_safe_join(lines, heads, key).withColumn("part", F.pmod(F.xxhash64("cells"), F.col("parts")).cast("int"))
    files = placed.groupBy(*key, "part").agg(
        F.first("head").alias("head"), F.array_sort(F.collect_list(F.struct("cells", _csv_line(F.col("cells")).alias("line")))).alias("lines")
    )
    return files.select(F.concat_ws("\n", "head", "lines.line").alias("value"), *key, "part")
