"""Workbook cells against plain Python, and CSV files that read back by column name."""

from pyspark.sql import functions as F

from gradeflow.operators import grading, reports, workbooks
from gradeflow.plans import jobs
from gradeflow.schemas import COHORT_RUN
from gradeflow.sources import sinks
from gradeflow.sources.tables import read_table

FIELDS = ("Subject Code", "Subject Name", "Internal Marks", "External Marks", "Total Marks", "Result", "Credit", "Grade Point", "C*GP")


def text(value):
    return None if value is None else str(value)


def by_hand(students, counts):
    lines, runs = [], {tuple(s[c] for c in COHORT_RUN) for s in students}
    for run in runs:
        own = [s for s in students if tuple(s[c] for c in COHORT_RUN) == run]
        width = max(len(s.subjects) for s in own)
        student = ["Semester", "University Seat Number", "Student Name"]
        groups = [f"{field} {i}" for i in range(1, width + 1) for field in FIELDS]
        lines.append((run, "Result Sheet", True, student + groups + ["Total C*GP", "Total Credits", "SGPA", "Total Marks", "%", "Result", "Rank"]))
        lines.append((run, "Results Count", True, ["Subject Code", "FCD", "FC", "SC", "Fail", "Withheld"]))
        lines.append((run, "Top 3 Toppers", True, [*student, "SGPA", "Rank"]))
        for s in own:
            key = [str(s.semester), s.usn, s.student_name]
            subjects = [text(value) for subject in s.subjects for value in subject] + [None] * 9 * (width - len(s.subjects))
            totals = [f"{s.total_cgp:.2f}", s.total_credits, f"{s.sgpa:.2f}", s.total_marks, f"{s.percentage:.2f}%", s["class"], s["rank"]]
            lines.append((run, "Result Sheet", False, key + subjects + [str(t) for t in totals]))
            if s["rank"] <= 3:
                lines.append((run, "Top 3 Toppers", False, [*key, f"{s.sgpa:.2f}", str(s["rank"])]))
    for c in counts:
        cells = [c.subject_code, *(f"{c[n]}/{c.n_total}" for n in ("n_fcd", "n_fc", "n_sc", "n_fail", "n_withheld"))]
        lines.append((tuple(c[k] for k in COHORT_RUN), "Results Count", False, cells))
    return lines


def test_workbooks_read_back_by_column_name(spark, sf0001, scratch):
    marks, subjects = read_table(spark, sf0001, "marks"), read_table(spark, sf0001, "subjects")
    runs = marks.select(*COHORT_RUN).distinct().orderBy(F.desc("run_id")).limit(4).checkpoint()
    marks = marks.join(runs, list(COHORT_RUN), "left_semi").checkpoint()
    cells = jobs.export_workbooks(marks, subjects, scratch)
    found = [(tuple(r[c] for c in COHORT_RUN), r.sheet, r.is_header, r.cells) for r in cells.collect()]
    students = grading.grade_cohorts(marks, subjects, with_subjects=True).collect()
    expected = by_hand(students, reports.subject_distribution(marks).collect())
    assert sorted(found, key=str) == sorted(expected, key=str)

    run = runs.first()
    folder = f"{scratch}/files/version=0/department={run.department}/scheme={run.scheme}/cohort_semester={run.cohort_semester}/run_id={run.run_id}"
    for sheet in ("Result Sheet", "Results Count", "Top 3 Toppers"):
        read = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{folder}/sheet={sheet}/part=0")
        own = [r for r in found if r[0] == tuple(run) and r[1] == sheet]
        header = next(r[3] for r in own if r[2])
        assert len(set(header) - set(read.columns)) <= 2
        if sheet != "Result Sheet":
            assert read.columns == header
        assert sorted(map(str, (list(r) for r in read.collect()))) == sorted(str(r[3]) for r in own if not r[2])


def test_long_sheets_are_dealt_over_files(spark):
    rows = [("A", 2021, 1, 1, "Results Count", k == 0, [f"cell {k}", None, 'a "quoted", one']) for k in range(101)]
    cells = spark.createDataFrame(rows, "department string, scheme int, cohort_semester int, run_id long, sheet string, is_header boolean, cells array<string>")
    files = [f.value.split("\n") for f in workbooks.sheet_files(cells, file_lines=25).collect()]
    assert len(files) == 4 and all(f[0] == '"cell 0",,"a ""quoted"", one"' for f in files)
    assert sorted(line for f in files for line in f[1:]) == sorted(f'"cell {k}",,"a ""quoted"", one"' for k in range(1, 101))
    assert sinks.LIVE.startswith("_")
