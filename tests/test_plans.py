"""Physical plans: the queries stay on the JVM, never pair all rows and prune their scans.

Job queries (those that write tables) are left out: their returned plan is a
read of what they wrote. Everything else is planned, not run.
"""

import inspect

import pytest

from gradeflow.plans import named_queries

JOB_QUERIES = {
    "admit_uploads", "apply_corrections", "approx_distinct_students", "backfill_difficulty", "card_marks", "cgpa_history", "clean_terms", "cohort_workbooks", "dedupe_marks",
    "difficulty_summary", "grade_cohorts", "grade_uploads", "import_result_sheets", "record_sgpa_run", "register_subjects", "regrade_after_corrections",
    "result_sheet", "syllabus_difficulty", "train_difficulty_model", "upload_window_counts", "upsert_ledger",
}
# One-row global aggregates: only per-task partial results reach the single task.
GLOBAL_AGGREGATES = {"evaluate_model"}
PLANNED = sorted(
    name
    for name, fn in inspect.getmembers(named_queries, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == named_queries.__name__ and name not in JOB_QUERIES
)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_and_no_all_pairs(spark, sf0001, name):
    plan = plan_of(getattr(named_queries, name)(spark, sf0001))
    for node in ("EvalPython", "PythonUDF", "MapInArrow", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"
    if name not in GLOBAL_AGGREGATES:
        assert "SinglePartition" not in plan, f"{name} moves all rows to one task"


def test_marks_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(named_queries.attach_credits(spark, sf0001))
    assert "struct<id:bigint,subject_code:string>" in plan
    late = plan_of(named_queries.late_arrivals(spark, sf0001))
    assert "subject_name" not in late and "student_name" not in late
