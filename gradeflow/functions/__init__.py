"""Column expressions shared by the operators."""

from gradeflow.functions.grading import (
    grade_point,
    half_up_ratio,
    is_fail_result,
    is_withheld_result,
    sgpa,
    student_class,
    subject_class,
)
from gradeflow.functions.text import clean_name, delete_chars, leading_int, norm_code, strip, utc_date

__all__ = [
    "clean_name",
    "delete_chars",
    "grade_point",
    "half_up_ratio",
    "is_fail_result",
    "is_withheld_result",
    "leading_int",
    "norm_code",
    "sgpa",
    "strip",
    "student_class",
    "subject_class",
    "utc_date",
]
