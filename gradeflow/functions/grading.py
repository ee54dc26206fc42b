"""Grading Column expressions: bands, classes and exact roundings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeflow import policy


def grade_point(total: Column, bands=policy.GRADE_BANDS) -> Column:
    """Grade point of a repaired total; 0 outside every band."""
    expr = None
    for low, high, point in bands:
        cond = total.between(low, high)
        expr = F.when(cond, F.lit(point)) if expr is None else expr.when(cond, F.lit(point))
    return expr.otherwise(F.lit(0)).cast("int")


def is_fail_result(result: Column) -> Column:
    """True only for the exact failing letter (NULL-safe: NULL is not a fail)."""
    return F.coalesce(result == F.lit(policy.RESULT_FAIL), F.lit(False))


def is_withheld_result(result: Column) -> Column:
    return F.coalesce(result == F.lit(policy.RESULT_WITHHELD), F.lit(False))


def subject_class(total: Column, result: Column) -> Column:
    """Per-subject class used by the result-count sheet."""
    expr = F.when(is_fail_result(result), F.lit(policy.SUBJECT_FAIL))
    for name, floor in policy.SUBJECT_CLASS_FLOORS:
        expr = expr.when(total >= floor, F.lit(name))
    return expr.otherwise(F.lit(policy.SUBJECT_FAIL))


def student_class(percentage: Column, has_fail: Column) -> Column:
    """Overall class from the percentage, failing on any failed subject."""
    expr = F.when(has_fail, F.lit(policy.STUDENT_FAIL))
    for name, floor in policy.STUDENT_CLASS_FLOORS:
        expr = expr.when(percentage >= floor, F.lit(name))
    return expr.otherwise(F.lit(policy.STUDENT_FAIL))


def sgpa(credit_points: Column, total_credits: Column) -> Column:
    """Credit-weighted grade point average to two decimals, 0.00 without credits.

    The quotient is a double, rounded on its exact binary value with ties to
    even (77/8 = 9.625 gives 9.62). ``format_number`` rounds exactly that way;
    ``round`` and ``bround`` first go through the shortest decimal string and
    disagree on values such as 2.675.
    """
    quotient = credit_points.cast("double") / total_credits.cast("double")
    text = F.regexp_replace(F.format_number(quotient, 2), ",", "")
    return F.when(total_credits == 0, F.lit(0).cast("decimal(4,2)")).otherwise(text.try_cast("decimal(4,2)"))


def half_up_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` decimals.

    Both inputs are integers (amounts already multiplied by 10**scale on the
    numerator side), so the rounding is exact integer arithmetic:
    ``(2|n| + |d|) div (2|d|)`` with the sign restored. Returns a DECIMAL with
    ``scale`` decimals, 0 when the denominator is 0.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    top = F.abs(n) * 2 + F.abs(d)
    bottom = F.abs(d) * 2
    # (top - top % bottom) is an exact multiple of bottom, so the division is exact.
    units = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    value = signed / F.lit(10**scale)
    return F.when(d == 0, F.lit(0)).otherwise(value).cast(f"decimal(36,{scale})")
