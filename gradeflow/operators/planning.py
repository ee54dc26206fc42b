"""Looking ahead: subjects that foretell failures, resit exam slots, expected averages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.functions import is_fail_result, norm_code
from gradeflow.operators.history import latest_sgpa
from gradeflow.operators.marks import number_in_order
from gradeflow.operators.reports import pending_backlogs
from gradeflow.session import shared_dir

# Students are dealt into this many groups; a forecast never learns from the student's own.
FORECAST_GROUPS = 10
# Weight, in students, of the assumption that the average stays as it is.
FORECAST_PRIOR = 5.0


def failure_chains(marks: DataFrame) -> DataFrame:
    """How often students fail a later subject, after failing an earlier one and after passing it.

    First attempts count, and only students who took ``first_code`` in a smaller
    cohort semester than ``later_code``. A rate is NULL where it has no students.
    First attempts are stored before they meet themselves, so that Spark can
    split a student with very many subjects; pairs are counted in each task
    before they are shuffled.
    """
    shared_dir(marks.sparkSession)
    attempt = F.struct("cohort_semester", "run_id", "id", is_fail_result(F.col("result")).alias("failed"))
    first = (
        marks.groupBy(norm_code(F.col("usn")).alias("usn"), norm_code(F.col("subject_code")).alias("code"))
        .agg(F.min(attempt).alias("a"))
        .select("usn", "code", F.col("a.cohort_semester").alias("taken"), F.col("a.failed").alias("failed"))
        .checkpoint()
    )
    pairs = first.alias("f").join(first.alias("l"), F.expr("f.usn = l.usn and f.taken < l.taken"))
    counts = pairs.groupBy(F.col("f.code").alias("first_code"), F.col("l.code").alias("later_code")).agg(
        F.count(F.lit(1)).alias("n_students"),
        F.count_if("f.failed").alias("n_failed_first"),
        F.count_if(F.expr("f.failed and l.failed")).alias("both"),
        F.count_if("l.failed").alias("later"),
    )
    return counts.select(
        "first_code",
        "later_code",
        "n_students",
        "n_failed_first",
        F.try_divide("both", "n_failed_first").alias("rate_after_fail"),
        F.expr("try_divide(later - both, n_students - n_failed_first)").alias("rate_after_pass"),
    )


def _choose_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give each subject, in planning order, the first slot that no earlier clashing one has."""
    chosen: dict[int, int] = {}
    for batch in batches:
        for position, taken, earlier in zip(batch["position"], batch["taken"], batch["earlier"]):
            used = set(taken) | {chosen[p] for p in earlier}
            chosen[position] = next(slot for slot in range(1, len(used) + 2) if slot not in used)
        yield pd.DataFrame({"position": batch["position"], "slot": [chosen[p] for p in batch["position"]]})


def resit_timetable(marks: DataFrame, block: int = 2_000) -> DataFrame:
    """An exam slot for every subject with open failures; no student has two exams in one slot.

    Subjects are planned by falling number of students, then by code. Each takes
    the first slot free of the clashing subjects planned before it. They are
    planned ``block`` at a time, and all that a task holds of the earlier blocks
    is the slots they block, so a catalogue of any size fits.
    """
    spark = marks.sparkSession
    shared_dir(spark)
    students = marks.withColumn("usn", norm_code(F.col("usn")))
    open_now = pending_backlogs(students).select("usn", "subject_code").checkpoint()
    sizes = open_now.groupBy("subject_code").agg(F.count(F.lit(1)).alias("n_students"))
    order = F.struct((-F.col("n_students")).alias("size"), "subject_code")
    subjects = number_in_order(sizes.withColumn("order", order), "order", 0).drop("order").checkpoint()

    exams = open_now.join(subjects.select("subject_code", "position"), "subject_code").select("usn", "position").checkpoint()
    before = exams.withColumnRenamed("position", "earlier")
    clashes = exams.join(before, "usn").filter("earlier < position").select("position", "earlier").distinct().checkpoint()
    both_ways = clashes.select(F.explode(F.array("position", "earlier")).alias("position"))
    n_clashes = both_ways.groupBy("position").agg(F.count(F.lit(1)).alias("n_clashes"))

    slots = spark.createDataFrame([], "position long, slot int")
    for start in range(1, subjects.count() + 1, block):
        now = F.col("position").between(start, start + block - 1)
        limits = clashes.filter(now).join(slots.withColumnRenamed("position", "earlier"), "earlier", "left")
        limits = limits.groupBy("position").agg(
            F.collect_set("slot").alias("taken"), F.collect_list(F.when(F.col("slot").isNull(), F.col("earlier"))).alias("earlier")
        )
        none = {"taken": F.coalesce("taken", F.array().cast("array<int>")), "earlier": F.coalesce("earlier", F.array().cast("array<long>"))}
        todo = subjects.filter(now).select("position").join(limits, "position", "left").withColumns(none)
        chosen = todo.repartition(1).sortWithinPartitions("position").mapInPandas(_choose_slots, "position long, slot int")
        slots = slots.unionByName(chosen.checkpoint())
    planned = subjects.join(slots, "position").join(n_clashes, "position", "left")
    return planned.select("subject_code", "n_students", F.coalesce("n_clashes", F.lit(0)).alias("n_clashes"), "slot")


def _weights(sums: list, features: int) -> list[tuple]:
    """Ridge weights per semester and group of students, from the sums of all other groups."""
    found = []
    for semester in range(2, 9):
        for group in range(FORECAST_GROUPS):
            others = [row for row in sums if row["semester"] == semester and row["student_group"] != group]
            total = np.array([sum(row[f"m{i}{j}"] for row in others) for i in range(features) for j in range(i, features + 1)], float)
            square, target, at = np.zeros((features, features)), np.zeros(features), 0
            for i in range(features):
                for j in range(i, features + 1):
                    if j < features:
                        square[i, j] = square[j, i] = total[at] / 1e4
                    else:
                        target[i] = total[at] / 1e4
                    at += 1
            weights = np.linalg.solve(square + FORECAST_PRIOR * np.eye(features), target)
            found.append((semester, group, [float(w) for w in weights]))
    return found


def forecast_sgpa(history: DataFrame) -> DataFrame:
    """Forecast of every semester average that follows a recorded one.

    ``predicted`` starts from the previous average and adds the change that
    students with a like average and a like distance from their own mean have
    seen. The weights are a regression per semester, learnt from other groups of
    students than the student's own. They rest on whole-number sums, so they don't
    depend on how the rows are spread. Without anything to learn from, the
    forecast is the previous average. ``actual`` is NULL for semesters to come.
    """
    spark = history.sparkSession
    shared_dir(spark)
    recorded = latest_sgpa(history).filter("semester between 1 and 8 and sgpa is not null")
    # A student has eight semesters at most.
    student = Window.partitionBy("usn").orderBy("semester")
    following = F.lead(F.struct("semester", "sgpa")).over(student)
    so_far = F.avg("sgpa").over(student.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hundredths = (F.col("prev_sgpa") * 100).cast("long")
    rows = (
        recorded.select("usn", (F.col("semester") + 1).cast("int").alias("semester"), F.col("sgpa").alias("prev_sgpa"),
                        following.alias("next"), so_far.alias("mean"))
        .filter("semester <= 8")
        .withColumn("actual", F.when(F.col("next.semester") == F.col("semester"), F.col("next.sgpa")))
        .withColumn("student_group", F.pmod(F.xxhash64("usn"), F.lit(FORECAST_GROUPS)).cast("int"))
        .withColumn("x", F.array(F.lit(100).cast("long"), hundredths - 700, F.round(F.col("mean") * 100).cast("long") - hundredths))
        .drop("next", "mean")
        .checkpoint()
    )
    change = (F.col("actual") * 100).cast("long") - hundredths
    values = [F.col("x")[i] for i in range(3)] + [change]
    sums = [F.sum(values[i] * values[j]).alias(f"m{i}{j}") for i in range(3) for j in range(i, 4)]
    # One row per semester and group of students reaches the driver.
    learnt = rows.filter("actual is not null").groupBy("semester", "student_group").agg(*sums).collect()
    weights = F.broadcast(spark.createDataFrame(_weights(learnt, 3), "semester int, student_group int, w array<double>"))
    step = sum((F.col("x")[i] * F.col("w")[i] for i in range(1, 3)), F.col("x")[0] * F.col("w")[0]) / 100
    predicted = F.greatest(F.lit(0.0), F.least(F.lit(10.0), F.col("prev_sgpa").cast("double") + step))
    return rows.join(weights, ["semester", "student_group"]).select("usn", "semester", "prev_sgpa", "actual", predicted.alias("predicted"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean squared error per semester, of the forecast and of simply repeating the previous average."""
    def error(name: str):
        return F.avg(F.pow(F.col(name).cast("double") - F.col("actual").cast("double"), F.lit(2))).alias(f"{name}_error")

    known = forecast.filter("actual is not null")
    return known.groupBy("semester").agg(F.count(F.lit(1)).alias("n_students"), error("predicted"), error("prev_sgpa"))
