"""Number the rows of groups of any size without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.session import shared_dir


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` in the group (from 0, by ``order``, nulls first) and the group's ``total``.

    ``group`` must not be null. Rows are sorted in ranges, so a large group is
    spread over many tasks; only the size of each task's share is compared
    between tasks. The columns ``place`` and ``task`` are added on the way and
    must not exist yet.
    """
    shared_dir(rows.sparkSession)
    keys = [group, *order]
    # The checkpoint fixes which task holds which rows.
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("task", F.shiftright("place", 33))
    shares = placed.groupBy(group, "task").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("share"))
    earlier = F.sum("share").over(Window.partitionBy(group).orderBy("task")) - F.col("share")
    shares = shares.select(
        group, "task", (earlier - F.col("first")).alias("shift"), F.sum("share").over(Window.partitionBy(group)).alias("total")
    )
    return placed.join(shares, [group, "task"]).withColumn("position", F.col("place") + F.col("shift")).drop("task", "place", "shift")
