"""Running totals within groups of any size: a group larger than a task's share is worked out by several tasks."""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventstats.llm.batches import stored


def in_ranges(spark: SparkSession, rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows dealt to tasks by ranges of group and order and stored; ``task`` tells where each one went."""
    return stored(spark, rows.repartitionByRange(group, *order).withColumn("task", F.spark_partition_id()))


def running(rows: DataFrame, group: str, order: list[str], columns: list[str], total: Callable[[Column], Column] = F.sum,
            plus: Callable[[Column, Column], Column] = add) -> DataFrame:
    """``columns`` replaced by their totals over the rows of the group so far, this one included.

    ``rows`` come from ``in_ranges`` with the same group and order. What earlier
    tasks hold of a group is added to each row; only groups that go on from one
    task to the next have such a remainder, fewer than there are tasks.
    """
    earlier = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, "task").agg(*[total(F.col(c)).alias(c) for c in columns])
    before = parts.select(group, "task", *[total(F.col(c)).over(earlier).alias(f"{c}_before") for c in columns])
    so_far = Window.partitionBy(group, "task").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.join(F.broadcast(before.where(F.col(f"{columns[0]}_before").isNotNull())), [group, "task"], "left")
    sums = {c: total(F.col(c)).over(so_far) for c in columns}
    return joined.withColumns({c: F.when(F.col(f"{c}_before").isNull(), x).otherwise(plus(x, F.col(f"{c}_before")))
                               for c, x in sums.items()}).drop(*[f"{c}_before" for c in columns])
