"""Plan-shaping helpers: skew-safe ranks and exact sums of marks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def worst_rank(df: DataFrame, group: Sequence[str], value: str, out: str) -> DataFrame:
    """Descending rank where ties share the worst place: 12, 9, 9, 3 -> 1, 3, 3, 4.

    The rank of a row is the number of rows of its group whose ``value`` is at
    least its own. Instead of a window over every row of a group (one task per
    group, however large), rows are first counted per distinct value, the
    running count runs over distinct values only, and the result is joined
    back on (group, value), so a huge group still spreads over many tasks.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    running = (
        Window.partitionBy(*group)
        .orderBy(F.col(value).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranks = counts.select(*group, value, F.sum("_n").over(running).cast("int").alias(out))
    return df.join(ranks, [*group, value])


def sum_of_marks(marks: str) -> Column:
    """The sum of a column of marks: equal marks in any order give equal totals.

    Marks are added as decimals, free of rounding. What a decimal can't hold,
    digits beyond the sixth and marks of a trillion or more, is added beside
    them as doubles, so that every mark counts and none stops the job.
    """
    mark = F.col(marks)
    exact = mark.try_cast("decimal(18,6)")
    rest = mark - F.coalesce(exact.cast("double"), F.lit(0.0))
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.sum(rest)
