"""Compute running totals over a whole table without shuffling it into a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def with_offsets(
    df: DataFrame, group_col: str, order_col: str, size_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``size_col`` over preceding rows ordered by (``group_col``, ``order_col``).

    That pair must be unique. A single task processes one row per group, and each group is processed within one task,
    so the caller must bound both the number of groups and their size.
    """
    totals = df.groupBy(group_col).agg(F.sum(size_col).alias("total"))
    group_offsets = totals.select(
        group_col,
        (F.sum("total").over(Window.orderBy(group_col)) - col("total")).alias(
            output_col
        ),
    )
    offset_in_group = F.sum(size_col).over(
        Window.partitionBy(group_col).orderBy(order_col)
    ) - col(size_col)
    return df.join(group_offsets, group_col).withColumn(
        output_col, col(output_col) + offset_in_group
    )
