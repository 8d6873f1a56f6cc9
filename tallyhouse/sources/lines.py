"""Line numbering for text files read in parallel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallyhouse.operators.joins import lookup
from tallyhouse.session import stage


def number_lines(df: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Replace the ``_metadata`` column of a file scan with ``line_no``, starting at 1 in each file.

    ``file_columns`` identify a logical file, which may span several part files, numbered in name order.
    Lines are numbered within each split, and only the per-split counts are shuffled and staged.
    The text is not materialized, so every action on the result rereads the files.
    """
    rows = _with_fixed_splits(
        df.selectExpr(
            "* EXCEPT (_metadata)",
            "_metadata.file_path AS _piece",
            "_metadata.file_block_start AS _split",
            "monotonically_increasing_id() AS _serial",
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(*file_columns).orderBy("_piece", "_split")
    )
    offsets = stage(
        rows.groupBy(*file_columns, "_piece", "_split")
        .agg(count("*").alias("lines"), F.max("_serial").alias("last_serial"))
        .select(
            "_piece", "_split", (cumulative_lines - col("last_serial")).alias("_offset")
        )
    )
    numbered = lookup(rows, offsets, ["_piece", "_split"]).withColumn(
        "line_no", expr("_serial + _offset")
    )
    return numbered.drop("_piece", "_split", "_serial", "_offset")


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin the input splits by planning the scan once. Otherwise they would vary with the number of executors."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )
