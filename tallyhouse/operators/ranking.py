"""Ranking and deduplication of rows by key.

Sort keys are compared column by column, with nulls lowest. Spark also applies the row number limit before
the shuffle, so each task only shuffles its own top rows and skewed keys cost no more than other keys.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    min_by,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import drop_matching, keep_matching
from tallyhouse.operators.reshape import with_column_no_pushdown
from tallyhouse.session import stage

type Columns = Sequence[Column | str]


def latest_by_key(df: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Return the latest row per key by ``order``. Null keys are treated as equal."""
    return first_by_key(df, keys, [desc(column) for column in order])


def drop_superseded(df: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Deduplicate like ``latest_by_key``, optimized for wide rows with few duplicates. Scans ``df`` three times.

    Duplicates are detected by key hash, and only those rows are ranked, using the actual keys. All other rows go
    through an anti join, which avoids a shuffle as long as the duplicate hashes are small enough to broadcast.
    """
    hashed = with_column_no_pushdown(df, "_key_hash", xxhash64(*keys))
    duplicate_hashes = stage(
        hashed.groupBy("_key_hash").count().filter("count > 1").drop("count")
    )
    latest = latest_by_key(
        keep_matching(hashed, duplicate_hashes, "_key_hash"), keys, order
    )
    return (
        drop_matching(hashed, duplicate_hashes, "_key_hash")
        .unionByName(latest)
        .drop("_key_hash")
    )


def first_by_key(df: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Return the first row per key by ``order``. Null keys are treated as equal."""
    return top_k(df, keys, order, 1, "_rank").drop("_rank")


def top_k(
    df: DataFrame, keys: Columns, order: Columns, k: int, rank_column: str
) -> DataFrame:
    """Return the first ``k`` rows per key, with their row number in ``rank_column``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= k)


def primary_and_others(
    df: DataFrame, keys: Columns, order: Columns, value_column: str, others: str
) -> DataFrame:
    """Return the first row per key, with the other rows' non-null ``value_column`` in the ordered array ``others``.

    Each array is a single value, so it must fit in a task's memory. Use ``first_by_key`` if only
    the first row is needed.
    """
    sort_key = struct(*order)
    ranked = df.groupBy(*keys).agg(
        min_by(struct("*"), sort_key).alias("_first"),
        sort_array(collect_list(struct(sort_key, value_column)))[value_column].alias(
            "_values"
        ),
    )
    return ranked.selectExpr(
        "_first.*", f"array_compact(slice(_values, 2, size(_values))) AS {others}"
    )


def latest_snapshot(df: DataFrame, column: str) -> DataFrame:
    """Return all rows with the maximum value of ``column``."""
    return df.filter(col(column) == df.select(F.max(column)).scalar())


def max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum of a timestamp column. Using it as a filter literal enables file skipping."""
    return df.select(F.max(column)).toArrow()[0][0].as_py()
