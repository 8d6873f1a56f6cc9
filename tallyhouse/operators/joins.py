"""Joins from large, possibly skewed fact tables to tables with one row per key.

None of these joins forces a broadcast. Spark broadcasts a side whose estimated or measured size is under its
threshold, and otherwise shuffles both sides and splits skewed partitions.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, zeroifnull

from tallyhouse.operators.sets import union_all

type Keys = str | Sequence[str]

_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"
# Approximate ratio of in-memory size to Parquet size.
_PARQUET_EXPANSION_FACTOR = 10


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Keys,
    how: str = "left",
    nulls_equal: bool = False,
) -> DataFrame:
    """Enrich ``facts`` with the columns of ``dimension``. With ``how="inner"``, unmatched facts are dropped."""
    return _skew_safe_join(facts, dimension, on, how, nulls_equal)


def fan_out_join(df: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Left-join to a table with any number of rows per key. Both sides are read twice.

    Spark can split skewed partitions on only the left side of a left join, but on both sides of an inner join.
    """
    return union_all(lookup(df, other, on, "inner"), drop_matching(df, other, on))


def keep_matching(
    df: DataFrame, other: DataFrame, on: Keys, nulls_equal: bool = False
) -> DataFrame:
    """Return the rows whose join key exists in ``other`` (left semi join)."""
    return _skew_safe_join(df, _distinct_keys(other, on), on, "left_semi", nulls_equal)


def drop_matching(
    df: DataFrame, other: DataFrame, on: Keys, nulls_equal: bool = False
) -> DataFrame:
    """Return the rows whose join key doesn't exist in ``other`` (left anti join).

    Unlike ``NOT IN``, a null key in ``other`` doesn't filter out every row.
    """
    return _skew_safe_join(df, _distinct_keys(other, on), on, "left_anti", nulls_equal)


def flag_matching(
    df: DataFrame, other: DataFrame, on: Keys, flag_col: str, nulls_equal: bool = False
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether the row's join key exists in ``other``."""
    flagged_keys = _distinct_keys(other, on).selectExpr("*", f"true AS {flag_col}")
    return _skew_safe_join(df, flagged_keys, on, "left", nulls_equal).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def expand_wildcard(
    rules: DataFrame, members: DataFrame, group: str, member: str
) -> DataFrame:
    """Join members to the rules in their ``group`` whose ``member`` either matches or is null (a wildcard).

    Using two equi-joins avoids pairing a member with the rules for other members of its group.
    """
    wildcards = rules.filter(col(member).isNull()).drop(member)
    return lookup(members, wildcards, group, "inner").unionByName(
        lookup(members, rules, [group, member], "inner")
    )


def reconcile(
    actual: DataFrame, expected: DataFrame, on: Sequence[str], measures: tuple[str, str]
) -> DataFrame:
    """Compare two sets of totals with a full outer join, keeping keys present on only one side.

    ``difference`` is the first measure minus the second, with null treated as 0.
    """
    actual_col, expected_col = measures
    joined = actual.join(expected, list(on), "full")
    return joined.withColumn(
        "difference", zeroifnull(actual_col) - zeroifnull(expected_col)
    )


@contextmanager
def broadcasts_by_size_in_memory(spark: SparkSession) -> Iterator[None]:
    """Apply the session's broadcast threshold to uncompressed sizes for joins executed within this context.

    Spark estimates sizes from compressed files, so it could broadcast tables many times larger than the threshold.
    The planning-time threshold is lowered to allow for this. Tables above it are shuffled, and adaptive query
    execution still broadcasts them if they turn out to be small.
    """
    saved = {
        name: spark.conf.get(name, None)
        for name in (_BROADCAST_THRESHOLD_CONF, _AQE_BROADCAST_THRESHOLD_CONF)
    }
    threshold = spark._jconf.autoBroadcastJoinThreshold()
    spark.conf.set(
        _AQE_BROADCAST_THRESHOLD_CONF, saved[_AQE_BROADCAST_THRESHOLD_CONF] or threshold
    )
    spark.conf.set(_BROADCAST_THRESHOLD_CONF, threshold // _PARQUET_EXPANSION_FACTOR)
    try:
        yield
    finally:
        for name, value in saved.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _skew_safe_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str, nulls_equal: bool
) -> DataFrame:
    """Build an equi-join whose skewed partitions adaptive query execution can always split.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was just
    grouped by the join key would skip its shuffle and leave the hot key in one task. Null-safe
    equality hashes differently from a group-by, so it forces a new shuffle on both sides.
    """
    key_aliases = {name: f"_right_{name}" for name in _key_columns(on)}
    right = right.withColumnsRenamed(key_aliases)
    if not nulls_equal:
        right = right.filter(
            " AND ".join(f"{alias} IS NOT NULL" for alias in key_aliases.values())
        )
    condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return left.join(right, condition, how).drop(*key_aliases.values())


def _distinct_keys(df: DataFrame, on: Keys) -> DataFrame:
    return df.selectExpr(*_key_columns(on)).distinct()


def _key_columns(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
