"""Validity intervals, as-of joins and month expansion, all without range or cross joins."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    months_between,
    sequence,
    trunc,
    when,
    year,
)

from tallyhouse.operators.joins import lookup


def with_valid_until(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Add an exclusive ``valid_until``: the key's next ``date_col`` value, or null for its latest row.

    The input has one row per key and date, so the number of dates bounds each window partition. Without keys,
    the window is partitioned by year, and each year's last row takes the earliest date in any later year.
    """
    if keys:
        return df.withColumn(
            "valid_until",
            lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col)),
        )
    starts = (
        df.groupBy(year(date_col))
        .agg(F.min(date_col).alias(date_col))
        .select(collect_list(date_col))
        .scalar()
    )
    next_in_year = lead(date_col).over(
        Window.partitionBy(year(date_col)).orderBy(date_col)
    )
    next_year_start = array_min(
        F.filter("_first_days", lambda first: first > col(date_col))
    )
    with_starts = df.withColumn("_first_days", starts)
    return with_starts.withColumn(
        "valid_until", coalesce(next_in_year, next_year_start)
    ).drop("_first_days")


def expand_months(
    df: DataFrame,
    start: Column | str,
    end: Column | str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Explode each row into one row per ``month_date``, from the month of ``start`` to that of ``end``, inclusive.

    Months before ``first`` and after ``last`` are excluded. A null or reversed range produces no rows.
    """
    lower = trunc(start, "month")
    upper = trunc(end, "month")
    has_bounds = lower.isNotNull() & upper.isNotNull()
    if first:
        lower = greatest(lower, lit(first))
    if last:
        upper = least(upper, lit(last))
    offsets = when(
        has_bounds & (lower <= upper),
        sequence(lit(0), months_between(upper, lower).cast("int")),
    )
    expanded = df.withColumn("_low", lower).withColumn("_step", explode(offsets))
    return expanded.withColumn("month_date", add_months("_low", "_step")).drop(
        "_low", "_step"
    )


def asof_join(
    facts: DataFrame,
    series: DataFrame,
    key: str,
    fact_date_col: str,
    series_date_col: str,
) -> DataFrame:
    """Left-join each fact to the latest ``series`` row for its key on or before the fact's date.

    Values are null before the first row, and the latest row never expires. Each interval is exploded into
    the months it overlaps, which makes this an equi-join with at most 31 candidates per fact.
    Facts dated after the latest row are joined on that row's month.
    """
    intervals = with_valid_until(series, [key], series_date_col)
    by_month = expand_months(
        intervals, series_date_col, coalesce("valid_until", series_date_col)
    ).withColumnsRenamed(
        {
            key: "_key",
            "month_date": "_month",
            series_date_col: "_from",
            "valid_until": "_until",
        }
    )
    latest_dates = series.groupBy(key).agg(F.max(series_date_col).alias("_newest"))
    join_condition = expr(
        f"""{key} = _key AND trunc(least({fact_date_col}, _newest), 'month') = _month
            AND {fact_date_col} >= _from AND (_until IS NULL OR {fact_date_col} < _until)"""
    )
    joined = lookup(facts, latest_dates, key).join(by_month, join_condition, "left")
    return joined.drop("_key", "_month", "_from", "_until", "_newest")
