"""Previous-row lookups and slowly changing dimension (SCD) Type 2 history from periodic snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    first,
    lag,
    last,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from tallyhouse.operators.joins import lookup


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, block: Column
) -> DataFrame:
    """Add ``previous_<column>`` from the key's preceding row, without sorting all of a key's rows in one task.

    ``block`` sub-partitions each key and must be non-decreasing in ``order``. Each block is sorted
    independently, and only its last value is carried over to the next. Keys must not be null.
    """
    df = df.withColumn("_block", block)
    previous_block_values = (
        df.groupBy(*keys, "_block")
        .agg(max_by(column, struct(*order)).alias("_handed"))
        .withColumn(
            "_handed", lag("_handed").over(Window.partitionBy(*keys).orderBy("_block"))
        )
    )
    window = Window.partitionBy(*keys, "_block").orderBy(*order)
    previous = when(row_number().over(window) == 1, col("_handed")).otherwise(
        lag(column).over(window)
    )
    joined = lookup(df, previous_block_values, [*keys, "_block"])
    return joined.withColumn(f"previous_{column}", previous).drop("_block", "_handed")


def snapshots_to_history(
    snapshots: DataFrame,
    key: str,
    date_col: str,
    tracked: Sequence[str],
    carried: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history from full snapshots with one row per ``key`` and ``date_col``.

    A version is a maximal run of equal ``tracked`` values. Absence from a snapshot is also a state,
    with ``is_present`` false and null values. ``carried`` columns never trigger a new version and are forward-filled
    with their latest non-null value. Each version has ``version_no``, ``valid_from``, ``last_observed``,
    an inclusive ``valid_to`` (null while current) and the prior version's tracked values in ``previous``.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    state = struct("is_present", *tracked)
    version_end_rows = (
        _add_absence_rows(snapshots, key, date_col, [*tracked, *carried])
        .withColumns(
            {name: last(name, ignorenulls=True).over(window) for name in carried}
            | {
                "_first_day": first("valid_from").over(window),
                "_next_day": lead("valid_from").over(window),
                "_continues": state.eqNullSafe(lead(state).over(window)),
            }
        )
        .filter("NOT _continues")
    )
    return version_end_rows.withColumns(
        {
            "version_no": row_number().over(window),
            "valid_from": coalesce(lag("_next_day").over(window), "_first_day"),
            "valid_to": date_sub("_next_day", 1),
            "previous": lag(state).over(window),
        }
    ).drop("_first_day", "_next_day", "_continues")


def _add_absence_rows(
    snapshots: DataFrame, key: str, date_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add one absence row for each run of snapshots that a previously observed key is missing from.

    Only adjacent snapshot dates are needed, which avoids a cross join of keys and dates.
    """
    calendar = (
        snapshots.selectExpr(f"sort_array(collect_set({date_col})) AS days")
        .selectExpr("days", f"posexplode(days) AS (position, {date_col})")
        .selectExpr(
            date_col,
            "get(days, position - 1) AS _before",
            "get(days, position + 1) AS _after",
            "element_at(days, -1) AS _final",
        )
    )
    gap_end = coalesce(
        lead("_before").over(Window.partitionBy(key).orderBy(date_col)), "_final"
    )
    return (
        lookup(snapshots, calendar, date_col, "inner")
        .withColumn("_missed_until", gap_end)
        .selectExpr(
            "*",
            f"explode(if(_missed_until > {date_col}, array(true, false), array(true))) AS is_present",
        )
        .selectExpr(
            key,
            "is_present",
            f"if(is_present, {date_col}, _after) AS valid_from",
            f"if(is_present, {date_col}, _missed_until) AS last_observed",
            *(f"if(is_present, {name}, NULL) AS {name}" for name in value_cols),
        )
    )
