"""Reusable data quality checks. Most return the failing rows or values, so an empty result is a pass."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from tallyhouse.functions.dates import hours_between
from tallyhouse.functions.rules import first_match
from tallyhouse.operators.joins import drop_matching
from tallyhouse.operators.sets import literal_rows

ERROR, WARN = "error", "warn"


@dataclass(frozen=True)
class ColumnRule:
    """A not-null constraint or, if ``accepted`` is given, an accepted-values constraint that allows nulls."""

    column: str
    accepted: Sequence[str] | None = None

    @property
    def name(self) -> str:
        return "not_null" if self.accepted is None else "accepted_values"

    def is_broken(self) -> Column:
        return (
            isnull(self.column)
            if self.accepted is None
            else ~col(self.column).isin(*self.accepted)
        )


def find_rule_violations(
    df: DataFrame, id_column: str, rules: Sequence[ColumnRule]
) -> DataFrame:
    """Return ``(id, column_name, rule_name, found_value)`` for each row and violated rule, in a single scan."""
    violations = [
        when(
            rule.is_broken(),
            struct(
                lit(rule.column).alias("column_name"),
                lit(rule.name).alias("rule_name"),
                col(rule.column).cast("string").alias("found_value"),
            ),
        )
        for rule in rules
    ]
    invalid_rows = df.filter(
        greatest(lit(False), *(rule.is_broken() for rule in rules))
    )
    return invalid_rows.select(
        col(id_column).alias("id"), inline(array_compact(array(*violations)))
    )


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate ``key`` values with their ``occurrences``. Nulls are treated as equal."""
    return (
        df.groupBy(*key).agg(count("*").alias("occurrences")).filter("occurrences > 1")
    )


def find_orphan_keys(
    children: DataFrame, id_column: str, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Return each non-null ``foreign_key`` value that has no valid parent, with its row count and lowest row id.

    ``parents`` has an ``id`` and a ``cause`` that is set for rows that exist but are invalid. The children are
    aggregated before the join, so each id is joined once regardless of how many rows reference it.
    """
    foreign_key_counts = (
        children.filter(isnotnull(foreign_key))
        .groupBy(col(foreign_key).alias("missing_id"))
        .agg(count("*").alias("orphan_rows"), F.min(id_column).alias("first_orphan_id"))
    )
    return (
        foreign_key_counts.join(parents, expr("missing_id = id"), "left")
        .selectExpr(
            "missing_id",
            "if(id IS NULL, 'absent', cause) AS cause",
            "orphan_rows",
            "first_orphan_id",
        )
        .filter("cause IS NOT NULL")
    )


def find_unmapped_values(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` that are missing from ``mapping``, with their ``row_count``."""
    return (
        drop_matching(df, mapping, column)
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )


def check_latest_snapshot_populated(
    history: DataFrame,
    date_column: str,
    columns: Sequence[str],
    placeholder: str | None = None,
) -> DataFrame:
    """Check that each column is populated in the latest snapshot, returning one row per column.

    A column fails if the snapshot has rows but the column contains only nulls or ``placeholder``,
    which indicates that one of the report's inputs is silently missing.
    """
    string_columns = {
        name
        for name, dtype in history.dtypes
        if dtype == "string" and placeholder is not None
    }
    populated_counts = [
        count_if(col(name) != placeholder) if name in string_columns else count(name)
        for name in columns
    ]
    return (
        history.groupBy(date_column)
        .agg(count("*").alias("row_count"), array(*populated_counts).alias("populated"))
        .agg(F.max(struct(date_column, "row_count", "populated")).alias("newest"))
        .select(
            "newest", posexplode(lit(list(columns))).alias("position", "column_name")
        )
        .selectExpr(
            "column_name",
            f"newest.{date_column} AS snapshot_date",
            "coalesce(newest.row_count, 0) AS row_count",
            "coalesce(newest.populated[position], 0) AS populated_count",
            "(newest.populated[position] = 0) IS TRUE AS is_failed",
        )
    )


def check_freshness(
    df: DataFrame,
    feed_key: Sequence[str],
    time_column: str,
    now: datetime,
    warn_hours: float,
    error_hours: float,
) -> DataFrame:
    """Return each feed's latest timestamp, age and freshness grade. A feed with no timestamp is graded as an error."""
    age = col("age_hours")
    return (
        df.groupBy(*feed_key)
        .agg(F.max(time_column).alias("newest_at"))
        .withColumn("age_hours", hours_between("newest_at", lit(now)))
        .withColumn(
            "grade",
            first_match(
                [(age <= warn_hours, "pass"), (age <= error_hours, WARN)], default=ERROR
            ),
        )
    )


def summarize_checks(
    violations: DataFrame, check_name: Column, severities: Mapping[str, str]
) -> DataFrame:
    """Count violations by ``check_name`` and return a pass, warn or fail status for every check in ``severities``."""
    checks = literal_rows(
        violations.sparkSession,
        list(severities.items()),
        "check_name string, severity string",
    )
    violation_counts = violations.groupBy(check_name.alias("check_name")).agg(
        count("*").alias("violations")
    )
    status = first_match(
        [("violations = 0", "pass"), (col("severity") == WARN, WARN)], default="fail"
    )
    return (
        checks.join(violation_counts, "check_name", "left")
        .fillna(0, ["violations"])
        .withColumn("status", status)
    )
