"""Conditional column expressions for ordered rules and flags."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, nullif


def first_match(
    rules: Iterable[tuple[Column | str, object]], default: object = None
) -> Column:
    """Build a CASE WHEN from ``(condition, value)`` rules; the first match wins. String conditions are SQL."""
    case_expr = None
    for condition, value in rules:
        when = F.when if case_expr is None else case_expr.when
        case_expr = when(_to_condition_column(condition), value)
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def flag_labels(flags: Mapping[str, Column | str]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or null if none is true."""
    names = (
        F.when(_to_condition_column(condition), name)
        for name, condition in flags.items()
    )
    return nullif(concat_ws(",", *names), lit(""))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def _to_condition_column(condition: Column | str) -> Column:
    return expr(condition) if isinstance(condition, str) else condition
