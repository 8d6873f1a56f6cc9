"""Write-audit-publish: a table becomes visible only after the written data passes validation."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, when

from tallyhouse.operators.joins import keep_matching
from tallyhouse.operators.merge import Changes, upsert
from tallyhouse.operators.sets import union_all
from tallyhouse.quality.checks import ColumnRule, repeated_keys
from tallyhouse.settings import Settings
from tallyhouse.warehouse import Model, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Table:
    """Configuration for validating and publishing a model.

    Errors block publishing: duplicates in ``key``, in a ``unique`` column or in the ``source_keys`` of an upstream
    model that the table aggregates; a rule violation; and, in a run that persists its results, an all-null
    ``essential`` column. Warnings don't block publishing: an all-null ``populated`` column, and a foreign key in
    ``references`` with no match in its parent table.

    A table with a ``snapshot_day`` keeps its history, partitioned by the first key column and sorted by the others.
    A table with a ``refresh`` is updated incrementally from its stored rows, and only the affected partitions
    (defined by ``partition``) are rewritten.
    """

    model: Model
    domain: str
    key: Sequence[str]
    schedule: str = "daily"
    unique: Sequence[str] = ()
    source_keys: Mapping[Model, Sequence[str]] = field(default_factory=dict)
    rules: Sequence[ColumnRule] = ()
    essential: Sequence[str] = ()
    populated: Sequence[str] = ()
    references: Mapping[str, "Table"] = field(default_factory=dict)
    snapshot_day: Callable[[Settings], date] | None = None
    refresh: Callable[[Warehouse, DataFrame], Changes] | None = None
    partition: str | None = None

    @property
    def name(self) -> str:
        return self.model.__name__


@dataclass(frozen=True)
class Inspection:
    """The result of validating a table. ``errors`` and ``warnings`` map each test to its violation count."""

    row_count: int
    errors: dict[str, int]
    warnings: dict[str, int]

    @property
    def repeated_keys(self) -> int:
        return self.errors["unique_key"]


class TableRejected(Exception):
    """Raised when a table fails validation. Its previous version remains published."""

    def __init__(self, table: Table, validation: Inspection):
        failed = {test: count for test, count in validation.errors.items() if count}
        super().__init__(f"{table.name} failed its tests: {failed}")
        self.inspection = validation


def publish(
    wh: Warehouse, table: Table, data: DataFrame | Changes | None = None
) -> DataFrame:
    """Publish the table from ``data`` (rows or changes), or from its model by default. Return the published rows."""
    return validate_and_publish(
        wh, table, wh.compute(table.model) if data is None else data
    )[0]


def validate_and_publish(
    wh: Warehouse, table: Table, data: DataFrame | Changes
) -> tuple[DataFrame, Inspection]:
    validations = []

    def audit(written: DataFrame) -> None:
        validation = validate_table(wh, table, written)
        if any(validation.errors.values()):
            raise TableRejected(table, validation)
        validations.append(validation)

    if isinstance(data, Changes):
        affected_rows = union_all(
            data.rows,
            keep_matching(wh.store.read(table.name), data.replaced, table.key),
        )
        apply_changes = partial(
            upsert, batch=data.rows, keys=table.key, replaced=data.replaced
        )
        written = wh.store.rewrite(
            table.name, table.partition, affected_rows, apply_changes, audit
        )
    elif table.snapshot_day:
        date_column, *sort_columns = table.key
        sorted_df = data.sortWithinPartitions(*sort_columns)
        written = wh.store.replace_snapshot(
            table.name, sorted_df, date_column, table.snapshot_day(wh.settings), audit
        )
    else:
        written = wh.store.replace(table.name, data, audit, table.partition)
    return written, validations[0]


def validate_table(wh: Warehouse, table: Table, df: DataFrame) -> Inspection:
    """Run all of a table's tests, except referential integrity, in a single Spark action."""
    keys = {"unique_key": (df, table.key)} | {
        f"unique_{column}": (df, [column]) for column in table.unique
    }
    keys |= {
        f"unique_{source.__name__}": (source(wh), key)
        for source, key in table.source_keys.items()
    }
    rule_tests = {
        f"{rule.name}_{rule.column}": count_if(rule.is_broken()) for rule in table.rules
    }
    columns = [*table.essential, *table.populated]
    all_null_tests = {
        f"populated_{name}": when(F.count(name) == 0, F.count("*")).otherwise(0)
        for name in columns
    }
    metrics = {"row_count": F.count("*")} | rule_tests | all_null_tests
    per_row = df.agg(*(metric.alias(name) for name, metric in metrics.items())).unpivot(
        [], None, "test", "count"
    )
    per_key = (
        repeated_keys(*key).selectExpr(f"'{name}' AS test", "count(*) AS count")
        for name, key in keys.items()
    )
    counts = dict(union_all(per_row, *per_key).collect())
    for test in filter(counts.get, all_null_tests):
        log.warning(
            "%s fails the test %s: an input may have gone missing", table.name, test
        )
    blocking_tests = [
        *keys,
        *rule_tests,
        *(f"populated_{name}" for name in table.essential if wh.keeps_results),
    ]
    return Inspection(
        counts["row_count"],
        errors={test: counts[test] for test in blocking_tests},
        warnings={
            test: counts[test] for test in all_null_tests if test not in blocking_tests
        },
    )
