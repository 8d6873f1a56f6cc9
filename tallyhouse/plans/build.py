"""Build multiple tables concurrently in one run.

All tables start at once, and a model that depends on another table in the build blocks until that table is
published. This resolves the dependency order without a separately declared DAG, and leaves scheduling to Spark.
"""

import logging
from collections.abc import Collection, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import broadcasts_by_size_in_memory
from tallyhouse.operators.sets import literal_rows, union_all
from tallyhouse.plans import tables
from tallyhouse.plans.publish import (
    Inspection,
    Table,
    TableRejected,
    publish,
    validate_and_publish,
)
from tallyhouse.session import run_concurrently
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

BUILD_RESULTS = "build_results"
PUBLISHED = "published"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Result:
    table: Table
    status: str
    inspection: Inspection | None = None
    error: str | None = None


class BuildFailed(Exception):
    """Raised when some tables were not published. Tables that don't depend on them are still published."""

    def __init__(self, results: Sequence[Result]):
        failures = (
            f"{result.table.name} {result.status}"
            for result in results
            if result.status != PUBLISHED
        )
        super().__init__(", ".join(failures))
        self.results = results


class _UpstreamFailed(Exception):
    pass


def select_tables(
    select: Collection[str], exclude: Collection[str] = ()
) -> list[Table]:
    """Return the tables that match ``select`` but not ``exclude``, by name, domain or schedule."""
    tags_by_table = {
        table: {table.name, table.domain, table.schedule} for table in tables.ALL_TABLES
    }
    if unknown := {*select, *exclude}.difference(*tags_by_table.values()):
        raise ValueError(f"Not a table, domain or schedule: {sorted(unknown)}")
    return [
        table
        for table, tags in tags_by_table.items()
        if tags.intersection(select) and tags.isdisjoint(exclude)
    ]


def build(
    wh: Warehouse, selected: Sequence[Table], full_refresh: bool = False
) -> list[Result]:
    """Validate and publish the selected tables, store the results, and raise ``BuildFailed`` on any failure.

    Upstream dependencies outside the selection are computed as needed, but not published.
    ``full_refresh`` rebuilds incremental tables from scratch. Snapshot tables keep their history regardless.
    """
    actions = [
        partial(_build_table, wh, table, wh.await_published(table.model), full_refresh)
        for table in selected
    ]
    # The broadcasts of all tables are held in memory at the same time.
    with broadcasts_by_size_in_memory(wh.spark):
        results = run_concurrently(wh.spark, *actions, threads=len(actions) or 1)
        _check_referential_integrity(wh, results)
    _store_results(wh, results)
    if any(result.status != PUBLISHED for result in results):
        raise BuildFailed(results)
    return results


def publish_or_report(wh: Warehouse, table: Table) -> DataFrame:
    """Publish one table and return its rows. Validation failures are recorded and logged instead of raised."""
    df = wh.compute(table.model)
    try:
        return publish(wh, table, df)
    except TableRejected as error:
        log.error("%s", error)
        _store_results(wh, [Result(table, FAILED, error.inspection, str(error))])
        return df


def _build_table(
    wh: Warehouse, table: Table, published: Future[DataFrame], full_refresh: bool
) -> Result:
    try:
        stored = wh.stored(table.name) if table.refresh and not full_refresh else None
        data = wh.compute(table.model) if stored is None else table.refresh(wh, stored)
        written, validation = validate_and_publish(wh, table, data)
        published.set_result(written)
        return Result(table, PUBLISHED, validation)
    except _UpstreamFailed as upstream:
        return Result(table, SKIPPED, error=f"needs {upstream}")
    except Exception as error:
        log.exception("Could not publish %s", table.name)
        return Result(
            table,
            FAILED,
            error.inspection if isinstance(error, TableRejected) else None,
            str(error),
        )
    finally:
        if not published.done():
            published.set_exception(_UpstreamFailed(table.name))


def _check_referential_integrity(wh: Warehouse, results: Sequence[Result]) -> None:
    """Count published rows whose foreign key is missing from the stored parent table, and record them as warnings."""
    tests = [
        (result, column, parent)
        for result in results
        for column, parent in result.table.references.items()
        if result.status == PUBLISHED and wh.has_stored(parent.name)
    ]

    def count_orphans(
        index: int, result: Result, column: str, parent: Table
    ) -> DataFrame:
        child_key_counts = (
            result.table.model(wh)
            .filter(f"{column} IS NOT NULL")
            .groupBy(column)
            .count()
        )
        parent_keys = wh.store.read(parent.name).select(*parent.key).toDF(column)
        return child_key_counts.join(parent_keys, column, "left_anti").selectExpr(
            f"{index} AS test", "count"
        )

    if not tests:
        return
    orphans = union_all(
        *(count_orphans(index, *test) for index, test in enumerate(tests))
    )
    counts = dict(orphans.groupBy("test").sum("count").collect())
    for index, (result, column, parent) in enumerate(tests):
        result.inspection.warnings[f"references_{column}"] = count = counts.get(
            index, 0
        )
        if count:
            log.warning(
                "%d rows of %s have a %s that %s lacks",
                count,
                result.table.name,
                column,
                parent.name,
            )


def _store_results(wh: Warehouse, results: Sequence[Result]) -> None:
    rows = []
    for result in results:
        report = result.inspection
        metrics = (
            (report.row_count, list((report.errors | report.warnings).items()))
            if report
            else (None, None)
        )
        rows.append(
            (wh.settings.now, result.table.name, result.status, *metrics, result.error)
        )
    schema = """built_at timestamp, table_name string, status string, row_count bigint,
                violations map<string, bigint>, error string"""
    wh.store.append(BUILD_RESULTS, literal_rows(wh.spark, rows, schema).coalesce(1))
