"""Entry points for ingestion jobs and their reports. Keyword options are forwarded to ``Warehouse``."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse.functions import json
from tallyhouse.ingest import (
    bank,
    control,
    crm,
    crm_history,
    crm_reconcile,
    erp_database,
    erp_dumps,
    monitoring,
    raw_archive,
    sheets,
)
from tallyhouse.session import stage
from tallyhouse.sources.database import Database
from tallyhouse.sources.dumps import (
    Dumps,
    list_dump_files,
    read_dump_files,
    shown_fields,
)
from tallyhouse.sources.pages import PAGE_KEY, get_page_outcomes
from tallyhouse.sources.sheets import read_sheet_exports
from tallyhouse.warehouse import Warehouse


def erp_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    dump_dir: str | None = None,
    require_recent: bool = False,
    **options,
) -> DataFrame:
    """Merge the pending ERP dumps into the mirror and publish its typed tables; return the rows that have an id.

    Reads the text files under ``dump_dir`` if given, otherwise the landed lines. Nightly schedules set
    ``require_recent`` to fail when only stale dumps are available. Blocked tables are logged as errors after the
    other tables are loaded.
    """
    wh = Warehouse(spark, data_dir, **options)
    if dump_dir:
        files = list_dump_files(spark, dump_dir)
        read_since = partial(read_dump_files, spark, dump_dir)
    else:
        files = (
            wh.source("erp_dump")
            .groupBy("dumped_at", "file_no")
            .agg(count("*").alias("size"))
        )
        read_since = partial(_read_landed_lines, wh)
    if require_recent:
        erp_dumps.require_recent_dump(wh, files)
    return erp_dumps.rows_by_id(erp_dumps.load_dumps(wh, files, read_since))


def erp_database_snapshot(
    spark: SparkSession,
    data_dir: str,
    database: Database,
    tables: Sequence[str] = (),
    refuse_empty: bool = False,
    **options,
) -> DataFrame:
    """Stage full snapshots of ERP database tables, merge them into their mirrors, and return a per-table report.

    ``tables`` defaults to all tables not on the skip list. With ``refuse_empty``, an empty source table doesn't
    tombstone its mirror.
    """
    return erp_database.load_database(
        Warehouse(spark, data_dir, **options), database, tables, refuse_empty
    )


def erp_dump_split(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count blocks and rows per table and dump, to show how much data the skip list excludes."""
    return erp_dumps.table_sizes(
        _read_landed_dumps(Warehouse(spark, data_dir, **options))
    )


def erp_dump_rows(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Decode the dumps' data lines, without skipped tables and dropped columns; set malformed lines aside."""
    wh = Warehouse(spark, data_dir, **options)
    dumps = _read_landed_dumps(wh)
    erp_dumps.set_aside(wh, dumps.rejected_lines())
    return dumps.rows().select(
        "dumped_at", "file_no", "line_no", "table_name", shown_fields().alias("fields")
    )


def erp_schema_drift(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List added, missing and changed columns per dump. A changed column blocks its table in that dump."""
    dumps = _read_landed_dumps(Warehouse(spark, data_dir, **options))
    return erp_dumps.schema_drift(erp_dumps.schema_history(dumps.declarations()))


def erp_keyless_merge(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Mirror only the ERP tables that have no id, using a content hash as the row key."""
    wh = Warehouse(spark, data_dir, **options)
    dumps = _read_landed_dumps(wh)
    schemas = erp_dumps.schema_history(dumps.declarations())
    mirror = erp_dumps.merge_dumps(
        wh, erp_dumps.KEYLESS_MIRROR, dumps, schemas, keyless_only=True
    )
    return erp_dumps.rows_by_hash(mirror)


def sheet_table_load(
    spark: SparkSession, data_dir: str, export_dir: str | None = None, **options
) -> DataFrame:
    """Publish each sheet as a typed table, record its invalid cells, and return line counts by outcome.

    Reads the CSV files under ``export_dir`` if given, otherwise the landed lines.
    """
    wh = Warehouse(spark, data_dir, **options)
    lines = (
        read_sheet_exports(spark, export_dir)
        if export_dir
        else sheets.read_landed_sheet_lines(wh)
    )
    return sheets.load_sheets(wh, lines)


def crm_incremental_load(
    spark: SparkSession, data_dir: str, resources: Sequence[str] = (), **options
) -> DataFrame:
    """Load the pending CRM pages for ``resources`` (default: all) and return the object mirror."""
    wh = Warehouse(spark, data_dir, **options)
    crm.load(wh, resources)
    return crm.objects(wh).select(
        *crm.OBJECT_KEY,
        "created_at",
        "updated_at",
        "archived",
        "properties_json",
        json.extract_text("properties_json", "amount").alias("amount_text"),
        "first_seen_at",
        "last_seen_at",
        "deleted_at",
        "deletion_source",
    )


def crm_association_load(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Flatten the CRM's association pages into typed edges, log them, and upsert them into the edge table."""
    edges = crm.load_associations(Warehouse(spark, data_dir, **options))
    return edges.selectExpr(
        *crm.EDGE_KEY, "edge_label", "first_seen_at", "last_seen_at", "deleted_at"
    )


def crm_extract_log(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append the CRM's object and metadata records to the extract log, typed but not deduplicated."""
    wh = Warehouse(spark, data_dir, **options)
    return crm.log_objects(wh, stage(crm.read_landed_records(wh))).selectExpr(
        "request_id",
        "record_position",
        "run_id",
        "attempt",
        *crm.OBJECT_KEY,
        "created_at",
        "updated_at",
        "archived",
        "archived_at",
        "properties_json",
        "property_count",
    )


def crm_property_changes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List every change to a CRM property with its old and new value, for example to explain an ARR movement."""
    return crm_history.property_changes(Warehouse(spark, data_dir, **options))


def crm_object_reconcile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Tombstone mirrored objects that are missing from a complete id inventory."""
    mirror = crm_reconcile.reconcile_objects(Warehouse(spark, data_dir, **options))
    return mirror.selectExpr(
        *crm.OBJECT_KEY, "outcome", "deleted_at", "deletion_source"
    )


def crm_edge_reconcile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Tombstone stored edges that are missing from a complete association inventory."""
    edges = crm_reconcile.reconcile_edges(Warehouse(spark, data_dir, **options))
    return edges.selectExpr(*crm.EDGE_KEY, "outcome", "deleted_at")


def bank_raw_load(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load the pending bank pages into the transaction leg, account and expense logs, and return the leg log."""
    wh = Warehouse(spark, data_dir, **options)
    bank.load(wh)
    return bank.read_log(wh, bank.TRANSACTIONS).selectExpr(
        "request_id",
        "record_position",
        "leg_index",
        "run_id",
        "leg_key",
        "transaction_id",
        "state",
        "created_at",
        "updated_at",
        "completed_at",
        "account_id",
        "currency",
        "amount",
        "fee",
        "balance",
        "bill_amount",
        "bill_currency",
        "counterparty_id",
    )


def raw_archive_write(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Archive all fetched records as JSON lines, then read them back and count the records per attempt."""
    wh = Warehouse(spark, data_dir, **options)
    raw_archive.archive_fetches(wh)
    return raw_archive.summarize_archive(wh)


def request_audit_log(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append an audit row for every API request, with its credentials masked."""
    wh = Warehouse(spark, data_dir, **options)
    audit = stage(
        control.request_audit(get_page_outcomes(wh.source("api_pages")), wh.settings)
    )
    audit_log = wh.store.append_log("request_audit", audit, PAGE_KEY)
    return audit_log.selectExpr(
        "request_id",
        "run_id",
        "resource_name",
        "params",
        "rows_returned",
        "failure_class",
    )


def load_run_ledger(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert the status, counts and first error of every run and attempt into the run table."""
    wh = Warehouse(spark, data_dir, **options)
    ledger = control.run_ledger(
        control.fetches(get_page_outcomes(wh.source("api_pages")))
    )
    return control.record_runs(wh, "load_runs", ledger)


def load_watermarks(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Store each resource's current watermark and return the request window of each incremental fetch."""
    wh = Warehouse(spark, data_dir, **options)
    windows = stage(
        control.request_windows(
            control.fetches(get_page_outcomes(wh.source("api_pages"))), wh.settings
        )
    )
    control.advance_watermarks(wh, "load_watermarks", windows)
    return control.watermark_history(windows, wh.settings)


def incremental_window_extract(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """List the CRM objects that the next incremental run will read again."""
    wh = Warehouse(spark, data_dir, **options)
    pages = crm.filter_incremental_pages(
        wh.source("api_pages"), wh.settings.crm_object_types
    )
    windows = control.request_windows(
        control.fetches(get_page_outcomes(pages)), wh.settings
    )
    return control.next_crm_window(
        crm.objects(wh), control.current_watermarks(windows), wh.settings
    )


def bank_page_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Flag the bank pages where backward pagination stalled, was ambiguous or exceeded the page limit."""
    wh = Warehouse(spark, data_dir, **options)
    return monitoring.pagination_audit(wh.source("api_pages"), wh.settings)


def load_health_alerts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Flag the resources with no recent success, a stuck watermark or a sudden empty load."""
    wh = Warehouse(spark, data_dir, **options)
    return monitoring.health_alerts(wh.source("api_pages"), wh.settings)


def source_freshness(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report each source's freshness status based on the age of its latest data."""
    return monitoring.freshness(Warehouse(spark, data_dir, **options))


def _read_landed_lines(wh: Warehouse, since: datetime | None) -> DataFrame:
    lines = wh.source("erp_dump")
    return lines.filter(col("dumped_at") >= since) if since else lines


def _read_landed_dumps(wh: Warehouse) -> Dumps:
    return Dumps(wh.source("erp_dump"), wh.settings)
