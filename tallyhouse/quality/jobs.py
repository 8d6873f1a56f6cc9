"""Entry points for the data quality audits. Keyword options are passed to ``Warehouse``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.quality import audits
from tallyhouse.revenue.commissions import unmapped_revenue
from tallyhouse.warehouse import Warehouse


def check_column_rules(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find ERP rows that violate not-null and accepted-value rules, and store each rule's result."""
    return audits.audit_column_rules(Warehouse(spark, data_dir, **options))


def check_unique_keys(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find duplicate business keys, and store each check's result."""
    return audits.audit_unique_keys(Warehouse(spark, data_dir, **options))


def check_foreign_keys(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find ERP rows that reference missing, deleted or excluded rows, and store each foreign key's result."""
    return audits.audit_foreign_keys(Warehouse(spark, data_dir, **options))


def check_unmapped_revenue(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find licence revenue that the revenue split would silently drop because it has no category."""
    return unmapped_revenue(Warehouse(spark, data_dir, **options))


def check_arr_baseline(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find spreadsheet ARR cells that differ by more than a dollar from the even method run on frozen inputs."""
    return audits.audit_arr_baseline(Warehouse(spark, data_dir, **options))


def check_stock_ledger(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Reconcile completed stock moves with the stored balances."""
    return audits.audit_stock_ledger(Warehouse(spark, data_dir, **options))


def check_snapshot_populated(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Check whether an entire input is missing from the latest supply or cost snapshot."""
    return audits.audit_snapshots(Warehouse(spark, data_dir, **options))
