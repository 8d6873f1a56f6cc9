"""Entry points for the revenue tables and reports. Keyword options are passed to ``Warehouse``."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.ingest.crm import merge_pending
from tallyhouse.plans import tables
from tallyhouse.plans.publish import publish
from tallyhouse.revenue import arr, commissions, crm, currency, recognition, registers
from tallyhouse.session import run_concurrently, stage
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)


def crm_contacts_clean(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Extract the JSON properties of non-deleted CRM contacts into columns."""
    return crm.contacts(Warehouse(spark, data_dir, **options))


def crm_deals_clean(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Parse the JSON properties of non-deleted CRM deals into typed columns."""
    return crm.deals(Warehouse(spark, data_dir, **options))


def crm_line_items_clean(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Parse non-deleted CRM line items into typed columns, including those not linked to a deal."""
    return crm.line_items(Warehouse(spark, data_dir, **options))


def deal_line_items(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Join deals to their line items through active association edges."""
    return crm.deal_line_items(Warehouse(spark, data_dir, **options)).drop(
        "cloud_start_date"
    )


def fx_rate_intervals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Convert the irregularly dated exchange rates into validity intervals."""
    return currency.fx_rate_intervals(Warehouse(spark, data_dir, **options))


def licence_register(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish one typed row per licence with its USD value, term and expiry convention."""
    return publish(Warehouse(spark, data_dir, **options), tables.LICENCE_REGISTER)


def frozen_licences(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Parse the frozen licence list used to compute the spreadsheet baseline, and add USD values and terms."""
    return recognition.frozen_licences(Warehouse(spark, data_dir, **options))


def cloud_subscriptions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish the deal line items that are cloud subscriptions, with their term and USD value."""
    return publish(Warehouse(spark, data_dir, **options), tables.CLOUD_SUBSCRIPTIONS)


def commission_register(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Parse the reporting year's commissions and flag those that count as revenue."""
    return commissions.commission_register(Warehouse(spark, data_dir, **options))


def licence_months(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Allocate each licence's revenue to calendar months, both evenly and prorated by active days."""
    return recognition.licence_months(Warehouse(spark, data_dir, **options))


def subscription_months(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Allocate each cloud subscription's revenue to calendar months, both evenly and prorated by active days."""
    return recognition.subscription_months(Warehouse(spark, data_dir, **options))


def licence_portfolio(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize the count and USD value of active licences and those expiring next quarter."""
    wh = Warehouse(spark, data_dir, **options)
    return registers.summarize_licence_portfolio(
        registers.licence_register(wh), wh.settings.run_day
    )


def recognition_leakage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Measure how much revenue the even method over-recognizes, by licence type and expiry convention."""
    return recognition.recognition_leakage(Warehouse(spark, data_dir, **options))


def arr_by_month(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish annual recurring revenue per month and licence type under both methods, compared with the baseline."""
    return publish(Warehouse(spark, data_dir, **options), tables.ARR_BY_MONTH)


def arr_movements(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Split each month's ARR into carried-over and new, and report the expiring portion."""
    return arr.arr_movements(Warehouse(spark, data_dir, **options))


def arr_after_crm_load(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Merge the pending CRM pages into the stored objects and edges, and return the resulting change in ARR."""
    wh = Warehouse(spark, data_dir, **options)
    # A DataFrame is pinned to the table version it was defined on, so it can run concurrently with the merge.
    before, _ = run_concurrently(
        spark, partial(stage, arr.monthly_revenue(wh)), partial(merge_pending, wh)
    )
    return arr.compare_arr(before, after=arr.monthly_revenue(wh.reopened()))


def revenue_split(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish non-recurring and recurring revenue per quarter, and write uncategorized values to a separate table."""
    wh = Warehouse(spark, data_dir, **options)
    report, unmapped_count = run_concurrently(
        spark,
        lambda: publish(wh, tables.REVENUE_SPLIT),
        lambda: wh.store.replace(
            "unmapped_revenue", commissions.unmapped_revenue(wh)
        ).count(),
    )
    if unmapped_count:
        log.warning(
            "%d licence revenue values have no category; see the table unmapped_revenue",
            unmapped_count,
        )
    return report
