"""Entry points for the spend tables and reports. Keyword options are passed to ``Warehouse``."""

import logging
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.ingest.bank import ACCOUNTS, TRANSACTIONS, reusable_log
from tallyhouse.operators.joins import flag_matching
from tallyhouse.plans import tables
from tallyhouse.plans.publish import publish
from tallyhouse.session import run_concurrently
from tallyhouse.spend import allocation, bank, cards, categories, receipts, seats
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)


def bank_legs_current(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the latest cleaned record for each bank transaction leg."""
    return bank.bank_legs_current(Warehouse(spark, data_dir, **options))


def bank_accounts_current(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the latest cleaned record for each bank account."""
    return bank.bank_accounts_current(Warehouse(spark, data_dir, **options))


def bank_expenses_current(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the latest cleaned record for each expense."""
    return bank.bank_expenses_current(Warehouse(spark, data_dir, **options))


def merchant_classification(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Classify each card payment using the seven rule sets in the merchant sheet."""
    wh = Warehouse(spark, data_dir, **options)
    return cards.classify_spend(wh, bank.bank_legs_current(wh)).selectExpr(
        "leg_key", *cards.CLASSIFICATION_COLUMNS
    )


def card_spend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rebuild and publish the spend table. Vendor and spend type are the only classifications returned."""
    spend = publish(Warehouse(spark, data_dir, **options), tables.CARD_SPEND)
    return spend.drop("category", "family", "confidence", "evidence", "plan_kind")


def card_spend_details(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return card spend with all classifications, the merchant category code, the fee and the original amount."""
    return cards.card_spend_details(Warehouse(spark, data_dir, **options))


def card_spend_refresh(
    spark: SparkSession,
    data_dir: str,
    backfill_before: datetime = datetime(2026, 6, 1, tzinfo=UTC),
    **options
) -> DataFrame:
    """Incrementally refresh the most recent weeks of the stored spend table.

    If the table doesn't exist, it is first backfilled from the bank runs that started before ``backfill_before``.
    """
    wh = Warehouse(spark, data_dir, **options)
    leg_log, account_log = run_concurrently(
        spark, *(partial(reusable_log, wh, feed) for feed in (TRANSACTIONS, ACCOUNTS))
    )

    tz = wh.settings.local_zone
    existing = wh.stored(tables.CARD_SPEND.name)
    if existing is None:
        is_backfill = col("run_started_at") < backfill_before
        inputs = bank.get_latest_legs(
            leg_log.filter(is_backfill), tz
        ), bank.get_latest_accounts(account_log.filter(is_backfill))
        existing = publish(wh, tables.CARD_SPEND, cards.build_spend_rows(wh, *inputs))
    recent_legs = bank.get_legs_created_since(
        leg_log, cards.get_refresh_cutoff(wh, existing), tz
    )
    changes = cards.build_spend_changes(
        wh, recent_legs, bank.get_latest_accounts(account_log)
    )
    refreshed = flag_matching(
        publish(wh, tables.CARD_SPEND, changes), changes.rows, "leg_key", "is_refreshed"
    )
    return refreshed.selectExpr(
        "leg_key",
        "spend_date",
        "created_at",
        "payer",
        "account_name",
        "vendor",
        "spend_chf",
        "is_refreshed",
    )


def email_aliases(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the normalized email aliases for every system."""
    return seats.email_aliases(Warehouse(spark, data_dir, **options))


def member_snapshots(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Combine the dated member exports, resolving each member to a canonical email."""
    return seats.member_snapshots(Warehouse(spark, data_dir, **options))


def current_members(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the members in the latest export."""
    return seats.current_members(Warehouse(spark, data_dir, **options))


def seat_usage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return tool usage per person, product, model and period."""
    return seats.seat_usage(Warehouse(spark, data_dir, **options))


def seat_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish the seat version history, including removals."""
    return publish(Warehouse(spark, data_dir, **options), tables.SEAT_HISTORY)


def seat_months(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Expand the seat history into one priced seat per member and month."""
    return seats.seat_months(Warehouse(spark, data_dir, **options))


def seat_utilization(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find idle seats and usage with no matching seat."""
    return seats.seat_utilization(Warehouse(spark, data_dir, **options))


def ai_spend_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish AI tool spend per person, replacing the pooled seat bill with per-seat charges."""
    return publish(Warehouse(spark, data_dir, **options), tables.AI_SPEND_REPORT)


def ai_spend_details(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return AI tool spend per person with each payment's classifications and each seat's tier and email."""
    return allocation.ai_spend_details(Warehouse(spark, data_dir, **options))


def expense_matching(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Reconcile card payments with expenses to find missing or rejected claims, receipts and categories."""
    return receipts.expense_matching(Warehouse(spark, data_dir, **options))


def expense_category_model(
    spark: SparkSession, data_dir: str, learn_before: date = date(2026, 5, 1), **options
) -> DataFrame:
    """Store a suggested category for every new or uncategorized expense, along with the holdout accuracy."""
    wh = Warehouse(spark, data_dir, **options)
    predictions = categories.suggest_categories(
        bank.bank_expenses_current(wh), learn_before
    )
    suggestions = wh.store.replace("expense_category_suggestions", predictions)
    metrics = wh.store.replace(
        "expense_category_accuracy", categories.compute_holdout_accuracy(suggestions)
    ).first()
    log.info(
        "Expense categories: accuracy %s on %d held-out expenses",
        metrics.accuracy,
        metrics.held_out,
    )
    return suggestions
