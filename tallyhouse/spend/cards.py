"""Card spend: completed bank legs in home currency, classified by merchant."""

from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from tallyhouse.functions.numbers import convert_fixed_rate, exact_sum
from tallyhouse.ingest.bank import TRANSACTIONS, read_log, reusable_log
from tallyhouse.ingest.sheets import read_sheet_entries
from tallyhouse.operators.classify import TextRule, classify_text
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merge import Changes
from tallyhouse.operators.ranking import max_timestamp
from tallyhouse.session import run_concurrently, stage
from tallyhouse.sources.sheets import LINE_ORDER, MERCHANT_RULES, TEAMS
from tallyhouse.spend.bank import (
    bank_accounts_current,
    bank_legs_current,
    get_latest_legs_with_mcc,
    get_legs_created_since,
)
from tallyhouse.warehouse import Warehouse, model

CLASSIFICATION_COLUMNS = (
    "vendor",
    "category",
    "family",
    "spend_type",
    "confidence",
    "evidence",
    "plan_kind",
)
SPEND_COLUMNS = (
    *(
        "leg_key",
        "spend_date",
        "created_at",
        "payer",
        "team",
        "account_name",
        "description",
        "currency",
        "total",
    ),
    *("spend_chf", *CLASSIFICATION_COLUMNS, "is_ai_spend"),
)


def merchant_rules(wh: Warehouse) -> Iterator[TextRule]:
    """Iterate over the manually maintained classification rules in sheet order, fetching one partition at a time."""
    rules = read_sheet_entries(wh, MERCHANT_RULES, *LINE_ORDER, *MERCHANT_RULES.columns)
    return starmap(
        TextRule, rules.orderBy(*LINE_ORDER).drop(*LINE_ORDER).toLocalIterator()
    )


def classify_spend(wh: Warehouse, legs: DataFrame) -> DataFrame:
    """Return the completed ``legs`` with ``spend_chf`` (positive for payments) and all classifications."""
    settings = wh.settings
    completed_legs = (
        legs.filter(
            (col("state") == "COMPLETED")
            & (col("completed_date") >= settings.history_start.date())
        )
        .withColumn("total", exact_sum(col("amount"), col("fee")))
        .withColumn(
            "spend_chf",
            -convert_fixed_rate(col("total"), col("currency"), settings.chf_rates),
        )
    )
    amounts = {"payment": F.round("total", 2), "chf": col("spend_chf")}
    return classify_text(
        completed_legs,
        lower("description"),
        amounts,
        merchant_rules(wh),
        CLASSIFICATION_COLUMNS,
    )


@model
def card_spend(wh: Warehouse) -> DataFrame:
    """Return one row per completed leg, with payer, team, account and classifications."""
    legs, accounts = run_concurrently(
        wh.spark, lambda: bank_legs_current(wh), lambda: bank_accounts_current(wh)
    )
    return build_spend_rows(wh, legs, accounts)


@model
def card_spend_details(wh: Warehouse) -> DataFrame:
    """Return ``card_spend`` with details for auditors: the merchant category code, fee and original amount."""
    legs = get_latest_legs_with_mcc(read_log(wh, TRANSACTIONS), wh.settings.local_zone)
    detail_columns = [
        "transaction_id",
        "transaction_type",
        "merchant_category_code",
        "fee",
    ]
    billing_columns = [
        "bill_amount AS original_amount",
        "bill_currency AS original_currency",
    ]
    return _enrich_spend(wh, legs, bank_accounts_current(wh)).selectExpr(
        *SPEND_COLUMNS, *detail_columns, *billing_columns
    )


def refresh_card_spend(wh: Warehouse, stored: DataFrame) -> Changes:
    """Compute changes to the stored spend table from the bank logs. Reuse the legs table if the build publishes it."""
    cutoff = get_refresh_cutoff(wh, stored)
    if wh.publishes(bank_legs_current):
        recent_legs = bank_legs_current(wh).filter(col("created_at") >= cutoff)
    else:
        recent_legs = get_legs_created_since(
            reusable_log(wh, TRANSACTIONS), cutoff, wh.settings.local_zone
        )
    return build_spend_changes(wh, recent_legs, bank_accounts_current(wh))


def get_refresh_cutoff(wh: Warehouse, stored: DataFrame) -> datetime:
    """Return the latest stored ``created_at`` minus the lookback window, or the history start if there is none."""
    watermark = max_timestamp(stored, "created_at")
    return (
        watermark - timedelta(days=wh.settings.bank_lookback_days)
        if watermark
        else wh.settings.history_start
    )


def build_spend_changes(wh: Warehouse, legs: DataFrame, accounts: DataFrame) -> Changes:
    """Build replacement rows for ``legs``. Rows that no longer qualify, such as reverted payments, are deleted."""
    legs = stage(legs)
    return Changes(stage(build_spend_rows(wh, legs, accounts)), replaced=legs)


def build_spend_rows(wh: Warehouse, legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build ``card_spend`` rows from the given current legs and accounts."""
    return _enrich_spend(wh, legs, accounts).select(*SPEND_COLUMNS)


def _enrich_spend(wh: Warehouse, legs: DataFrame, accounts: DataFrame) -> DataFrame:
    spend = lookup(
        classify_spend(wh, legs), read_sheet_entries(wh, TEAMS), "cardholder"
    )
    return lookup(
        spend, accounts.selectExpr("account_id", "account_name"), "account_id"
    ).selectExpr(
        "*",
        "completed_date AS spend_date",
        "cardholder AS payer",
        "vendor IS NOT NULL AS is_ai_spend",
    )
