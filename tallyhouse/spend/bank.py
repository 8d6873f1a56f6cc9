"""The cleaned bank layer: each log is deduplicated to the latest record per entity and normalized."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lower, to_date, upper

from tallyhouse.functions.dates import local_date
from tallyhouse.functions.text import non_blank
from tallyhouse.ingest.bank import ACCOUNTS, EXPENSES, TRANSACTIONS, read_log
from tallyhouse.operators.joins import keep_matching
from tallyhouse.operators.ranking import latest_by_key
from tallyhouse.session import stage
from tallyhouse.sources.pages import ARRIVAL_ORDER
from tallyhouse.warehouse import Warehouse, model

# Source columns for a leg's description, in priority order.
_DESCRIPTION_COLUMNS = (
    "merchant_name",
    "leg_description",
    "counterparty_description",
    "payment_reference",
    "transaction_description",
)


def leg_version_order() -> list[Column | str]:
    """Return the sort keys for leg versions. Bank timestamps come first, so late-arriving stale data ranks lower."""
    return [
        coalesce("updated_at", "created_at"),
        "created_at",
        *ARRIVAL_ORDER,
        "leg_index",
    ]


def normalize_code(column: str) -> Column:
    return upper(non_blank(column))


@model
def bank_legs_current(wh: Warehouse) -> DataFrame:
    return get_latest_legs(read_log(wh, TRANSACTIONS), wh.settings.local_zone)


@model
def bank_accounts_current(wh: Warehouse) -> DataFrame:
    return get_latest_accounts(read_log(wh, ACCOUNTS))


def get_latest_legs(log: DataFrame, timezone: str) -> DataFrame:
    """Return the latest version of each leg, with its cardholder, preferred description and local completion date."""
    return get_latest_legs_with_mcc(log, timezone).drop("merchant_category_code")


def get_legs_created_since(
    log: DataFrame, cutoff: datetime, timezone: str
) -> DataFrame:
    """Return ``get_latest_legs`` rows created at or after ``cutoff``, ranking only legs with a version that recent."""
    is_recent = col("created_at") >= cutoff
    recent_keys = stage(log.filter(is_recent).select("leg_key").distinct())
    return get_latest_legs(keep_matching(log, recent_keys, "leg_key"), timezone).filter(
        is_recent
    )


def get_latest_legs_with_mcc(log: DataFrame, timezone: str) -> DataFrame:
    """Return the ``get_latest_legs`` rows with the merchant category code (MCC)."""
    return latest_by_key(log, ["leg_key"], leg_version_order()).select(
        "leg_key",
        "transaction_id",
        upper("transaction_type").alias("transaction_type"),
        upper("state").alias("state"),
        "created_at",
        local_date("completed_at", timezone).alias("completed_date"),
        non_blank("account_id").alias("account_id"),
        non_blank(concat_ws(" ", "card_first_name", "card_last_name")).alias(
            "cardholder"
        ),
        coalesce(*map(non_blank, _DESCRIPTION_COLUMNS)).alias("description"),
        normalize_code("currency").alias("currency"),
        "amount",
        "fee",
        normalize_code("bill_currency").alias("bill_currency"),
        "bill_amount",
        non_blank("merchant_category_code").alias("merchant_category_code"),
    )


def get_latest_accounts(log: DataFrame) -> DataFrame:
    """Return the latest version of each account, including accounts missing from later runs."""
    order = [coalesce("updated_at", "created_at", "run_started_at"), *ARRIVAL_ORDER]
    return latest_by_key(log, ["account_id"], order).select(
        "account_id",
        non_blank("account_name").alias("account_name"),
        normalize_code("currency").alias("currency"),
        normalize_code("state").alias("state"),
        "balance",
        "is_public",
        "updated_at",
        "run_id",
    )


@model
def bank_expenses_current(wh: Warehouse) -> DataFrame:
    """Return each expense's last extracted version. Expenses have no update time, but every run is a full extract."""
    timezone = wh.settings.local_zone
    return latest_by_key(read_log(wh, EXPENSES), ["expense_id"], ARRIVAL_ORDER).select(
        "expense_id",
        "transaction_id",
        lower(non_blank("state")).alias("state"),
        lower(non_blank("transaction_type")).alias("transaction_type"),
        non_blank("payer").alias("payer"),
        non_blank("merchant").alias("merchant"),
        normalize_code("currency").alias("currency"),
        "amount",
        to_date("expense_date").alias("expense_date_utc"),
        local_date("expense_date", timezone).alias("local_date"),
        local_date("submitted_at", timezone).alias("submitted_date"),
        local_date("completed_at", timezone).alias("completed_date"),
        "split_count",
        "receipt_count",
        "category",
    )
