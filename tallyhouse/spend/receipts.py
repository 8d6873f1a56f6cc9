"""Find card payments with missing or incomplete expense claims."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from tallyhouse.functions.rules import first_match
from tallyhouse.operators.joins import lookup
from tallyhouse.session import run_concurrently, stage
from tallyhouse.spend.bank import bank_expenses_current, bank_legs_current
from tallyhouse.warehouse import Warehouse, model

# Reconciliation findings in priority order. Rejected expenses are excluded from the claimed amount.
FINDING_RULES = {
    "no_expense": "expense_count = 0 AND rejected_count = 0",
    "claim_rejected": "expense_count = 0",
    "currency_differs": "without_receipt IS NULL",
    "amount_differs": "claimed IS DISTINCT FROM paid",
    "no_receipt": "without_receipt > 0",
    "no_category": "without_category > 0",
    "complete": "true",
}
_PAYMENT_KEY = ["transaction_id", "currency"]


@model
def expense_matching(wh: Warehouse) -> DataFrame:
    """Reconcile completed card payments with expense claims by transaction and currency.

    Expense counts cover all of a transaction's currencies, and the description comes from its first leg.
    Fees aren't claimed.
    """
    legs, expenses = run_concurrently(
        wh.spark,
        lambda: bank_legs_current(wh),
        lambda: stage(bank_expenses_current(wh)),
    )
    is_rejected = col("state").eqNullSafe("rejected")
    counts = expenses.groupBy("transaction_id").agg(
        count_if(~is_rejected).alias("expense_count"),
        count_if(is_rejected).alias("rejected_count"),
    )
    valid_expenses = expenses.filter(~is_rejected)
    claims = valid_expenses.groupBy(*_PAYMENT_KEY).agg(
        expr("sum(amount) AS claimed"),
        expr("count_if(receipt_count = 0) AS without_receipt"),
        expr("count_if(category IS NULL) AS without_category"),
    )
    card_debits = legs.filter(
        "transaction_type = 'CARD_PAYMENT' AND state = 'COMPLETED' AND amount < 0"
    )
    payments = card_debits.groupBy(*_PAYMENT_KEY).agg(
        expr(
            "min_by(struct(completed_date AS spend_date, cardholder AS payer, description), leg_key) AS first_leg"
        ),
        expr("-sum(amount) AS paid"),
    )
    return (
        lookup(lookup(payments, claims, _PAYMENT_KEY), counts, "transaction_id")
        .fillna(0, ["expense_count", "rejected_count"])
        .withColumn(
            "finding",
            first_match((condition, name) for name, condition in FINDING_RULES.items()),
        )
        .select(
            *_PAYMENT_KEY,
            "first_leg.*",
            "paid",
            "claimed",
            "expense_count",
            "rejected_count",
            "finding"
        )
    )
