"""Allocate AI tool spend to individuals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, expr, greatest, lit, trunc

from tallyhouse.functions.text import surrogate_key
from tallyhouse.operators.sets import union_all
from tallyhouse.session import run_concurrently, stage
from tallyhouse.spend.cards import CLASSIFICATION_COLUMNS, card_spend
from tallyhouse.spend.seats import member_exports, seat_months
from tallyhouse.warehouse import Warehouse, model

SEAT_PAYMENT = "subscription / seat inferred"

_REPORT_COLUMNS = (
    "row_kind",
    "row_key",
    "allocation_id",
    "spend_date",
    "vendor",
    "person",
    "team",
    "spend_chf",
)
_LABEL_COLUMNS = [
    name for name in CLASSIFICATION_COLUMNS if name not in _REPORT_COLUMNS
]


@model
def ai_spend_report(wh: Warehouse) -> DataFrame:
    """Return AI spend per person, limited to the ``ai_spend_details`` columns used in finance reports."""
    return ai_spend_details(wh).select(*_REPORT_COLUMNS)


@model
def ai_spend_details(wh: Warehouse) -> DataFrame:
    """Return AI spend per person, with each card payment's classifications and each seat's tier and email.

    For one vendor, a single cardholder pays for the whole team's seats, which hides the cost per person.
    These pooled payments are replaced with one row per seat and month, starting from the first seat payment.
    """
    settings = wh.settings
    legs, monthly_seats = run_concurrently(
        wh.spark, lambda: _get_ai_legs(wh), lambda: seat_months(wh)
    )
    is_pooled = col("payer").eqNullSafe(settings.pooled_payer) & (
        col("vendor") == settings.pooled_vendor
    )
    card_rows = legs.filter(~is_pooled).selectExpr(
        "'card' AS row_kind",
        "leg_key AS row_key",
        "spend_date",
        "vendor",
        "coalesce(payer, 'Unknown') AS person",
        "team",
        "spend_chf",
        *_LABEL_COLUMNS,
    )
    seat_payments = legs.filter(is_pooled & (col("spend_type") == SEAT_PAYMENT))
    first_month = seat_payments.selectExpr("trunc(min(spend_date), 'month')").scalar()
    seat_rows = monthly_seats.filter(
        col("month_date").between(first_month, _get_last_known_month(wh))
    ).select(
        lit("seat").alias("row_kind"),
        expr("concat_ws(':', 'seat', month_date, email) AS row_key"),
        date_add("month_date", settings.seat_billing_day - 1).alias("spend_date"),
        lit(settings.pooled_vendor).alias("vendor"),
        col("display_name").alias("person"),
        col("price_chf").alias("spend_chf"),
        "email",
        "seat_tier",
    )
    allocation_id = surrogate_key("row_key", "row_kind", coalesce("email", "person"))
    allocations = union_all(card_rows, seat_rows).withColumn(
        "allocation_id", allocation_id
    )
    return allocations.select(*_REPORT_COLUMNS, *_LABEL_COLUMNS, "seat_tier", "email")


def _get_ai_legs(wh: Warehouse) -> DataFrame:
    legs = card_spend(wh).filter("is_ai_spend")
    return stage(
        legs.selectExpr(
            "leg_key",
            "spend_date",
            "payer",
            "team",
            "spend_chf",
            *CLASSIFICATION_COLUMNS,
        )
    )


def _get_last_known_month(wh: Warehouse) -> Column:
    """Return the latest month that has been billed or has a member export."""
    settings = wh.settings
    is_billed = settings.run_day.day >= settings.seat_billing_day
    last_billed = (
        settings.run_month if is_billed else settings.run_month - timedelta(days=1)
    )
    latest_export_date = member_exports(wh).select(F.max("export_date")).scalar()
    return trunc(greatest(lit(last_billed), latest_export_date), "month")
