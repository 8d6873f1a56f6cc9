"""Revenue recognition: allocate an agreement's value to calendar months using two methods.

The *even* method replicates the finance spreadsheet: the same amount in every month that overlaps the term.
It can recognize more than the contract value, since January 15 to January 14 spans thirteen months at a
twelfth each. The *prorated* method allocates by active days and sums to the contract value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    expr,
    greatest,
    last_day,
    least,
    lit,
    when,
)

from tallyhouse.ingest.sheets import read_sheet_entries
from tallyhouse.operators.intervals import expand_months
from tallyhouse.revenue.currency import KNOWN_CURRENCIES, fx_rates, with_amount_usd
from tallyhouse.revenue.registers import (
    cloud_subscriptions,
    licence_register,
    with_terms,
)
from tallyhouse.settings import Settings
from tallyhouse.sources.sheets import FROZEN_LICENCES
from tallyhouse.warehouse import Warehouse, model

DAYS_PER_MONTH = 30.44


def recognize_monthly(agreements: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per agreement and ``month_date`` in the revenue calendar, with ``even_usd`` and ``prorated_usd``.

    Agreements are dropped unless they have an amount and end after they start. Amounts that couldn't be
    converted to USD are used unconverted. Proration treats the end date as exclusive.
    """
    valid_agreements = agreements.filter(
        "amount IS NOT NULL AND end_date > start_date"
    ).selectExpr("*", "coalesce(amount_usd, amount) AS value_usd")
    return (
        expand_months(
            valid_agreements,
            "start_date",
            "end_date",
            settings.first_revenue_month,
            settings.last_revenue_month,
        )
        .withColumn("active_until", least("end_date", add_months("month_date", 1)))
        .withColumn(
            "active_days",
            datediff("active_until", greatest("start_date", "month_date")),
        )
        .selectExpr(
            "*",
            "try_divide(value_usd, term_months) AS even_usd",
            "if(active_days > 0, value_usd * active_days / term_days, NULL) AS prorated_usd",
        )
    )


def recognize_licences(licences: DataFrame, settings: Settings) -> DataFrame:
    """Apply ``recognize_monthly``, deriving the term from days for unknown currencies to match the spreadsheet."""
    months = when(
        col("currency").isin(*KNOWN_CURRENCIES), col("term_months")
    ).otherwise(F.round(col("term_days") / DAYS_PER_MONTH))
    return recognize_monthly(licences.withColumn("term_months", months), settings)


@model
def recognized_licences(wh: Warehouse) -> DataFrame:
    """Return one row per month for each licence in scope for ARR, keeping all columns."""
    return recognize_licences(licence_register(wh).filter("in_scope"), wh.settings)


@model
def recognized_subscriptions(wh: Warehouse) -> DataFrame:
    """Return one row per month for each revenue-bearing subscription, keeping all columns."""
    return recognize_monthly(
        with_terms(cloud_subscriptions(wh).filter("is_revenue_bearing")), wh.settings
    )


@model
def licence_months(wh: Warehouse) -> DataFrame:
    return recognized_licences(wh).selectExpr(
        "licence_id", "month_date", "licence_type", "even_usd", "prorated_usd"
    )


@model
def subscription_months(wh: Warehouse) -> DataFrame:
    return recognized_subscriptions(wh).selectExpr(
        "deal_id", "line_item_id", "month_date", "even_usd", "prorated_usd"
    )


@model
def frozen_licences(wh: Warehouse) -> DataFrame:
    """Return the licences used to compute the spreadsheet baseline, with their USD value and term."""
    return with_terms(
        with_amount_usd(read_sheet_entries(wh, FROZEN_LICENCES), fx_rates(wh))
    )


@model
def recognition_leakage(wh: Warehouse) -> DataFrame:
    """Compare each method's recognized revenue with contract value, for licences fully within the revenue calendar."""
    settings = wh.settings
    licences_in_range = licence_register(wh).filter(
        col("in_scope")
        & (col("start_date") >= settings.first_revenue_month)
        & (col("end_date") <= last_day(lit(settings.last_revenue_month)))
    )
    per_licence = (
        recognize_licences(licences_in_range, settings)
        .groupBy("licence_id", "licence_type", "convention")
        .agg(
            expr("count(*) AS month_rows"),
            expr("max(value_usd) AS value_usd"),
            expr("coalesce(sum(even_usd), 0) AS even_total"),
            expr("coalesce(sum(prorated_usd), 0) AS prorated_total"),
        )
    )
    return per_licence.groupBy("licence_type", "convention").agg(
        expr("count(*) AS licences"),
        expr("sum(month_rows) AS month_rows"),
        expr("sum(value_usd) AS contract_usd"),
        expr("sum(even_total) AS even_usd"),
        expr("sum(prorated_total) AS prorated_usd"),
        expr("count_if(even_total - value_usd > 0.01) AS over_recognized"),
    )
