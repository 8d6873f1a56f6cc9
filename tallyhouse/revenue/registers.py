"""Registers of fixed-term agreements: licences and cloud subscriptions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, datediff, expr, lit, lower, trunc

from tallyhouse.functions.dates import term_months
from tallyhouse.functions.numbers import whole_number_or_null
from tallyhouse.functions.rules import first_match, is_true
from tallyhouse.ingest.sheets import read_sheet_entries
from tallyhouse.operators.joins import lookup
from tallyhouse.revenue import crm
from tallyhouse.revenue.currency import fx_rates, with_amount_usd
from tallyhouse.sources.sheets import CLOUD_SKUS, DEAL_STAGES
from tallyhouse.warehouse import Warehouse, model

# How the end date relates to the start date; the first match wins. This determines the even method's error.
EXPIRY_CONVENTIONS = {
    "missing_dates": "start_date IS NULL OR end_date IS NULL",
    "anniversary_day": "day(end_date) = day(start_date)",
    "anniversary_minus_1_day": "day(end_date + 1) = day(start_date)",
    "other": "true",
}
# Guard against date overflow: the end year must be fully representable as a 32-bit count of days since 1970.
_END_DATE_IN_RANGE = (
    "bigint(year(start_date)) + term_years BETWEEN -5877640 AND 5881579"
)


def with_terms(agreements: DataFrame) -> DataFrame:
    """Add ``term_days``, ``term_months`` and the expiry ``convention``."""
    return agreements.withColumns(
        {
            "term_days": datediff("end_date", "start_date"),
            "term_months": term_months("start_date", "end_date"),
            "convention": first_match(
                (condition, name) for name, condition in EXPIRY_CONVENTIONS.items()
            ),
        }
    )


@model
def licence_register(wh: Warehouse) -> DataFrame:
    """Return each licence with its USD value, term, and whether it counts towards ARR and is active on the run date."""
    licences = with_terms(with_amount_usd(crm.licences(wh), fx_rates(wh)))
    is_recurring = col("licence_type").isin(*wh.settings.recurring_types)
    return licences.withColumns(
        {
            "in_scope": is_true(is_recurring & ~col("is_excluded")),
            "is_running": is_true(
                lit(wh.settings.run_day).between(col("start_date"), col("end_date"))
            ),
        }
    ).drop("is_excluded")


@model
def cloud_subscriptions(wh: Warehouse) -> DataFrame:
    """Return line items with a listed cloud SKU whose deal is in a listed stage and has a start date."""
    sku_terms = read_sheet_entries(wh, CLOUD_SKUS).select(
        lower("sku").alias("sku_key"),
        whole_number_or_null(col("term_years")).try_cast("int").alias("term_years"),
    )
    items = (
        crm.deal_line_items(wh)
        .filter("cloud_start_date IS NOT NULL")
        .selectExpr("*", "lower(sku) AS sku_key", "cloud_start_date AS start_date")
    )
    items = lookup(
        lookup(items, sku_terms, "sku_key", "inner"),
        read_sheet_entries(wh, DEAL_STAGES),
        "stage_id",
        "inner",
    )
    return with_amount_usd(items, fx_rates(wh)).selectExpr(
        "deal_id",
        "line_item_id",
        "sku",
        "term_years",
        "stage_label",
        "start_date",
        f"if({_END_DATE_IN_RANGE}, add_months(start_date, 12 * term_years) - 1, NULL) AS end_date",
        "currency",
        "amount",
        "amount_usd",
        "(amount > 0) IS TRUE AS is_revenue_bearing",
    )


def summarize_licence_portfolio(licences: DataFrame, as_of_date: date) -> DataFrame:
    """Summarize active licences and those expiring next quarter, by type and expiry convention."""
    is_expiring = trunc("end_date", "quarter") == add_months(
        trunc(lit(as_of_date), "quarter"), 3
    )
    return (
        licences.withColumn("is_expiring", is_expiring)
        .groupBy("licence_type", "convention")
        .agg(
            expr("count(*) AS licences"),
            expr("count_if(is_running) AS running"),
            expr("count_if(is_expiring) AS expiring_next_quarter"),
            expr(
                "coalesce(sum(amount_usd) FILTER (WHERE is_running), 0) AS running_usd"
            ),
            expr(
                "coalesce(sum(amount_usd) FILTER (WHERE is_expiring), 0) AS expiring_usd"
            ),
            expr("count_if(is_running AND amount_usd IS NULL) AS running_unvalued"),
        )
    )
