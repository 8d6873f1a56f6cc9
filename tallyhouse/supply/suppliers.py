"""Supplier price lists, ranked for purchasing and for costing.

Purchasing ranks by the ERP sequence number. Costing ranks by the buyer-assigned vendor priority first.
Neither ranking depends on price.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit

from tallyhouse.functions.numbers import whole_number_or_null
from tallyhouse.functions.text import as_number
from tallyhouse.operators.joins import expand_wildcard, lookup
from tallyhouse.operators.ranking import first_by_key, latest_by_key, primary_and_others
from tallyhouse.supply import erp
from tallyhouse.supply.partners import with_partner_name
from tallyhouse.warehouse import Warehouse, model

LIST_ORDER = ["sequence_no", "price_id"]
COSTING_ORDER = ["priority", "sequence_no", "is_expired", "min_quantity", "price_id"]
NO_PRIORITY = 999


@model
def product_suppliers(wh: Warehouse) -> DataFrame:
    """Return each template's first-listed supplier and its terms, plus the other supplier IDs in list order."""
    prices = _get_supplier_prices(wh, "price_unit", "min_quantity")
    ranked = primary_and_others(
        prices, ["template_id"], LIST_ORDER, "partner_id", others="other_supplier_ids"
    )
    return with_partner_name(wh, ranked, "supplier_name").selectExpr(
        "template_id",
        "partner_id AS supplier_id",
        "supplier_name",
        "price_unit AS price",
        "min_quantity",
        "other_supplier_ids",
    )


def get_first_supplier_names(wh: Warehouse) -> DataFrame:
    """Return the same ``supplier_name`` as ``product_suppliers`` without aggregating the other suppliers."""
    first_suppliers = first_by_key(
        _get_supplier_prices(wh), ["template_id"], LIST_ORDER
    )
    return with_partner_name(wh, first_suppliers, "supplier_name").selectExpr(
        "template_id", "supplier_name"
    )


@model
def vendor_prices(wh: Warehouse) -> DataFrame:
    """Return each active variant's primary vendor and net price per base unit in CHF at the latest exchange rate."""
    prices = get_vendor_prices_as_of(wh, [wh.settings.run_day], rates_of_the_day=False)
    return lookup(
        with_partner_name(wh, prices, "vendor_name"), erp.currencies(wh), "currency_id"
    ).selectExpr(
        "product_id",
        "partner_id AS vendor_id",
        "vendor_name",
        "currency",
        "is_expired",
        "net_price",
        "unit_price_chf",
    )


def get_vendor_prices_as_of(
    wh: Warehouse, as_of_dates: Sequence[date], rates_of_the_day: bool
) -> DataFrame:
    """Return the primary vendor's price per active variant and ``run_day``, computing all dates in one pass.

    If ``rates_of_the_day`` is set, exchange rates dated after each ``run_day`` are ignored.
    """
    exploded_dates = explode(lit(sorted(set(as_of_dates))))
    offers = (
        erp.supplier_prices(wh)
        .withColumn(
            "priority",
            coalesce(
                whole_number_or_null(as_number("vendor_priority")), lit(NO_PRIORITY)
            ),
        )
        .withColumn("run_day", exploded_dates)
        .selectExpr(
            "* EXCEPT (vendor_priority, date_end, price_unit, discount)",
            "(date_end < run_day) IS TRUE AS is_expired",
            "price_unit * (1 - coalesce(discount, 0) / 100) AS net_price",
        )
    )
    # Deduplicate before expanding so each variant has at most two candidates per day, regardless of price list size.
    best_offers = first_by_key(
        offers, ["template_id", "product_id", "run_day"], COSTING_ORDER
    )
    variants = (
        erp.variants(wh).filter("is_active").selectExpr("product_id", "template_id")
    )
    candidates = expand_wildcard(
        best_offers, variants, group="template_id", member="product_id"
    )
    primary_offers = first_by_key(candidates, ["product_id", "run_day"], COSTING_ORDER)

    rates = (
        erp.rates(wh)
        .filter(col("company") == wh.settings.home_company)
        .withColumn("run_day", exploded_dates)
    )
    if rates_of_the_day:
        rates = rates.filter("(rate_date > run_day) IS NOT TRUE")
    latest_rates = latest_by_key(
        rates, ["run_day", "currency_id"], ["rate_date", "rate_id"]
    )

    prices = lookup(primary_offers, _get_unit_factors(wh), "template_id")
    prices = lookup(
        prices,
        latest_rates.selectExpr("run_day", "currency_id", "rate"),
        ["run_day", "currency_id"],
    )
    base_unit_price = (
        "try_divide(net_price * coalesce(purchase_factor, 1), coalesce(base_factor, 1))"
    )
    return prices.selectExpr(
        "*", f"try_divide({base_unit_price}, coalesce(rate, 1)) AS unit_price_chf"
    )


def _get_supplier_prices(wh: Warehouse, *extra_columns: str) -> DataFrame:
    prices = erp.supplier_prices(wh).filter("template_id IS NOT NULL")
    return prices.selectExpr("template_id", "partner_id", *LIST_ORDER, *extra_columns)


def _get_unit_factors(wh: Warehouse) -> DataFrame:
    units = erp.units(wh)
    templates = lookup(
        erp.templates(wh),
        units.selectExpr("unit_id", "factor AS base_factor"),
        "unit_id",
    )
    purchase_units = units.selectExpr(
        "unit_id AS purchase_unit_id", "factor AS purchase_factor"
    )
    templates = lookup(templates, purchase_units, "purchase_unit_id")
    return templates.selectExpr("template_id", "base_factor", "purchase_factor")
