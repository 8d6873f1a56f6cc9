"""Commissioned revenue, split into its non-recurring (NRR) and recurring (RR) parts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from tallyhouse.functions.numbers import round_half_up
from tallyhouse.ingest.sheets import read_sheet_entries
from tallyhouse.operators.joins import lookup
from tallyhouse.quality.checks import find_unmapped_values
from tallyhouse.revenue import crm
from tallyhouse.sources.sheets import MANUAL_NRR, REVENUE_CATEGORIES
from tallyhouse.warehouse import Warehouse, model

_GROUP_COLUMNS = ["year", "quarter", "item_type"]


@model
def commission_register(wh: Warehouse) -> DataFrame:
    """Return the reporting year's commissions. ``is_counted`` flags those that are confirmed with positive revenue."""
    year_commissions = crm.commissions(wh).filter(
        col("year") == wh.settings.commission_year
    )
    return year_commissions.selectExpr(
        "*", "(status = 'Confirmed' AND sku_revenue > 0) IS TRUE AS is_counted"
    )


@model
def revenue_split(wh: Warehouse) -> DataFrame:
    """Aggregate NRR and RR by quarter and product type.

    Hardware is all non-recurring. Licence commissions have no SKU, so they are joined to the category
    sheet on their revenue value. Manually entered NRR is added to the quarter's licence row.
    """
    is_hardware = col("item_type").isin(*wh.settings.hardware_types)
    categories = read_sheet_entries(wh, REVENUE_CATEGORIES).selectExpr(
        "*", "'License' AS item_type", "true AS is_mapped"
    )
    totals = (
        lookup(
            commission_register(wh).filter("is_counted"),
            categories,
            ["item_type", "sku_revenue"],
        )
        .filter(is_hardware | col("is_mapped"))
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            F.sum(
                when(is_hardware, col("sku_revenue")).otherwise(col("nrr_amount"))
            ).alias("nrr"),
            F.sum("rr_amount").alias("rr"),
            F.sum(when(is_hardware, 1)).alias("units_sold"),
        )
    )
    manual_nrr = read_sheet_entries(wh, MANUAL_NRR).withColumn(
        "item_type", lit("License")
    )
    return (
        lookup(
            totals,
            manual_nrr.groupBy(*_GROUP_COLUMNS).agg(
                F.sum("nrr_usd").alias("manual_nrr")
            ),
            _GROUP_COLUMNS,
        )
        .select(
            *_GROUP_COLUMNS,
            round_half_up(zeroifnull("nrr") + zeroifnull("manual_nrr"), 2).alias(
                "nrr_usd"
            ),
            round_half_up(zeroifnull("rr"), 2).alias("rr_usd"),
            "units_sold",
        )
        .orderBy(*_GROUP_COLUMNS)
    )


@model
def unmapped_revenue(wh: Warehouse) -> DataFrame:
    """Return licence revenue values that are missing from the category sheet and so dropped by ``revenue_split``."""
    licences = commission_register(wh).filter("is_counted AND item_type = 'License'")
    unmapped = find_unmapped_values(
        licences,
        read_sheet_entries(wh, REVENUE_CATEGORIES, "sku_revenue"),
        "sku_revenue",
    )
    return unmapped.selectExpr("*", "sku_revenue * row_count AS dropped_usd")
