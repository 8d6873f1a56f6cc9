"""Product-level models built from the planning and spend spreadsheets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.rules import first_match
from tallyhouse.ingest.sheets import read_sheet_entries
from tallyhouse.sources.sheets import PLANNING, SPEND
from tallyhouse.warehouse import Warehouse, model


@model
def planning_sheet(wh: Warehouse) -> DataFrame:
    """Return the inventory planning sheet with typed columns and one row per product code."""
    entries = read_sheet_entries(wh, PLANNING).withColumnRenamed(
        "buy_flag", "is_buy_sku"
    )
    return entries.withColumn("is_buy_sku", expr("is_buy_sku <=> 'y'"))


@model
def take_rates(wh: Warehouse) -> DataFrame:
    """Return the take rate (pieces per finished unit) for each product code that has one."""
    return read_sheet_entries(wh, PLANNING, "product_code", "take_rate").filter(
        "take_rate IS NOT NULL"
    )


@model
def sourcing_quadrants(wh: Warehouse) -> DataFrame:
    """Assign a Kraljic quadrant to each product code with non-null spend and complexity."""
    is_high_spend = col("annual_spend_chf") >= wh.settings.high_spend_chf
    is_complex = col("complexity") >= wh.settings.high_complexity
    quadrant = first_match(
        [
            (is_high_spend & is_complex, "Strategic Alliance"),
            (is_high_spend, "Leverage Opportunity"),
            (is_complex, "Bottleneck"),
        ],
        default="Just Buy It",
    )
    return read_sheet_entries(wh, SPEND).dropna().withColumn("quadrant", quadrant)
