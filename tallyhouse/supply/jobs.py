"""Entry points for the supply chain tables and reports. Keyword options are passed to ``Warehouse``."""

from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.plans import tables
from tallyhouse.plans.build import publish_or_report
from tallyhouse.plans.publish import publish
from tallyhouse.session import run_concurrently, stage
from tallyhouse.settings import monday_of
from tallyhouse.supply import (
    boms,
    clear_to_build,
    costing,
    erp,
    fulfilment,
    orders,
    partners,
    planning,
    products,
    stock,
    suppliers,
)
from tallyhouse.warehouse import Warehouse


def erp_clean_layer(
    spark: SparkSession, data_dir: str, materialize: bool = False, **options
) -> DataFrame:
    """Register each ERP model as the temp view ``clean_<model>`` and return row counts by status.

    With ``materialize``, each is also written to a table of the same name.
    """
    wh = Warehouse(spark, data_dir, **options)
    for table in erp.CLEAN_TABLES:
        name = f"clean_{table.model}"
        (
            wh.store.replace(name, table(wh)) if materialize else table(wh)
        ).createOrReplaceTempView(name)
    return erp.count_rows_by_status(wh)


def planning_sheet_clean(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Parse the inventory planning sheet's strings into typed columns."""
    return planning.planning_sheet(Warehouse(spark, data_dir, **options))


def take_rates(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the planned pieces per finished unit for each product code that has a take rate."""
    return planning.take_rates(Warehouse(spark, data_dir, **options))


def sourcing_quadrants(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Assign each purchased product to a sourcing quadrant by annual spend and complexity."""
    return planning.sourcing_quadrants(Warehouse(spark, data_dir, **options))


def product_suppliers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each product template's primary supplier and an ordered list of alternatives."""
    return suppliers.product_suppliers(Warehouse(spark, data_dir, **options))


def vendor_prices(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each product's primary vendor and net price per base unit in home currency."""
    return suppliers.vendor_prices(Warehouse(spark, data_dir, **options))


def product_dimensions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish the product master."""
    return publish(Warehouse(spark, data_dir, **options), tables.PRODUCT_DIMENSIONS)


def planned_demand(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the weekly and planning horizon demand for each active, purchased product."""
    return products.planned_demand(Warehouse(spark, data_dir, **options))


def erp_users(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List ERP users with their names."""
    return partners.erp_users(Warehouse(spark, data_dir, **options))


def organizations(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the companies and sole traders that the business buys from or sells to."""
    return partners.organizations(Warehouse(spark, data_dir, **options))


def organization_contacts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the contacts at each organization."""
    return partners.organization_contacts(Warehouse(spark, data_dir, **options))


def bom_headers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List all bills of materials (BOMs) with their output products."""
    return boms.bom_headers(Warehouse(spark, data_dir, **options))


def bom_line_details(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List BOM lines with their header, component and parent product."""
    return boms.bom_line_details(Warehouse(spark, data_dir, **options))


def bom_consolidated(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Explode all active BOMs and sum component quantities at every level."""
    return boms.bom_consolidated(Warehouse(spark, data_dir, **options))


def bom_leaf_components(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Explode each assembled product down to its purchased parts, with the quantity per unit."""
    return boms.bom_leaf_components(Warehouse(spark, data_dir, **options))


def bom_cycle_check(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find BOMs that contain a cycle or exceed the maximum explosion depth."""
    return boms.bom_cycle_check(Warehouse(spark, data_dir, **options))


def bom_where_used(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each leaf component's planned take rate and the number of assembled products that use it."""
    return boms.bom_where_used(Warehouse(spark, data_dir, **options))


def bom_cost_snapshot(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish this week's material costs to the history table. A rerun overwrites only that week."""
    return publish(Warehouse(spark, data_dir, **options), tables.BOM_COST_SNAPSHOT)


def bom_cost_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Backfill the cost history for each run day, register the ``bom_cost_current`` view, and return all weeks.

    BOMs are exploded and priced once for all run days, and different weeks are written concurrently.
    Existing past weeks are not overwritten, because they reflect the BOMs in effect at the time.
    """
    wh = Warehouse(spark, data_dir, **options)
    closed_weeks = set(wh.store.snapshot_days(tables.BOM_COST_SNAPSHOT.name)) - {
        wh.settings.run_week
    }
    run_days = [
        day
        for day in wh.settings.cost_backfill_days
        if monday_of(day) not in closed_weeks
    ] or [wh.settings.run_day]
    costs = stage(costing.backfill_cost_snapshots(wh, run_days))

    def publish_sequentially(days: list[date]) -> None:
        for day in days:
            run_wh = wh.reopened(wh.settings.on(day))
            publish(
                run_wh,
                tables.BOM_COST_SNAPSHOT,
                costs.filter(col("run_day") == day).drop("run_day"),
            )

    run_concurrently(
        spark,
        *(
            partial(publish_sequentially, list(days))
            for _, days in groupby(run_days, monday_of)
        ),
    )
    history = costing.cost_history(wh)
    costing.current_costs(wh).createOrReplaceTempView("bom_cost_current")
    is_current = col("snapshot_week") == history.select(F.max("snapshot_week")).scalar()
    return history.drop("root_role", "average_cost").withColumn(
        "is_current", is_current
    )


def bom_cost_current(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the latest week of the cost history."""
    return costing.current_costs(Warehouse(spark, data_dir, **options))


def bom_cost_trends(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute week-over-week material cost trends for each assembled product."""
    return costing.compute_cost_trends(
        costing.cost_history(Warehouse(spark, data_dir, **options))
    )


def bom_cost_movers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank the top 20 components per week by absolute change in vendor cost."""
    return costing.get_top_cost_movers(
        costing.cost_history(Warehouse(spark, data_dir, **options))
    )


def bom_price_review(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List components with a missing or suspicious price and their impact on product costs."""
    return costing.build_price_review(
        costing.current_costs(Warehouse(spark, data_dir, **options))
    )


def buildable_units(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each assembled product's buildable units from available stock, and its limiting component."""
    return clear_to_build.buildable_units(Warehouse(spark, data_dir, **options))


def purchase_order_status(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List purchase orders with vendor, buyer and whether goods are outstanding."""
    return orders.purchase_order_status(Warehouse(spark, data_dir, **options))


def purchase_line_status(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List purchase lines with their outstanding quantity."""
    return orders.purchase_line_status(Warehouse(spark, data_dir, **options))


def sale_line_details(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List sale lines with customer, product and whether they ship physically."""
    return orders.sale_line_details(Warehouse(spark, data_dir, **options))


def sale_order_flags(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List sale orders with customer, seller and flags derived from their state and lines."""
    return orders.sale_order_flags(Warehouse(spark, data_dir, **options))


def delivery_transfers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List stock transfers with their type and state."""
    return orders.delivery_transfers(Warehouse(spark, data_dir, **options))


def stock_positions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List stock balances with product, location and unreserved quantity."""
    return stock.stock_positions(Warehouse(spark, data_dir, **options))


def stock_ledger(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish stock moves as ledger legs with a signed quantity, move type and value."""
    return publish(Warehouse(spark, data_dir, **options), tables.STOCK_LEDGER)


def stock_month_end(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rebuild each product's month-end stock in the main warehouse from its moves."""
    return stock.stock_month_end(Warehouse(spark, data_dir, **options))


def stock_ageing(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Bucket the main warehouse's stock by age and compute the value of stock older than a year."""
    return stock.stock_ageing(Warehouse(spark, data_dir, **options))


def approx_stock_activity(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate distinct product and transfer counts per destination location, by month and overall."""
    return stock.location_activity(Warehouse(spark, data_dir, **options))


def bought_part_supply(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the stock on hand and the next open purchase for each purchased part."""
    return clear_to_build.bought_part_supply(
        Warehouse(spark, data_dir, **options)
    ).drop("product_name")


def clear_to_build_snapshot(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish each purchased part's daily supply status to the history table. A rerun overwrites only that day.

    A snapshot with no planning data is returned but not written, and is recorded as failed.
    """
    return publish_or_report(
        Warehouse(spark, data_dir, **options), tables.CLEAR_TO_BUILD_SNAPSHOT
    )


def supply_review(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report each part's supply status for buyers, with a readable reason, supplier, category and stock limits."""
    return clear_to_build.supply_review(Warehouse(spark, data_dir, **options))


def clear_to_build_display(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Format the supply status as spreadsheet text, with weeks of coverage and the stockout week."""
    return clear_to_build.clear_to_build_display(Warehouse(spark, data_dir, **options))


def supply_projection(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Project each purchased part's weekly stock from its planned demand and all open purchases."""
    return clear_to_build.supply_projection(Warehouse(spark, data_dir, **options))


def shipment_lead_times(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish the days from customs clearance to pickup for every shipment."""
    return publish(Warehouse(spark, data_dir, **options), tables.SHIPMENT_LEAD_TIMES)


def lead_time_kpis(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize lead times, on-target rates and date coverage per pickup week, month and year."""
    wh = Warehouse(spark, data_dir, **options)
    return fulfilment.compute_lead_time_kpis(
        fulfilment.shipment_lead_times(wh), wh.settings.reliable_coverage
    )


def approx_lead_time_quantiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate the p50, p90 and p99 lead times per month."""
    return fulfilment.compute_lead_time_quantiles(
        fulfilment.shipment_lead_times(Warehouse(spark, data_dir, **options))
    )


def unconfirmed_deliveries(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish open delivery lines and their amounts for orders that are closed in the CRM."""
    return publish(Warehouse(spark, data_dir, **options), tables.UNCONFIRMED_DELIVERIES)


def open_delivery_value(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate unconfirmed deliveries by customer and currency."""
    return fulfilment.compute_open_delivery_value(
        fulfilment.unconfirmed_deliveries(Warehouse(spark, data_dir, **options))
    )
