"""Purchase orders, sale orders and the transfers that fulfil them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tallyhouse.operators.joins import lookup
from tallyhouse.supply import erp
from tallyhouse.supply.partners import with_organization, with_user_name
from tallyhouse.supply.products import get_product_master
from tallyhouse.warehouse import Warehouse, model

_IS_PHYSICAL = """product_type <=> 'consu'
    AND (lower(category_path) LIKE '%licen%' OR lower(category_path) LIKE '%service%') IS NOT TRUE"""


@model
def purchase_order_status(wh: Warehouse) -> DataFrame:
    """Return purchase orders. An order is open if it is confirmed or locked and has an under-received line."""
    open_line_counts = (
        erp.purchase_lines(wh)
        .filter("quantity > coalesce(qty_received, 0)")
        .groupBy("order_id")
        .agg(count("*").alias("open_lines"))
    )
    orders = (
        erp.purchase_orders(wh)
        .join(open_line_counts, "order_id", "left")
        .fillna(0, ["open_lines"])
    )
    return with_user_name(
        wh, with_organization(wh, orders, "vendor"), "buyer_name"
    ).selectExpr(
        "order_id",
        "order_name",
        "order_state",
        "vendor_id",
        "vendor_name",
        "buyer_name",
        "open_lines",
        "open_lines > 0 AND order_state IN ('purchase', 'done') AS is_open",
        "order_state = 'cancel' AS is_cancelled",
    )


@model
def purchase_line_progress(wh: Warehouse) -> DataFrame:
    """Return purchase lines with their outstanding quantity, excluding headings and notes.

    Unlike the order-level flag, ``is_open`` includes sent orders and excludes locked ones, because supply
    planning needs the quantities that may still arrive.
    """
    orders = erp.purchase_orders(wh).selectExpr("order_id", "order_state", "user_id")
    return (
        lookup(
            erp.purchase_lines(wh).filter("display_type IS NULL"),
            orders,
            "order_id",
            "inner",
        )
        .withColumn("qty_remaining", expr("quantity - coalesce(qty_received, 0)"))
        .withColumn(
            "is_open", expr("order_state IN ('sent', 'purchase') AND qty_remaining > 0")
        )
    )


@model
def purchase_line_status(wh: Warehouse) -> DataFrame:
    """Enrich ``purchase_line_progress`` with buyer, vendor and product names."""
    lines = with_user_name(
        wh, with_organization(wh, purchase_line_progress(wh), "vendor"), "buyer_name"
    )
    products = get_product_master(wh, "product_code", "product_name", known_in_use=True)
    return lookup(lines, products, "product_id").selectExpr(
        "line_id",
        "order_id",
        "order_state",
        "buyer_name",
        "vendor_id",
        "vendor_name",
        "product_id",
        "product_code",
        "product_name",
        "planned_at",
        "quantity",
        "qty_remaining",
        "is_open",
    )


@model
def sold_items(wh: Warehouse) -> DataFrame:
    """Return sale lines with their product and currency, excluding headings and notes.

    A line is physical if its product is goods outside the licence and service categories.
    """
    orders = erp.sale_orders(wh).selectExpr("order_id", "order_state")
    lines = lookup(
        erp.sale_lines(wh).filter("display_type IS NULL"), orders, "order_id", "inner"
    )
    lines = lookup(
        lookup(lines, erp.currencies(wh), "currency_id"),
        _get_saleable_products(wh),
        "product_id",
    )
    return lines.fillna(False, ["is_physical"])


@model
def sale_line_details(wh: Warehouse) -> DataFrame:
    """Enrich ``sold_items`` with the customer organization."""
    return with_organization(wh, sold_items(wh), "customer").selectExpr(
        "line_id",
        "order_id",
        "order_state",
        "customer_id",
        "customer_name",
        "product_id",
        "product_code",
        "product_name",
        "category_path",
        "currency",
        "quantity",
        "price_unit",
        "discount",
        "is_physical",
    )


@model
def customer_orders(wh: Warehouse) -> DataFrame:
    """Return sale orders with their customer organization and header-level flags."""
    return with_organization(wh, erp.sale_orders(wh), "customer").withColumns(
        {
            "is_confirmed": expr("order_state = 'sale'"),
            "is_merged": expr("contains(legacy_ids, ',') IS TRUE"),
            "is_intercompany": col("customer_name").eqNullSafe(
                wh.settings.intercompany_customer
            ),
        }
    )


def with_goods_flags(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """Add ``has_physical`` and ``is_service_only``. A service-only order has product lines, but no physical ones."""
    lines = erp.sale_lines(wh).filter("display_type IS NULL AND product_id IS NOT NULL")
    physical_by_order = (
        lookup(lines, _get_saleable_products(wh), "product_id")
        .groupBy("order_id")
        .agg(expr("bool_or(is_physical IS TRUE) AS ships"))
    )
    flags = {
        "has_physical": expr("ships IS TRUE"),
        "is_service_only": expr("ships IS FALSE"),
    }
    return (
        orders.join(physical_by_order, "order_id", "left")
        .withColumns(flags)
        .drop("ships")
    )


@model
def sale_order_flags(wh: Warehouse) -> DataFrame:
    """Return sale orders with customer, seller and flags. A merged order has multiple legacy shipment ids."""
    orders = with_user_name(
        wh, with_goods_flags(wh, customer_orders(wh)), "seller_name"
    )
    return lookup(orders, erp.currencies(wh), "currency_id").selectExpr(
        "order_id",
        "order_name",
        "company",
        "customer_id",
        "customer_name",
        "seller_name",
        "currency",
        "is_confirmed",
        "order_state = 'cancel' AS is_cancelled",
        "is_merged",
        "coalesce(regexp_count(legacy_ids, ',') + 1, 0) AS legacy_count",
        "has_physical",
        "is_service_only",
        "is_intercompany",
    )


@model
def delivery_transfers(wh: Warehouse) -> DataFrame:
    """Return stock transfers of every kind, with their type and state flags."""
    return lookup(
        erp.transfers(wh), erp.transfer_types(wh).drop("company"), "transfer_type_id"
    ).selectExpr(
        "transfer_id",
        "transfer_name",
        "sale_order_id",
        "state",
        "scheduled_at",
        "kind",
        "type_name",
        "state = 'done' AS is_completed",
        "state = 'cancel' AS is_cancelled",
        "state IN ('assigned', 'draft') AS is_assigned_or_draft",
    )


def _get_saleable_products(wh: Warehouse) -> DataFrame:
    products = get_product_master(
        wh, "product_code", "product_name", "product_type", "category_path"
    )
    return products.withColumn("is_physical", expr(_IS_PHYSICAL))
