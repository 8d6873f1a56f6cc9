"""Order fulfilment: shipment lead times and unconfirmed deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    isnotnull,
    percentile_approx,
    split,
    transform,
    trunc,
)

from tallyhouse.functions.numbers import MONEY_TYPE, discounted_amount
from tallyhouse.functions.text import trim_whitespace
from tallyhouse.operators.joins import keep_matching, lookup
from tallyhouse.supply import erp
from tallyhouse.supply.orders import (
    customer_orders,
    delivery_transfers,
    sale_line_details,
    sale_order_flags,
    sold_items,
    with_goods_flags,
)
from tallyhouse.supply.stock import stock_ledger, typed_moves
from tallyhouse.warehouse import Warehouse, model


@model
def shipment_lead_times(wh: Warehouse) -> DataFrame:
    """Compute days from customs clearance to pickup for the home company's confirmed, external shipments.

    Merging orders loses the clearance date, so a merged order falls back to the earliest clearance date of
    its cancelled source orders. Negative and null lead times are kept but flagged as invalid.
    """
    picked_up = _get_external_orders(wh).filter(
        "is_confirmed AND pickup_date IS NOT NULL"
    )
    is_in_scope = isnotnull("pickup_date") & (
        col("company") == wh.settings.home_company
    )
    merge_sources = summarize_merge_sources(
        erp.sale_orders(wh).filter(is_in_scope | (col("order_state") == "cancel"))
    )
    return (
        (
            picked_up
            if wh.publishes(sale_order_flags)
            else with_goods_flags(wh, picked_up)
        )
        .filter("NOT is_service_only")
        .join(merge_sources, "order_id", "left")
        .withColumn(
            "is_recovered",
            expr("cleared_date IS NULL AND source_cleared_date IS NOT NULL"),
        )
        .withColumn("cleared_date", coalesce("cleared_date", "source_cleared_date"))
        .withColumn("lead_days", datediff("pickup_date", "cleared_date"))
        .selectExpr(
            "order_id",
            "pickup_date",
            "trunc(pickup_date, 'week') AS pickup_week",
            "cleared_date",
            "source_orders",
            "is_recovered",
            "lead_days",
            "(lead_days >= 0) IS TRUE AS is_valid",
            "(lead_days BETWEEN 0 AND 14) IS TRUE AS within_14",
            "(lead_days BETWEEN 0 AND 7) IS TRUE AS within_7",
            "if(cleared_date IS NULL, if(is_merged, 'merged', 'unexplained'), NULL) AS missing_reason",
        )
    )


def summarize_merge_sources(orders: DataFrame) -> DataFrame:
    """Return the names and earliest clearance date of each confirmed, merged order's cancelled source orders.

    Cancelled orders are pre-aggregated by legacy id so that duplicate ids don't cause join fan-out.
    Names are collected only for referenced ids, whose names end up in a single output value anyway.
    """
    legacy_ids = array_distinct(
        transform(
            split("legacy_ids", ","), lambda legacy_id: trim_whitespace(legacy_id)
        )
    )
    merged = orders.filter("order_state = 'sale' AND contains(legacy_ids, ',')")
    legacy_refs = merged.select("order_id", explode(legacy_ids).alias("legacy_id"))
    cancelled = orders.filter("order_state = 'cancel'").withColumnRenamed(
        "legacy_ids", "legacy_id"
    )
    sources = (
        keep_matching(cancelled, legacy_refs, "legacy_id")
        .groupBy("legacy_id")
        .agg(
            F.min("cleared_date").alias("cleared_date"),
            collect_set("order_name").alias("names"),
        )
    )
    return (
        lookup(legacy_refs, sources, "legacy_id", "inner")
        .groupBy("order_id")
        .agg(
            expr("min(cleared_date) AS source_cleared_date"),
            expr("sort_array(array_distinct(flatten(collect_list(names)))) AS names"),
        )
        .selectExpr(
            "* EXCEPT (names)",
            "if(size(names) > 0, array_join(names, ', '), NULL) AS source_orders",
        )
    )


def compute_lead_time_kpis(lead_times: DataFrame, min_coverage: float) -> DataFrame:
    """Aggregate lead times by pickup week, month and year. Periods with low clearance date coverage are unreliable.

    The median is exact. Spark computes it from a count per distinct value rather than buffering the rows.
    """
    return (
        lead_times.selectExpr("*", "explode(array('week', 'month', 'year')) AS grain")
        .groupBy("grain", expr("trunc(pickup_date, grain) AS period_start"))
        .agg(
            expr("count(*) AS shipments"),
            expr("count_if(is_valid) AS valid_count"),
            expr("count_if(lead_days < 0) AS negative_count"),
            expr("median(if(is_valid, lead_days, NULL)) AS median_days"),
            expr("avg(lead_days) FILTER (WHERE is_valid) AS mean_days"),
            expr("try_divide(count_if(within_14), count_if(is_valid)) AS share_14"),
            expr("try_divide(count_if(within_7), count_if(is_valid)) AS share_7"),
            expr("count(cleared_date) / count(*) AS coverage"),
        )
        .withColumn("is_reliable", col("coverage") >= min_coverage)
    )


def compute_lead_time_quantiles(lead_times: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of valid lead times per month, with at most 0.1% rank error."""
    return (
        lead_times.filter("is_valid")
        .groupBy(trunc("pickup_date", "month").alias("month_date"))
        .agg(
            count("*").alias("valid_count"),
            percentile_approx("lead_days", [0.5, 0.9, 0.99], 1000).alias("days"),
        )
        .selectExpr(
            "month_date",
            "valid_count",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )


@model
def unconfirmed_deliveries(wh: Warehouse) -> DataFrame:
    """Return delivery moves still pending in the ERP whose order is shipped or cancelled in the CRM.

    Moves are valued at the sale line's net price. A negative price is a data error; the row is flagged but kept.
    """
    closed_orders = (
        _get_external_orders(wh)
        .filter(
            "lower(crm_status) LIKE 'shipped%' OR lower(crm_status) LIKE 'canceled%'"
        )
        .selectExpr("order_id", "customer_id", "customer_name")
    )
    open_transfers = (
        delivery_transfers(wh)
        .filter("kind = 'outgoing' AND is_assigned_or_draft")
        .selectExpr("transfer_id", "sale_order_id AS order_id")
    )
    deliveries = (
        _get_delivery_moves(wh)
        .filter("transfer_id IS NOT NULL")
        .selectExpr(
            "move_id",
            "transfer_id",
            "sale_line_id AS line_id",
            "product_id",
            "quantity",
        )
    )
    pending = lookup(
        deliveries,
        lookup(open_transfers, closed_orders, "order_id", "inner"),
        "transfer_id",
        "inner",
    )
    lines = wh.published_or(sale_line_details, sold_items)
    prices = lines.selectExpr(
        "line_id", "currency", "price_unit", "discount", "product_name"
    )
    return (
        lookup(pending, prices, "line_id")
        .fillna(0, ["price_unit", "discount"])
        .withColumn(
            "amount",
            discounted_amount(col("quantity"), col("price_unit"), col("discount")),
        )
        .selectExpr(
            "move_id",
            "order_id",
            "transfer_id",
            "customer_id",
            "customer_name",
            "coalesce(product_name, concat('product_id ', product_id)) AS item",
            "currency",
            "quantity",
            "price_unit * (1 - discount / 100) < 0 AS is_price_anomaly",
            "amount",
        )
    )


def compute_open_delivery_value(deliveries: DataFrame) -> DataFrame:
    """Aggregate unconfirmed deliveries by customer and currency. Price anomalies are counted but not summed."""
    return deliveries.groupBy("customer_id", "currency", "customer_name").agg(
        expr("count(*) AS line_count"),
        expr("count_if(is_price_anomaly) AS anomaly_count"),
        expr("count(DISTINCT order_id) AS order_count"),
        expr("sum(if(is_price_anomaly, 0, coalesce(amount, 0)))")
        .cast(MONEY_TYPE)
        .alias("open_amount"),
    )


def _get_external_orders(wh: Warehouse) -> DataFrame:
    """Return the home company's orders, excluding intercompany ones. Builds reuse published ``sale_order_flags``."""
    if wh.publishes(sale_order_flags):
        shipping = erp.sale_orders(wh).select(
            "order_id", "crm_status", "cleared_date", "pickup_date"
        )
        orders = sale_order_flags(wh).join(shipping, "order_id")
    else:
        orders = customer_orders(wh)
    return orders.filter(
        (col("company") == wh.settings.home_company) & ~col("is_intercompany")
    )


def _get_delivery_moves(wh: Warehouse) -> DataFrame:
    """Return the stock moves classified as deliveries. Builds reuse the published ``stock_ledger``."""
    if not wh.publishes(stock_ledger):
        return typed_moves(wh).filter("move_type = 'delivery'")
    return erp.moves(wh).join(
        stock_ledger(wh).filter("move_type = 'delivery' AND leg = 'dest'"),
        "move_id",
        "left_semi",
    )
