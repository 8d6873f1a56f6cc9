"""Clear to build: check whether purchased parts cover demand over the planning horizon."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    element_at,
    explode,
    expr,
    floor,
    isnull,
    lit,
    try_divide,
    when,
)

from tallyhouse.functions.dates import iso_week_label, local_date
from tallyhouse.functions.numbers import general_format, round_half_up
from tallyhouse.functions.rules import first_match
from tallyhouse.ingest.sheets import read_sheet_entries
from tallyhouse.operators.joins import drop_matching, keep_matching, lookup
from tallyhouse.operators.ranking import first_by_key
from tallyhouse.operators.sets import union_all
from tallyhouse.sources.sheets import PLANNING
from tallyhouse.supply import erp
from tallyhouse.supply.boms import bom_leaf_components
from tallyhouse.supply.orders import purchase_line_progress, purchase_line_status
from tallyhouse.supply.products import product_dimensions, get_product_master
from tallyhouse.supply.stock import main_warehouse_stock
from tallyhouse.warehouse import Warehouse, model

NO_TAKE_RATE = "Take Rate is Missing"
NO_DEMAND = "No demand"
MAX_RUNWAY_DAYS = 36_500

# The first matching rule sets the status and reason. Its 1-based position is the rule number.
STATUS_RULES = (
    ("take_rate IS NULL", NO_TAKE_RATE, "the planning sheet has no take rate"),
    ("take_rate = 0", "OK", "no unit needs the part"),
    ("on_hand >= six_week_demand", "OK", "stock covers the horizon"),
    (
        "on_hand >= coalesce(min_qty, 0)",
        "MONITOR",
        "stock is short of the horizon but not below its minimum",
    ),
    ("arrival_date IS NULL", "ESCALATE", "no dated purchase is open"),
    (
        "arrival_date <= snapshot_date",
        "ESCALATE",
        "the nearest purchase is due or overdue",
    ),
    (
        "on_hand < coalesce(demand_per_day, 0) * datediff(arrival_date, snapshot_date)",
        "ESCALATE",
        "stock runs out before the nearest purchase arrives",
    ),
    ("true", "MONITOR", "stock lasts until the nearest purchase arrives"),
)


@model
def bought_part_supply(wh: Warehouse) -> DataFrame:
    """Return on-hand stock and the nearest open purchase line for each purchased part.

    Parts being phased out have a part number starting with '/' and are excluded once their stock is zero.
    """
    return (
        _get_purchased_parts(wh)
        .join(main_warehouse_stock(wh), "product_id", "left")
        .join(_get_nearest_arrivals(wh), "product_id", "left")
        .fillna(0, ["on_hand", "arrival_qty"])
        .filter("(startswith(part_number, '/') AND on_hand = 0) IS NOT TRUE")
        .selectExpr(
            "product_id",
            "product_code",
            "product_name",
            "on_hand",
            "arrival_date",
            "arrival_qty",
        )
    )


@model
def supply_status(wh: Warehouse) -> DataFrame:
    """Compare ``bought_part_supply`` with planned demand and assign each part a status."""
    settings = wh.settings
    plan = read_sheet_entries(
        wh,
        PLANNING,
        "product_code",
        "take_rate",
        "min_qty",
        "max_qty",
        "demand_per_day",
    )
    conditions, statuses, reasons = map(list, zip(*STATUS_RULES, strict=True))
    return (
        lookup(bought_part_supply(wh), plan, "product_code")
        .withColumns(
            {
                "snapshot_date": lit(settings.supply_day),
                "weekly_need": col("take_rate") * settings.units_built_per_week,
                "six_week_demand": col("take_rate")
                * (settings.units_built_per_week * settings.horizon_weeks),
            }
        )
        .withColumn(
            "rule_no",
            first_match(
                (condition, rule_no) for rule_no, condition in enumerate(conditions, 1)
            ),
        )
        .withColumn("status", element_at(lit(statuses), col("rule_no")))
        .withColumn("reason", element_at(lit(reasons), col("rule_no")))
    )


@model
def clear_to_build_snapshot(wh: Warehouse) -> DataFrame:
    """Return the daily supply status snapshot with typed columns."""
    return supply_status(wh).selectExpr(
        "snapshot_date",
        "product_id",
        "product_code",
        "on_hand",
        "arrival_date",
        "arrival_qty",
        "take_rate",
        "weekly_need",
        "six_week_demand",
        "rule_no",
        "status",
    )


@model
def supply_review(wh: Warehouse) -> DataFrame:
    """Enrich the daily supply status with details for buyers. ``balance`` is on-hand stock minus horizon demand."""
    products = product_dimensions(wh).select(
        "product_id", "part_number", "category_path", "supplier_name"
    )
    return lookup(supply_status(wh), products, "product_id").selectExpr(
        "snapshot_date",
        "product_id",
        "product_code",
        "product_name",
        "part_number",
        "category_path",
        "supplier_name",
        "min_qty",
        "max_qty",
        "demand_per_day",
        "on_hand",
        "on_hand - six_week_demand AS balance",
        "arrival_date",
        "arrival_qty",
        "status",
        "reason",
    )


@model
def clear_to_build_display(wh: Warehouse) -> DataFrame:
    """Format the daily supply status as text for the planners' spreadsheet, including the projected stockout week."""
    metrics = supply_status(wh).withColumns(
        {
            "need": F.round("weekly_need", 4),
            "demand": F.round("six_week_demand", 4),
            "balance": expr("on_hand - round(six_week_demand, 4)"),
            "covered_weeks": round_half_up(try_divide("on_hand", "weekly_need"), 0),
            "covered_days": round_half_up(
                expr("try_divide(7 * on_hand, weekly_need)"), 0
            ),
        }
    )
    stockout_date = date_add("snapshot_date", col("covered_days").try_cast("int"))
    text_cols: dict[str, Column] = {
        "need_text": general_format(col("need")),
        "demand_text": general_format(col("demand")),
        "balance_text": general_format(col("balance")),
        "coverage_text": first_match(
            [("weekly_need = 0", NO_DEMAND)],
            default=general_format(col("covered_weeks")),
        ),
        "runway_text": first_match(
            [
                ("weekly_need <= 0", NO_DEMAND),
                (
                    F.abs("covered_days") <= MAX_RUNWAY_DAYS,
                    iso_week_label(stockout_date),
                ),
            ]
        ),
    }
    return metrics.select(
        "product_id",
        expr("concat('[', product_code, '] ', product_name) AS label"),
        *(
            when(isnull("take_rate"), NO_TAKE_RATE).otherwise(text).alias(name)
            for name, text in text_cols.items()
        ),
    )


@model
def supply_projection(wh: Warehouse) -> DataFrame:
    """Project end-of-week stock over the planning horizon for each purchased part with demand.

    Unlike the supply status, which considers only one purchase, this includes all that are due on or after the
    snapshot date. Overdue and undated purchases are reported as ``unscheduled_qty`` and excluded from the projection.
    """
    start_date = wh.settings.supply_day
    weeks = range(wh.settings.horizon_weeks)
    incoming = (
        _get_open_purchase_lines(wh)
        .withColumn("week", floor(datediff("arrival_date", lit(start_date)) / 7))
        .groupBy("product_id")
        .agg(
            expr("sum(if(week >= 0, 0, arrival_qty)) AS unscheduled"),
            array(
                *(
                    expr(f"sum(if(week BETWEEN 0 AND {week}, arrival_qty, 0))")
                    for week in weeks
                )
            ).alias("due"),
        )
    )
    return (
        supply_status(wh)
        .filter("weekly_need > 0")
        .join(incoming, "product_id", "left")
        .withColumn("week", explode(lit(list(weeks))))
        .selectExpr(
            "product_id",
            "product_code",
            "date_add(snapshot_date, 7 * week) AS week_start",
            "weekly_need",
            "coalesce(due[week], 0) - coalesce(get(due, week - 1), 0) AS arriving_qty",
            "coalesce(unscheduled, 0) AS unscheduled_qty",
            "on_hand + coalesce(due[week], 0) - (week + 1) * weekly_need AS projected_qty",
            "round(projected_qty, 6) < 0 AS is_short",
        )
    )


@model
def buildable_units(wh: Warehouse) -> DataFrame:
    """Compute the buildable units of each assembled product, assuming it has exclusive use of available stock."""
    available_stock = main_warehouse_stock(wh).selectExpr(
        "product_id AS component_id", "available"
    )
    return (
        lookup(
            bom_leaf_components(wh).filter("qty_per_unit > 0"),
            available_stock,
            "component_id",
        )
        .withColumn(
            "allows", expr("floor(round(greatest(available, 0) / qty_per_unit, 6))")
        )
        .groupBy("root_id")
        .agg(
            expr("min(allows) AS units"),
            expr(
                "min(struct(allows, component_id)).component_id AS limiting_component_id"
            ),
            expr("count(*) AS component_count"),
            expr("count_if(allows = 0) AS short_count"),
        )
    )


def _get_purchased_parts(wh: Warehouse) -> DataFrame:
    """Return the home company's active stock items that aren't made in-house and have an unexpired supplier price."""
    flags = ["is_active", "is_storable", "is_purchasable"]
    products = get_product_master(
        wh,
        "template_id",
        "product_code",
        "product_name",
        "part_number",
        "company",
        *flags,
        known_in_use=True,
    )
    is_home_company = isnull("company") | (col("company") == wh.settings.home_company)
    stock_items = products.filter(is_home_company).filter(" AND ".join(flags))
    valid_prices = erp.supplier_prices(wh).filter(
        isnull("date_end") | (col("date_end") >= wh.settings.supply_day)
    )
    priced_templates = union_all(
        valid_prices.select("template_id"),
        keep_matching(erp.variants(wh), valid_prices, "product_id").select(
            "template_id"
        ),
    )
    manufacturing_boms = erp.boms(wh).filter("is_active AND bom_type = 'normal'")
    return keep_matching(
        drop_matching(stock_items, manufacturing_boms, "template_id"),
        priced_templates,
        "template_id",
    )


def _get_nearest_arrivals(wh: Warehouse) -> DataFrame:
    """Return each product's open purchase line due closest to the snapshot date, even if overdue.

    Undated lines sort first.
    """
    distance = F.abs(datediff("arrival_date", lit(wh.settings.supply_day)))
    return first_by_key(
        _get_open_purchase_lines(wh), ["product_id"], [distance, "line_id"]
    )


def _get_open_purchase_lines(wh: Warehouse) -> DataFrame:
    lines = wh.published_or(purchase_line_status, purchase_line_progress).filter(
        "is_open"
    )
    due_date = local_date("planned_at", wh.settings.local_zone)
    return lines.select(
        "product_id",
        "line_id",
        due_date.alias("arrival_date"),
        col("qty_remaining").alias("arrival_qty"),
    )
