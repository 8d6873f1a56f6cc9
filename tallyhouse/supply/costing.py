"""Weekly material cost of assembled products, at average cost and at vendor price."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    try_divide,
    when,
)

from tallyhouse.functions.rules import flag_labels
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import latest_snapshot, top_k
from tallyhouse.session import run_concurrently, stage
from tallyhouse.settings import Settings, monday_of
from tallyhouse.supply.boms import bom_leaf_components
from tallyhouse.supply.products import get_product_master
from tallyhouse.supply.suppliers import vendor_prices, get_vendor_prices_as_of
from tallyhouse.warehouse import Warehouse, model

MOVERS_PER_WEEK = 20


@model
def bom_cost_snapshot(wh: Warehouse) -> DataFrame:
    """Return this week's cost of each leaf component per assembled product, with price quality flags."""
    run_day = wh.settings.run_day

    def load_prices() -> DataFrame:
        if wh.publishes(vendor_prices):
            return vendor_prices(wh).withColumn("run_day", lit(run_day))
        return get_vendor_prices_as_of(wh, [run_day], rates_of_the_day=False)

    return _compute_bom_costs(wh, [run_day], load_prices).drop("run_day")


def backfill_cost_snapshots(wh: Warehouse, run_days: Sequence[date]) -> DataFrame:
    """Compute a snapshot for each past ``run_day``, with price expiry and exchange rates as of that day."""
    return _compute_bom_costs(
        wh,
        run_days,
        lambda: get_vendor_prices_as_of(wh, run_days, rates_of_the_day=True),
    )


@model
def cost_history(wh: Warehouse) -> DataFrame:
    """Return the published weekly snapshots, or compute the backfill if none exist yet."""
    stored = wh.stored(bom_cost_snapshot.__name__)
    if stored is not None:
        return stored
    last_run_by_week = {monday_of(day): day for day in wh.settings.cost_backfill_days}
    return backfill_cost_snapshots(wh, list(last_run_by_week.values())).drop("run_day")


@model
def current_costs(wh: Warehouse) -> DataFrame:
    """Return the latest week of ``cost_history``, reading or computing only that week."""
    if wh.has_stored(bom_cost_snapshot.__name__):
        return latest_snapshot(cost_history(wh), "snapshot_week")
    return backfill_cost_snapshots(wh, [max(wh.settings.cost_backfill_days)]).drop(
        "run_day"
    )


def compute_cost_trends(history: DataFrame) -> DataFrame:
    """Compute each assembled product's total weekly material cost, with a week-over-week comparison."""
    return (
        history.groupBy("snapshot_week", "root_id")
        .agg(
            expr("count(*) AS component_count"),
            expr("count(price_flags) AS flagged_count"),
            expr("count_if(vendor_line_cost IS NULL) AS unpriced_count"),
            expr("sum(average_line_cost) AS average_total"),
            expr("sum(vendor_line_cost) AS vendor_total"),
        )
        .withColumn(
            "previous_vendor_total", _previous_week_value("vendor_total", per="root_id")
        )
        .withColumn("vendor_ratio", try_divide("vendor_total", "previous_vendor_total"))
    )


def get_top_cost_movers(
    history: DataFrame, movers_per_week: int = MOVERS_PER_WEEK
) -> DataFrame:
    """Return the components with the largest absolute week-over-week change in vendor cost."""
    changes = (
        history.groupBy("snapshot_week", "component_id")
        .agg(F.max("vendor_cost").alias("vendor_cost"), count("*").alias("root_count"))
        .withColumn(
            "previous_cost", _previous_week_value("vendor_cost", per="component_id")
        )
        .withColumn("cost_change", expr("vendor_cost - previous_cost"))
        .withColumn("size", expr("round(abs(cost_change), 6)"))
        .filter("size > 0")
    )
    ranked = top_k(
        changes,
        ["snapshot_week"],
        [desc("size"), "component_id"],
        movers_per_week,
        "mover_rank",
    )
    return ranked.selectExpr(
        "snapshot_week",
        "mover_rank",
        "component_id",
        "vendor_cost",
        "previous_cost",
        "cost_change",
        "root_count",
    )


def build_price_review(costs: DataFrame) -> DataFrame:
    """Summarize the flagged components of one cost snapshot and their cost impact.

    ``cost_gap`` is the absolute difference between vendor and average line cost, summed over one unit
    of every product that uses the component. Null costs are treated as 0.
    """
    flagged = costs.filter("price_flags IS NOT NULL")
    return flagged.groupBy(
        "component_id", "price_flags", "average_cost", "vendor_cost"
    ).agg(
        expr("count(*) AS root_count"),
        expr("count_if(root_role = 'end_product') AS end_product_count"),
        expr(
            "sum(abs(coalesce(vendor_line_cost, 0) - coalesce(average_line_cost, 0))) AS cost_gap"
        ),
    )


def _compute_bom_costs(
    wh: Warehouse, run_days: Sequence[date], load_prices: Callable[[], DataFrame]
) -> DataFrame:
    """Compute BOM line costs. Pricing runs concurrently with the BOM explosion, which takes several small passes."""
    leaves, component_costs, roots = run_concurrently(
        wh.spark,
        lambda: bom_leaf_components(wh),
        lambda: stage(_price_components(wh, run_days, load_prices())),
        lambda: get_product_master(wh, "product_role", known_in_use=True).toDF(
            "root_id", "root_role"
        ),
    )
    return lookup(
        lookup(leaves, roots, "root_id", "inner"),
        component_costs,
        "component_id",
        "inner",
    ).selectExpr(
        "run_day",
        "trunc(run_day, 'week') AS snapshot_week",
        "root_id",
        "component_id",
        "root_role",
        "qty_per_unit",
        "average_cost",
        "vendor_cost",
        "qty_per_unit * average_cost AS average_line_cost",
        "qty_per_unit * vendor_cost AS vendor_line_cost",
        "price_flags",
    )


def _price_components(
    wh: Warehouse, run_days: Sequence[date], prices: DataFrame
) -> DataFrame:
    components = get_product_master(wh, "standard_cost", known_in_use=True).toDF(
        "component_id", "average_cost"
    )
    offers = prices.selectExpr(
        "run_day",
        "product_id AS component_id",
        "unit_price_chf AS vendor_cost",
        "is_expired",
    )
    component_days = components.withColumn(
        "run_day", explode(lit(sorted(set(run_days))))
    )
    return lookup(component_days, offers, ["component_id", "run_day"]).withColumn(
        "price_flags", _price_flags(wh.settings)
    )


def _price_flags(settings: Settings) -> Column:
    ratio = greatest(
        try_divide("vendor_cost", "average_cost"),
        try_divide("average_cost", "vendor_cost"),
    )
    return flag_labels(
        {
            "missing_vendor_price": "is_expired IS NULL",
            "zero_vendor_price": "vendor_cost = 0",
            "missing_avco": "average_cost IS NULL",
            "zero_avco": "average_cost = 0",
            "expired_vendor_price": "is_expired",
            "extreme_ratio": F.round(ratio, 9) > settings.extreme_cost_ratio,
        }
    )


def _previous_week_value(value_col: str, per: str) -> Column:
    window = Window.partitionBy(per).orderBy("snapshot_week")
    return when(
        lag("snapshot_week").over(window) == date_sub("snapshot_week", 7),
        lag(value_col).over(window),
    )
