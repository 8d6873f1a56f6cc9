"""Stock as the ERP counts it (positions) and as its moves add up (the ledger)."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    trunc,
)

from tallyhouse.functions.rules import first_match
from tallyhouse.operators.intervals import expand_months, with_valid_until
from tallyhouse.operators.joins import keep_matching, lookup
from tallyhouse.operators.reshape import to_signed_legs
from tallyhouse.session import stage
from tallyhouse.supply import erp
from tallyhouse.supply.products import get_product_master
from tallyhouse.warehouse import Warehouse, model

# The states of a move that is planned but hasn't happened yet.
PENDING_STATES = ("waiting", "confirmed", "partially_available", "assigned")
# A move's type is the first that applies.
MOVE_TYPES = {
    "scrap": "scrap_id IS NOT NULL OR is_scrapped",
    "inventory_adjustment": "is_inventory",
    "return": "returned_move_id IS NOT NULL",
    "receipt": "source_kind = 'supplier' AND dest_kind = 'internal'",
    "delivery": "source_kind = 'internal' AND dest_kind = 'customer'",
    "manufacturing_consumption": "source_kind = 'internal' AND dest_kind = 'production'",
    "manufacturing_output": "source_kind = 'production' AND dest_kind = 'internal'",
    "internal_transfer": "source_kind = 'internal' AND dest_kind = 'internal'",
    "other": "true",
}
# The upper ends, in days, of the bands that stock is aged into.
AGE_BUCKET_BOUNDS = (30, 90, 180, 365)


@model
def stock_balances(wh: Warehouse) -> DataFrame:
    """The stored balances that have a quantity, with their location and the part that isn't reserved."""
    quants = erp.quants(wh).filter("quantity IS NOT NULL")
    return (
        lookup(quants, erp.locations(wh), "location_id")
        .fillna(False, ["in_main_warehouse"])
        .withColumn("available", expr("quantity - coalesce(reserved_quantity, 0)"))
    )


@model
def stock_positions(wh: Warehouse) -> DataFrame:
    """``stock_balances`` with product code and name."""
    names = erp.templates(wh).selectExpr("template_id", "product_name")
    products = lookup(erp.variants(wh), names, "template_id").selectExpr(
        "product_id", "product_code", "product_name"
    )
    return lookup(stock_balances(wh), products, "product_id").selectExpr(
        "quant_id",
        "product_id",
        "location_id",
        "lot_id",
        "company",
        "product_code",
        "product_name",
        "location_path",
        "location_kind",
        "in_main_warehouse",
        "quantity",
        "available",
    )


@model
def main_warehouse_stock(wh: Warehouse) -> DataFrame:
    """The home company's ``on_hand`` and unreserved ``available`` stock per product in the main warehouse."""
    balances = wh.published_or(stock_positions, stock_balances)
    own = balances.filter(
        col("in_main_warehouse") & (col("company") == wh.settings.home_company)
    )
    return own.groupBy("product_id").agg(
        F.sum("quantity").alias("on_hand"), F.sum("available").alias("available")
    )


@model
def bookable_moves(wh: Warehouse) -> DataFrame:
    """The moves that are complete enough for the ledger, in any state."""
    moves = erp.moves(wh).filter("quantity IS NOT NULL AND is_done IS NOT NULL")
    return moves.selectExpr("*", "coalesce(done_at, scheduled_at) AS moved_at")


@model
def typed_moves(wh: Warehouse) -> DataFrame:
    """``bookable_moves`` with their ``move_type``, and whether each end lies in the main warehouse."""
    places = erp.locations(wh).selectExpr(
        "location_id", "location_kind", "in_main_warehouse"
    )
    moves = lookup(
        bookable_moves(wh),
        places.toDF("location_id", "source_kind", "source_is_main"),
        "location_id",
    )
    moves = lookup(
        moves,
        places.toDF("location_dest_id", "dest_kind", "dest_is_main"),
        "location_dest_id",
    )
    return moves.withColumn(
        "move_type", first_match((holds, name) for name, holds in MOVE_TYPES.items())
    )


@model
def done_legs(wh: Warehouse) -> DataFrame:
    """The bare legs of moves that took place. The state decides, as ``is_done`` is also set on cancelled moves."""
    done = bookable_moves(wh).filter("move_state = 'done'")
    return to_signed_legs(done, "location_id", "location_dest_id", "quantity")


@model
def stock_ledger(wh: Warehouse) -> DataFrame:
    """Two signed and valued legs per move, which add up to zero."""
    # Staged, the codes have a known size, so the moves are shuffled only if the codes are too many to broadcast.
    codes = stage(get_product_master(wh, "product_code", known_in_use=True))
    moves = lookup(typed_moves(wh), codes, "product_id")
    return to_signed_legs(
        moves, "location_id", "location_dest_id", "quantity"
    ).selectExpr(
        "move_id",
        "leg",
        "product_id",
        "product_code",
        "location_id",
        "if(leg = 'dest', dest_is_main, source_is_main) IS TRUE AS in_main_warehouse",
        "moved_at",
        "move_state",
        "move_type",
        f"move_state IN {PENDING_STATES} AS is_pending",
        "signed_qty",
        "0 + signed_qty * coalesce(price_unit, 0) AS signed_value",
    )


@model
def stock_month_end(wh: Warehouse) -> DataFrame:
    """Each product's flows and closing stock in the main warehouse, for every month since its first move."""
    this_month = lit(wh.settings.run_month)
    legs = keep_matching(
        done_legs(wh), erp.locations(wh).filter("in_main_warehouse"), "location_id"
    )
    active_months = (
        legs.filter(
            isnotnull("product_id") & (col("moved_at") < add_months(this_month, 1))
        )
        .groupBy("product_id", trunc("moved_at", "month").alias("active_month"))
        .agg(
            expr("sum(greatest(signed_qty, 0)) AS qty_in"),
            expr("sum(abs(least(signed_qty, 0))) AS qty_out"),
            expr("sum(signed_qty) AS net"),
        )
        .withColumn(
            "closing_qty",
            F.sum("net").over(Window.partitionBy("product_id").orderBy("active_month")),
        )
    )
    spans = with_valid_until(active_months, ["product_id"], "active_month")
    return expand_months(
        spans, "active_month", coalesce(date_sub("valid_until", 1), this_month)
    ).selectExpr(
        "product_id",
        "month_date",
        "if(month_date = active_month, qty_in, 0) AS qty_in",
        "if(month_date = active_month, qty_out, 0) AS qty_out",
        "closing_qty",
    )


@model
def stock_ageing(wh: Warehouse) -> DataFrame:
    """How long the main warehouse's stock has lain there, if what came in first left first.

    What is on hand is then the most recent arrivals from outside that warehouse. Stock that no arrival of
    the last year explains is ``older``, and is valued at average cost as a candidate for a write-down.
    """
    today = lit(wh.settings.run_day)
    arrived = (
        typed_moves(wh)
        .filter(
            "move_state = 'done' AND quantity > 0 AND dest_is_main AND source_is_main IS NOT TRUE"
        )
        .filter(col("company") == wh.settings.home_company)
        .withColumn("age", datediff(today, "moved_at"))
        .filter(col("age").between(0, AGE_BUCKET_BOUNDS[-1]))
        .groupBy("product_id")
        .agg(
            *(
                expr(f"sum(if(age <= {days}, quantity, 0)) AS arrived_{days}")
                for days in AGE_BUCKET_BOUNDS
            )
        )
    )
    covered = [
        "0",
        *(f"least(on_hand, coalesce(arrived_{days}, 0))" for days in AGE_BUCKET_BOUNDS),
        "on_hand",
    ]
    bands = [*(f"up_to_{days}_days" for days in AGE_BUCKET_BOUNDS), "older"]
    products = get_product_master(
        wh, "product_code", "standard_cost", known_in_use=True
    )
    stocked = (
        main_warehouse_stock(wh).filter("on_hand > 0").join(products, "product_id")
    )
    return stocked.join(arrived, "product_id", "left").selectExpr(
        "product_id",
        "product_code",
        "on_hand",
        *(
            f"{so_far} - {younger} AS {band}"
            for band, (younger, so_far) in zip(bands, pairwise(covered), strict=True)
        ),
        "older * standard_cost AS older_value_chf",
    )


@model
def location_activity(wh: Warehouse) -> DataFrame:
    """Moves into each location per month and overall, with estimates of the distinct products and transfers.

    HyperLogLog sketches have a fixed size and an error of about 1%. The monthly ones are merged for the
    overall figures, so the moves are read once.
    """
    arrivals = (
        erp.moves(wh)
        .filter("move_state = 'done'")
        .withColumn("moved_at", coalesce("done_at", "scheduled_at"))
    )
    monthly = (
        arrivals.dropna(subset=["location_dest_id", "moved_at"])
        .groupBy(
            col("location_dest_id").alias("location_id"),
            trunc("moved_at", "month").alias("month_date"),
        )
        .agg(
            count("*").alias("move_count"),
            hll_sketch_agg("product_id", 13).alias("products"),
            hll_sketch_agg("transfer_id", 13).alias("transfers"),
        )
    )
    return (
        monthly.selectExpr(
            "*", "explode(array(date_format(month_date, 'yyyy-MM'), 'all')) AS period"
        )
        .groupBy("location_id", "period")
        .agg(
            F.sum("move_count").alias("move_count"),
            hll_sketch_estimate(hll_union_agg("products")).alias("product_estimate"),
            hll_sketch_estimate(hll_union_agg("transfers")).alias("transfer_estimate"),
        )
    )
