"""Product master models."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.functions.rules import first_match
from tallyhouse.operators.joins import flag_matching, keep_matching, lookup
from tallyhouse.operators.sets import union_distinct
from tallyhouse.supply import erp
from tallyhouse.supply.partners import with_user_name
from tallyhouse.supply.planning import planning_sheet, sourcing_quadrants, take_rates
from tallyhouse.supply.suppliers import get_first_supplier_names
from tallyhouse.warehouse import Warehouse, model

NO_ROLE = "999"


@model
def catalog(wh: Warehouse) -> DataFrame:
    """Return product variants inner-joined to their template and category attributes."""
    categories = erp.categories(wh).selectExpr("category_id", "category_path")
    templates = lookup(erp.templates(wh), categories, "category_id", "inner")
    joined = lookup(
        erp.variants(wh),
        templates.withColumnRenamed("is_active", "is_offered"),
        "template_id",
        "inner",
    )
    return joined.withColumn("is_active", expr("is_active AND is_offered")).drop(
        "is_offered"
    )


@model
def products_in_use(wh: Warehouse) -> DataFrame:
    """Return catalog variants that are active or referenced by a purchase, stock record or bill of materials."""
    references = [
        table(wh)
        for table in (
            erp.purchase_lines,
            erp.moves,
            erp.quants,
            erp.boms,
            erp.bom_lines,
        )
    ]
    in_use = union_distinct(
        *(
            df.select("product_id")
            for df in [erp.variants(wh).filter("is_active"), *references]
        )
    )
    return catalog(wh).join(in_use, "product_id", "left_semi")


@model
def product_dimensions(wh: Warehouse) -> DataFrame:
    """Return one row per product in use, with its names, primary supplier, planning metrics and production role."""
    products = _with_role(wh, products_in_use(wh))
    products = lookup(products, erp.experts(wh), "expert_id")
    products = lookup(
        products, erp.units(wh).selectExpr("unit_id", "unit_name"), "unit_id"
    )
    products = with_user_name(wh, products, "planner_name", user="planner_user_id")
    products = lookup(products, get_first_supplier_names(wh), "template_id")
    products = lookup(
        products,
        sourcing_quadrants(wh).selectExpr("product_code", "quadrant"),
        "product_code",
    )
    return lookup(products, take_rates(wh), "product_code").selectExpr(
        "product_id",
        "template_id",
        "product_code",
        "product_name",
        "company",
        "product_type",
        "part_number",
        "is_active",
        "is_storable",
        "is_purchasable",
        "standard_cost",
        "category_path",
        "expert_name",
        "unit_name",
        "planner_name",
        "supplier_name",
        "quadrant",
        "take_rate",
        "product_role",
    )


def get_product_master(
    wh: Warehouse, *columns: str, known_in_use: bool = False
) -> DataFrame:
    """Return ``product_id`` and the requested catalog ``columns`` (or ``product_role``) from the product master.

    Reads the published table if the build publishes it; otherwise computes only the requested columns.
    Set ``known_in_use`` if the caller's products are active or come from a table that ``products_in_use``
    checks. This skips the usage filter and its full scan of stock moves.
    """
    if wh.publishes(product_dimensions):
        products = product_dimensions(wh)
    else:
        products = catalog(wh) if known_in_use else products_in_use(wh)
        if "product_role" in columns:
            products = _with_role(wh, products)
    return products.selectExpr("product_id", *columns)


@model
def planned_demand(wh: Warehouse) -> DataFrame:
    """Return weekly and horizon demand per active, purchased product, starting on the run week's Monday."""
    start = wh.settings.run_week
    days = 7 * wh.settings.horizon_weeks
    products = get_product_master(
        wh, "product_code", "is_active", "is_purchasable", known_in_use=True
    )
    planned = planning_sheet(wh).filter("is_buy_sku AND demand_per_day > 0")
    return (
        lookup(
            products.filter("is_active AND is_purchasable"),
            planned,
            "product_code",
            "inner",
        )
        .withColumns(
            {
                "horizon_start": lit(start),
                "horizon_end": lit(start + timedelta(days=days)),
            }
        )
        .selectExpr(
            "product_id",
            "product_code",
            "horizon_start",
            "horizon_end",
            "owner",
            "take_rate",
            "lead_time_days",
            "moq",
            "safety_stock",
            "demand_per_day",
            "7 * demand_per_day AS weekly_demand",
            f"{days} * demand_per_day AS horizon_demand",
        )
    )


def _with_role(wh: Warehouse, products: DataFrame) -> DataFrame:
    """Add ``product_role``. A BOM with a null ``product_id`` applies to all variants of its template."""
    boms = erp.boms(wh).filter("is_active")
    products = flag_matching(products, boms, "product_id", "has_own_bom")
    products = flag_matching(
        products,
        keep_matching(erp.bom_lines(wh), boms, "bom_id"),
        "product_id",
        "is_component",
    )
    products = flag_matching(
        products, boms.filter("product_id IS NULL"), "template_id", "has_shared_bom"
    )
    role = first_match(
        [
            ("(has_own_bom OR has_shared_bom) AND is_component", "subassembly"),
            ("has_own_bom OR has_shared_bom", "end_product"),
            ("is_component", "component"),
        ],
        default=NO_ROLE,
    )
    return products.withColumn("product_role", role)
