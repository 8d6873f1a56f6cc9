"""The clean ERP layer: one table per ERP model, with only its live rows and relevant columns.

A row is live unless it is soft-deleted or belongs to the retired company. Each ``id`` is renamed to its
foreign key name, and JSON keyed by locale or company is flattened into columns.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, when

from tallyhouse.functions import json
from tallyhouse.functions.rules import is_true
from tallyhouse.operators.reshape import with_json_members
from tallyhouse.operators.sets import union_all
from tallyhouse.settings import Settings
from tallyhouse.warehouse import Warehouse

type Refinement = Callable[[DataFrame, Settings], DataFrame]


@dataclass(frozen=True)
class CleanTable:
    """The clean table definition for one ERP model. Call it with a warehouse to get its clean rows."""

    landed_in: str
    model: str
    columns: str
    refine: Refinement | None = None

    def __call__(self, wh: Warehouse) -> DataFrame:
        raw = self.stored_rows(wh)
        live = raw.filter(isnull("deleted_at") & ~is_excluded(raw, wh.settings))
        clean = live.selectExpr(*self.columns.split(","))
        return self.refine(clean, wh.settings) if self.refine else clean

    @property
    def key(self) -> str:
        """The primary key column name, i.e. the alias of ``id`` in the clean table."""
        return self.columns.partition(",")[0].removeprefix("id AS ")

    def stored_rows(self, wh: Warehouse) -> DataFrame:
        """Return this model's raw rows, including deleted and excluded ones."""
        return wh.source(self.landed_in).filter(col("model") == self.model)


def is_excluded(raw: DataFrame, settings: Settings) -> Column:
    """Return a predicate for rows excluded by company. A null company means shared, except on transfer types."""
    if "company" not in raw.columns:
        return lit(False)
    return expr(
        f"company <=> {settings.retired_company:d} OR (company IS NULL AND model = 'transfer_type')"
    )


def exclusion_reason(raw: DataFrame, settings: Settings) -> Column:
    """Return 'deleted' or 'excluded' for a raw row that is filtered out, otherwise null."""
    return when(isnotnull("deleted_at"), "deleted").when(
        is_excluded(raw, settings), "excluded"
    )


def _make_locale_refinement(column: str) -> Refinement:
    """Build a refinement that replaces a locale-keyed JSON column with its en_GB text, falling back to en_US."""

    def refine(df: DataFrame, _: Settings) -> DataFrame:
        with_locales = with_json_members(
            df, column, {"_british": "en_GB", "_american": "en_US"}
        )
        return with_locales.withColumn(column, coalesce("_british", "_american")).drop(
            "_british", "_american"
        )

    return refine


def _refine_template(df: DataFrame, settings: Settings) -> DataFrame:
    return _make_locale_refinement("product_name")(df, settings).withColumn(
        "description", json.extract_text("description", "en_GB")
    )


def _refine_variant(df: DataFrame, settings: Settings) -> DataFrame:
    return df.withColumn(
        "standard_cost",
        json.extract_text("standard_cost", str(settings.home_company)).try_cast(
            "double"
        ),
    )


def _refine_category(df: DataFrame, settings: Settings) -> DataFrame:
    return df.withColumn(
        "cost_method", json.extract_text("cost_method", str(settings.home_company))
    )


def _refine_unit(df: DataFrame, _: Settings) -> DataFrame:
    return with_json_members(
        df, "title", {"unit_name": "en_GB", "unit_name_us": "en_US"}
    )


def _refine_location(df: DataFrame, settings: Settings) -> DataFrame:
    has_warehouse_prefix = col("parent_path").startswith(settings.main_warehouse_path)
    return df.withColumn(
        "in_main_warehouse",
        is_true(has_warehouse_prefix & (col("location_kind") == "internal")),
    )


moves = CleanTable(
    "erp_stock",
    "move",
    """id AS move_id, company, product_id, location_id, location_dest_id, quantity, transfer_id, sale_line_id,
       scrap_id, returned_move_id, move_state, is_done, is_scrapped, is_inventory, price_unit, scheduled_at, done_at""",
)
quants = CleanTable(
    "erp_stock",
    "quant",
    "id AS quant_id, company, product_id, location_id, lot_id, quantity, reserved_quantity",
)
templates = CleanTable(
    "erp_products",
    "template",
    """id AS template_id, company, is_active, name_json AS product_name, description_json AS description,
       product_type, category_id, unit_id, purchase_unit_id, planner_user_id, expert_id, part_number, is_storable,
       is_purchasable, list_price""",
    _refine_template,
)
variants = CleanTable(
    "erp_products",
    "variant",
    "id AS product_id, template_id, product_code, standard_price AS standard_cost, is_active",
    _refine_variant,
)
boms = CleanTable(
    "erp_boms",
    "bom",
    "id AS bom_id, template_id, product_id, bom_type, sequence_no, is_active, product_qty AS output_qty",
)
bom_lines = CleanTable(
    "erp_boms",
    "bom_line",
    "id AS line_id, bom_id, product_id, sequence_no, product_qty AS quantity",
)
sale_orders = CleanTable(
    "erp_orders",
    "sale_order",
    """id AS order_id, company, order_name, order_state, ordered_at, partner_id, user_id, currency_id, notes,
       crm_status, legacy_ids, cleared_date, pickup_date""",
)
purchase_orders = CleanTable(
    "erp_orders",
    "purchase_order",
    "id AS order_id, company, order_name, order_state, ordered_at, partner_id, user_id, currency_id, notes",
)
transfers = CleanTable(
    "erp_orders",
    "transfer",
    """id AS transfer_id, company, order_name AS transfer_name, order_state AS state, ordered_at AS scheduled_at,
       transfer_type_id, sale_order_id""",
)
sale_lines = CleanTable(
    "erp_lines",
    "sale_line",
    """id AS line_id, company, order_id, product_id, partner_id, currency_id, display_type, quantity, price_unit,
       discount""",
)
purchase_lines = CleanTable(
    "erp_lines",
    "purchase_line",
    """id AS line_id, company, order_id, product_id, partner_id, currency_id, display_type, quantity, qty_received,
       price_unit, discount, planned_at""",
)
supplier_prices = CleanTable(
    "erp_lines",
    "supplier_price",
    """id AS price_id, template_id, product_id, partner_id, currency_id, quantity AS min_quantity, price_unit,
       discount, sequence_no, vendor_priority, date_end""",
)
partners = CleanTable(
    "erp_partners",
    "partner",
    """id AS partner_id, parent_id, partner_name, email, address_type, is_company, is_active, supplier_rank,
       customer_rank""",
)
users = CleanTable(
    "erp_partners", "user", "id AS user_id, partner_id, email, is_active"
)
locations = CleanTable(
    "erp_lookups",
    "location",
    "id AS location_id, parent_id, title AS location_path, kind AS location_kind, parent_path",
    _refine_location,
)
categories = CleanTable(
    "erp_lookups",
    "category",
    "id AS category_id, parent_id, title AS category_path, cost_method",
    _refine_category,
)
units = CleanTable("erp_lookups", "unit", "id AS unit_id, title, factor", _refine_unit)
currencies = CleanTable(
    "erp_lookups", "currency", "id AS currency_id, title AS currency"
)
rates = CleanTable(
    "erp_lookups", "rate", "id AS rate_id, company, currency_id, rate_date, rate"
)
transfer_types = CleanTable(
    "erp_lookups",
    "transfer_type",
    "id AS transfer_type_id, company, kind, title AS type_name",
    _make_locale_refinement("type_name"),
)
experts = CleanTable("erp_lookups", "expert", "id AS expert_id, title AS expert_name")

CLEAN_TABLES = (
    moves,
    quants,
    templates,
    variants,
    boms,
    bom_lines,
    sale_orders,
    purchase_orders,
    transfers,
    sale_lines,
    purchase_lines,
    supplier_prices,
    partners,
    users,
    locations,
    categories,
    units,
    currencies,
    rates,
    transfer_types,
    experts,
)


def count_rows_by_status(wh: Warehouse) -> DataFrame:
    """Count the deleted, excluded and clean rows per source table and model."""

    def classify_rows(table: str) -> DataFrame:
        raw = wh.source(table)
        status = exclusion_reason(raw, wh.settings).otherwise("clean")
        return raw.select(
            lit(table).alias("table_name"), "model", "id", status.alias("fate")
        )

    source_tables = dict.fromkeys(table.landed_in for table in CLEAN_TABLES)
    return (
        union_all(*map(classify_rows, source_tables))
        .groupBy("table_name", "model")
        .agg(
            expr("count(*) AS stored_rows"),
            expr("count_if(fate = 'deleted') AS deleted_rows"),
            expr("count_if(fate = 'excluded') AS excluded_rows"),
            expr("count_if(fate = 'clean') AS clean_rows"),
            expr("min(id) FILTER (WHERE fate = 'clean') AS min_id"),
            expr("max(id) FILTER (WHERE fate = 'clean') AS max_id"),
        )
    )
