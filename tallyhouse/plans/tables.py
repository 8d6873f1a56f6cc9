"""Definitions of the published tables: domain, schedule, key and tests."""

from operator import attrgetter

from tallyhouse.plans.publish import Table
from tallyhouse.quality.checks import ColumnRule
from tallyhouse.revenue import arr, commissions, crm, currency, recognition, registers
from tallyhouse.spend import allocation, bank, cards, receipts, seats
from tallyhouse.supply import (
    boms,
    clear_to_build,
    costing,
    fulfilment,
    orders,
    partners,
    planning,
    products,
    stock,
    suppliers,
)

OPS = "ops"
REVENUE = "revenue"
FINANCE = "finance"


def _not_null_rules(*columns: str) -> list[ColumnRule]:
    return [ColumnRule(column) for column in columns]


PRODUCT_DIMENSIONS = Table(
    products.product_dimensions,
    OPS,
    ["product_id"],
    rules=[
        *_not_null_rules("template_id", "product_role"),
        ColumnRule(
            "product_role",
            ["subassembly", "end_product", "component", products.NO_ROLE],
        ),
    ],
)
ORGANIZATIONS = Table(
    partners.organizations,
    OPS,
    ["organization_id"],
    rules=_not_null_rules("is_vendor", "is_customer"),
)
ORGANIZATION_CONTACTS = Table(
    partners.organization_contacts,
    OPS,
    ["contact_id"],
    rules=_not_null_rules("organization_id"),
    references={"organization_id": ORGANIZATIONS},
)
VENDOR_PRICES = Table(
    suppliers.vendor_prices, OPS, ["product_id"], rules=_not_null_rules("is_expired")
)
BOM_CONSOLIDATED = Table(
    boms.bom_consolidated,
    OPS,
    ["template_id", "component_id"],
    rules=_not_null_rules("total_qty", "path_count"),
)
BOM_LEAF_COMPONENTS = Table(
    boms.bom_leaf_components,
    OPS,
    ["root_id", "component_id"],
    rules=_not_null_rules("max_depth"),
    references={"component_id": PRODUCT_DIMENSIONS},
)
PURCHASE_ORDER_STATUS = Table(
    orders.purchase_order_status, OPS, ["order_id"], rules=_not_null_rules("open_lines")
)
PURCHASE_LINE_STATUS = Table(
    orders.purchase_line_status,
    OPS,
    ["line_id"],
    rules=_not_null_rules("order_id"),
    references={"order_id": PURCHASE_ORDER_STATUS, "product_id": PRODUCT_DIMENSIONS},
)
SALE_ORDER_FLAGS = Table(
    orders.sale_order_flags,
    OPS,
    ["order_id"],
    rules=_not_null_rules(
        "is_merged", "has_physical", "is_service_only", "is_intercompany"
    ),
    references={"customer_id": ORGANIZATIONS},
)
SALE_LINE_DETAILS = Table(
    orders.sale_line_details,
    OPS,
    ["line_id"],
    rules=_not_null_rules("order_id", "is_physical"),
    references={"order_id": SALE_ORDER_FLAGS},
)
DELIVERY_TRANSFERS = Table(orders.delivery_transfers, OPS, ["transfer_id"])
STOCK_POSITIONS = Table(
    stock.stock_positions,
    OPS,
    ["quant_id"],
    rules=_not_null_rules("available", "in_main_warehouse"),
    references={"product_id": PRODUCT_DIMENSIONS},
)
STOCK_LEDGER = Table(
    stock.stock_ledger,
    OPS,
    ["move_id", "leg"],
    rules=[
        *_not_null_rules("signed_qty", "move_type"),
        ColumnRule("move_type", list(stock.MOVE_TYPES)),
    ],
    references={"product_id": PRODUCT_DIMENSIONS},
)
BOM_COST_SNAPSHOT = Table(
    costing.bom_cost_snapshot,
    OPS,
    ["snapshot_week", "root_id", "component_id"],
    populated=["average_line_cost", "vendor_line_cost"],
    snapshot_day=attrgetter("run_week"),
)
CLEAR_TO_BUILD_SNAPSHOT = Table(
    clear_to_build.clear_to_build_snapshot,
    OPS,
    ["snapshot_date", "product_id"],
    rules=_not_null_rules("on_hand", "status"),
    essential=["take_rate"],
    snapshot_day=attrgetter("supply_day"),
)
SHIPMENT_LEAD_TIMES = Table(
    fulfilment.shipment_lead_times,
    OPS,
    ["order_id"],
    rules=[
        *_not_null_rules("pickup_date", "is_valid"),
        ColumnRule("missing_reason", ["merged", "unexplained"]),
    ],
    references={"order_id": SALE_ORDER_FLAGS},
)
UNCONFIRMED_DELIVERIES = Table(
    fulfilment.unconfirmed_deliveries,
    OPS,
    ["move_id"],
    rules=_not_null_rules("order_id", "is_price_anomaly"),
    references={"order_id": SALE_ORDER_FLAGS, "transfer_id": DELIVERY_TRANSFERS},
)

LICENCE_REGISTER = Table(
    registers.licence_register,
    REVENUE,
    ["licence_id"],
    rules=[
        *_not_null_rules("in_scope", "is_running"),
        ColumnRule("convention", list(registers.EXPIRY_CONVENTIONS)),
    ],
)
CLOUD_SUBSCRIPTIONS = Table(
    registers.cloud_subscriptions,
    REVENUE,
    ["deal_id", "line_item_id"],
    rules=_not_null_rules("sku", "start_date"),
)
COMMISSION_REGISTER = Table(
    commissions.commission_register,
    REVENUE,
    ["commission_id"],
    rules=_not_null_rules("is_counted"),
)
ARR_BY_MONTH = Table(
    arr.arr_by_month,
    REVENUE,
    arr.ARR_KEY,
    source_keys={recognition.licence_months: ["licence_id", "month_date"]},
    rules=[
        *_not_null_rules(*arr.ARR_KEY),
        ColumnRule("reason", ["not_in_baseline", "match", "drift"]),
    ],
)
REVENUE_SPLIT = Table(
    commissions.revenue_split,
    REVENUE,
    ["year", "quarter", "item_type"],
    rules=_not_null_rules("nrr_usd", "rr_usd"),
)

BANK_LEGS_CURRENT = Table(
    bank.bank_legs_current,
    FINANCE,
    ["leg_key"],
    "weekly",
    rules=_not_null_rules("created_at"),
)
BANK_ACCOUNTS_CURRENT = Table(
    bank.bank_accounts_current, FINANCE, ["account_id"], "weekly"
)
BANK_EXPENSES_CURRENT = Table(
    bank.bank_expenses_current,
    FINANCE,
    ["expense_id"],
    "weekly",
    rules=_not_null_rules("expense_date_utc"),
)
MEMBER_SNAPSHOTS = Table(
    seats.member_snapshots,
    FINANCE,
    ["email", "export_date"],
    "weekly",
    rules=_not_null_rules("is_active"),
)
CURRENT_MEMBERS = Table(seats.current_members, FINANCE, ["email"], "weekly")
SEAT_USAGE = Table(seats.seat_usage, FINANCE, ["file_no", "line_no"], "weekly")
CARD_SPEND = Table(
    cards.card_spend,
    FINANCE,
    ["leg_key"],
    "weekly",
    rules=_not_null_rules("spend_date"),
    refresh=cards.refresh_card_spend,
    partition="trunc(created_at, 'month')",
)
SEAT_HISTORY = Table(
    seats.seat_history,
    FINANCE,
    ["email", "version_no"],
    "weekly",
    rules=[
        *_not_null_rules("valid_from", "price_chf"),
        ColumnRule("change_type", list(seats.CHANGE_TYPES)),
    ],
)
AI_SPEND_REPORT = Table(
    allocation.ai_spend_report,
    FINANCE,
    ["row_kind", "row_key"],
    "weekly",
    unique=["allocation_id"],
    rules=_not_null_rules("allocation_id", "vendor", "person"),
)

# Intermediate models and additional reports, published on demand for SQL access. Not part of any scheduled build.
ON_DEMAND_TABLES = tuple(
    Table(model, domain, key, "on_demand")
    for model, domain, key in (
        (partners.erp_users, OPS, ["user_id"]),
        (planning.planning_sheet, OPS, ["product_code"]),
        (planning.take_rates, OPS, ["product_code"]),
        (planning.sourcing_quadrants, OPS, ["product_code"]),
        (suppliers.product_suppliers, OPS, ["template_id"]),
        (products.planned_demand, OPS, ["product_id"]),
        (boms.bom_headers, OPS, ["bom_id", "parent_id"]),
        (boms.bom_line_details, OPS, ["line_id", "parent_id"]),
        (boms.bom_cycle_check, OPS, ["template_id"]),
        (boms.bom_where_used, OPS, ["component_id"]),
        (stock.stock_month_end, OPS, ["product_id", "month_date"]),
        (stock.stock_ageing, OPS, ["product_id"]),
        (clear_to_build.buildable_units, OPS, ["root_id"]),
        (clear_to_build.supply_review, OPS, ["snapshot_date", "product_id"]),
        (clear_to_build.clear_to_build_display, OPS, ["product_id"]),
        (clear_to_build.supply_projection, OPS, ["product_id", "week_start"]),
        (crm.contacts, REVENUE, ["contact_id"]),
        (crm.deals, REVENUE, ["deal_id"]),
        (crm.line_items, REVENUE, ["line_item_id"]),
        (crm.deal_line_items, REVENUE, ["deal_id", "line_item_id"]),
        (currency.fx_rate_intervals, REVENUE, ["rate_date"]),
        (recognition.licence_months, REVENUE, ["licence_id", "month_date"]),
        (
            recognition.subscription_months,
            REVENUE,
            ["deal_id", "line_item_id", "month_date"],
        ),
        (arr.arr_movements, REVENUE, arr.ARR_KEY),
        (seats.email_aliases, FINANCE, ["system", "alternate_email"]),
        (seats.seat_months, FINANCE, ["email", "month_date"]),
        (seats.seat_utilization, FINANCE, ["email", "month_date"]),
        (cards.card_spend_details, FINANCE, ["leg_key"]),
        (allocation.ai_spend_details, FINANCE, ["row_kind", "row_key"]),
        (receipts.expense_matching, FINANCE, ["transaction_id", "currency"]),
    )
)

ALL_TABLES = (
    PRODUCT_DIMENSIONS,
    ORGANIZATIONS,
    ORGANIZATION_CONTACTS,
    VENDOR_PRICES,
    BOM_CONSOLIDATED,
    BOM_LEAF_COMPONENTS,
    PURCHASE_ORDER_STATUS,
    PURCHASE_LINE_STATUS,
    SALE_ORDER_FLAGS,
    SALE_LINE_DETAILS,
    DELIVERY_TRANSFERS,
    STOCK_POSITIONS,
    STOCK_LEDGER,
    BOM_COST_SNAPSHOT,
    CLEAR_TO_BUILD_SNAPSHOT,
    SHIPMENT_LEAD_TIMES,
    UNCONFIRMED_DELIVERIES,
    LICENCE_REGISTER,
    CLOUD_SUBSCRIPTIONS,
    COMMISSION_REGISTER,
    ARR_BY_MONTH,
    REVENUE_SPLIT,
    BANK_LEGS_CURRENT,
    BANK_ACCOUNTS_CURRENT,
    BANK_EXPENSES_CURRENT,
    MEMBER_SNAPSHOTS,
    CURRENT_MEMBERS,
    SEAT_USAGE,
    CARD_SPEND,
    SEAT_HISTORY,
    AI_SPEND_REPORT,
    *ON_DEMAND_TABLES,
)
