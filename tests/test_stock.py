from pytest import approx

from tallyhouse.supply import jobs
from tests.support import (
    BIN,
    CUSTOMER,
    LOCATIONS,
    OUTPOST,
    SHELF,
    SHOP_FLOOR,
    VENDOR,
    at,
    make_bom,
    day,
    erp_row,
    make_move,
    product,
    make_quant,
    rows,
    make_sheet,
    values,
)


def make_purchased_part(product_id: int, on_hand: float, **template_fields):
    supplier_price = erp_row(
        "supplier_price", 500 + product_id, template_id=1000 + product_id
    )
    return [
        *product(product_id, **template_fields),
        *supplier_price,
        *make_quant(product_id, on_hand, reserved_quantity=1),
    ]


def make_open_purchase(
    line_id: int, product_id: int, planned_at: str | None, quantity: float = 5
):
    line = {
        "order_id": line_id,
        "product_id": product_id,
        "quantity": quantity,
        "planned_at": planned_at and at(planned_at),
    }
    return erp_row("purchase_order", line_id, order_state="sent") + erp_row(
        "purchase_line", line_id, **line
    )


def make_planning_sheet(take_rates: dict[int, str]):
    """Build planning sheet rows with a daily demand of 5 and a minimum stock of 50."""
    return make_sheet(
        "planning",
        *(
            [f"P{n}", "", "", "y", rate, "5", "", "", "", "50"]
            for n, rate in take_rates.items()
        ),
    )


def test_move_type_uses_first_matching_rule(site):
    site.land(
        LOCATIONS,
        make_move(1, SHELF, CUSTOMER, scrap_id=1, is_inventory=True),
        make_move(2, SHELF, CUSTOMER, is_inventory=True, returned_move_id=1),
        make_move(3, CUSTOMER, SHELF, returned_move_id=1),
        make_move(4, VENDOR, SHELF, 3, price_unit=2, move_state="assigned"),
        make_move(5, SHELF, CUSTOMER)
        + make_move(6, SHELF, SHOP_FLOOR)
        + make_move(7, SHOP_FLOOR, BIN)
        + make_move(8, BIN, OUTPOST),
        make_move(9, None, SHELF)
        + make_move(10, VENDOR, SHELF, None)
        + make_move(11, VENDOR, SHELF, company=8),
    )
    ledger = site.run(jobs.stock_ledger)
    assert [
        move_type
        for _, move_type in rows(ledger.filter("leg = 'src'"), "move_id move_type")
    ] == [
        "scrap",
        "inventory_adjustment",
        "return",
        "receipt",
        "delivery",
        "manufacturing_consumption",
        "manufacturing_output",
        "internal_transfer",
        "other",
    ]
    assert rows(
        ledger.filter("move_id = 4"),
        "leg in_main_warehouse is_pending signed_qty signed_value",
    ) == [
        ("dest", True, True, 3, 6),
        ("src", False, True, -3, -6),
    ]


def test_month_end_stock_carries_forward_through_months_without_moves(site):
    site.land(
        LOCATIONS,
        make_move(
            1, VENDOR, SHELF, 10, done_at=None, scheduled_at=at("2026-04-30T23:59")
        ),
        make_move(2, SHELF, BIN, 4, done_at=at("2026-06-01"))
        + make_move(3, BIN, OUTPOST, 12, done_at=at("2026-06-02")),
        make_move(4, VENDOR, SHELF, done_at=at("2026-08-01"))
        + make_move(5, VENDOR, SHELF, move_state="cancel"),
    )
    assert rows(site.run(jobs.stock_month_end).drop("product_id")) == [
        (day("2026-04-01"), 10, 0, 10),
        (day("2026-05-01"), 0, 0, 10),
        (day("2026-06-01"), 4, 16, -2),
        (day("2026-07-01"), 0, 0, -2),
    ]


def test_stock_ageing_assumes_fifo(site):
    site.land(
        LOCATIONS,
        product(1, cost=2),
        product(2),
        make_quant(1, 20),
        make_quant(2, 3),
        make_move(1, SHELF, BIN, 99),
    )
    site.land(
        make_move(2, VENDOR, SHELF, 4),
        make_move(3, OUTPOST, BIN, 6, done_at=at("2026-03-01")),
    )
    site.land(
        make_move(4, VENDOR, SHELF, 2, product_id=2),
        make_move(5, VENDOR, BIN, 9, product_id=2, done_at=at("2026-06-04")),
    )
    assert rows(site.run(jobs.stock_ageing).drop("product_code")) == [
        (1, 20, 4, 0, 6, 0, 10, 20),
        (2, 3, 2, 1, 0, 0, 0, None),
    ]


def test_approx_distinct_counts_ignore_nulls_and_cross_month_duplicates(site):
    timestamps = [at("2026-05-31T23:59"), at("2026-06-01")]
    site.land(
        *(
            make_move(n, VENDOR, SHELF, product_id=n // 2, done_at=timestamps[n % 2])
            for n in range(40_000)
        )
    )
    site.land(
        make_move(-1, SHELF, BIN, None, product_id=None, transfer_id=7),
        make_move(-2, SHELF, None),
    )
    site.land(
        make_move(-3, SHELF, BIN, done_at=None),
        make_move(-4, SHELF, BIN, move_state="cancel"),
    )
    assert rows(site.run(jobs.approx_stock_activity)) == [
        (SHELF, "2026-05", 20_000, approx(20_000, rel=0.04), 0),
        (SHELF, "2026-06", 20_000, approx(20_000, rel=0.04), 0),
        (SHELF, "all", 40_000, approx(20_000, rel=0.04), 0),
        (BIN, "2026-07", 1, 0, 1),
        (BIN, "all", 1, 0, 1),
    ]


def test_supply_includes_only_purchased_parts_with_valid_supplier_price(site):
    site.land(
        LOCATIONS,
        make_purchased_part(1, 5) + make_bom(1, {9: 1}, bom_type="subcontract"),
        make_purchased_part(2, 5) + make_bom(2, {9: 1}),
        make_purchased_part(3, 0, part_number="/old")
        + make_purchased_part(4, 5, part_number="/old")
        + make_purchased_part(5, 5, company=9),
        product(6)
        + erp_row("supplier_price", 6, template_id=1006, date_end=day("2026-07-05")),
        product(7)
        + erp_row("supplier_price", 7, product_id=7, date_end=day("2026-07-06")),
        make_open_purchase(11, 1, "2026-07-03T22:30")
        + make_open_purchase(12, 1, "2026-07-08", 6),
        make_open_purchase(13, 4, "2026-07-06") + make_open_purchase(14, 4, None, 7),
    )
    assert rows(site.run(jobs.bought_part_supply).drop("product_code")) == [
        (1, 5, day("2026-07-04"), 5),
        (4, 5, None, 7),
        (7, 0, None, 0),
    ]


def test_supply_rules_apply_in_priority_order(site):
    stock = {1: 10, 2: 0, 3: 216, 4: 50, 5: 40, 6: 40, 7: 40, 8: 40}
    site.land(
        LOCATIONS,
        *(make_purchased_part(*level) for level in stock.items()),
        make_planning_sheet({2: "0"} | dict.fromkeys(range(3, 9), "2")),
    )
    site.land(
        make_open_purchase(6, 6, "2026-07-06"),
        make_open_purchase(7, 7, "2026-07-15"),
        make_open_purchase(8, 8, "2026-07-14"),
    )
    statuses = [
        "Take Rate is Missing",
        "OK",
        "OK",
        "MONITOR",
        "ESCALATE",
        "ESCALATE",
        "ESCALATE",
        "MONITOR",
    ]
    assert rows(
        site.run(jobs.clear_to_build_snapshot),
        "snapshot_date product_id rule_no status",
    ) == [
        (day("2026-07-06"), rule_no, rule_no, status)
        for rule_no, status in enumerate(statuses, 1)
    ]


def test_display_formats_coverage_and_runway_as_strings(site):
    stock = {1: 10, 2: 10, 3: 90, 4: 1_500_000, 5: -1}
    site.land(
        LOCATIONS,
        *(make_purchased_part(*level) for level in stock.items()),
        make_planning_sheet({2: "0", 3: "2", 4: "0.033", 5: "1"}),
    )
    assert rows(site.run(jobs.clear_to_build_display)) == [
        (1, "[P1] part 1", *["Take Rate is Missing"] * 5),
        (2, "[P2] part 2", "0", "0", "10", "No demand", "No demand"),
        (3, "[P3] part 3", "36", "216", "-126", "3", "30/2026"),
        (4, "[P4] part 4", "0.594", "3.564", "1.5e+06", "2.52525e+06", None),
        (5, "[P5] part 5", "18", "108", "-109", "0", "28/2026"),
    ]


def test_supply_projection_uses_only_scheduled_purchases(site):
    site.land(
        LOCATIONS,
        make_purchased_part(1, 36),
        make_planning_sheet({1: "1"}),
        make_open_purchase(1, 1, "2026-07-05"),
        make_open_purchase(2, 1, None),
    )
    site.land(
        make_open_purchase(3, 1, "2026-07-27", 40),
        make_open_purchase(4, 1, "2026-08-17", 99),
    )
    weeks = rows(
        site.run(jobs.supply_projection),
        "week_start arriving_qty unscheduled_qty projected_qty is_short",
    )
    assert [week[1:] for week in weeks] == [
        (0, 10, 18, False),
        (0, 10, 0, False),
        (0, 10, -18, True),
        (40, 10, 4, False),
        (0, 10, -14, True),
        (0, 10, -32, True),
    ]


def test_demand_is_planned_for_active_purchasable_products(site):
    site.land(
        product(1),
        product(2, is_purchasable=False),
        product(3, is_active=None),
        make_planning_sheet({1: "", 2: "", 3: ""}),
    )
    demand = site.run(jobs.planned_demand)
    assert rows(demand, "product_id weekly_demand horizon_demand") == [(1, 35, 210)]
    assert values(demand, "horizon_end") == [day("2026-08-10")]
