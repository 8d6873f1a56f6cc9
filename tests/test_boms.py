from pytest import approx

from tallyhouse import Settings
from tallyhouse.supply import jobs
from tests.support import (
    LOCATIONS,
    OUTPOST,
    at,
    make_bom,
    day,
    erp_row,
    product,
    make_quant,
    rows,
    make_sheet,
    values,
)

A, B, C, D = range(1, 5)
# A is made in batches of two from four B and six C; B is made in batches of one from three C and one D.
ASSEMBLY = [
    *product(A),
    *product(B),
    *make_bom(A, {B: 4, C: 6, D: 0}, product_qty=2),
    *make_bom(B, {C: 3, D: 1}),
]


def make_supplier_price(
    price_id: int, product_id: int, amount: float | None, **columns
):
    return erp_row(
        "supplier_price",
        price_id,
        template_id=1000 + product_id,
        price_unit=amount,
        **columns,
    )


def test_planning_aggregates_all_levels_and_costing_uses_only_leaf_components(site):
    site.land(
        ASSEMBLY,
        product(C),
        product(D),
        make_bom(B, {D: 10}, sequence_no=2),
        make_bom(B, {D: 99}, is_active=False),
    )
    assert rows(
        site.run(jobs.bom_consolidated).filter("template_id = 1001").drop("template_id")
    ) == [
        (B, 4, 1, 1),
        (C, 18, 2, 2),
        (D, 44, 2, 2),
    ]
    assert rows(site.run(jobs.bom_leaf_components)) == [
        (A, C, 9, 2),
        (A, D, 2, 2),
        (B, C, 3, 1),
        (B, D, 1, 1),
    ]


def test_zero_batch_size_yields_null_quantity_and_unknown_components_are_excluded(site):
    site.land(
        *map(product, (A, B, C, D)),
        make_bom(A, {B: 1, C: 2, 99: 1}),
        make_bom(B, {C: 1, D: 1}, product_qty=0),
    )
    assert rows(site.run(jobs.bom_leaf_components).filter(f"root_id = {A}")) == [
        (A, C, 2, 2),
        (A, D, None, 2),
    ]


def test_cycles_and_deep_chains_are_truncated_at_max_depth(site):
    chain = [make_bom(n, {n + 1: 1}) for n in range(10, 26)]
    site.land(*map(product, (A, B, C, *range(10, 27))), *chain, make_bom(26, {}))
    site.land(make_bom(A, {B: 1}), make_bom(B, {C: 2}), make_bom(C, {B: 1}))
    assert rows(site.run(jobs.bom_cycle_check).filter("template_id <= 1012")) == [
        (1001, 15, True, False, 2),
        (1002, 15, True, True, 2),
        (1003, 15, True, True, 2),
        (1010, 15, True, False, 15),
        (1011, 15, False, False, 15),
        (1012, 14, False, False, 14),
    ]
    cyclic_bom_df = (
        site.run(jobs.bom_consolidated).filter("template_id = 1002").drop("template_id")
    )
    assert rows(cyclic_bom_df) == [(B, 2**8 - 2, 14, 7), (C, 2**9 - 2, 15, 8)]


def test_bom_lines_are_listed_once_per_product_variant(site):
    site.land(
        product(A), erp_row("variant", 9, template_id=1001, is_active=True), product(C)
    )
    site.land(
        make_bom(A, {C: 1}, bom_type="phantom"), make_bom(B, {99: -1}, bom_type=None)
    )
    assert rows(
        site.run(jobs.bom_line_details), "parent_id is_phantom component_code"
    ) == [
        (None, None, None),
        (A, True, "P3"),
        (9, True, "P3"),
    ]


def test_where_used_flags_components_missing_from_planning(site):
    site.land(
        ASSEMBLY,
        product(C),
        product(D),
        make_sheet("planning", ["P3", "", "", "", "9"]),
    )
    assert rows(site.run(jobs.bom_where_used)) == [
        (C, 2, 1, 3, 9, 2, 9, False),
        (D, 2, 1, 1, 2, 2, None, True),
    ]


def test_bottleneck_component_limits_buildable_units(site):
    site.land(ASSEMBLY, product(C), product(D), LOCATIONS)
    site.land(
        make_quant(C, 10, reserved_quantity=2),
        make_quant(C, 99, OUTPOST),
        make_quant(C, 99, company=9),
        make_quant(D, 2),
    )
    assert rows(site.run(jobs.buildable_units)) == [(A, 0, C, 2, 1), (B, 2, C, 2, 0)]


def test_selects_priority_vendor_even_if_price_is_expired_and_higher(site):
    site.land(
        product(A, unit_id=1, purchase_unit_id=2),
        erp_row("unit", 1, factor=1)
        + erp_row("unit", 2, factor=0.002)
        + erp_row("currency", 3, title="USD"),
        erp_row(
            "rate", 4, company=1, currency_id=3, rate_date=day("2026-07-30"), rate=1.25
        ),
        erp_row("rate", 5, company=1, currency_id=3, rate=9)
        + erp_row("rate", 6, company=9, currency_id=3, rate=9),
        make_supplier_price(1, A, 1, partner_id=7, vendor_priority="main"),
        make_supplier_price(
            2,
            A,
            100,
            partner_id=8,
            vendor_priority="1",
            discount=10,
            currency_id=3,
            date_end=day("2026-07-04"),
        ),
        erp_row(
            "supplier_price", 3, template_id=1001, product_id=99, vendor_priority="0"
        ),
    )
    assert rows(site.run(jobs.vendor_prices)) == [
        (A, 8, None, "USD", True, 90, approx(0.144))
    ]
    assert rows(site.run(jobs.product_suppliers), "supplier_id other_supplier_ids") == [
        (7, [8])
    ]


def test_flags_cost_anomalies(site):
    costs = {11: 1.0, 12: None, 13: 0.0, 14: 0.1, 15: 0.1}
    site.land(
        product(A),
        make_bom(A, dict.fromkeys(costs, 2)),
        *(product(component_id, cost) for component_id, cost in costs.items()),
    )
    site.land(
        make_supplier_price(1, 11, 0),
        make_supplier_price(2, 13, 5, date_end=day("2026-07-04")),
        make_supplier_price(3, 14, 2),
        make_supplier_price(4, 15, 2.01),
    )
    assert rows(
        site.run(jobs.bom_cost_snapshot), "component_id vendor_line_cost price_flags"
    ) == [
        (11, 0, "zero_vendor_price"),
        (12, None, "missing_vendor_price,missing_avco"),
        (13, 10, "zero_avco,expired_vendor_price"),
        (14, 4, None),
        (15, 4.02, "extreme_ratio"),
    ]
    cost_gaps = rows(site.run(jobs.bom_price_review), "component_id cost_gap")
    assert cost_gaps == [(11, 2), (12, 0), (13, 10), (15, approx(3.82))]


def test_cost_history_keeps_latest_snapshot_per_week(site):
    site.land(
        product(A),
        product(C),
        make_bom(A, {C: 2}),
        make_supplier_price(1, C, 10, date_end=day("2026-06-25")),
        make_supplier_price(2, C, 15),
    )
    weeks = [
        day(monday)
        for monday in ("2026-06-08", "2026-06-15", "2026-06-22", "2026-06-29")
    ]
    expected_history = list(
        zip(weeks, [10, 10, 15, 15], [False, False, False, True], strict=True)
    )
    assert (
        rows(site.run(jobs.bom_cost_history), "snapshot_week vendor_cost is_current")
        == expected_history
    )
    assert values(site.spark.table("bom_cost_current"), "snapshot_week") == weeks[-1:]
    assert values(site.run(jobs.bom_cost_trends), "vendor_ratio") == [None, 1, 1, 1.5]
    assert rows(site.run(jobs.bom_cost_movers)) == [(weeks[2], 1, C, 15, 10, 5, 1)]

    site.run(jobs.bom_cost_snapshot, settings=Settings(at("2026-07-12")))
    assert site.store.read("bom_cost_snapshot").count() == 5
    assert values(site.run(jobs.bom_cost_current), "snapshot_week") == [
        day("2026-07-06")
    ]
