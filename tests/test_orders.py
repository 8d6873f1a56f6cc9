from datetime import timedelta
from decimal import Decimal

from tallyhouse.supply import jobs
from tests.support import (
    CUSTOMER,
    LOCATIONS,
    SHELF,
    at,
    make_bom,
    day,
    erp_row,
    make_move,
    product,
    make_quant,
    rows,
    values,
)

SOFT_DELETED = {"deleted_at": at("2026-01-01")}
PARTNERS = [
    *erp_row("partner", 1, partner_name="Acme", is_company=True),
    *erp_row(
        "partner",
        2,
        partner_name="Ada",
        is_company=False,
        parent_id=1,
        address_type="contact",
    ),
    *erp_row(
        "partner",
        3,
        partner_name="Group Subsidiary Corp.",
        is_company=True,
        parent_id=1,
        supplier_rank=1,
    ),
]


def make_shipment(
    order_id: int,
    cleared_date: str | None,
    pickup_date: str | None = "2026-06-17",
    **overrides,
):
    dates = {
        "cleared_date": cleared_date and day(cleared_date),
        "pickup_date": pickup_date and day(pickup_date),
    }
    defaults = {
        "company": 1,
        "order_state": "sale",
        "order_name": f"S{order_id}",
        "partner_id": 2,
    }
    return erp_row("sale_order", order_id, **defaults | dates | overrides)


def test_clean_layer_row_counts_reconcile(site):
    site.land(
        erp_row(
            "transfer_type", 1, company=1, title='{"en_GB": null, "en_US": "Shipping"}'
        ),
        erp_row("transfer_type", 2)
        + erp_row("transfer_type", 3, company=8)
        + erp_row("transfer_type", 4, company=8, **SOFT_DELETED),
    )
    assert rows(site.run(jobs.erp_clean_layer)) == [
        ("erp_lookups", "transfer_type", 4, 1, 2, 1, 1, 1)
    ]
    assert rows(site.spark.table("clean_transfer_type")) == [(1, 1, None, "Shipping")]


def test_archived_products_are_retained_while_referenced(site):
    archived = {"is_active": False}
    site.land(
        product(1, cost=2.5),
        product(2),
        product(3, variant=archived),
        product(4, variant=archived),
        make_quant(4, 0),
    )
    site.land(
        product(5, variant=archived),
        product(6, category_id=99),
        make_bom(1, {2: 1}),
        make_bom(2, {3: 1}),
    )
    assert rows(
        site.run(jobs.product_dimensions),
        "product_id standard_cost is_active product_role",
    ) == [
        (1, 2.5, True, "end_product"),
        (2, None, True, "subassembly"),
        (3, None, False, "component"),
        (4, None, False, "999"),
    ]


def test_individuals_are_organizations_only_with_orders_and_no_user_account(site):
    site.land(
        PARTNERS,
        *(erp_row("partner", n, is_company=False) for n in (4, 5, 6)),
        erp_row("partner", 7) + erp_row("user", 8, partner_id=5),
        erp_row("sale_order", 1, partner_id=2, **SOFT_DELETED),
        *(erp_row("purchase_order", n, partner_id=n) for n in (4, 5, 7)),
    )
    assert rows(
        site.run(jobs.organizations), "organization_id is_vendor is_customer"
    ) == [
        (1, False, True),
        (3, True, False),
        (4, True, False),
    ]
    assert rows(
        site.run(jobs.organization_contacts), "contact_name organization_name"
    ) == [("Ada", "Acme")]


def test_purchase_orders_and_lines_have_different_open_states(site):
    site.land(PARTNERS)
    for order_id, state in enumerate(["sent", "purchase", "done", None]):
        order = erp_row("purchase_order", order_id, order_state=state, partner_id=2)
        site.land(
            order,
            erp_row(
                "purchase_line", order_id, order_id=order_id, partner_id=3, quantity=2
            ),
        )
    assert rows(
        site.run(jobs.purchase_order_status), "order_id vendor_name is_open"
    ) == [
        (order_id, "Acme", is_open)
        for order_id, is_open in enumerate([False, True, True, None])
    ]
    assert rows(site.run(jobs.purchase_line_status), "line_id vendor_id is_open") == [
        (line_id, 3, is_open)
        for line_id, is_open in enumerate([True, True, False, None])
    ]


def test_only_goods_outside_service_categories_are_flagged_physical(site):
    site.land(
        PARTNERS,
        product(1),
        product(2, category="All / LICENCES"),
        product(3, product_type="service"),
    )
    site.land(
        make_shipment(1, None, legacy_ids="a,,b"),
        make_shipment(2, None, legacy_ids=""),
        make_shipment(3, None, partner_id=3),
    )
    lines = [(1, 1), (1, 2), (2, 2), (2, 3), (2, 99), (3, None)]
    site.land(
        *(
            erp_row("sale_line", n, order_id=order_id, product_id=product_id)
            for n, (order_id, product_id) in enumerate(lines)
        )
    )
    assert values(
        site.run(jobs.sale_line_details).filter("is_physical"), "line_id"
    ) == [0]
    flags_df = site.run(jobs.sale_order_flags)
    assert rows(
        flags_df,
        "order_id is_merged legacy_count has_physical is_service_only is_intercompany",
    ) == [
        (1, True, 3, True, False, False),
        (2, False, 1, False, True, False),
        (3, False, 0, False, False, True),
    ]


def test_merged_orders_recover_their_clearance_date(site):
    site.land(
        PARTNERS,
        make_shipment(1, None, legacy_ids="a , b,a")
        + make_shipment(2, "2026-06-10", legacy_ids="a,x"),
        make_shipment(3, None, legacy_ids="A,B")
        + make_shipment(4, None, legacy_ids="a")
        + make_shipment(5, "2026-06-18"),
        make_shipment(6, "2026-06-01", partner_id=3)
        + make_shipment(7, "2026-06-01", None),
        make_shipment(8, "2026-06-05", order_state="cancel", legacy_ids="a"),
        make_shipment(9, "2026-06-03", order_state="cancel", legacy_ids="b"),
    )
    lead_times_df = site.run(jobs.shipment_lead_times)
    assert rows(
        lead_times_df,
        "order_id source_orders is_recovered lead_days within_14 within_7 missing_reason",
    ) == [
        (1, "S8, S9", True, 14, True, False, None),
        (2, "S8", False, 7, True, True, None),
        (3, None, False, None, False, False, "merged"),
        (4, None, False, None, False, False, "unexplained"),
        (5, None, False, -1, False, False, None),
    ]
    assert rows(site.run(jobs.lead_time_kpis).filter("grain = 'week'")) == [
        ("week", day("2026-06-15"), 5, 2, 1, 10.5, 10.5, 1, 0.5, 0.6, True)
    ]


def test_computes_open_delivery_value_for_closed_orders(site):
    site.land(
        PARTNERS
        + LOCATIONS
        + product(1)
        + erp_row("transfer_type", 9, company=1, kind="outgoing"),
        make_shipment(1, None, crm_status="SHIPPED early")
        + make_shipment(2, None, crm_status=" shipped"),
        *(
            erp_row(
                "transfer",
                10 + n,
                sale_order_id=n,
                transfer_type_id=9,
                order_state="assigned",
            )
            for n in (1, 2)
        ),
        erp_row("sale_line", 1, order_id=1, product_id=1, price_unit=1.005),
        erp_row("sale_line", 2, order_id=1, price_unit=10, discount=150),
        *(
            make_move(n, SHELF, CUSTOMER, transfer_id=11, sale_line_id=n)
            for n in (1, 2, 3)
        ),
        make_move(4, SHELF, CUSTOMER, transfer_id=12)
        + make_move(5, CUSTOMER, SHELF, transfer_id=11),
    )
    assert rows(
        site.run(jobs.unconfirmed_deliveries), "move_id item is_price_anomaly amount"
    ) == [
        (1, "part 1", False, Decimal("1.01")),
        (2, "product_id 1", True, -5),
        (3, "product_id 1", False, 0),
    ]
    assert rows(site.run(jobs.open_delivery_value)) == [
        (1, None, "Acme", 3, 1, 1, Decimal("1.01"))
    ]


def test_quantiles_include_duplicates_and_exclude_invalid_lead_times(site):
    lead_days = [1] * 60 + [9] * 35 + [400] * 5 + [-3] * 50
    cleared_dates = [
        (day("2026-06-17") - timedelta(days)).isoformat() for days in lead_days
    ]
    site.land(
        *(
            make_shipment(order_id, cleared_date)
            for order_id, cleared_date in enumerate([*cleared_dates, None])
        )
    )
    site.land(
        make_shipment(900, "2026-07-01", "2026-07-01"),
        make_shipment(901, None, "2026-05-01"),
    )
    assert rows(site.run(jobs.approx_lead_time_quantiles)) == [
        (day("2026-06-01"), 100, 1, 9, 400),
        (day("2026-07-01"), 1, 0, 0, 0),
    ]
