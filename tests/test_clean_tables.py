"""Example-based tests for the small upstream tables that feed the reports."""

from tallyhouse import Settings
from tallyhouse.quality import jobs as quality
from tallyhouse.revenue import jobs as revenue
from tallyhouse.spend import jobs as spend
from tallyhouse.supply import jobs as supply
from tests.support import (
    LOCATIONS,
    OUTPOST,
    at,
    make_bom,
    make_crm_object,
    day,
    make_edge,
    erp_row,
    product,
    make_quant,
    rows,
    make_sheet,
)

SOFT_DELETED = {"deleted_at": at("2026-06-01")}


def test_user_name_comes_from_non_deleted_partner(site):
    site.land(
        erp_row("partner", 1, partner_name="Ada"),
        erp_row("partner", 2, partner_name="Left", **SOFT_DELETED),
    )
    site.land(
        erp_row("user", 11, partner_id=1),
        erp_row("user", 12, partner_id=2),
        erp_row("user", 13, partner_id=1, **SOFT_DELETED),
    )
    assert rows(site.run(supply.erp_users), "user_id user_name") == [
        (11, "Ada"),
        (12, None),
    ]


def test_bom_is_listed_per_variant_or_once_if_template_has_no_variants(site):
    site.land(
        product(1),
        erp_row("variant", 2, template_id=1001, is_active=True, product_code="P2"),
    )
    site.land(
        erp_row("bom", 7, template_id=1001, bom_type="phantom"),
        erp_row("bom", 8, template_id=9, bom_type="normal"),
    )
    actual = rows(site.run(supply.bom_headers), "bom_id parent_code is_phantom")
    assert actual == [(7, "P1", True), (7, "P2", True), (8, None, False)]


def test_take_rate_uses_last_planning_line_per_product_code(site):
    lines = [
        [code, "", "", "", rate]
        for code, rate in (("A", "1"), ("A", "0"), ("B", "2"), ("B", "#DIV/0!"))
    ]
    assert rows(site.land(make_sheet("planning", *lines)).run(supply.take_rates)) == [
        ("A", 0)
    ]


def test_transfer_kind_comes_from_in_scope_transfer_type(site):
    site.land(
        erp_row("transfer_type", 1, company=1, kind="outgoing"),
        erp_row("transfer_type", 2, company=8, kind="incoming"),
    )
    site.land(erp_row("transfer", 5, transfer_type_id=1, order_state="draft"))
    site.land(erp_row("transfer", 6, transfer_type_id=2, order_state="done"))
    actual = rows(
        site.run(supply.delivery_transfers),
        "transfer_id kind is_completed is_assigned_or_draft",
    )
    assert actual == [(5, "outgoing", False, True), (6, None, True, False)]


def test_stock_positions_subtract_reservations_and_flag_main_warehouse(site):
    site.land(
        LOCATIONS,
        product(1),
        make_quant(1, 5, reserved_quantity=7),
        make_quant(9, 3, OUTPOST),
        make_quant(1, None),
    )
    actual = rows(
        site.run(supply.stock_positions), "product_code in_main_warehouse available"
    )
    assert actual == [(None, False, 3), ("P1", True, -2)]


def test_supply_review_adds_status_reason_without_duplicating_rows(site):
    site.land(
        LOCATIONS,
        product(1, category="All / Motors"),
        make_quant(1, 8),
        erp_row("partner", 5, partner_name="Acme"),
    )
    site.land(
        *(
            erp_row("supplier_price", price_id, template_id=1001, partner_id=5)
            for price_id in (1, 2)
        )
    )
    site.land(
        make_sheet("planning", ["P1", "", "", "", "1", "3", "", "", "", "10", "50"])
    )
    review_df = site.run(supply.supply_review)
    assert rows(
        review_df, "category_path supplier_name min_qty max_qty balance status reason"
    ) == [
        ("All / Motors", "Acme", 10, 50, -100, "ESCALATE", "no dated purchase is open")
    ]


def test_rerunning_cost_backfill_preserves_past_weeks(site):
    backfill_options = {"settings": Settings(cost_backfill_offsets=(7, 0))}
    site.land(product(1), product(2), product(3), make_bom(1, {2: 1})).run(
        supply.bom_cost_history, **backfill_options
    )
    history_df = site.land(make_bom(3, {2: 1})).run(
        supply.bom_cost_history, **backfill_options
    )
    assert rows(history_df, "is_current root_id") == [(False, 1), (True, 1), (True, 3)]


def test_contact_fields_are_not_normalized(site):
    site.land(
        make_crm_object(
            "contacts", "1", {"email": " Ada@X ", "firstname": "", "company": "[Ünï]"}
        )
    )
    site.land(
        make_crm_object("contacts", "2", properties_json='{"email": "cut'),
        make_crm_object("contacts", "3", **SOFT_DELETED),
    )
    actual = rows(
        site.run(revenue.crm_contacts_clean),
        "contact_id email first_name last_name company_name",
    )
    assert actual == [
        ("1", " Ada@X ", "", None, "[Ünï]"),
        ("2", None, None, None, None),
    ]


def test_line_items_are_cast_and_joined_to_deal_once_via_non_deleted_edges(site):
    edges = [
        make_edge("1"),
        make_edge("1", type_id="20"),
        make_edge("2", **SOFT_DELETED),
        make_edge("dangling"),
        make_edge("2", to_type="contacts"),
    ]
    site.land(make_crm_object("deals", "d", {"currency": "CHF"}, edges=edges))
    site.land(
        make_crm_object("line_items", "1", {"amount": " 12.50"}),
        make_crm_object("line_items", "2", {"amount": "1,200"}),
    )
    assert rows(site.run(revenue.crm_line_items_clean), "line_item_id amount") == [
        ("1", 12.5),
        ("2", None),
    ]
    assert rows(site.run(revenue.deal_line_items), "deal_id line_item_id currency") == [
        ("d", "1", "CHF")
    ]


def test_fx_rate_is_valid_until_next_rate_and_converts_frozen_licence_amounts(site):
    site.land(
        make_sheet(
            "fx_rates",
            ["2026-03-01", "x", "3"],
            ["2026-01-01", "9", "9"],
            ["2026-01-01", "1.5", "2"],
            ["?"],
        )
    )
    site.land(
        make_sheet(
            "frozen_licences", ["L", "Care", "EUR", "100", "2026-02-28", "2027-02-27"]
        )
    )
    assert rows(site.run(revenue.fx_rate_intervals)) == [
        (day("2026-01-01"), day("2026-03-01"), 1.5, 2),
        (day("2026-03-01"), None, None, 3),
    ]
    actual = rows(site.run(revenue.frozen_licences), "amount_usd term_days convention")
    assert actual == [(150, 364, "anniversary_minus_1_day")]


def test_portfolio_counts_running_and_expiring_licences(site):
    for licence_id, currency, end_date in (
        ("a", "USD", "2026-10-01"),
        ("b", "YEN", "2027-01-01"),
        ("c", "USD", "2026-07-01"),
    ):
        term = {"start_date": "2026-01-01", "expiration_date": end_date}
        site.land(
            make_crm_object(
                "licences",
                licence_id,
                {"type": "Care", "amount": "10", "currency": currency, **term},
            )
        )
    assert rows(site.run(revenue.licence_portfolio)) == [
        ("Care", "anniversary_day", 3, 2, 1, 10, 10, 1)
    ]


def test_subscription_end_date_is_null_only_on_date_overflow(site):
    deal = {"dealstage": "won", "cloud_start_date": "2026-01-01"}
    site.land(
        make_sheet("cloud_skus", ["a", "20000"], ["b", "2000000000"]),
        make_sheet("deal_stages", ["won", "Won"]),
    )
    site.land(
        make_crm_object("deals", "d", deal, edges=[make_edge("a"), make_edge("b")])
    )
    site.land(*(make_crm_object("line_items", sku, {"sku": sku}) for sku in "ab"))
    end_years_df = site.run(revenue.cloud_subscriptions).selectExpr(
        "sku", "year(end_date) AS end_year"
    )
    assert rows(end_years_df) == [("a", 22025), ("b", None)]


def test_unmapped_licence_revenue_is_compared_numerically(site):
    for commission_id, (item_type, revenue_usd) in enumerate(
        [("License", "340.00"), ("License", "7"), ("License", "7.0"), ("X", "8")]
    ):
        properties = {
            "year": "2026",
            "quarter": "Q1",
            "item_type": item_type,
            "sku_revenue": revenue_usd,
            "status": "Confirmed",
        }
        site.land(make_crm_object("commissions", str(commission_id), properties))
    site.land(make_sheet("revenue_categories", ["340", "40", "300"]))
    assert rows(site.run(quality.check_unmapped_revenue)) == [(7, 2, 14)]


def test_usage_resolves_one_alias_hop_within_same_system(site):
    site.land(
        make_sheet(
            "aliases",
            ["Seats", "A@x", "B@x", "Ada"],
            ["seats", "b@x", "c@x"],
            ["crm", "d@x", "e@x"],
        )
    )
    site.land(
        make_sheet(
            "usage", ["a@X", "", "", "", "", "3"], ["d@x", "", "", "", "", "n/a"]
        )
    )
    assert rows(site.run(spend.email_aliases))[1] == ("seats", "a@x", "b@x", "Ada")
    assert rows(site.run(spend.seat_usage), "email source_email requests") == [
        ("b@x", "a@x", 3),
        ("d@x", "d@x", None),
    ]


def test_monthly_seat_price_uses_latest_active_tier(site):
    exports = [
        ("Active", "Standard", "2026-04-20"),
        ("Active", "Premium", "2026-05-10"),
        ("Off", "", "2026-05-20"),
    ]
    site.land(
        make_sheet("members", *(["", "ada@x", "User", *export] for export in exports))
    )
    actual = rows(site.run(spend.seat_months), "month_date seat_tier price_chf")
    assert actual == [
        (day("2026-04-01"), "basic", 25),
        (day("2026-05-01"), "premium", 125),
    ]
