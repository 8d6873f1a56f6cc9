from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by
from pytest import approx

from tallyhouse.ingest import jobs as ingest_jobs
from tallyhouse.quality import jobs as quality_jobs
from tallyhouse.revenue import jobs
from tests.support import (
    at,
    make_crm_object,
    day,
    make_edge,
    make_page,
    rows,
    make_sheet,
)

RATES = make_sheet(
    "fx_rates", ["2025-01-10", "1.1", "1.2"], ["2025-03-05", "n/a", "1.3"]
)


def make_licence(
    licence_id: str,
    start: str | None,
    end: str | None,
    currency: str = "USD",
    **properties
):
    defaults = {
        "type": "Care",
        "start_date": start,
        "expiration_date": end,
        "currency": currency,
        "amount": "1200",
    }
    return make_crm_object("licences", licence_id, defaults | properties)


def make_commission(
    commission_id: str, item_type: str, revenue: str, quarter: str = "Q1", **properties
):
    defaults = {
        "year": "2026",
        "quarter": quarter,
        "item_type": item_type,
        "status": "Confirmed",
        "sku_revenue": revenue,
    }
    return make_crm_object("commissions", commission_id, defaults | properties)


def test_malformed_properties_do_not_drop_rows(site):
    site.land(
        make_crm_object(
            "deals",
            "1",
            {"closedate": "2025-04-07T23:30:00-05:00", "currency": "", "amount": "n/a"},
        ),
        make_crm_object("deals", "2", properties_json='{"amount": "1'),
        make_crm_object("deals", "3", deleted_at=at("2026-01-01")),
    )
    assert rows(
        site.run(jobs.crm_deals_clean), "deal_id close_date currency amount"
    ) == [
        ("1", day("2025-04-07"), None, None),
        ("2", None, None, None),
    ]


def test_licences_use_fx_rate_as_of_start_date(site):
    site.land(
        RATES,
        make_licence("1", "2025-01-09", "2026-01-09", "EUR", type="Legacy"),
        make_licence(
            "2",
            "2025-03-04",
            "never",
            "EUR",
            fallback_end_date="2027-03-03",
            exclude_from_arr="false",
        ),
        make_licence("3", "2025-03-05", "2026-07-05", "EUR", type="care"),
        make_licence("4", "2030-01-01", "2030-02-15", "CHF"),
        make_licence("5", None, None),
    )
    assert rows(
        site.run(jobs.licence_register),
        "licence_id amount_usd convention in_scope is_running",
    ) == [
        ("1", None, "anniversary_day", True, False),
        ("2", approx(1320), "anniversary_minus_1_day", False, True),
        ("3", None, "anniversary_day", False, True),
        ("4", 1560, "other", True, False),
        ("5", 1200, "missing_dates", True, False),
    ]


def test_even_method_can_over_recognize_revenue_but_proration_cannot(site):
    site.land(
        make_licence("1", "2025-01-01", "2025-12-31"),
        make_licence("2", "2025-01-15", "2026-01-15"),
        make_licence("3", "2025-01-15", "2026-01-14"),
        make_licence("4", "2025-01-01", "2026-01-01"),
        make_licence("5", "2025-01-31", "2025-02-28"),
        make_licence("6", "2025-01-15", "2026-01-15", ""),
        make_licence("7", "2025-01-01", "2025-01-10", "GBP"),
        make_licence("8", "2025-01-01", "2025-01-01"),
    )
    totals = (
        site.run(jobs.licence_months)
        .groupBy("licence_id")
        .agg(
            count("*"),
            F.round(F.sum("even_usd"), 2),
            F.round(F.sum("prorated_usd"), 2),
            F.round(max_by("prorated_usd", "month_date"), 2),
        )
    )
    assert rows(totals) == [
        ("1", 12, 1200, 1200, 98.90),
        ("2", 13, 1200, 1200, 46.03),
        ("3", 13, 1300, 1200, 42.86),
        ("4", 13, 1200, 1200, None),
        ("5", 2, 2400, 1200, 1157.14),
        ("6", 13, 1300, 1200, 46.03),
        ("7", 1, None, 1200, 1200),
    ]
    assert rows(
        site.run(jobs.recognition_leakage), "convention licences over_recognized"
    ) == [
        ("anniversary_day", 3, 1),
        ("anniversary_minus_1_day", 2, 1),
        ("other", 2, 1),
    ]


def test_subscription_with_duplicate_associations_is_counted_once(site):
    edges = [
        make_edge("1"),
        make_edge("1", type_id="71"),
        make_edge("2"),
        make_edge("3", deleted_at=at("2026-01-01")),
        make_edge("missing"),
    ]
    won_deal = {"dealstage": "won", "cloud_start_date": "2024-02-29", "currency": "USD"}
    site.land(
        make_sheet("cloud_skus", ["CLD-1Y", "1"])
        + make_sheet("deal_stages", ["won", "Won"]),
        make_crm_object("deals", "d", won_deal, edges=edges),
        make_crm_object(
            "line_items", "1", {"sku": "cld-1y", "amount": "120", "currency": ""}
        ),
        make_crm_object("line_items", "2", {"sku": "CLD-1Y ", "amount": "120"}),
        make_crm_object("line_items", "3", {"sku": "CLD-1Y", "amount": "120"}),
    )
    subscriptions = site.run(jobs.cloud_subscriptions)
    assert rows(subscriptions, "line_item_id end_date amount_usd") == [
        ("1", day("2025-02-27"), 120)
    ]
    assert rows(site.run(jobs.subscription_months), "even_usd") == [(10,)] * 13


def test_arr_is_reconciled_against_baseline(site):
    baseline = [
        ["2025-01-01", "Care", "401"],
        ["2025-02-01", "Care", "398.99"],
        ["2025-04-01", "Care", "7"],
    ]
    site.land(
        make_licence("1", "2025-01-01", "2025-03-31"),
        make_sheet("arr_baseline", *baseline),
    )
    assert rows(
        site.run(jobs.arr_by_month),
        "month_date arr_even_usd drift_usd item_count reason",
    ) == [
        (day("2025-01-01"), 4800, -1, 1, "match"),
        (day("2025-02-01"), 4800, 1.01, 1, "drift"),
        (day("2025-03-01"), 4800, 400, 1, "not_in_baseline"),
        (day("2025-04-01"), None, -7, None, "drift"),
    ]
    site.land(
        make_sheet(
            "frozen_licences", ["1", "Care", "USD", "1200", "2025-01-01", "2025-03-31"]
        )
    )
    assert rows(
        site.run(quality_jobs.check_arr_baseline), "baseline_usd recomputed_usd"
    ) == [(7, 0), (398.99, 400)]


def test_unexpired_arr_carries_over_to_next_month(site):
    site.land(
        make_licence("1", "2025-01-01", "2025-02-28"),
        make_licence("2", "2025-02-01", "2025-03-31", amount="100"),
    )
    assert [row[2:] for row in rows(site.run(jobs.arr_movements))] == [
        (0, 7200, 7200, 0, 1, 0),
        (7200, 600, 7800, 7200, 1, 1),
        (600, 0, 600, 600, 0, 1),
    ]


def test_crm_load_removes_archived_licence_from_arr(site):
    site.land(
        make_licence("1", "2025-01-01", "2025-01-31"),
        make_page("licences", "2026-07-01", [{"id": "1", "archived": True}]),
    )
    assert rows(site.run(jobs.arr_after_crm_load)) == [
        (day("2025-01-01"), "Care", 14400, 0, -14400, 1, 0)
    ]


def test_already_loaded_pages_do_not_change_arr(site):
    properties = {
        "type": "Care",
        "start_date": "2025-01-01",
        "expiration_date": "2025-01-31",
        "amount": "1",
    }
    site.land(
        make_page("licences", "2026-07-01", [{"id": "1", "properties": properties}])
    ).run(ingest_jobs.crm_incremental_load)
    site.land(make_page("licences", "2026-07-02", [], run_mode="reconciliation")).run(
        ingest_jobs.crm_object_reconcile
    )
    assert rows(site.run(jobs.arr_after_crm_load)) == []


def test_manual_revenue_is_added_only_to_licence_row(site, caplog):
    site.land(
        make_sheet("revenue_categories", ["340.00", "85", "255"]),
        make_sheet(
            "manual_nrr",
            ["2026", "Q1", "Training", "1000"],
            ["2026", "Q2", "Lost without a licence", "5"],
        ),
        make_commission("1", "Drone", "9000")
        + make_commission("2", "Drone", "1", status="Declined"),
        make_commission("3", "License", "340")
        + make_commission("4", "License", "340", year="2025"),
        make_commission("5", "License", "77", "Q2")
        + make_commission("6", "License", "77.0")
        + make_commission("7", "Other", "1"),
    )
    assert rows(site.run(jobs.revenue_split).drop("year")) == [
        ("Q1", "Drone", 9000, 0, 1),
        ("Q1", "License", 1085, 255, None),
    ]
    assert rows(site.store.read("unmapped_revenue")) == [(77, 2, 154)]
    assert "have no category" in caplog.text
