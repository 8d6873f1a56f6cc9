import pytest

from tallyhouse import Settings, Warehouse, model
from tallyhouse.plans import jobs, tables
from tallyhouse.plans.build import BUILD_RESULTS, BuildFailed, build, select_tables
from tallyhouse.plans.publish import Table
from tallyhouse.quality.checks import ColumnRule
from tallyhouse.supply import jobs as supply_jobs
from tests.support import (
    at,
    crash_before_publishing,
    day,
    erp_row,
    make_move,
    make_page,
    make_payment,
    product,
    rows,
    make_sheet,
    values,
)

PURCHASED_PART = [
    *product(1),
    *erp_row("supplier_price", 1, template_id=1001),
    *make_sheet("planning", ["P1", "", "", "", "2"]),
]


@model
def prices(wh):
    return wh.source("erp_lines").select("id", "price_unit")


@model
def doubled(wh):
    return prices(wh).selectExpr(
        "id", "2 * price_unit AS twice", "input_file_name() AS read_from"
    )


@model
def vendors(wh):
    return wh.source("erp_lines").select("partner_id")


PLAN = [
    Table(doubled, "test", ["id"]),
    Table(prices, "test", ["id"], rules=[ColumnRule("price_unit")]),
    Table(vendors, "test", ["partner_id"]),
]


def test_tables_are_selected_by_name_domain_or_schedule():
    selected = select_tables(
        ["daily", "seat_history"], exclude=["ops", "arr_by_month", "revenue_split"]
    )
    expected_names = [
        "licence_register",
        "cloud_subscriptions",
        "commission_register",
        "seat_history",
    ]
    assert [table.name for table in selected] == expected_names
    with pytest.raises(ValueError, match="typo"):
        select_tables(["typo"])


def test_table_reads_published_upstream_table(site):
    build(site.land(erp_row("sale_line", 1, price_unit=2)).warehouse(), PLAN)
    assert f"{site.store_dir}/prices/" in site.store.read("doubled").first().read_from


def test_failed_check_blocks_table_and_skips_downstream_tables(site):
    build(site.land(erp_row("sale_line", 1, price_unit=2)).warehouse(), PLAN)
    later_settings = Settings(at("2026-07-06"))
    with pytest.raises(BuildFailed, match="doubled skipped, prices failed"):
        build(
            site.land(erp_row("sale_line", 2, partner_id=7)).warehouse(
                settings=later_settings
            ),
            PLAN,
        )
    assert [site.store.read(table.name).count() for table in PLAN] == [1, 1, 2]
    results_df = site.store.read(BUILD_RESULTS).filter("built_at = '2026-07-06'")
    assert rows(results_df, "table_name status violations.not_null_price_unit") == [
        ("doubled", "skipped", None),
        ("prices", "failed", 1),
        ("vendors", "published", None),
    ]


def test_duplicate_key_blocks_publishing(site):
    with pytest.raises(BuildFailed, match="vendors failed"):
        build(
            site.land(
                erp_row("sale_line", 1, price_unit=2),
                erp_row("sale_line", 2, price_unit=2),
            ).warehouse(),
            PLAN,
        )
    assert not site.store.exists("vendors")


def test_snapshots_are_preserved_across_reruns_crashes_and_full_refreshes(site):
    build_options = {"select": ["product_dimensions", "clear_to_build_snapshot"]}
    site.land(PURCHASED_PART).run(jobs.daily_warehouse_build, **build_options)
    refresh_options = build_options | {
        "settings": Settings(at("2026-07-07")),
        "full_refresh": True,
    }
    with crash_before_publishing("product_dimensions"):
        site.run(jobs.daily_warehouse_build, **refresh_options)
    assert site.store.read("clear_to_build_snapshot").count() == 1
    for _ in range(2):
        assert rows(
            site.run(jobs.daily_warehouse_build, **refresh_options),
            "row_count repeated_keys",
        ) == [(1, 0), (1, 0)]
    assert values(site.store.read("clear_to_build_snapshot"), "snapshot_date") == [
        day("2026-07-06"),
        day("2026-07-07"),
    ]


@pytest.mark.parametrize(
    ("failing", "skipped"),
    [
        ("sale_order_flags", ["shipment_lead_times", "unconfirmed_deliveries"]),
        ("sale_line_details", ["unconfirmed_deliveries"]),
        ("stock_ledger", ["unconfirmed_deliveries"]),
        ("stock_positions", ["clear_to_build_snapshot"]),
        ("purchase_line_status", ["clear_to_build_snapshot"]),
    ],
)
def test_reports_are_skipped_when_upstream_table_fails(site, failing, skipped):
    with crash_before_publishing(failing):
        site.run(jobs.daily_warehouse_build, select=[failing, *skipped])
    assert (
        values(
            site.store.read(BUILD_RESULTS).filter("status = 'skipped'"), "table_name"
        )
        == skipped
    )


def test_foreign_key_violations_are_recorded_without_blocking_publishing(site):
    site.land(
        product(1),
        make_move(1, 1, 2),
        make_move(2, 1, 2, product_id=9),
        make_move(3, 1, 2, product_id=None),
    )
    site.run(jobs.daily_warehouse_build, select=["product_dimensions", "stock_ledger"])
    results_df = site.store.read(BUILD_RESULTS).filter("table_name = 'stock_ledger'")
    assert rows(results_df, "status violations.references_product_id") == [
        ("published", 2)
    ]


def test_duplicate_source_key_fails_downstream_table(site):
    site.land(
        erp_row("sale_line", 1, partner_id=7), erp_row("sale_line", 2, partner_id=7)
    )
    with pytest.raises(BuildFailed, match="prices failed"):
        build(
            site.warehouse(),
            [Table(prices, "test", ["id"], source_keys={vendors: ["partner_id"]})],
        )


def test_supply_status_without_planning_data_fails_and_preserves_existing_snapshot(
    site,
):
    table_name = tables.CLEAR_TO_BUILD_SNAPSHOT.name
    site.land(PURCHASED_PART).run(supply_jobs.clear_to_build_snapshot)
    site.land(make_sheet("planning", ["P1", "", "", "", "#REF!"], file_no=2))
    with pytest.raises(BuildFailed, match=table_name):
        site.run(jobs.daily_warehouse_build, select=[table_name])
    assert values(site.run(supply_jobs.clear_to_build_snapshot), "take_rate") == [None]
    assert values(site.store.read(table_name), "take_rate") == [2]
    assert (
        rows(site.store.read(BUILD_RESULTS), "status violations.populated_take_rate")
        == [("failed", 1)] * 2
    )
    (dry_run_result,) = build(
        Warehouse(site.spark, site.data_dir), [tables.CLEAR_TO_BUILD_SNAPSHOT]
    )
    assert dry_run_result.inspection.warnings == {"populated_take_rate": 1}


def test_stored_card_spend_is_merged_unless_fully_refreshed(site):
    def build_and_get_total(**options):
        return values(
            site.run(jobs.weekly_finance_build, **options).filter(
                "table_name = 'card_spend'"
            ),
            "total_chf",
        )

    site.land(
        make_page(
            "transactions", "2026-06-01", [make_payment("first", "2026-05-30", -1)]
        )
    )
    assert build_and_get_total() == [1]
    columns = site.store.read("card_spend").columns
    site.land(
        make_page(
            "transactions",
            "2026-07-01",
            [
                make_payment("new", "2026-06-30"),
                make_payment("old", "2026-02-01", -100),
            ],
        )
    )
    assert build_and_get_total() == [11]
    assert site.store.read("card_spend").columns == columns
    assert build_and_get_total(full_refresh=True) == [111]
