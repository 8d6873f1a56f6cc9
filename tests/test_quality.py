import dataclasses

from tallyhouse.plans import tables
from tallyhouse.plans.publish import publish
from tallyhouse.quality import jobs
from tests.support import (
    BIN,
    LOCATIONS,
    OUTPOST,
    SHELF,
    VENDOR,
    at,
    erp_row,
    make_move,
    product,
    make_quant,
    rows,
    make_sheet,
)


def get_failed_checks(site, audit_name: str) -> list[tuple]:
    results_df = site.store.read(f"audit_{audit_name}_results")
    assert not results_df.filter("status = 'pass'").isEmpty()
    return rows(results_df.filter("status != 'pass'"), "check_name status violations")


def test_reports_each_column_rule_violation(site):
    site.land(
        make_move(1, SHELF, BIN, None, move_state="Done"),
        make_move(2, SHELF, BIN, move_state=None),
    )
    site.land(
        make_move(3, SHELF, BIN, None, company=8),
        erp_row("variant", 1, product_code=""),
    )
    assert rows(site.run(jobs.check_column_rules)) == [
        ("move", 1, "move_state", "accepted_values", "Done"),
        ("move", 1, "quantity", "not_null", None),
    ]
    assert get_failed_checks(site, "column_rules") == [
        ("move.move_state.accepted_values", "fail", 1),
        ("move.quantity.not_null", "fail", 1),
    ]


def test_unique_key_check_skips_null_keys_except_lot_id(site):
    site.land(
        make_quant(1, 1),
        make_quant(1, 2),
        make_quant(1, 3, lot_id=1),
        erp_row("variant", 1),
        erp_row("variant", 2),
    )
    site.land(
        make_sheet(
            "members",
            *(
                ["", email, "", "", "", "2026-03-01"]
                for email in ("A@x", "a@x", "", "")
            ),
        )
    )
    assert rows(site.run(jobs.check_unique_keys)) == [
        ("member_export", "a@x|2026-03-01", 2),
        ("stock_balance", "1|1|", 2),
    ]
    assert get_failed_checks(site, "unique_keys") == [
        ("member_export", "fail", 1),
        ("stock_balance", "fail", 1),
    ]


def test_foreign_key_check_reports_cause_of_missing_parent(site):
    site.land(
        product(1),
        erp_row("transfer", 1, company=8),
        erp_row("transfer", 2, company=8, deleted_at=at("2026-01-01")),
    )
    site.land(
        erp_row("sale_order", 3),
        *(
            make_move(n, SHELF, BIN, transfer_id=transfer_id)
            for n, transfer_id in enumerate([1, 2, 3, 3, None])
        ),
    )
    assert rows(
        site.run(jobs.check_foreign_keys),
        "missing_id cause orphan_rows first_orphan_id",
    ) == [
        (1, "excluded", 1, 0),
        (2, "deleted", 1, 1),
        (3, "absent", 2, 2),
    ]
    assert get_failed_checks(site, "foreign_keys") == [("move.transfer_id", "warn", 3)]


def test_reconciles_stock_ledger_with_balances(site):
    site.land(
        LOCATIONS,
        product(1),
        product(2),
        product(3, is_storable=False),
        make_quant(3, 1),
    )
    site.land(
        make_move(1, VENDOR, SHELF, 5),
        make_move(2, SHELF, BIN, 2),
        make_move(3, VENDOR, SHELF, move_state="cancel"),
    )
    site.land(
        make_quant(1, 4),
        make_quant(1, 1, OUTPOST),
        make_move(4, VENDOR, SHELF, product_id=2),
        make_quant(2, 1.0005),
    )
    assert rows(site.run(jobs.check_stock_ledger)) == [
        (1, SHELF, 3, 4, -1, "drift"),
        (1, BIN, 2, 0, 2, "no_balance"),
        (1, OUTPOST, 0, 1, -1, "no_moves"),
    ]


def test_detects_snapshot_published_without_planning_sheet(site, caplog):
    relaxed_spec = dataclasses.replace(
        tables.CLEAR_TO_BUILD_SNAPSHOT, essential=(), populated=["take_rate"]
    )
    publish(
        site.land(
            product(1), erp_row("supplier_price", 1, template_id=1001)
        ).warehouse(),
        relaxed_spec,
    )
    assert "populated_take_rate" in caplog.text
    site.land(make_sheet("planning", ["P1", "", "", "", "1"]))
    assert rows(
        site.run(jobs.check_snapshot_populated), "column_name row_count is_failed"
    ) == [
        ("average_line_cost", 0, False),
        ("status", 1, True),
        ("take_rate", 1, True),
        ("vendor_line_cost", 0, False),
    ]
