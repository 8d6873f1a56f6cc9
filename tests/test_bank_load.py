from decimal import Decimal
from pathlib import Path

from tallyhouse.ingest import jobs
from tallyhouse.spend import jobs as spend_jobs
from tests.support import (
    at,
    crash_before_publishing,
    day,
    make_page,
    make_payment,
    rows,
    values,
)

MAY, JUNE = "2026-05-10", "2026-06-10"


def test_legs_derive_keys_and_fallback_values_from_transaction(site):
    body = """[
        {"id": "t", "created_at": "2026-05-01", "amount": 9, "currency": "EUR", "counterparty": {"id": "parent"},
         "legs": [{"leg_id": "a", "bill_amount": 0, "bill_currency": "USD", "counterparty": {"id": "own"}},
                  {"leg_id": "", "account_id": "x", "currency": "chf ", "amount": -24.50, "bill_amount": 3}]},
        {"id": "t", "created_at": "2026-05-02"},
        {"id": "no legs", "created_at": "2026-05-01", "amount": "9", "legs": []},
        {"id": "undated"}, {"id": "undated", "created_at": "2026-05-01"}, {"created_at": "2026-05-01"}
    ]"""
    log_df = site.land(make_page("transactions", MAY, body) * 2).run(jobs.bank_raw_load)
    assert rows(log_df, "leg_key amount bill_amount bill_currency counterparty_id") == [
        ("no legs:::None:0", None, None, None, None),
        ("t:a", None, 9, "USD", "own"),
        ("t:x:chf :-24.50:1", Decimal("-24.5"), 3, "EUR", "parent"),
    ]
    assert values(site.store.read("bank_rejected_transactions"), "record_position") == [
        3,
        5,
    ]


def test_restart_is_idempotent_and_failed_run_does_not_advance_watermark(site):
    site.land(
        make_page("transactions", MAY, [make_payment("t", MAY)]),
        make_page("accounts", MAY, {"accounts": [{"id": "a"}]}),
    )
    with crash_before_publishing("bank_account_log"):
        site.run(jobs.bank_raw_load)
    site.run(jobs.bank_raw_load)
    site.land(
        make_page("transactions", JUNE, [make_payment("t", MAY)]),
        make_page("expenses", JUNE, None, status_code=None),
    )
    assert values(site.run(jobs.bank_raw_load), "run_id") == [
        f"run-{MAY}",
        f"run-{JUNE}",
    ]
    assert site.store.read("bank_account_log").count() == 1
    assert values(site.store.read("bank_watermarks"), "watermark_at") == [at(MAY)]
    assert rows(site.store.read("bank_runs"), "status failed_resource") == [
        ("failed", "expenses"),
        ("success", None),
    ]
    assert values(site.run(spend_jobs.bank_legs_current), "leg_key") == ["t:a"]


def test_reloads_partially_read_or_replaced_files(site):
    site.land(
        make_page("accounts", MAY, [{"id": "a"}]),
        make_page("accounts", JUNE, [{"id": "b"}]),
    )
    june_pages_df = (
        site.warehouse().source("api_pages").filter(f"run_started_at = '{JUNE}'")
    )
    site.run(jobs.bank_raw_load, sources={"api_pages": june_pages_df})
    site.run(jobs.bank_raw_load)
    site.land(
        make_page("accounts", MAY, [{"id": "c"}]),
        make_page("accounts", JUNE, [{"id": "d"}]),
    )
    first_file, second_file = sorted(Path(site.data_dir, "api_pages.parquet").iterdir())
    second_file.replace(first_file)
    site.run(jobs.bank_raw_load)
    assert values(site.store.read("bank_account_log"), "account_id") == [
        "a",
        "b",
        "c",
        "d",
    ]


def test_stale_record_does_not_overwrite_newer_leg(site):
    details = {
        "merchant": {"name": "\t"},
        "reference": " Rent ",
        "card": {"last_name": "Doe"},
    }
    newer = make_payment(
        "t", "2026-05-01T22:30:00Z", currency=" usd", updated_at="2026-05-03", **details
    )
    stale = newer | {"updated_at": None, "state": "pending"}
    site.land(
        make_page("transactions", MAY, [newer]),
        make_page("transactions", JUNE, [stale]),
    )
    assert rows(
        site.run(spend_jobs.bank_legs_current),
        "state completed_date cardholder description currency",
    ) == [("COMPLETED", day("2026-05-02"), "Doe", "Rent", "USD")]


def test_accounts_are_deduplicated_by_record_timestamp_and_retained_when_no_longer_extracted(
    site,
):
    may_accounts = [
        {"id": "a", "name": "stale", "updated_at": "2026-01-01"},
        {"id": "a", "name": " new "},
        {"id": "closed"},
    ]
    june_accounts = [
        {"id": "a", "name": "old", "created_at": "2026-02-01"},
        {"name": "no id"},
    ]
    site.land(
        make_page("accounts", MAY, may_accounts),
        make_page("accounts", JUNE, june_accounts),
    )
    for _ in ("from the pages", "from the log"):
        current_df = site.run(spend_jobs.bank_accounts_current)
        assert rows(current_df, "account_id account_name") == [
            ("a", "new"),
            ("closed", None),
        ]
        site.run(jobs.bank_raw_load)


def test_expenses_use_latest_extract(site):
    expense = {"id": "e", "expense_date": "2026-04-30T23:00:00Z", "state": " Approved"}
    split_fields = {
        "splits": [{"category": "Travel"}, {"category": "Meals"}],
        "receipt_ids": ["r"],
    }
    site.land(
        make_page("expenses", MAY, [expense]),
        make_page("expenses", JUNE, [expense | split_fields, expense]),
    )
    current_df = site.run(spend_jobs.bank_expenses_current)
    assert rows(
        current_df,
        "state expense_date_utc local_date split_count receipt_count category",
    ) == [("approved", day("2026-04-30"), day("2026-05-01"), 2, 1, "Travel")]
