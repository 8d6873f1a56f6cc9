from tallyhouse.ingest import jobs
from tests.support import (
    at,
    make_crm_object,
    make_dump,
    make_page,
    make_payment,
    rows,
    values,
)


def test_audit_log_redacts_credentials(site):
    # The credentials are dummy test values.
    params = '{"limit": 1.0, "Token": "made-up-secret", "token_hint": "hint", "filter": {"a": 1}, "hapikey": null}'
    site.land(
        make_page(
            "deals",
            "2026-07-01",
            None,
            params_json=params,
            status_code=401,
            error_message="bad made-up-secret",
        ),
        make_page("deals", "2026-07-02", None, params_json="[1]", status_code=None),
        make_page("deals", "2026-07-03", "12"),
        make_page("deals", "2026-07-04", [{}, {}]) * 2,
    )
    site.run(jobs.request_audit_log)
    assert [
        row[1:]
        for row in rows(
            site.run(jobs.request_audit_log),
            "run_id params rows_returned failure_class",
        )
    ] == [
        (
            "Token=<redacted>&filter=&hapikey=<redacted>&limit=1.0&token_hint=hint",
            None,
            "http_error",
        ),
        ("", None, "request_error"),
        ("", None, "bad_body"),
        ("", 2, None),
    ]
    assert "made-up-secret" not in str(site.store.read("request_audit").collect())


def test_run_ledger_records_counts_and_first_error_per_attempt(site):
    start = "2026-07-01"
    later = at("2026-07-01T00:01")
    site.land(
        make_page("contacts", start, [{}, {}], duration_ms=90_500, retry_count=2) * 2,
        make_page("deals", start, [{}]),
        make_page(
            "owners",
            start,
            None,
            status_code=500,
            requested_at=later,
            error_message="second",
        ),
        make_page("deals", start, None, status_code=429, error_message="x" * 1200),
    ).run(jobs.load_run_ledger)
    ledger_df = site.land(make_page("deals", start, [{}], attempt=2)).run(
        jobs.load_run_ledger
    )
    assert rows(ledger_df.drop("source_system", "run_id", "started_at")) == [
        (1, at("2026-07-01T00:01:30.5"), "failed", 4, 2, 2, 1, 2, "deals", "x" * 1000),
        (2, at(start), "success", 1, 0, 0, 1, 1, None, None),
    ]


def test_watermark_advances_only_on_success(site):
    first = "2026-06-29T05:30"
    second = "2026-06-30T05:30"
    site.land(
        make_page("deals", first, []),
        make_page("deals", second, None),
        make_page("deals", second, [], attempt=2),
    )
    site.land(
        make_page("owners", first, []),
        make_page("deals", "2026-07-05", [], run_mode="reconciliation"),
    )
    assert rows(
        site.run(jobs.load_watermarks),
        "window_end attempt window_start watermark_after",
    ) == [
        (at(first), 1, at("2026-01-01"), at(first)),
        (at(second), 1, at("2026-06-15T05:30"), at(first)),
        (at(second), 2, at("2026-06-15T05:30"), at(second)),
    ]
    old_pages_df = (
        site.warehouse().source("api_pages").filter(f"run_started_at = '{first}'")
    )
    site.run(jobs.load_watermarks, sources={"api_pages": old_pages_df})
    assert values(site.store.read("load_watermarks"), "watermark_at") == [at(second)]


def test_incremental_window_bounds_are_inclusive(site):
    times = ["2026-06-15T23:59", "2026-06-16", "2026-07-06T05:30", "2026-07-06T05:31"]
    site.land(
        make_page("deals", "2026-06-30", []),
        *(make_crm_object("deals", time, updated_at=at(time)) for time in times),
    )
    site.land(
        make_crm_object("contacts", "never loaded", updated_at=at("2026-01-01")),
        make_crm_object("deals", "undated"),
    )
    assert values(site.run(jobs.incremental_window_extract), "object_id") == [
        *times[1:3],
        "never loaded",
    ]


def test_pagination_errors_are_flagged_only_on_full_pages(site):
    def make_transactions_page(number: int, *records: dict):
        return make_page(
            "transactions",
            "2026-07-01",
            list(records),
            page_number=number,
            params_json='{"limit": 2}',
        )

    site.land(
        make_transactions_page(
            1, make_payment("a", "2026-06-09"), make_payment("b", "2026-06-08")
        ),
        make_page("transactions", "2026-07-01", None, page_number=2),
        make_transactions_page(
            3, make_payment("b", "2026-06-08"), make_payment("c", "2026-06-08")
        )
        * 2,
        make_transactions_page(
            5000, make_payment("", "2026-06-09"), make_payment("", "2026-06-08")
        ),
        make_transactions_page(5001, make_payment("a", "2026-06-09")),
        make_transactions_page(5002),
    )
    audit_rows = rows(
        site.run(jobs.bank_page_audit),
        "request_id new_records is_stalled is_ambiguous is_over_cap",
    )
    assert [row[1:] for row in audit_rows] == [
        (2, False, False, False),
        (1, True, True, False),
        (2, True, False, True),
        (0, False, False, False),
        (0, False, False, False),
    ]


def test_alerts_flag_stale_stalled_and_newly_empty_resources(site):
    site.land(
        make_page("deals", "2026-07-03", [{}]),
        make_page("deals", "2026-07-04", None, status_code=429),
        make_page("deals", "2026-07-05", []),
        make_page("contacts", "2026-07-04T16:00", []),
        make_page("owners", "2026-07-05", None),
        make_page("accounts", "2026-07-04T16:00", []),
    )
    assert rows(
        site.run(jobs.load_health_alerts).drop("source_system", "last_success_at")
    ) == [
        ("accounts", False, False, 0, 0, 0, False),
        ("contacts", False, True, 0, 0, 0, True),
        ("deals", False, False, 1, 1, 1, True),
        ("owners", True, True, 0, 1, 0, True),
    ]


def test_freshness_is_graded_by_age(site):
    site.land(
        make_crm_object("deals", "1", last_seen_at=at("2026-07-04T06:00")),
        make_crm_object("contacts", "1", last_seen_at=at("2026-07-02T18:00")),
        make_dump("2026-07-02T17:30", "-- empty"),
        make_page("owners", "2026-07-05", None),
    )
    assert rows(site.run(jobs.source_freshness), "feed age_hours grade") == [
        ("contacts", 72, "warn"),
        ("crm:owners", None, "error"),
        ("deals", 36, "pass"),
        ("erp", 72.5, "error"),
    ]
