import hashlib
import random
from decimal import Decimal

from tallyhouse.spend import jobs
from tests.support import day, make_page, make_payment, rows, make_sheet, values

RULES = make_sheet(
    "merchant_rules",
    ["vendor", "^zephrax", "Zephrax"],
    ["spend_type", "^zephrax$", "subscription / seat inferred", "payment", "18", "24"],
)
POOLED_CARD = {"first_name": "Quillon", "last_name": "Varnaskel"}


def make_member(
    email: str,
    export_date: str,
    tier: str = "Standard",
    status: str = "Active",
    role: str = "User",
) -> list:
    return ["", email, role, status, tier, export_date]


def make_expense(
    expense_id: str,
    category: str | None,
    expense_date: str = "2026-03-01",
    amount: float = 10,
    **overrides,
) -> dict:
    claim_fields = {
        "spent_amount": {
            "amount": amount,
            "currency": overrides.pop("currency", "CHF"),
        },
        "receipt_ids": ["r"],
    }
    return (
        {
            "id": expense_id,
            "expense_date": expense_date,
            "splits": [{"category": category}],
        }
        | claim_fields
        | overrides
    )


def test_spend_is_positive_converted_and_classified(site):
    seat_fields = {
        "merchant": {"name": "ZEPHRAX "},
        "card": POOLED_CARD,
        "leg": {"fee": -0.125, "account_id": "a"},
    }
    transactions = [
        make_payment("1", "2025-12-31T23:30:00Z", -20, "USD", **seat_fields),
        make_payment("2", "2026-02-01", 5),
        make_payment("3", "2026-02-01", -5, "JPY"),
        make_payment("4", "2026-02-01", state="pending"),
        make_payment("5", "2025-12-31"),
    ]
    site.land(
        RULES,
        make_sheet("teams", ["Quillon Varnaskel", "IT"]),
        make_page("transactions", "2026-03-01", transactions),
    )
    site.land(make_page("accounts", "2026-03-01", [{"id": "a", "name": "Main"}]))
    assert rows(
        site.run(jobs.card_spend),
        "leg_key team account_name spend_chf spend_type is_ai_spend",
    ) == [
        ("1:a", "IT", "Main", Decimal("16.91"), "subscription / seat inferred", True),
        ("2:a", None, None, -5, None, False),
        ("3:a", None, None, None, None, False),
    ]


def test_refresh_updates_only_rows_in_lookback_window(site):
    first_batch = [
        make_payment("old", "2026-04-18"),
        make_payment("edge", "2026-04-19"),
        make_payment("reverted", "2026-05-20"),
    ]
    changes = {"updated_at": "2026-06-20", "amount": -99}
    second_batch = [
        make_payment("old", "2026-04-18", **changes),
        make_payment("edge", "2026-04-19", **changes),
        make_payment("reverted", "2026-05-20", state="reverted", **changes),
        make_payment("too late", "2026-03-01"),
        make_payment("new", "2026-06-15"),
    ]
    site.land(
        make_page("transactions", "2026-05-31", first_batch),
        make_page("transactions", "2026-06-21", second_batch),
    )
    assert rows(
        site.run(jobs.card_spend_refresh), "leg_key spend_chf is_refreshed"
    ) == [
        ("edge:a", 99, True),
        ("new:a", 10, True),
        ("old:a", 10, False),
    ]
    assert values(
        site.run(jobs.card_spend_refresh).filter("is_refreshed"), "leg_key"
    ) == ["new:a"]


def test_aliases_are_non_transitive_and_scoped_to_source_system(site):
    aliases = [
        ["Seats", "OLD@x", "New@x", "Named Person"],
        ["seats", "new@x", "newer@x"],
        ["crm", "a.b-c@x", "no@x"],
    ]
    members = [
        make_member("old@X", "2026-03-01"),
        make_member("a.b-c@x", "2026-03-01"),
        make_member("undated@x", ""),
    ]
    site.land(
        make_sheet("aliases", *aliases),
        make_sheet(
            "members", *members, make_member("A.B-C@x", "2026-03-01", "Premium")
        ),
    )
    assert rows(site.run(jobs.member_snapshots), "email display_name tier") == [
        ("a.b-c@x", "A B-C", "premium"),
        ("new@x", "Named Person", "standard"),
    ]


def test_member_missing_from_export_gets_new_scd2_version(site):
    first = "2026-03-01"
    second = "2026-03-10"
    third = "2026-03-20"
    upgrade_rows = [
        make_member("up@x", first),
        make_member("up@x", second),
        make_member("up@x", third, "Premium"),
    ]
    other_rows = [
        make_member("back@x", first),
        make_member("back@x", third),
        make_member("late@x", third, status="Pending"),
    ]
    site.land(
        make_sheet(
            "members",
            *upgrade_rows,
            *other_rows,
            make_member("left@x", first),
            make_member("left@x", second, role="Admin"),
        )
    )
    history = site.run(jobs.seat_history)
    assert rows(history, "email valid_from valid_to change_type price_chf") == [
        ("back@x", day(first), day("2026-03-09"), "added", 25),
        ("back@x", day(second), day("2026-03-19"), "removed", 0),
        ("back@x", day(third), None, "seat_tier_changed", 25),
        ("late@x", day(third), None, "added", 0),
        ("left@x", day(first), day("2026-03-09"), "added", 25),
        ("left@x", day(second), day("2026-03-19"), "role_changed", 25),
        ("left@x", day(third), None, "removed", 0),
        ("up@x", day(first), day("2026-03-19"), "added", 25),
        ("up@x", day(third), None, "seat_tier_changed", 125),
    ]
    assert hashlib.sha256(b"late@x|1|2026-03-20").hexdigest() in values(
        history, "version_id"
    )
    assert rows(site.run(jobs.current_members), "email first_export_date") == [
        ("back@x", day(first)),
        ("late@x", day(third)),
        ("up@x", day(first)),
    ]


def test_member_returning_with_blank_attributes_is_a_status_change(site):
    export_dates = ["2026-03-01", "2026-03-10", "2026-03-20"]
    blank_rows = [
        make_member("blank@x", export_date, "", "", "")
        for export_date in export_dates[::2]
    ]
    history = site.land(
        make_sheet("members", *blank_rows, make_member("other@x", export_dates[1]))
    ).run(jobs.seat_history)
    assert values(history.filter("version_no = 3"), "change_type") == ["status_changed"]


def test_seat_utilization_reconciles_seats_with_usage(site):
    request_counts = {"a@x": "3", "b@x": "", "c@x": "1"}
    usage = [
        [email, "", "", "2026-06-03", "", count]
        for email, count in request_counts.items()
    ]
    site.land(
        make_sheet("usage", *usage),
        make_sheet(
            "members",
            make_member("a@x", "2026-05-01"),
            make_member("b@x", "2026-05-01"),
        ),
    )
    assert rows(site.run(jobs.seat_utilization), "email requests finding") == [
        ("a@x", 3, "used"),
        ("b@x", 0, "idle"),
        ("c@x", 1, "no_seat"),
    ]


def test_pooled_bill_is_replaced_by_per_seat_allocations(site):
    merchant_fields = {"merchant": {"name": "Zephrax"}}
    bills = {"2026-03-05": -90, "2026-05-20": -20}
    pooled_payments = [
        make_payment(bill_date, bill_date, amount, card=POOLED_CARD, **merchant_fields)
        for bill_date, amount in bills.items()
    ]
    site.land(
        RULES,
        make_page(
            "transactions",
            "2026-07-01",
            [
                *pooled_payments,
                make_payment("own", "2026-02-01", -7, **merchant_fields),
            ],
        ),
    )
    site.land(
        make_sheet(
            "members",
            make_member("ada@x", "2026-02-01"),
            make_member("ada@x", "2026-06-30", "Premium"),
        )
    )
    report = site.run(jobs.ai_spend_report)
    assert rows(report, "row_key spend_date person spend_chf") == [
        ("own:a", day("2026-02-01"), "Unknown", 7),
        ("seat:2026-05-01:ada@x", day("2026-05-16"), "Ada", 25),
        ("seat:2026-06-01:ada@x", day("2026-06-16"), "Ada", 125),
    ]
    assert hashlib.sha256(b"own:a|card|Unknown").hexdigest() in values(
        report, "allocation_id"
    )


def test_expense_matching_reports_each_finding_type(site):
    claims = [
        make_expense("1", "Meals", amount=4, transaction_id="complete"),
        make_expense("2", "Meals", amount=6, transaction_id="complete"),
        make_expense("3", "Meals", currency="EUR", transaction_id="currency_differs"),
        make_expense("4", "Meals", amount=9, transaction_id="amount_differs"),
        make_expense("5", None, receipt_ids=[], transaction_id="no_receipt"),
        make_expense("6", None, transaction_id="no_category"),
        make_expense("7", "Meals", state="Rejected", transaction_id="claim_rejected"),
        make_expense("8", "Meals", state="rejected", transaction_id="complete"),
    ]
    findings = sorted({"no_expense", *(claim["transaction_id"] for claim in claims)})
    site.land(make_page("expenses", "2026-07-01", claims))
    site.land(
        make_page(
            "transactions",
            "2026-07-01",
            [make_payment(finding, "2026-03-01") for finding in findings],
        )
    )
    assert rows(site.run(jobs.expense_matching), "transaction_id finding") == [
        (name, name) for name in findings
    ]


def test_multi_leg_payment_is_matched_on_total_amount(site):
    legs = [
        {"leg_id": leg_id, "amount": amount, "currency": "CHF"}
        for leg_id, amount in (("a", -60), ("b", -40))
    ]
    site.land(
        make_page(
            "transactions", "2026-07-01", [make_payment("t", "2026-03-01", legs=legs)]
        )
    )
    site.land(
        make_page(
            "expenses",
            "2026-07-01",
            [make_expense("1", "Meals", amount=100, transaction_id="t")],
        )
    )
    assert rows(site.run(jobs.expense_matching), "paid claimed finding") == [
        (100, 100, "complete")
    ]


def test_large_merchant_rule_set_is_applied_in_line_order(site):
    rules = [
        ["vendor", f"^shop {number}$", f"Shop {number}"] for number in range(10_001)
    ]
    site.land(
        make_sheet(
            "merchant_rules",
            ["vendor", "^private", ""],
            *rules,
            ["vendor", "['p]", "Other"],
        )
    )
    merchant_names = {
        "a": "Shop 0",
        "b": "SHOP 10000",
        "c": "shop",
        "d": "private",
        "e": "else",
    }
    payments = [
        make_payment(key, "2026-03-01", merchant={"name": name})
        for key, name in merchant_names.items()
    ]
    classified = site.land(make_page("transactions", "2026-07-01", payments)).run(
        jobs.merchant_classification
    )
    assert [vendor for _, vendor in rows(classified, "leg_key vendor")] == [
        "Shop 0",
        "Shop 10000",
        "Other",
        None,
        None,
    ]


def test_refresh_does_not_rewrite_old_month_partitions(site):
    site.land(
        make_page(
            "transactions",
            "2026-05-31",
            [make_payment("old", "2026-01-10"), make_payment("recent", "2026-05-30")],
        )
    )
    site.run(jobs.card_spend)
    january_part = site.store.parts("card_spend")[0]
    updates = [
        make_payment("recent", "2026-05-30", state="reverted"),
        make_payment("new", "2026-06-30"),
    ]
    refreshed = site.land(make_page("transactions", "2026-07-01", updates)).run(
        jobs.card_spend_refresh
    )
    assert rows(refreshed, "leg_key is_refreshed") == [
        ("new:a", True),
        ("old:a", False),
    ]
    assert site.store.parts("card_spend")[:-1] == [january_part]


def test_detail_reports_include_codes_original_amounts_vendors_and_seats(site):
    foreign_leg = {
        "currency": "USD",
        "fee": -1,
        "bill_amount": -9,
        "bill_currency": "eur",
    }
    merchant = {"name": "Zephrax API", "category_code": " 5734"}
    pooled_payment = make_payment(
        "pooled", "2026-06-02", -20, merchant={"name": "Zephrax"}, card=POOLED_CARD
    )
    site.land(
        RULES, make_sheet("members", make_member("ada@x", "2026-06-01", tier="Premium"))
    )
    site.land(
        make_page(
            "transactions",
            "2026-07-01",
            [
                make_payment("own", "2026-03-01", merchant=merchant, leg=foreign_leg),
                pooled_payment,
            ],
        )
    )
    card_details = site.run(jobs.card_spend_details)
    assert rows(
        card_details,
        "merchant_category_code original_amount original_currency spend_chf",
    ) == [
        (None, None, None, 20),
        ("5734", -9, "EUR", Decimal("9.24")),
    ]
    assert rows(
        site.run(jobs.ai_spend_details), "row_key vendor seat_tier email spend_chf"
    ) == [
        ("own:a", "Zephrax", None, None, Decimal("9.24")),
        ("seat:2026-06-01:ada@x", "Zephrax", "premium", "ada@x", 125),
    ]


def test_category_model_trains_only_on_earlier_expenses(site):
    rng = random.Random(6)
    category_by_keyword = {"Rail": "Travel", "Diner": "Meals", "Cloud": "Software"}
    training_expenses = [
        make_expense(
            f"old {n}",
            category if rng.random() < 0.85 else "Other",
            merchant=f"House{n % 4} {keyword}",
        )
        for n, (keyword, category) in enumerate([*category_by_keyword.items()] * 40)
    ]
    scoring_expenses = [
        make_expense("known merchant", None, merchant="HOUSE1 DINER"),
        make_expense(
            "new merchant", "Travel", "2026-05-01", merchant="Unheard-of Rail"
        ),
        *(
            make_expense(
                f"mislabelled {n}",
                "Never learned",
                "2026-06-01",
                merchant="House2 Cloud",
            )
            for n in range(30)
        ),
        {"id": "nothing known", "expense_date": "2026-06-01"},
    ]
    suggestions = site.land(
        make_page("expenses", "2026-07-01", training_expenses + scoring_expenses)
    ).run(jobs.expense_category_model)
    suggestion_by_id = dict(rows(suggestions, "expense_id suggested_category"))
    assert len(suggestion_by_id) == len(scoring_expenses)
    assert [
        suggestion_by_id[expense_id]
        for expense_id in ("new merchant", "known merchant", "mislabelled 0")
    ] == list(category_by_keyword.values())
    assert suggestion_by_id["nothing known"] in category_by_keyword.values()
    assert all(0 < confidence <= 1 for confidence in values(suggestions, "confidence"))
    assert rows(site.store.read("expense_category_accuracy")) == [(31, 1 / 31)]


def test_suggestions_are_null_without_training_data(site):
    site.land(
        make_page("expenses", "2026-07-01", [make_expense("1", "Meals", "2026-06-01")])
    )
    assert rows(site.run(jobs.expense_category_model)) == [("1", "Meals", None, None)]
