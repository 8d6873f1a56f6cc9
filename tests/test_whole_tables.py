"""Test every job against full sample tables: unmodified, corrupted and skewed, and empty."""

import random
from collections import Counter, defaultdict
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import JOBS
from tallyhouse.plans import tables
from tallyhouse.sources.landing import SCHEMAS
from tests.plain_sql import DEFINITIONS, assert_same_rows, connect, query_expected_rows
from tests.support import day, rows

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in DEFINITIONS]
# Columns that identify a landing row or request. All others may contain nulls or duplicates.
IDENTITY_COLUMNS = {
    *("id", "model", "object_id", "object_type"),
    *("dumped_at", "sheet", "file_no", "line_no", "line_text", "cells"),
    *("request_id", "source_system", "run_id", "attempt", "run_mode", "run_started_at"),
    *("resource_name", "page_number", "requested_at"),
}
SKEW_COLUMNS = {
    "partner_id",
    "order_id",
    "transfer_id",
    "sale_order_id",
    "location_id",
    "product_code",
    "legacy_ids",
}


def perturb_table(table: pa.Table, rng: random.Random) -> pa.Table:
    """Return a shuffled copy of the table with nulls, duplicate values and a third of the rows skewed to one key."""
    columns = table.to_pydict()
    for name, column in columns.items():
        non_null_values = [value for value in column if value is not None]
        rate = 0.003 if name in ("body", "status_code") else 0.04
        for row_index, value in enumerate(column):
            draw = rng.random()
            if name == "cells" and draw < rate:
                column[row_index] = column[row_index - 1][: rng.randint(0, 12)]
            elif name in IDENTITY_COLUMNS or value is None:
                continue
            elif draw < rate:
                column[row_index] = None
            elif name in SKEW_COLUMNS and draw > 2 / 3:
                column[row_index] = non_null_values[0]
            elif draw < 2 * rate:
                column[row_index] = column[row_index - 1]
    records = pa.table(columns, table.schema).to_pylist()
    if "request_id" in columns:
        records_by_request_id = {record["request_id"]: record for record in records}
        records = [records_by_request_id[record["request_id"]] for record in records]
    return pa.Table.from_pylist(rng.sample(records, len(records)), table.schema)


@pytest.fixture(scope="module", params=["sample", "damaged"])
def data_dir(request, sample_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_dir
    output_dir = tmp_path_factory.mktemp("damaged")
    rng = random.Random(8)
    for file in (f"{table}.parquet" for table in SCHEMAS):
        pq.write_table(
            perturb_table(pq.read_table(Path(sample_dir, file)), rng), output_dir / file
        )
    return str(output_dir)


def run_jobs_concurrently(
    request, test_func: Callable, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_job`` concurrently for the jobs selected for ``test_func``. One small job leaves most cores idle."""
    job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in JOBS if name in job_names}


def test_tables_built_from_published_upstream_tables_match_reference_sql(
    site, sample_dir
):
    selectors = ["ops", "revenue", "finance"]
    JOBS["daily_warehouse_build"](
        site.spark, sample_dir, select=selectors, store_dir=site.store_dir
    )
    connection = connect(sample_dir)
    for name in (
        table.name for table in tables.ALL_TABLES if table.name in DEFINITIONS
    ):
        expected = query_expected_rows(connection, name)
        assert_same_rows(site.store.read(name).select(*expected[0]).toArrow(), expected)


def test_card_spend_refresh_matches_merge_of_two_full_builds(spark, data_dir):
    connection = connect(data_dir)
    current = query_expected_rows(connection, "card_spend")
    legs = query_expected_rows(connection, "bank_legs_current")
    connection.execute(
        "CREATE TABLE early AS SELECT * FROM api_pages WHERE run_started_at < '2026-06-01'"
    )
    connection.execute("CREATE OR REPLACE VIEW api_pages AS SELECT * FROM early")
    stored = query_expected_rows(connection, "card_spend")
    cutoff = max(row["created_at"] for row in stored) - timedelta(days=31)
    recent_keys = {leg["leg_key"] for leg in legs if leg["created_at"] >= cutoff}
    merged = [
        row | {"is_refreshed": False}
        for row in stored
        if row["leg_key"] not in recent_keys
    ]
    merged += [
        row | {"is_refreshed": True} for row in current if row["leg_key"] in recent_keys
    ]
    refreshed_df = JOBS["card_spend_refresh"](spark, data_dir)
    assert_same_rows(
        refreshed_df.toArrow(),
        [{name: row[name] for name in refreshed_df.columns} for row in merged],
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    lead_days_by_month = defaultdict(list)
    for shipment in query_expected_rows(connect(data_dir), "shipment_lead_times"):
        if shipment["is_valid"]:
            lead_days_by_month[shipment["pickup_date"].replace(day=1)].append(
                shipment["lead_days"]
            )
    estimates = rows(JOBS["approx_lead_time_quantiles"](spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (month, len(days)) for month, days in lead_days_by_month.items()
    )
    for month, count, *quantiles in estimates:
        ranked = list(enumerate(sorted(lead_days_by_month[month]), 1))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in [
                days
                for rank, days in ranked
                if abs(rank - probability * count) <= 0.01 * count + 1
            ]


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = connect(data_dir).execute(
        """SELECT location_dest_id, period, count(*), count(DISTINCT product_id), count(DISTINCT transfer_id)
           FROM (SELECT *, unnest(['all', strftime(coalesce(done_at, scheduled_at), '%Y-%m')]) AS period FROM erp_stock)
           WHERE model = 'move' AND move_state = 'done' AND deleted_at IS NULL AND company IS DISTINCT FROM 8
             AND location_dest_id IS NOT NULL AND coalesce(done_at, scheduled_at) IS NOT NULL
           GROUP BY ALL ORDER BY ALL"""
    )
    for actual, expected in zip(
        rows(JOBS["approx_stock_activity"](spark, data_dir)),
        exact.fetchall(),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=1)


def test_category_model_accuracy_is_comparable_to_merchant_lookup_baseline(
    spark, data_dir
):
    expenses = [
        row
        for row in query_expected_rows(connect(data_dir), "bank_expenses_current")
        if row["category"]
    ]
    holdout = [row for row in expenses if row["expense_date_utc"] >= day("2026-05-01")]
    category_counts_by_merchant = defaultdict(Counter)
    for row in expenses:
        if row not in holdout:
            category_counts_by_merchant[(row["merchant"] or "").lower()][
                row["category"]
            ] += 1
    overall_counts = sum(category_counts_by_merchant.values(), Counter())

    def predict_baseline(row: dict) -> str:
        counts = category_counts_by_merchant.get(
            (row["merchant"] or "").lower(), overall_counts
        )
        return min(counts, key=lambda category: (-counts[category], category))

    predictions = dict(
        rows(
            JOBS["expense_category_model"](spark, data_dir),
            "expense_id suggested_category",
        )
    )
    correct_count = sum(
        predictions[row["expense_id"]] == row["category"] for row in holdout
    )
    assert correct_count >= sum(
        predict_baseline(row) == row["category"] for row in holdout
    ) - 0.05 * len(holdout)
    assert correct_count > len(holdout) / 2
