import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.streaming import crm_mirror, jobs
from tests.support import (
    BIN,
    SHELF,
    at,
    crash_before_publishing,
    make_crm_object,
    make_move,
    make_page,
    make_payment,
    rows,
)

STREAMS = [
    (jobs.stream_crm_mirror, "api_pages", crm_mirror.MIRROR_TABLE),
    (jobs.stream_bank_legs, "api_pages", "bank_stream_legs"),
    (jobs.stream_request_health, "api_pages", "request_stream_health"),
    (jobs.stream_stock_balances, "erp_stock", "stock_stream_balances"),
]


def round_floats(records: list[tuple]) -> list[tuple]:
    return [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in records
    ]


@pytest.mark.parametrize(
    ("job", "source", "sink"), STREAMS, ids=[sink for *_, sink in STREAMS]
)
def test_result_is_independent_of_batching_arrival_order_and_crashes(
    site, sample_dir, job, source, sink
):
    source_table = pq.read_table(Path(sample_dir, f"{source}.parquet"))
    shuffled_indices = random.Random(7).sample(
        range(len(source_table)), len(source_table)
    )
    indices_by_file = [shuffled_indices[file_no::3] for file_no in range(3)]
    if source == "api_pages":
        indices_by_file[2] += indices_by_file[0]
    pq.write_table(
        pq.read_table(Path(sample_dir, "crm_mirror.parquet")),
        Path(site.data_dir, "crm_mirror.parquet/0"),
    )

    def write_source_file(file_no: int):
        pq.write_table(
            source_table.take(indices_by_file[file_no]),
            Path(site.data_dir, f"{source}.parquet/{file_no}.parquet"),
        )

    write_source_file(0)
    site.run(job)
    write_source_file(1)
    write_source_file(2)
    with crash_before_publishing(sink):
        site.run(job, files_per_batch=1)
    expected = round_floats(rows(job(site.spark, sample_dir)))
    assert round_floats(rows(site.run(job, files_per_batch=1))) == expected
    assert len(site.store.parts(sink)) > 1 and site.store.read(sink).count() == len(
        expected
    )


def test_stale_record_does_not_overwrite_newer_record(site):
    def make_record(object_id: str | None, updated_at: str, **overrides) -> dict:
        return {
            "id": object_id,
            "updatedAt": updated_at,
            "properties": {"amount": updated_at},
        } | overrides

    site.land(
        *(
            make_crm_object(
                "deals", object_id, {"amount": "stored"}, updated_at=at("2026-06-02")
            )
            for object_id in "ab"
        )
    )
    first_page = make_page(
        "deals",
        "2026-07-02",
        [
            make_record("a", "2026-06-01"),
            make_record("c", "2026-06-09"),
            make_record(None, ""),
        ],
    )
    site.land(first_page, make_page("deals", "2026-07-02", None)).run(
        jobs.stream_crm_mirror
    )
    site.land(
        first_page,
        make_page(
            "deals",
            "2026-07-03",
            [
                make_record("b", "2026-06-02", archived=True),
                make_record("c", "2026-06-08"),
            ],
        ),
    )
    with crash_before_publishing(crm_mirror.MIRROR_TABLE):
        site.run(jobs.stream_crm_mirror)
    assert rows(
        site.run(jobs.stream_crm_mirror), "object_id amount_text deleted_at"
    ) == [
        ("a", "stored", None),
        ("b", "2026-06-02", at("2026-07-03")),
        ("c", "2026-06-09", None),
    ]
    assert [
        site.store.read(log_table).count()
        for log_table in (
            crm_mirror.EXTRACT_LOG_TABLE,
            crm_mirror.REJECTED_RECORDS_TABLE,
        )
    ] == [4, 1]


def test_redelivered_page_is_deduplicated(site):
    duplicate_page = make_page(
        "transactions",
        "2026-07-01T10:59",
        [make_payment("t", "2026-06-01")] * 2,
        retry_count=1,
    )
    for batch in (
        duplicate_page,
        duplicate_page
        + make_page("transactions", "2026-07-01T10:00", None, status_code=429),
    ):
        legs = site.land(batch).run(jobs.stream_bank_legs)
        health = site.run(jobs.stream_request_health)
    assert rows(legs, "leg_key times_seen") == [("t:a", 2)]
    assert rows(health, "hour_start requests failures throttled retries") == [
        (at("2026-07-01T10:00"), 2, 1, 1, 1)
    ]


def test_readers_see_one_row_per_key_after_crash(site):
    table = "stock_stream_balances"
    site.land(make_move(1, None, SHELF, 5)).land(make_move(2, None, SHELF, 5)).run(
        jobs.stream_stock_balances, files_per_batch=1
    )
    parts_before_crash = site.store.parts(table)
    with crash_before_publishing(table):
        site.land(make_move(3, SHELF, BIN, 2)).run(jobs.stream_stock_balances)
    site.store.register_views()
    assert rows(site.spark.table(table), "location_id balance") == [(SHELF, 10)]
    assert rows(
        site.run(jobs.stream_stock_balances), "location_id balance leg_count"
    ) == [(SHELF, 8, 3), (BIN, 2, 1)]
    assert site.store.parts(table)[:-1] == parts_before_crash
