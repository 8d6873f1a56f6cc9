import json
from pathlib import Path

import pytest

from tallyhouse.ingest import crm, jobs
from tests.support import (
    at,
    crash_before_publishing,
    make_crm_object,
    make_edge,
    make_page,
    rows,
    values,
)

LONG_AGO = "2026-01-05"
MONDAY = "2026-06-29"
TUESDAY = "2026-06-30"
WEDNESDAY = "2026-07-01"


def make_deal(
    deal_id: str | None, updated_at: str | None, amount: str | None = None, **overrides
) -> dict:
    return {
        "id": deal_id,
        "updatedAt": updated_at,
        "properties": {"amount": amount},
    } | overrides


def make_associations(from_id: str | None, *targets: dict) -> dict:
    return {"from": {"id": from_id}, "to": list(targets)}


def make_standard_association(to_id: int, label: str | None = None) -> dict:
    return {
        "toObjectId": to_id,
        "associationTypes": [{"category": "STANDARD", "typeId": 19, "label": label}],
    }


SEEN_TIMESTAMPS = {
    "first_seen_at": at(LONG_AGO),
    "last_seen_at": at(LONG_AGO),
    "updated_at": at("2026-06-20"),
}
STORED_OBJECTS = [
    *make_crm_object("deals", "stale", {"amount": "stored"}, **SEEN_TIMESTAMPS),
    *make_crm_object("deals", "untouched", {"amount": "stored"}, **SEEN_TIMESTAMPS),
    *make_crm_object(
        "deals",
        "revived",
        deleted_at=at(LONG_AGO),
        deletion_source="crm_archived",
        **SEEN_TIMESTAMPS,
    ),
]
RUNS = [
    make_page(
        "deals",
        MONDAY,
        {
            "results": [
                make_deal("new", "2026-06-28", "newer"),
                make_deal("new", "2026-06-27", "older"),
            ]
        },
    )
    * 2
    + make_page(
        "deals",
        MONDAY,
        {"results": [make_deal("revived", None), make_deal(None, None)]},
        page_number=2,
    ),
    make_page(
        "deals",
        TUESDAY,
        [
            make_deal("stale", "2026-06-01", "old"),
            make_deal("new", "2026-06-29", "last", archived=True),
        ],
    ),
    make_page("deals", WEDNESDAY, [make_deal("in a failed fetch", None)])
    + make_page("deals", WEDNESDAY, None, status_code=500),
]
COLUMNS = "object_id amount_text first_seen_at last_seen_at deleted_at deletion_source"
EXPECTED_ROWS = [
    ("new", "last", at(MONDAY), at(TUESDAY), at(TUESDAY), "crm_archived"),
    ("revived", None, at(LONG_AGO), at(MONDAY), None, None),
    ("stale", "old", at(LONG_AGO), at(TUESDAY), None, None),
    ("untouched", "stored", at(LONG_AGO), at(LONG_AGO), None, None),
]


def assert_audit_trail_complete(site):
    assert site.store.read(crm.EXTRACT_LOG).count() == 5
    assert site.store.read(crm.REJECTED_RECORDS).count() == 1
    assert site.store.read("crm_requests").count() == 5
    assert values(site.store.read("crm_runs"), "status") == [
        "failed",
        "success",
        "success",
    ]
    assert rows(site.store.read("crm_watermarks")) == [("crm", "deals", at(TUESDAY))]
    assert site.spark.read.text(f"{site.store_dir}/raw_archive").count() == 6


def test_backlog_merge_matches_sequential_loads(site):
    assert (
        rows(site.land(STORED_OBJECTS, *RUNS).run(jobs.crm_incremental_load), COLUMNS)
        == EXPECTED_ROWS
    )
    assert_audit_trail_complete(site)


def test_late_arriving_run_preserves_newer_data_and_first_seen_at(site):
    site.land(STORED_OBJECTS)
    for run in reversed(RUNS):
        site.land(run).run(jobs.crm_incremental_load)
    parts_before = site.store.parts(crm.OBJECTS)
    expected_new_row = (
        "new",
        "last",
        at(TUESDAY),
        at(TUESDAY),
        at(TUESDAY),
        "crm_archived",
    )
    assert rows(site.run(jobs.crm_incremental_load), COLUMNS) == [
        expected_new_row,
        *EXPECTED_ROWS[1:],
    ]
    assert site.store.parts(crm.OBJECTS) == parts_before
    assert_audit_trail_complete(site)


@pytest.mark.parametrize("dies_at", [crm.OBJECTS, crm.EXTRACT_LOG, "crm_requests"])
def test_crashed_load_recovers_on_rerun(site, dies_at):
    site.land(STORED_OBJECTS, *RUNS)
    with crash_before_publishing(dies_at):
        site.run(jobs.crm_incremental_load)
    assert site.store.exists("crm_watermarks") == (dies_at == "crm_requests")
    assert rows(site.run(jobs.crm_incremental_load), COLUMNS) == EXPECTED_ROWS
    assert_audit_trail_complete(site)


def test_resource_filter_leaves_other_resources_pending(site):
    site.land(
        make_page("deals", MONDAY, [make_deal("1", None)]),
        make_page("contacts", MONDAY, [{"id": "1"}]),
    )
    assert values(
        site.run(jobs.crm_incremental_load, resources=["contacts"]), "object_type"
    ) == ["contacts"]
    assert values(site.run(jobs.crm_incremental_load), "object_type") == [
        "contacts",
        "deals",
    ]
    assert values(site.store.read("crm_runs"), "requests") == [2]


def test_ids_and_timestamps_use_fallback_fields(site):
    properties = {
        "createdate": "2026-01-01T00:00:00Z",
        "lastmodifieddate": 1767312000000,
        "note": None,
    }
    records = [
        {
            "id": "",
            "name": "by name",
            "createdAt": "",
            "updatedAt": "unknown",
            "properties": properties,
        },
        {
            "id": 7,
            "createdAt": "unknown",
            "archived": "true",
            "properties": properties | {"lastmodifieddate": "x"},
        },
    ]
    site.land(
        make_page("deals", MONDAY, records),
        make_page("schemas", MONDAY, {"objectTypeId": "bare", "results": 3}),
    )
    log_df = site.run(jobs.crm_extract_log)
    assert rows(log_df, "object_id created_at updated_at archived property_count") == [
        ("7", None, None, False, 3),
        ("bare", None, None, False, 0),
        ("by name", at("2026-01-01"), at("2026-01-02"), False, 3),
    ]
    assert [json.loads(text) for _, text in rows(log_df, "object_id properties_json")][
        1:
    ] == [{}, properties]
    raw_rows = rows(
        site.store.read(crm.EXTRACT_LOG).filter("object_type = 'deals'"),
        "record_position raw_json",
    )
    assert [json.loads(text) for _, text in raw_rows] == records


def test_edges_are_upserted_restored_and_never_deleted(site):
    first_seen = {"first_seen_at": at(LONG_AGO)}
    stored_edges = [
        make_edge("1", deleted_at=at(LONG_AGO), **first_seen),
        make_edge("2", edge_label="first"),
        make_edge("2", edge_label="last"),
    ]
    fetched_associations = [
        make_associations(
            "d", make_standard_association(1, "back"), {"toObjectId": 3}, {}
        ),
        make_associations(None, make_standard_association(4)),
    ]
    site.land(
        make_crm_object("deals", "d", edges=stored_edges),
        make_page("deals__line_items", MONDAY, fetched_associations),
    )
    site.land(
        make_page(
            "deals__line_items",
            TUESDAY,
            [make_associations("d", {"toObjectId": 3, "associationTypes": []})],
        )
    )
    for _ in range(2):
        assert rows(
            site.run(jobs.crm_association_load),
            "to_id type_id edge_label first_seen_at deleted_at",
        ) == [
            ("1", "19", "back", at(LONG_AGO), None),
            ("2", "19", "last", None, None),
            ("3", "unknown", None, at(MONDAY), None),
        ]
    assert [
        site.store.read(name).count() for name in (crm.EDGE_LOG, crm.REJECTED_EDGES)
    ] == [3, 2]


def test_objects_are_tombstoned_only_when_latest_inventory_is_complete(site, caplog):
    reconciliation_mode = {"run_mode": "reconciliation"}
    site.land(
        STORED_OBJECTS,
        make_crm_object("contacts", "c"),
        make_page("deals", MONDAY, [{"id": "stale"}], **reconciliation_mode),
        make_page(
            "deals",
            TUESDAY,
            [{"id": "untouched"}, {"id": "untouched"}, {"id": "unknown"}],
            **reconciliation_mode,
        ),
        make_page("contacts", MONDAY, [], **reconciliation_mode),
        make_page("contacts", TUESDAY, '{"results": [', **reconciliation_mode),
    )
    assert rows(
        site.run(jobs.crm_object_reconcile),
        "object_id outcome deleted_at deletion_source",
    ) == [
        ("c", "uncertain", None, None),
        ("revived", "already_deleted", at(LONG_AGO), "crm_archived"),
        ("stale", "missing", at(TUESDAY), "reconciliation_missing"),
        ("untouched", "present", None, None),
    ]
    assert "No complete inventory of contacts" in caplog.text


def test_edges_missing_from_inventory_are_tombstoned(site):
    stored_edges = [
        make_edge("1"),
        make_edge("2"),
        make_edge("3", category=None, type_id="unknown"),
        make_edge("4", to_type="contacts"),
    ]
    inventory = [
        make_associations(
            "d", make_standard_association(1), {"toObjectId": 2}, {"toObjectId": 3}
        )
    ]
    site.land(make_crm_object("deals", "d", edges=stored_edges))
    site.land(
        make_page("deals__line_items", MONDAY, inventory, run_mode="reconciliation")
    )
    assert rows(site.run(jobs.crm_edge_reconcile), "to_id outcome deleted_at") == [
        ("1", "present", None),
        ("2", "missing", at(MONDAY)),
        ("3", "present", None),
        ("4", "uncertain", None),
    ]


def test_reloading_old_pages_does_not_restore_tombstoned_edge(site):
    site.land(
        make_page(
            "deals__line_items",
            MONDAY,
            [make_associations("d", make_standard_association(1))],
        )
    )
    site.land(make_page("deals__line_items", TUESDAY, [], run_mode="reconciliation"))
    with crash_before_publishing(crm.EDGES):
        site.run(jobs.crm_association_load)
    site.run(jobs.crm_association_load)
    site.run(jobs.crm_edge_reconcile)
    assert values(site.run(jobs.crm_association_load), "deleted_at") == [at(TUESDAY)]


def test_late_arriving_page_does_not_restore_records_tombstoned_by_newer_inventory(
    site,
):
    site.land(
        make_page(
            "deals__line_items",
            MONDAY,
            [make_associations("d", make_standard_association(1))],
        )
    )
    site.land(make_page("deals", MONDAY, [make_deal("d", None)])).run(
        jobs.crm_incremental_load
    )
    site.land(
        *(
            make_page(resource, TUESDAY, [], run_mode="reconciliation")
            for resource in ("deals", "deals__line_items")
        )
    )
    for job in (
        jobs.crm_object_reconcile,
        jobs.crm_edge_reconcile,
        jobs.crm_object_reconcile,
    ):
        site.run(job)

    def load_and_get_tombstones(run_date: str) -> list:
        site.land(
            make_page("contacts", run_date, [{"id": "c"}]),
            make_page("deals", run_date, [make_deal("d", None)], page_number=2),
        )
        site.land(
            make_page(
                "deals__line_items",
                run_date,
                [make_associations("d", make_standard_association(1))],
                page_number=2,
            )
        )
        deals_df = site.run(jobs.crm_incremental_load).filter("object_type = 'deals'")
        return values(deals_df, "deleted_at") + values(
            site.store.read(crm.EDGES), "deleted_at"
        )

    assert load_and_get_tombstones(MONDAY) == [at(TUESDAY), at(TUESDAY)]
    assert load_and_get_tombstones(WEDNESDAY) == [None, None]


def test_unchanged_object_type_partitions_are_not_rewritten(site):
    def get_partition_folders() -> dict[str, str]:
        return {part.partition: part.folder for part in site.store.parts(crm.OBJECTS)}

    site.land(
        STORED_OBJECTS,
        make_crm_object("", "of a blank type"),
        make_page("contacts", TUESDAY, [{"id": "c"}]),
    )
    site.run(jobs.crm_incremental_load)
    folders_before = get_partition_folders()
    assert (
        site.land(RUNS[0])
        .run(jobs.crm_incremental_load)
        .filter("object_type IS NOT NULL")
        .count()
        == 6
    )
    assert [
        partition
        for partition, folder in get_partition_folders().items()
        if folder != folders_before[partition]
    ] == ["deals"]


def test_property_changes_match_updates_applied_by_load(site):
    site.land(
        *(
            make_crm_object("deals", deal_id, {"amount": "1"}, **SEEN_TIMESTAMPS)
            for deal_id in ("same time", "timeless")
        ),
        make_page(
            "deals",
            MONDAY,
            [
                make_deal("same time", "2026-06-20", "2"),
                make_deal("timeless", None, "2"),
            ],
        ),
    )
    changes_df = site.land(STORED_OBJECTS, *RUNS).run(jobs.crm_property_changes)
    assert rows(changes_df, "object_id changed_at old_value new_value") == [
        ("new", at("2026-06-29"), "newer", "last"),
        ("same time", at("2026-06-20"), "1", "2"),
        ("stale", at("2026-06-01"), "stored", "old"),
        ("timeless", at(MONDAY), "1", "2"),
    ]


def test_archive_appends_late_pages_without_modifying_existing_files(site):
    site.land(
        make_page(
            "deals",
            MONDAY,
            '[{"z": {"b": 1.50, "a": "é"}, "id": "1"}, {"id": "1"}, {"id": ""}, null, "x"]',
        )
    )
    assert rows(
        site.run(jobs.raw_archive_write), "attempt record_count distinct_ids without_id"
    ) == [(1, 5, 1, 3)]
    (archive_file,) = Path(site.store_dir).glob(
        "raw_archive/source_system=crm/*/run_date=2026-06-29/*/attempt=1/*.txt"
    )
    expected_lines = [
        '"x"',
        "null",
        '{"id":""}',
        '{"id":"1","z":{"a":"é","b":1.50}}',
        '{"id":"1"}',
    ]
    assert (
        sorted(archive_file.read_text(encoding="utf-8").splitlines()) == expected_lines
    )

    mtime_before = archive_file.stat().st_mtime_ns
    site.land(
        make_page("deals", MONDAY, [{"id": "late"}, {"id": "1"}]),
        make_page("deals", MONDAY, [{"id": "2"}], attempt=2),
    )
    for _ in range(2):
        assert rows(
            site.run(jobs.raw_archive_write), "attempt record_count distinct_ids"
        ) == [(1, 7, 2), (2, 1, 1)]
    assert archive_file.stat().st_mtime_ns == mtime_before
