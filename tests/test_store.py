from pathlib import Path

import pytest

from tallyhouse import Settings
from tallyhouse.operators.sets import literal_rows
from tallyhouse.session import (
    CHECKPOINT_DIR_SETTING,
    run_concurrently,
    scratch_scope,
    stage,
)
from tests.support import SimulatedCrash, at, crash_before_publishing, day, rows, values


def test_table_can_be_overwritten_from_itself(site, spark):
    first_version = site.store.replace("t", spark.range(3))
    site.store.replace("t", site.store.read("t").filter("id > 0"))
    assert values(site.store.read("t"), "id") == [1, 2]
    assert first_version.count() == 3


def test_crash_or_failed_audit_preserves_previous_version(site, spark):
    def fail_audit(_):
        raise SimulatedCrash

    site.store.replace("totals", spark.range(1))
    with crash_before_publishing("totals"):
        site.store.replace("totals", spark.range(5))
    with pytest.raises(SimulatedCrash):
        site.store.replace("totals", spark.range(5), audit=fail_audit)
    assert site.store.read("totals").count() == 1


def test_partially_written_version_file_is_ignored(site, spark):
    for row_count in range(12):
        site.store.replace("t", spark.range(row_count))
        Path(site.store_dir, "t", "_versions", f"_{row_count}.draft").write_text("[{")
    assert site.store.read("t").count() == 11


def test_snapshot_overwrites_only_its_date_and_evolves_schema(site, spark):
    monday = day("2026-07-06")
    tuesday = day("2026-07-07")

    def write_snapshot(snapshot_date, ddl, *records):
        site.store.replace_snapshot(
            "t", literal_rows(spark, records, f"d date, {ddl}"), "d", snapshot_date
        )

    write_snapshot(monday, "kept int, gone int", (monday, 1, 1))
    write_snapshot(tuesday, "kept int, gone int", (tuesday, 2, 2))
    write_snapshot(tuesday, "kept bigint, added string", (tuesday, 3, "x"))
    assert rows(site.store.read("t")) == [(monday, 1, None), (tuesday, 3, "x")]
    write_snapshot(tuesday, "kept bigint, added string")
    assert rows(site.store.read("t")) == [(monday, 1, None)]


def test_current_view_returns_latest_snapshot_after_backfill(site, spark):
    for snapshot_date in map(day, ("2026-07-07", "2026-07-06")):
        site.store.replace_snapshot(
            "history",
            literal_rows(spark, [(snapshot_date, 1)], "d date, n int"),
            "d",
            snapshot_date,
        )
    site.store.register_views()
    assert spark.table("history").count() == 2
    assert values(spark.table("history_current"), "d") == [day("2026-07-07")]


def test_append_log_is_idempotent_per_key(site, spark):
    for _ in range(2):
        site.store.append_log("log", spark.range(2), ["id"])
    assert values(site.store.append_log("log", spark.range(1, 3), ["id"]), "id") == [
        0,
        1,
        2,
    ]
    assert len(site.store.parts("log")) == 2


def test_repeated_appends_are_compacted(site, spark):
    for row_id in range(17):
        site.store.append("log", spark.range(row_id, row_id + 1, numPartitions=1))
    assert values(site.store.read("log"), "id") == list(range(17))
    assert [part.appends for part in site.store.parts("log")] == [8, 8, 1]


def test_compaction_preserves_upsert_results(site, spark):
    for version in (3, 9, 1, 4, 2, 8, 5, 6, 7):
        site.store.append(
            "t",
            literal_rows(spark, [(version % 2, version)], "k int, v int"),
            ["k"],
            ["v"],
        )
    assert rows(site.store.read("t")) == [(0, 8), (1, 9)]
    assert len(site.store.parts("t")) == 2


def test_rewrite_reads_and_replaces_only_affected_partitions(site, spark):
    def make_kind_df(*kinds):
        return literal_rows(spark, [(kind,) for kind in kinds], "kind string")

    site.store.replace("t", make_kind_df("a/b", "c", None, ""), partition="kind")
    unaffected_parts = [
        part for part in site.store.parts("t") if part.partition == "none"
    ]
    site.store.rewrite(
        "t",
        "kind",
        make_kind_df("a/b", "new"),
        lambda existing: existing.union(existing).union(make_kind_df("new")),
    )
    table = site.store.rewrite(
        "t", "kind", make_kind_df("c"), lambda existing: existing.limit(0)
    )
    assert values(table, "kind") == [None, "", "a/b", "a/b", "new"]
    assert site.store.parts("t")[
        :1
    ] == unaffected_parts and not site.store.unused_folders("t")


def test_scratch_directories_are_deleted_on_scope_exit(spark):
    unscoped_df = stage(spark.range(1))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: stage(spark.range(1)))
    assert [
        Path(df.inputFiles()[0].removeprefix("file:")).exists()
        for df in (unscoped_df, scoped_df)
    ] == [True, False]


def test_append_log_skips_write_for_empty_input(site, spark):
    assert site.store.append_log("log", spark.range(0), ["id"]).isEmpty()
    assert not Path(site.store_dir, "log").exists()
    with pytest.raises(LookupError):
        site.store.read("log")


def test_concurrent_appends_are_all_committed(site, spark):
    run_concurrently(
        spark, *[lambda: site.warehouse().store.append("t", spark.range(1))] * 6
    )
    assert site.store.read("t").count() == 6


def test_stage_writes_to_checkpoint_directory(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in stage(spark.range(3)).inputFiles()
    )


def test_report_dates_use_local_timezone():
    sunday = Settings(now=at("2026-07-05T21:59"))
    monday = Settings(now=at("2026-07-05T22:00"))
    assert (sunday.run_week, sunday.supply_day) == (
        day("2026-06-29"),
        day("2026-07-06"),
    )
    assert (monday.run_week, monday.supply_day) == (
        day("2026-07-06"),
        day("2026-07-06"),
    )
    assert sunday.next_crm_run == monday.next_crm_run == at("2026-07-06T05:30")


def test_cost_backfill_dates_are_relative_to_run_time():
    assert Settings(now=at("2027-01-07")).cost_backfill_days[::4] == [
        day("2026-12-17"),
        day("2027-01-07"),
    ]


def test_naive_datetimes_are_rejected():
    with pytest.raises(ValueError, match="zone"):
        Settings(now=at("2026-07-05").replace(tzinfo=None))
