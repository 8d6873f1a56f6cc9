"""Tests for query plan properties that only matter on large or skewed data."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id

from tallyhouse import model
from tallyhouse.cli import JOBS
from tallyhouse.operators.joins import keep_matching, lookup
from tallyhouse.operators.merge import merge_increment
from tallyhouse.operators.ranking import latest_by_key, drop_superseded
from tallyhouse.plans.build import build
from tallyhouse.plans.publish import Table
from tallyhouse.session import stage
from tests.support import (
    make_dump,
    make_page,
    make_payment,
    rows,
    spark_settings,
    values,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Record the physical plan of every Parquet write during the test."""
    recorded_plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        recorded_plans.append(get_executed_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorded_plans


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(0, 600_000, numPartitions=16).withColumn(
        "k", expr("if(id % 3 = 0, 0, id)")
    )


@pytest.mark.parametrize("join", [lookup, keep_matching])
def test_skew_join_splits_hot_key_when_right_side_is_aggregated(spark, skewed, join):
    with spark_settings(spark, NO_BROADCASTS | LOW_SKEW_THRESHOLDS):
        joined = join(skewed, skewed.groupBy("k").count(), "k")
        partition_counts = (
            joined.withColumn("task", spark_partition_id())
            .toArrow()["task"]
            .value_counts()
        )
    assert (
        max(partition["counts"] for partition in partition_counts.to_pylist())
        < skewed.count() / 6
    )


def test_latest_by_key_applies_partial_window_limit_before_shuffle(skewed):
    plan = get_executed_plan(latest_by_key(skewed, ["k"], ["id"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "daily_warehouse_build",
        "weekly_finance_build",
        "erp_snapshot_load",
        "crm_incremental_load",
        "bank_raw_load",
        "sheet_table_load",
        "bank_page_audit",
        "expense_category_model",
    ],
)
def test_plans_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    spark, sample_dir, plans, name
):
    with spark_settings(spark, NO_BROADCASTS):
        plans.append(get_executed_plan(JOBS[name](spark, sample_dir)))
    for plan in plans:
        assert not re.search("Broadcast|Cartesian|Python|Pandas", plan)
        assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
        assert not re.search("Join .*(from_json|substring_index|split)", plan)
        assert plan.count(" AS _rank#") == plan.count("row_number(), 1, Final")
        pre_shuffle_nodes = re.findall(
            r"1, Final\n.*Sort .*\n.*Exchange .*\n(.*)", plan
        )
        assert all(node.endswith("1, Partial") for node in pre_shuffle_nodes)


@pytest.mark.parametrize(("count", "is_broadcast"), [(10, True), (40_000, False)])
def test_build_broadcasts_only_tables_that_are_small_uncompressed(
    site, plans, count, is_broadcast
):
    spark = site.spark
    names = stage(
        spark.range(count, numPartitions=1).selectExpr("id", "repeat('x', 200) AS name")
    )

    @model
    def named(wh):
        return lookup(wh.spark.range(50_000), names, "id")

    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        original_conf = spark.conf.getAll
        build(site.warehouse(), [Table(named, "test", ["id"])])
        assert spark.conf.getAll == original_conf
    assert any("BroadcastHashJoin" in plan for plan in plans) == is_broadcast
    assert site.store.read("named").where("name IS NOT NULL").count() == count


def test_small_incremental_merge_does_not_shuffle_unchanged_rows(spark, skewed):
    changes = stage(spark.range(3).selectExpr("id", "0L AS k", "1 AS n"))
    unchanged_rows_plan = get_executed_plan(
        merge_increment(stage(skewed), changes, ["id"], ["n"])
    ).partition("FileScan")[0]
    assert re.search("BroadcastHashJoin .*LeftAnti", unchanged_rows_plan)
    assert (
        "Exchange" not in unchanged_rows_plan and "Aggregate" not in unchanged_rows_plan
    )


def test_drop_superseded_matches_latest_by_key_for_hot_and_null_keys(skewed):
    with_null_keys = skewed.where("id < 3000").withColumn(
        "k", expr("if(id % 7 = 0, NULL, k)")
    )
    with_duplicates = with_null_keys.union(with_null_keys.where("id % 5 = 0"))
    assert rows(drop_superseded(with_duplicates, ["k"], ["id"])) == rows(
        latest_by_key(with_duplicates, ["k"], ["id"])
    )


def test_dump_rows_with_unique_keys_are_shuffled_once(site, plans):
    site.land(
        make_dump(
            "2026-07-01", "COPY t (id, name) FROM stdin;", "1\told", "2\tonly", "1\tnew"
        )
    )
    assert values(site.run(JOBS["erp_snapshot_load"]), "fields") == [
        "id=1|name=new",
        "id=2|name=only",
    ]
    plan_above_scan = next(plan for plan in plans if "taken_at" in plan).partition(
        "FileScan"
    )[0]
    assert re.findall(r"\bExchange (\w+)", plan_above_scan) == ["rangepartitioning"]
    assert not re.search("Sort|Aggregate", plan_above_scan.partition("Exchange")[2])


def test_spend_refresh_pushes_down_cutoff_to_log_scan(site, plans):
    site.land(
        make_page("transactions", "2026-05-31", [make_payment("t", "2026-05-30")])
    ).run(JOBS["bank_raw_load"])
    with spark_settings(site.spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        site.run(JOBS["card_spend_refresh"])
    assert any(
        re.search(r"bank_leg_log.*GreaterThanOrEqual\(created_at,2026-04-29", plan)
        for plan in plans
    )


def test_request_id_anti_join_skips_runs_older_than_new_files(site, plans):
    site.land(make_page("accounts", "2026-05-01", [{"id": "old"}])).run(
        JOBS["bank_raw_load"]
    )
    plans.clear()
    with spark_settings(site.spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        site.land(make_page("accounts", "2026-06-01T12:00", [{"id": "new"}])).run(
            JOBS["bank_raw_load"]
        )
    anti_join_plan = next(
        plan for plan in plans if re.search("Join .*request_id.*LeftAnti", plan)
    )
    for table in ("api_pages", "bank_requests"):
        assert re.search(
            rf"FileScan .*{table}.*GreaterThanOrEqual\(run_started_at,2026-06-01",
            anti_join_plan,
        )
    assert values(site.store.read("bank_account_log"), "account_id") == ["new", "old"]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        orders_plan = get_executed_plan(JOBS["sale_order_flags"](spark, sample_dir))
        legs_plan = get_executed_plan(JOBS["bank_legs_current"](spark, sample_dir))
    assert "EqualTo(model,sale_order)" in orders_plan
    assert not re.search("notes|description_json|name_json", orders_plan)
    assert "EqualTo(resource_name,transactions)" in legs_plan


@pytest.mark.parametrize(
    "name", ["bank_legs_current", "licence_months", "deal_line_items"]
)
def test_filters_do_not_reparse_json(spark, sample_dir, name):
    assert not re.search(
        r"Filter .*from_json", get_executed_plan(JOBS[name](spark, sample_dir))
    )
