"""Entry points for the streaming jobs. Keyword options are passed to ``Warehouse``.

Each job processes the files that have landed since its last run, ``files_per_batch`` at a time, and returns
its target table. Checkpoints are kept in the store, so a run with the same ``store_dir`` resumes from them.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import json
from tallyhouse.sources.landing import stream_landed
from tallyhouse.streaming import crm_mirror, totals
from tallyhouse.streaming.sinks import upsert_aggregates
from tallyhouse.supply.stock import done_legs
from tallyhouse.warehouse import Warehouse


def stream_crm_mirror(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, **options
) -> DataFrame:
    """Maintain the latest version of every CRM object as pages land."""
    wh = Warehouse(spark, data_dir, **options)
    return crm_mirror.ingest_page_stream(
        wh, stream_landed(spark, data_dir, "api_pages", files_per_batch)
    ).select(
        "object_type",
        "object_id",
        "updated_at",
        "archived",
        json.extract_text("properties_json", "amount").alias("amount_text"),
        "request_id",
        "deleted_at",
    )


def stream_bank_legs(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, **options
) -> DataFrame:
    """Maintain the latest state of every bank transaction leg as overlapping pages land."""
    wh = Warehouse(spark, data_dir, **options)
    legs = totals.aggregate_latest_legs(
        stream_landed(spark, data_dir, "api_pages", files_per_batch)
    )
    return upsert_aggregates(legs, wh.store, "bank_stream_legs", ["leg_key"])


def stream_stock_balances(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, **options
) -> DataFrame:
    """Maintain running stock balances as completed stock moves land."""
    moves = stream_landed(spark, data_dir, "erp_stock", files_per_batch)
    wh = Warehouse(spark, data_dir, sources={"erp_stock": moves}, **options)
    balances = totals.aggregate_stock_balances(done_legs(wh))
    return upsert_aggregates(
        balances, wh.store, "stock_stream_balances", ["product_id", "location_id"]
    )


def stream_request_health(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, **options
) -> DataFrame:
    """Maintain hourly request volume, failure and throttling metrics per API resource."""
    wh = Warehouse(spark, data_dir, **options)
    health = totals.aggregate_request_health(
        stream_landed(spark, data_dir, "api_pages", files_per_batch)
    )
    return upsert_aggregates(
        health,
        wh.store,
        "request_stream_health",
        ["source_system", "resource_name", "hour_start"],
    )
