"""Stateful streaming aggregations.

None of them sets a watermark: stock moves can be posted months late and pages can be redelivered at any time,
and each must be counted exactly once. State therefore grows with the number of keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, date_trunc, expr, struct, upper

from tallyhouse.ingest.bank import TRANSACTIONS
from tallyhouse.sources.pages import deduplicate_pages, records
from tallyhouse.spend.bank import normalize_code, leg_version_order


def aggregate_latest_legs(page_stream: DataFrame) -> DataFrame:
    """Return the latest version and occurrence count of each bank leg across all valid pages."""
    version = struct(*leg_version_order(), "updated_at", "state", "currency", "amount")
    return (
        TRANSACTIONS.log_rows(records(TRANSACTIONS.own(page_stream)))
        .groupBy("leg_key")
        .agg(F.max(version).alias("newest"), count("*").alias("times_seen"))
        .select(
            "leg_key",
            coalesce("newest.updated_at", "newest.created_at").alias("version_at"),
            upper("newest.state").alias("state"),
            normalize_code("newest.currency").alias("currency"),
            "newest.amount",
            "newest.request_id",
            "times_seen",
        )
    )


def aggregate_stock_balances(legs: DataFrame) -> DataFrame:
    """Compute the stock balance per product and location."""
    return (
        legs.dropna(subset=["product_id", "location_id"])
        .groupBy("product_id", "location_id")
        .agg(
            F.sum("signed_qty").alias("balance"),
            count("*").alias("leg_count"),
            F.max("moved_at").alias("last_moved_at"),
        )
    )


def aggregate_request_health(page_stream: DataFrame) -> DataFrame:
    """Compute request, failure, throttling and retry counts and maximum latency per resource and clock hour."""
    return (
        deduplicate_pages(
            page_stream.drop("body", "params_json", "source_file", "landed_at")
        )
        .groupBy(
            "source_system",
            "resource_name",
            date_trunc("hour", "requested_at").alias("hour_start"),
        )
        .agg(
            expr("count(*) AS requests"),
            expr(
                "count_if(status_code >= 400 OR error_message IS NOT NULL) AS failures"
            ),
            expr("count_if(status_code = 429) AS throttled"),
            expr("sum(coalesce(retry_count, 0)) AS retries"),
            expr("max(duration_ms) AS max_duration_ms"),
        )
    )
