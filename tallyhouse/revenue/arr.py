"""Annual recurring revenue: twelve times the revenue recognized in a month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, lit

from tallyhouse.functions.numbers import round_half_up
from tallyhouse.functions.rules import first_match
from tallyhouse.ingest.sheets import read_sheet_entries
from tallyhouse.operators.joins import reconcile
from tallyhouse.revenue.recognition import recognized_licences, recognized_subscriptions
from tallyhouse.sources.sheets import ARR_BASELINE
from tallyhouse.warehouse import Warehouse, model

CLOUD = "Cloud"
ARR_KEY = ["month_date", "licence_type"]
TOLERANCE_USD = 1


@model
def monthly_revenue(wh: Warehouse) -> DataFrame:
    """Return recognized revenue, rounded to cents, and the item count per month and licence type."""
    totals = [
        round_half_up(F.sum(name), 2).alias(name)
        for name in ("even_usd", "prorated_usd")
    ]
    # A licence has one row per month. Only line items, which two deals can share, need a distinct count.
    licences = (
        recognized_licences(wh)
        .groupBy(*ARR_KEY)
        .agg(*totals, count("*").alias("item_count"))
    )
    subscriptions = (
        recognized_subscriptions(wh)
        .withColumn("licence_type", lit(CLOUD))
        .groupBy(*ARR_KEY)
        .agg(*totals, count_distinct("line_item_id").alias("item_count"))
    )
    return licences.unionByName(subscriptions)


@model
def arr_by_month(wh: Warehouse) -> DataFrame:
    """Return ARR per month and licence type, reconciled against the spreadsheet baseline.

    ``drift_usd`` is the variance caused by different data under the same method.
    ``method_delta_usd`` is the variance between the two methods on the same data.
    """
    baseline = read_sheet_entries(wh, ARR_BASELINE).withColumnRenamed(
        "monthly_usd", "baseline_usd"
    )
    reason = first_match(
        [
            ("baseline_usd IS NULL AND even_usd != 0", "not_in_baseline"),
            (F.abs("drift_usd") <= TOLERANCE_USD, "match"),
        ],
        default="drift",
    )
    return (
        reconcile(monthly_revenue(wh), baseline, ARR_KEY, ("even_usd", "baseline_usd"))
        .withColumn("drift_usd", round_half_up("difference", 2))
        .withColumn("reason", reason)
        .selectExpr(
            *ARR_KEY,
            "even_usd",
            "prorated_usd",
            "baseline_usd",
            "12 * even_usd AS arr_even_usd",
            "12 * prorated_usd AS arr_prorated_usd",
            "12 * baseline_usd AS arr_baseline_usd",
            "drift_usd",
            "round(coalesce(prorated_usd, 0) - coalesce(even_usd, 0), 2) AS method_delta_usd",
            "item_count",
            "reason",
        )
    )


@model
def arr_movements(wh: Warehouse) -> DataFrame:
    """Break down month-over-month ARR movements under the even method.

    A month's ARR is carried-over ARR plus new ARR. ``expiring_usd`` is the portion in its final month
    and therefore due for renewal; the rest carries over to the next month.
    """
    columns = [
        *ARR_KEY,
        "12 * coalesce(even_usd, 0) AS arr",
        "month_date = trunc(start_date, 'month') AS is_new",
        "month_date = trunc(end_date, 'month') AS is_expiring",
    ]
    subscriptions = recognized_subscriptions(wh).withColumn("licence_type", lit(CLOUD))
    agreements = (
        recognized_licences(wh)
        .selectExpr(*columns)
        .unionByName(subscriptions.selectExpr(*columns))
    )
    return agreements.groupBy(*ARR_KEY).agg(
        round_half_up(expr("sum(if(is_new, 0, arr))"), 2).alias("carried_usd"),
        round_half_up(expr("sum(if(is_new, arr, 0))"), 2).alias("new_usd"),
        round_half_up(F.sum("arr"), 2).alias("arr_usd"),
        round_half_up(expr("sum(if(is_expiring, arr, 0))"), 2).alias("expiring_usd"),
        count_if("is_new").alias("new_items"),
        count_if("is_expiring").alias("expiring_items"),
    )


def compare_arr(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare ARR between two versions of ``monthly_revenue``. A month and type missing from one side is 0 there."""

    def select_arr(revenue: DataFrame, label: str) -> DataFrame:
        return revenue.selectExpr(
            *ARR_KEY,
            f"12 * even_usd AS arr_{label}_usd",
            f"item_count AS items_{label}",
        )

    compared = reconcile(
        select_arr(after, "after"),
        select_arr(before, "before"),
        ARR_KEY,
        ("arr_after_usd", "arr_before_usd"),
    )
    return compared.fillna(0).selectExpr(
        *ARR_KEY,
        "arr_before_usd",
        "arr_after_usd",
        "round(difference, 2) AS change_usd",
        "items_before",
        "items_after",
    )
