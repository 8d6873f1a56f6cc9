"""Entry points for the scheduled builds. Extra keyword options are passed to ``Warehouse``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.operators.sets import literal_rows, union_all
from tallyhouse.plans import tables
from tallyhouse.plans.build import build, select_tables
from tallyhouse.warehouse import Warehouse


def daily_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    select: Collection[str] = ("daily",),
    exclude: Collection[str] = (),
    full_refresh: bool = False,
    **options,
) -> DataFrame:
    """Build, validate and publish the supply chain and revenue tables, or any others by name, domain or schedule."""
    return _build_report(
        Warehouse(spark, data_dir, **options), select, exclude, full_refresh
    )


def weekly_finance_build(
    spark: SparkSession, data_dir: str, full_refresh: bool = False, **options
) -> DataFrame:
    """Build, validate and publish the finance tables, with control totals. Card spend is refreshed incrementally."""
    wh = Warehouse(spark, data_dir, **options)
    report = _build_report(wh, ["weekly"], [], full_refresh).drop("domain")
    totals = (
        wh.store.read(table.name).agg(
            lit(table.name).alias("table_name"),
            zeroifnull(F.sum("spend_chf")).cast(MONEY_TYPE).alias("total_chf"),
        )
        for table in (tables.CARD_SPEND, tables.AI_SPEND_REPORT)
    )
    return report.join(union_all(*totals), "table_name", "left")


def _build_report(
    wh: Warehouse, select: Collection[str], exclude: Collection[str], full_refresh: bool
) -> DataFrame:
    rows = [
        (
            result.table.name,
            result.table.domain,
            result.inspection.row_count,
            result.inspection.repeated_keys,
        )
        for result in build(wh, select_tables(select, exclude), full_refresh)
    ]
    return literal_rows(
        wh.spark,
        rows,
        "table_name string, domain string, row_count bigint, repeated_keys bigint",
    )
