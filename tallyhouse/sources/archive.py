"""The raw archive: every fetched record stored as one JSON line, partitioned by resource and attempt."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, to_date

from tallyhouse.functions import json
from tallyhouse.operators.sets import literal_rows
from tallyhouse.sources.folder import Folder

PARTITION_COLUMNS = ["source_system", "resource_name", "run_date", "run_id", "attempt"]
_SCHEMA = "raw_json string, source_system string, resource_name string, run_date date, run_id string, attempt int"


def write_raw_archive(records: DataFrame, root: str) -> None:
    """Archive entire fetches as compact JSON with sorted keys. ``records`` is read twice, so it should be staged.

    Only lines missing from an attempt's partition are appended, preserving duplicate counts. This adds
    late-arriving pages and completes interrupted writes without ever modifying an existing file.
    """
    with_run_date = records.withColumn("run_date", to_date("run_started_at"))
    normalized = with_run_date.withColumn("record", json.with_sorted_keys("record"))
    lines = normalized.select(
        json.serialize("record").alias("raw_json"), *PARTITION_COLUMNS
    )
    run_dates = with_run_date.select(collect_set("run_date")).first()[0]
    if archived := _read_date_partitions(records.sparkSession, root, run_dates):
        lines = lines.exceptAll(archived)
    lines.hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(
        *PARTITION_COLUMNS
    ).mode("append").text(root)


def read_raw_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read the archived lines as ``raw_json``, with their partition columns."""
    return _read_date_partitions(spark, root, ["*"]) or literal_rows(spark, [], _SCHEMA)


def _read_date_partitions(
    spark: SparkSession, root: str, run_dates: Collection[date | str]
) -> DataFrame | None:
    """Read the lines for ``run_dates``, listing only those partitions. Return None if none exist."""
    pattern = (
        f"source_system=*/resource_name=*/run_date={{{','.join(map(str, run_dates))}}}"
    )
    if not run_dates or not Folder(spark, root).last_name(pattern):
        return None
    lines = (
        spark.read.schema(_SCHEMA).option("basePath", root).text(f"{root}/{pattern}")
    )
    # Spark reads empty-string partition values back as null.
    return lines.fillna("", ["source_system", "resource_name", "run_id"])
