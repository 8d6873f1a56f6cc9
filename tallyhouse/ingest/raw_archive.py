"""Archive raw API records so that they can be inspected or reprocessed without refetching."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if, isnull

from tallyhouse.functions import json
from tallyhouse.functions.text import null_if_empty
from tallyhouse.session import run_concurrently, stage
from tallyhouse.sources.archive import (
    PARTITION_COLUMNS,
    read_raw_archive,
    write_raw_archive,
)
from tallyhouse.sources.pages import (
    extract_deduplicated_records,
    records,
    filter_successful_pages,
)
from tallyhouse.warehouse import Warehouse


def archive_root(wh: Warehouse) -> str:
    return (wh.store.root / "raw_archive").path


def archive_fetches(wh: Warehouse) -> None:
    """Archive the records of all successful fetches. Bank pages overlap, so their records are deduplicated first."""
    pages = wh.source("api_pages")
    bank_records, other_records = run_concurrently(
        wh.spark,
        lambda: extract_deduplicated_records(
            filter_successful_pages(pages.filter("source_system = 'bank'"))
        ),
        lambda: records(
            filter_successful_pages(pages.filter("source_system != 'bank'"))
        ),
    )
    write_raw_archive(stage(bank_records.unionByName(other_records)), archive_root(wh))


def summarize_archive(wh: Warehouse) -> DataFrame:
    """Read the archive and count the records, distinct ids and missing ids per partition."""
    return (
        read_raw_archive(wh.spark, archive_root(wh))
        .withColumn("record_id", null_if_empty(json.extract_text("raw_json", "id")))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("record_count"),
            count_distinct("record_id").alias("distinct_ids"),
            count_if(isnull("record_id")).alias("without_id"),
        )
    )
