"""Maintain a CRM mirror from a stream of API pages.

Pages may arrive out of order, so unlike the batch load, the stream never overwrites a record with an older one.
The query is stateless: the log tracks which pages it has ingested, and upserts are idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.ingest import crm
from tallyhouse.operators.ranking import latest_by_key
from tallyhouse.operators.schema import conform_to_schema
from tallyhouse.session import run_concurrently
from tallyhouse.sources.pages import ARRIVAL_ORDER, PAGE_KEY, records
from tallyhouse.streaming.sinks import process_available_batches
from tallyhouse.warehouse import Warehouse

MIRROR_TABLE = "crm_stream_objects"
EXTRACT_LOG_TABLE = "crm_stream_extract_log"
REJECTED_RECORDS_TABLE = "crm_stream_rejected_records"

_VERSION_ORDER = ["updated_at", *ARRIVAL_ORDER]


def ingest_page_stream(wh: Warehouse, page_stream: DataFrame) -> DataFrame:
    """Log and upsert the object records from every valid page in ``page_stream``, then return the mirror table."""
    store = wh.store
    pages = crm.filter_incremental_pages(page_stream).filter(crm.IS_OBJECT)
    upsert = partial(
        store.append, MIRROR_TABLE, key=crm.OBJECT_KEY, order=_VERSION_ORDER
    )
    if not store.exists(MIRROR_TABLE):
        # Rows seeded from the batch mirror have no arrival metadata, so streamed records win ties on updated_at.
        upsert(
            conform_to_schema(
                crm.objects(wh), _versions(crm.flatten_objects(records(pages))).schema
            )
        )

    def handle_batch(batch_df: DataFrame, _: int) -> None:
        extracted = crm.flatten_objects(records(batch_df)).persist()
        valid_records = extracted.filter("object_id IS NOT NULL")
        try:
            run_concurrently(
                batch_df.sparkSession,
                lambda: store.append_log(EXTRACT_LOG_TABLE, valid_records, PAGE_KEY),
                lambda: store.append_log(
                    REJECTED_RECORDS_TABLE,
                    extracted.filter("object_id IS NULL"),
                    PAGE_KEY,
                ),
                lambda: upsert(
                    latest_by_key(
                        _versions(valid_records), crm.OBJECT_KEY, _VERSION_ORDER
                    )
                ),
            )
        finally:
            extracted.unpersist()

    process_available_batches(pages, store, MIRROR_TABLE, handle_batch)
    return store.read(MIRROR_TABLE)


def _versions(extracted: DataFrame) -> DataFrame:
    return extracted.withColumn("deleted_at", crm.archive_deletion_time()).selectExpr(
        *crm.OBJECT_KEY,
        *_VERSION_ORDER,
        "created_at",
        "archived",
        "properties_json",
        "deleted_at"
    )
