"""Detect hard deletes, which incremental loads miss, by reconciling the mirror against a full inventory."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions import json
from tallyhouse.ingest import crm
from tallyhouse.operators.joins import keep_matching
from tallyhouse.operators.merge import reconcile_inventory
from tallyhouse.operators.reshape import with_column_no_pushdown
from tallyhouse.session import stage
from tallyhouse.sources.pages import get_page_outcomes, records
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)


def reconcile_objects(wh: Warehouse) -> DataFrame:
    """Tombstone stored objects missing from their type's inventory and return the mirror with per-row outcomes."""
    inventories, inventory_records = _get_complete_inventories(wh, crm.IS_OBJECT)
    object_id = json.text(json.get_member("record", "id"))
    reconciled = reconcile_inventory(
        crm.objects(wh),
        with_column_no_pushdown(
            inventory_records.withColumnRenamed("resource_name", "object_type"),
            "object_id",
            object_id,
        ),
        inventories.withColumnRenamed("resource_name", "object_type"),
        crm.OBJECT_KEY,
        scope=["object_type"],
    )
    deletion_source = expr(
        "if(outcome = 'missing', 'reconciliation_missing', deletion_source)"
    )
    with_deletion_source = reconciled.withColumn("deletion_source", deletion_source)
    mirror = wh.store.replace(
        crm.OBJECTS, with_deletion_source, partition=crm.PARTITIONS[crm.OBJECTS]
    )
    uncertain_counts = (
        mirror.filter("outcome = 'uncertain'").groupBy("object_type").count()
    )
    for object_type, count in uncertain_counts.toLocalIterator():
        log.warning(
            "No complete inventory of %s: %d live objects were left alone",
            object_type,
            count,
        )
    return mirror


def reconcile_edges(wh: Warehouse) -> DataFrame:
    """Tombstone stored edges missing from their type pair's inventory and return all edges with per-row outcomes."""
    inventories, inventory_records = _get_complete_inventories(wh, crm.IS_ASSOCIATION)
    reconciled = reconcile_inventory(
        crm.edges(wh),
        crm.flatten_edges(inventory_records).filter(crm.HAS_ENDPOINTS),
        inventories.withColumns(crm.association_type_columns()).drop("resource_name"),
        crm.EDGE_KEY,
        scope=["from_type", "to_type"],
    )
    return wh.store.replace(crm.EDGES, reconciled, partition=crm.PARTITIONS[crm.EDGES])


def _get_complete_inventories(
    wh: Warehouse, resource_filter: str
) -> tuple[DataFrame, DataFrame]:
    """Return the resources whose latest inventory has no failed pages, and the records of those inventories.

    Never falls back to an older inventory, because it would miss everything created since.
    """
    pages = wh.source("api_pages").filter(
        f"source_system = 'crm' AND run_mode = 'reconciliation' AND {resource_filter}"
    )
    inventories = stage(
        get_page_outcomes(pages)
        .groupBy("resource_name")
        .agg(
            expr(
                "max(struct(run_started_at, rows_returned IS NULL AS is_broken)) AS newest"
            )
        )
        .filter("NOT newest.is_broken")
        .selectExpr("resource_name", "newest.run_started_at AS inventory_at")
    )
    inventory_pages = pages.withColumn("inventory_at", col("run_started_at"))
    return inventories, records(
        keep_matching(inventory_pages, inventories, ["resource_name", "inventory_at"])
    )
