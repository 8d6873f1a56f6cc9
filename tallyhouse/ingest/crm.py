"""The CRM mirror: objects and the typed edges between them, updated from incremental API pages.

Absence from an incremental batch does not imply deletion. An object is soft-deleted only when the CRM
reports it as archived, or when ``crm_reconcile`` finds it missing from a full inventory.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, isnull, lit, split, when

from tallyhouse.functions import json
from tallyhouse.functions.rules import is_true
from tallyhouse.functions.text import null_if_empty
from tallyhouse.ingest.control import LoadBook
from tallyhouse.ingest.raw_archive import archive_root
from tallyhouse.operators.joins import drop_matching, lookup
from tallyhouse.operators.merge import merge_increment, with_missing_since
from tallyhouse.operators.ranking import latest_by_key
from tallyhouse.operators.reshape import with_column_no_pushdown
from tallyhouse.session import run_concurrently, stage
from tallyhouse.sources.archive import write_raw_archive
from tallyhouse.sources.pages import (
    ARRIVAL_ORDER,
    ARRIVAL_ORDER_IN_FETCH,
    PAGE_KEY,
    records,
    filter_successful_pages,
)
from tallyhouse.warehouse import Warehouse

OBJECTS = "crm_objects"
EXTRACT_LOG = "crm_extract_log"
REJECTED_RECORDS = "crm_rejected_records"
EDGES = "crm_edges"
EDGE_LOG = "crm_edge_log"
REJECTED_EDGES = "crm_rejected_edges"

OBJECT_KEY = ["object_type", "object_id"]
EDGE_KEY = ["from_type", "from_id", "to_type", "to_id", "category", "type_id"]
# The mirror tables are partitioned by type, so a load rewrites only the partitions with incoming changes.
PARTITIONS = {OBJECTS: "object_type", EDGES: "concat_ws('__', from_type, to_type)"}

# A resource named FROM__TO lists the associations between two object types.
IS_ASSOCIATION = "contains(resource_name, '__')"
IS_OBJECT = "NOT contains(resource_name, '__')"
HAS_ENDPOINTS = "from_id IS NOT NULL AND to_id IS NOT NULL"

_EDGE_ARRIVAL_ORDER = [*ARRIVAL_ORDER, "link_position", "kind_position"]
_ID_FIELDS = ("id", "objectTypeId", "name", "label")
_OBJECT = json.shape(
    *_ID_FIELDS,
    "createdAt",
    "updatedAt",
    "archivedAt",
    "properties",
    archived="boolean",
)
_ASSOCIATION = json.shape(**{"from": json.shape("id"), "to": json.LIST})
_LINK = json.shape("toObjectId", associationTypes=json.LIST)
_ASSOCIATION_TYPE = json.shape("category", "typeId", "label")


def objects(wh: Warehouse) -> DataFrame:
    """Read the stored object mirror, falling back to the landed table before the first load."""
    stored = wh.stored(OBJECTS)
    return (
        wh.source("crm_mirror").drop("edges")
        if stored is None
        else stored.drop("outcome")
    )


def edges(wh: Warehouse) -> DataFrame:
    """Read the edge table, one row per key. For duplicates in a landed object's edge list, keep the last."""
    stored = wh.stored(EDGES)
    if stored is not None:
        return stored.drop("outcome")
    return latest_by_key(_read_landed_edges(wh), EDGE_KEY, ["position"]).drop(
        "position"
    )


def get_active_links(wh: Warehouse, from_type: str, to_type: str) -> DataFrame:
    """Return the distinct ``(from_id, to_id)`` pairs with at least one active edge of any association type."""
    stored = wh.stored(EDGES)
    edges_df = _read_landed_edges(wh) if stored is None else stored
    matches_types = (col("from_type") == from_type) & (col("to_type") == to_type)
    return (
        edges_df.filter(matches_types & isnull("deleted_at"))
        .selectExpr("from_id", "to_id")
        .distinct()
    )


def read_extract_log(wh: Warehouse) -> DataFrame:
    """Read the stored extract log, or derive it from the landed pages if it doesn't exist yet."""
    return wh.stored(EXTRACT_LOG) or read_landed_records(wh).filter(
        "object_id IS NOT NULL"
    )


def read_landed_records(wh: Warehouse) -> DataFrame:
    """Return the flattened object and metadata records from all successful incremental fetches."""
    return flatten_objects(
        records(
            filter_successful_pages(
                filter_incremental_pages(wh.source("api_pages")).filter(IS_OBJECT)
            )
        )
    )


def filter_incremental_pages(
    api_pages: DataFrame, resources: Sequence[str] = ()
) -> DataFrame:
    """Filter to incremental CRM pages, optionally restricted to ``resources``."""
    pages = api_pages.filter("source_system = 'crm' AND run_mode = 'incremental'")
    return pages.filter(col("resource_name").isin(*resources)) if resources else pages


def load(wh: Warehouse, resources: Sequence[str] = ()) -> None:
    """Archive, log and merge the pending pages for ``resources`` (all resources by default).

    Every step is idempotent and the control tables are updated last, so an interrupted load can be rerun safely.
    """
    load_control = LoadBook(
        wh, "crm", filter_incremental_pages(wh.source("api_pages"), resources)
    )
    pages = load_control.pending()
    if pages is None:
        return
    audit = load_control.audit(pages)
    raw_df = stage(records(filter_successful_pages(pages, audit)))
    run_concurrently(
        wh.spark,
        lambda: write_raw_archive(raw_df, archive_root(wh)),
        lambda: load_objects(wh, raw_df),
        lambda: load_edges(wh, raw_df),
    )
    load_control.close(audit)


def load_objects(wh: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Log and merge the object records in ``raw_df``, and return the updated mirror."""
    objects_df = stage(flatten_objects(raw_df))
    return run_concurrently(
        wh.spark,
        lambda: merge_objects(wh, objects_df),
        lambda: log_objects(wh, objects_df),
    )[0]


def load_edges(wh: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Merge and then log the edges from the association records in ``raw_df``, and return the edge table."""
    edges_df = stage(flatten_edges(raw_df))
    merged, _ = run_concurrently(
        wh.spark,
        lambda: merge_edges(wh, edges_df),
        lambda: wh.store.append_log(
            REJECTED_EDGES, edges_df.filter(f"NOT ({HAS_ENDPOINTS})"), PAGE_KEY
        ),
    )
    wh.store.append_log(EDGE_LOG, edges_df.filter(HAS_ENDPOINTS), PAGE_KEY)
    return merged


def load_associations(wh: Warehouse) -> DataFrame:
    """Load only association pages. Skip those in the edge log, since replaying them would restore deleted edges."""
    pages = filter_successful_pages(
        filter_incremental_pages(wh.source("api_pages")).filter(IS_ASSOCIATION)
    )
    if edge_log := wh.stored(EDGE_LOG):
        pages = drop_matching(pages, edge_log, PAGE_KEY)
    return load_edges(wh, records(pages))


def merge_pending(wh: Warehouse) -> None:
    """Run only the merge steps of ``load``. The pages stay pending, so the next load still archives and logs them."""
    pending = LoadBook(
        wh, "crm", filter_incremental_pages(wh.source("api_pages"))
    ).pending()
    if pending is None:
        return
    pages = filter_successful_pages(pending)
    run_concurrently(
        wh.spark,
        lambda: merge_objects(
            wh,
            stage(flatten_objects(records(pages.filter(IS_OBJECT))).drop("raw_json")),
        ),
        lambda: merge_edges(
            wh, stage(flatten_edges(records(pages.filter(IS_ASSOCIATION))))
        ),
    )


def log_objects(wh: Warehouse, objects_df: DataFrame) -> DataFrame:
    """Append flattened records to the extract log, quarantine those without an id, and return the log."""
    return run_concurrently(
        wh.spark,
        lambda: wh.store.append_log(
            EXTRACT_LOG, objects_df.filter("object_id IS NOT NULL"), PAGE_KEY
        ),
        lambda: wh.store.append_log(
            REJECTED_RECORDS, objects_df.filter("object_id IS NULL"), PAGE_KEY
        ),
    )[0]


def merge_objects(wh: Warehouse, objects_df: DataFrame) -> DataFrame:
    """Upsert flattened records into the stored mirror, as if each fetch were applied in order.

    The most recent fetch containing an object takes precedence, even if its record is older than the
    stored one. Within that fetch, the latest ``updated_at`` wins.
    """
    changes = objects_df.filter("object_id IS NOT NULL").withColumns(
        {
            "first_seen_at": col("run_started_at"),
            "last_seen_at": col("run_started_at"),
            "deleted_at": archive_deletion_time(),
            "deletion_source": when(col("archived"), "crm_archived"),
        }
    )
    order = [
        "run_started_at",
        "attempt",
        "run_id",
        "updated_at",
        *ARRIVAL_ORDER_IN_FETCH,
    ]
    return _merge_into_mirror(wh, OBJECTS, objects, changes, OBJECT_KEY, order)


def merge_edges(wh: Warehouse, edges_df: DataFrame) -> DataFrame:
    """Upsert flattened edges into the stored edge table, restoring soft-deleted edges that reappear."""
    changes = edges_df.filter(HAS_ENDPOINTS).selectExpr(
        "*", "run_started_at AS first_seen_at", "run_started_at AS last_seen_at"
    )
    return _merge_into_mirror(wh, EDGES, edges, changes, EDGE_KEY, _EDGE_ARRIVAL_ORDER)


def archive_deletion_time() -> Column:
    """Return an archived record's deletion timestamp: ``archived_at``, falling back to ``run_started_at``."""
    return when(col("archived"), coalesce("archived_at", "run_started_at"))


def flatten_objects(raw_df: DataFrame) -> DataFrame:
    """Flatten object and metadata records into typed columns. ``object_id`` is null if a record has no identifier.

    Missing creation and update timestamps fall back to the record's properties.
    """
    is_created_missing = null_if_empty(json.text("object.createdAt")).isNull()
    created = when(is_created_missing, _get_property("createdate")).otherwise(
        col("object.createdAt")
    )
    modified = when(isnull("updated_at"), _get_property("lastmodifieddate"))
    return (
        with_column_no_pushdown(
            raw_df.filter(IS_OBJECT), "object", json.unpack("record", _OBJECT)
        )
        .withColumn(
            "properties",
            expr("if(startswith(object.properties, '{'), object.properties, NULL)"),
        )
        .withColumn("updated_at", json.instant("object.updatedAt"))
        .withColumns({"created": created, "modified": modified})
        .select(
            *ARRIVAL_ORDER,
            col("resource_name").alias("object_type"),
            coalesce(
                *(null_if_empty(json.text(f"object.{name}")) for name in _ID_FIELDS)
            ).alias("object_id"),
            json.instant("created").alias("created_at"),
            coalesce("updated_at", json.instant("modified")).alias("updated_at"),
            is_true(col("object.archived")).alias("archived"),
            json.instant("object.archivedAt").alias("archived_at"),
            when(isnull("properties"), "{}")
            .otherwise(json.serialize("properties"))
            .alias("properties_json"),
            expr(
                "coalesce(array_size(array_distinct(json_object_keys(properties))), 0) AS property_count"
            ),
            json.serialize("record").alias("raw_json"),
            "source_file",
        )
    )


def flatten_edges(raw_df: DataFrame) -> DataFrame:
    """Explode to one row per target and association type. A target without types yields one edge of type 'unknown'."""
    df = with_column_no_pushdown(
        raw_df.filter(IS_ASSOCIATION), "listing", json.unpack("record", _ASSOCIATION)
    )
    df = df.withColumns(association_type_columns()).selectExpr(
        "*", "posexplode(listing.to) AS (link_position, link)"
    )
    df = with_column_no_pushdown(df, "link", json.unpack("link", _LINK))
    return (
        df.selectExpr(
            "*", "posexplode_outer(link.associationTypes) AS (kind_position, kind)"
        )
        .withColumn("kind", json.unpack("kind", _ASSOCIATION_TYPE))
        .select(
            *_EDGE_ARRIVAL_ORDER,
            "from_type",
            null_if_empty(json.text("listing.from.id")).alias("from_id"),
            "to_type",
            null_if_empty(json.text("link.toObjectId")).alias("to_id"),
            json.text("kind.category").alias("category"),
            coalesce(json.text("kind.typeId"), lit("unknown")).alias("type_id"),
            json.text("kind.label").alias("edge_label"),
            "source_file",
        )
    )


def association_type_columns() -> dict[str, Column]:
    """Derive ``from_type`` and ``to_type`` from an association's resource name."""
    types = split("resource_name", "__", 2)
    return {"from_type": get(types, 0), "to_type": get(types, 1)}


def _merge_into_mirror(
    wh: Warehouse,
    table: str,
    read_initial: Callable[[Warehouse], DataFrame],
    changes: DataFrame,
    key: list,
    order: list,
) -> DataFrame:
    """Merge ``changes`` into the affected partitions of a mirror table.

    A fetch that predates the inventory that marked a row missing can't restore it, even if late or replayed.
    """

    def apply_changes(stored: DataFrame | None) -> DataFrame:
        if stored is None:
            return merge_increment(
                with_missing_since(read_initial(wh)),
                changes,
                key,
                order,
                ["first_seen_at"],
            )
        stored = with_missing_since(stored.drop("outcome"))
        missing = stored.filter("missing_since IS NOT NULL").select(
            *key, "missing_since"
        )
        updates = lookup(changes, missing, key, nulls_equal=True).filter(
            "(run_started_at <= missing_since) IS NOT TRUE"
        )
        return merge_increment(
            stored,
            stage(updates.drop("missing_since", "raw_json")),
            key,
            order,
            ["first_seen_at"],
        )

    return wh.store.rewrite(table, PARTITIONS[table], changes, apply_changes)


def _read_landed_edges(wh: Warehouse) -> DataFrame:
    exploded = wh.source("crm_mirror").selectExpr(
        "object_type", "object_id", "posexplode(edges) AS (position, edge)"
    )
    return exploded.selectExpr(
        "object_type AS from_type", "object_id AS from_id", "edge.*", "position"
    )


def _get_property(name: str) -> Column:
    return expr(json.get_member("properties", name))
