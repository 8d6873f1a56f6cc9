"""CRM change history, derived from the extract log because the mirror only holds the latest state."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, trunc

from tallyhouse.functions import json
from tallyhouse.ingest import crm
from tallyhouse.operators.history import with_previous
from tallyhouse.operators.ranking import latest_by_key
from tallyhouse.operators.sets import union_all
from tallyhouse.session import stage
from tallyhouse.sources.pages import ARRIVAL_ORDER_IN_FETCH
from tallyhouse.warehouse import Warehouse, model

_FETCH_ORDER = ["run_started_at", "attempt", "run_id"]


@model
def property_changes(wh: Warehouse) -> DataFrame:
    """Return one row per property that changed between consecutive versions of an object.

    Versions follow the mirror's states: the landed record, then the record with the latest ``updated_at`` from each
    fetch, in arrival order. ``changed_at`` is ``updated_at``, falling back to the fetch's ``run_started_at``.
    """
    all_records = union_all(wh.source("crm_mirror"), crm.read_extract_log(wh))
    version_key = [*crm.OBJECT_KEY, *_FETCH_ORDER]
    latest_per_fetch = latest_by_key(
        all_records, version_key, ["updated_at", *ARRIVAL_ORDER_IN_FETCH]
    )
    changed_at = coalesce("updated_at", "run_started_at").alias("changed_at")
    versions = stage(
        latest_per_fetch.select(*version_key, changed_at, "properties_json")
    )
    month = coalesce(trunc("run_started_at", "month"), lit(date(1970, 1, 1)))
    version_pairs = with_previous(
        versions, crm.OBJECT_KEY, _FETCH_ORDER, "properties_json", month
    )
    return (
        version_pairs.filter("previous_properties_json != properties_json")
        .withColumn("old", json.parse("previous_properties_json", json.MAP))
        .withColumn("new", json.parse("properties_json", json.MAP))
        .selectExpr(
            "*", "explode(map_zip_with(old, new, (name, was, is) -> struct(was, is)))"
        )
        .select(
            *crm.OBJECT_KEY,
            "changed_at",
            json.text("key").alias("property"),
            json.text("value.was").alias("old_value"),
            json.text("value.is").alias("new_value"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
