"""The clean CRM layer: non-deleted objects with their JSON properties parsed into typed columns.

A missing or malformed property becomes null; the row is never dropped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    struct,
    substring,
)

from tallyhouse.functions.rules import first_match
from tallyhouse.functions.text import as_date, as_number, null_if_empty
from tallyhouse.ingest.crm import get_active_links, objects
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.reshape import with_column_no_pushdown, with_json_members
from tallyhouse.warehouse import Warehouse, model


@model
def contacts(wh: Warehouse) -> DataFrame:
    properties = {
        "email": "email",
        "first_name": "firstname",
        "last_name": "lastname",
        "company_name": "company",
        "job_title": "jobtitle",
        "lifecycle_stage": "lifecyclestage",
        "owner_id": "owner_id",
    }
    return with_json_members(
        _get_live_objects(wh, "contacts"), "properties_json", properties
    ).selectExpr("object_id AS contact_id", *properties, "updated_at")


@model
def deals(wh: Warehouse) -> DataFrame:
    columns = {
        "deal_name": col("dealname"),
        "stage_id": col("dealstage"),
        "currency": null_if_empty("currency"),
        "close_date": as_date(substring("closedate", 1, 10)),
        "cloud_start_date": as_date("cloud_start_date"),
        "amount": as_number("amount"),
    }
    properties = [
        "dealname",
        "dealstage",
        "currency",
        "closedate",
        "cloud_start_date",
        "amount",
    ]
    return _extract_typed_properties(wh, "deals", "deal_id", properties, columns)


@model
def line_items(wh: Warehouse) -> DataFrame:
    columns = {"sku": col("sku"), "currency": null_if_empty("currency")}
    columns |= {
        name: as_number(name) for name in ("quantity", "price", "amount", "discount")
    }
    return _extract_typed_properties(
        wh, "line_items", "line_item_id", list(columns), columns
    )


@model
def licences(wh: Warehouse) -> DataFrame:
    """Return typed licences. Any non-null ``exclude_from_arr`` sets ``is_excluded``, as the CRM only sets or clears it."""
    type_renames = (
        (col("type") == old, new) for old, new in wh.settings.renamed_types.items()
    )
    columns = {
        "licence_type": first_match(type_renames, default=col("type")),
        "start_date": as_date("start_date"),
        "end_date": coalesce(as_date("expiration_date"), as_date("fallback_end_date")),
        "currency": null_if_empty("currency"),
        "amount": as_number("amount"),
        "is_excluded": isnotnull("exclude_from_arr"),
    }
    dates = ["start_date", "expiration_date", "fallback_end_date"]
    return _extract_typed_properties(
        wh,
        "licences",
        "licence_id",
        ["type", *dates, "currency", "amount", "exclude_from_arr"],
        columns,
    )


@model
def commissions(wh: Warehouse) -> DataFrame:
    labels = ["year", "quarter", "item_type", "status"]
    columns = {name: col(name) for name in labels}
    columns |= {
        "sku_revenue": as_number("sku_revenue"),
        "is_split_deal": expr("split_deal <=> 'true'"),
    }
    return _extract_typed_properties(
        wh,
        "commissions",
        "commission_id",
        [*labels, "sku_revenue", "split_deal"],
        columns,
    )


@model
def deal_line_items(wh: Warehouse) -> DataFrame:
    """Return one row per deal and line item, ignoring duplicate edges. Currency falls back to the deal's currency."""
    links = get_active_links(wh, "deals", "line_items").toDF("deal_id", "line_item_id")
    deal_terms = deals(wh).selectExpr(
        "deal_id", "stage_id", "cloud_start_date", "currency AS deal_currency"
    )
    return lookup(
        lookup(links, deal_terms, "deal_id", "inner"),
        line_items(wh),
        "line_item_id",
        "inner",
    ).selectExpr(
        "deal_id",
        "line_item_id",
        "stage_id",
        "sku",
        "coalesce(currency, deal_currency) AS currency",
        "quantity",
        "price",
        "amount",
        "discount",
        "cloud_start_date",
    )


def _get_live_objects(wh: Warehouse, object_type: str) -> DataFrame:
    return objects(wh).filter(
        (col("object_type") == object_type) & isnull("deleted_at")
    )


def _extract_typed_properties(
    wh: Warehouse,
    object_type: str,
    key: str,
    properties: Sequence[str],
    columns: Mapping[str, Column],
) -> DataFrame:
    """Extract ``properties`` as strings and derive the typed ``columns`` from them."""
    extracted = with_json_members(
        _get_live_objects(wh, object_type),
        "properties_json",
        {name: name for name in properties},
    )
    typed_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return with_column_no_pushdown(extracted, "typed", typed_struct).selectExpr(
        f"object_id AS {key}", "typed.*"
    )
