"""Validate, parse and deduplicate landed API responses.

A *page* is one request with its response; it may have landed more than once. It is *valid* if the
status is 200 and the body is a complete JSON object or array. A *fetch* is all pages that one attempt
of a run read from one resource, and it is *successful* if they are all valid.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    expr,
    isnotnull,
    posexplode,
    when,
)

from tallyhouse.functions import json
from tallyhouse.functions.text import null_if_empty
from tallyhouse.operators.joins import drop_matching
from tallyhouse.operators.ranking import first_by_key
from tallyhouse.session import stage

RUN_KEY = ["source_system", "run_id", "attempt"]
FETCH_KEY = [*RUN_KEY, "run_mode", "run_started_at", "resource_name"]
PAGE_KEY = ["run_started_at", "request_id"]
# Sort keys for record arrival order, within one fetch and overall.
ARRIVAL_ORDER_IN_FETCH = ["page_number", "request_id", "record_position"]
ARRIVAL_ORDER = ["run_started_at", "attempt", "run_id", *ARRIVAL_ORDER_IN_FETCH]

_ENVELOPE = json.shape(results=json.LIST, accounts=json.LIST)
# The body of an HTTP 200 response. A top-level array is wrapped in the envelope that other responses use.
_BODY_AS_OBJECT = r"""CASE if(status_code = 200, left(trim(LEADING ' \t\r\n' FROM body), 1), NULL)
                          WHEN '{' THEN body
                          WHEN '[' THEN concat('{"results":', body, '}')
                      END"""

type Reader = Callable[[str, str], Column]


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page. The shuffle also rebalances a large fetch before its bodies are parsed."""
    return pages.dropDuplicates(["request_id"])


def filter_successful_pages(
    pages: DataFrame, outcomes: DataFrame | None = None
) -> DataFrame:
    """Return the pages of successful fetches. Pass the ``get_page_outcomes`` result to avoid revalidating bodies."""
    if outcomes is None:
        invalid_pages = pages.filter(
            json.outline(_BODY_AS_OBJECT, json.shape("id")).isNull()
        )
    else:
        invalid_pages = outcomes.filter("rows_returned IS NULL")
    return drop_matching(
        pages, stage(invalid_pages.selectExpr(*FETCH_KEY).distinct()), FETCH_KEY
    )


def get_page_outcomes(pages: DataFrame) -> DataFrame:
    """Return one row per page without its body. ``rows_returned`` is the record count, or null for invalid pages."""
    outcomes = _with_envelope(pages, json.outline).withColumn(
        "rows_returned", array_size(_extract_record_list(json.outline))
    )
    return deduplicate_pages(outcomes.drop("body", "envelope", "landed_at"))


def with_record_list(pages: DataFrame) -> DataFrame:
    """Replace each page's body with ``records``, an array of JSON values, or null for invalid pages."""
    parsed = _with_envelope(pages, json.parse)
    return parsed.withColumn("records", _extract_record_list(json.parse)).drop(
        "body", "envelope", "landed_at"
    )


def records(pages: DataFrame) -> DataFrame:
    """Return one row per record in the valid pages, with its fetch key, position and JSON value as ``record``."""
    return _explode_records(deduplicate_pages(pages))


def extract_deduplicated_records(pages: DataFrame) -> DataFrame:
    """Return ``records`` deduplicated across overlapping pages, keeping the first record per fetch and id.

    All records without an id are kept. The same shuffle deduplicates pages that landed twice.
    """
    records_with_id = _explode_records(pages).withColumn(
        "record_id", extract_record_id("record")
    )
    fallback_key = expr(
        "if(record_id IS NULL, concat(request_id, ':', record_position), NULL)"
    )
    return first_by_key(
        records_with_id, ["record_id", fallback_key, *FETCH_KEY], ARRIVAL_ORDER_IN_FETCH
    ).drop("record_id")


def extract_record_id(record: str) -> Column:
    """Return a record's top-level id, or null if it is missing or empty."""
    return null_if_empty(json.text(json.get_member(record, "id")))


def _explode_records(pages: DataFrame) -> DataFrame:
    exploded = posexplode(_extract_record_list(json.parse)).alias(
        "record_position", "record"
    )
    return _with_envelope(pages, json.parse).select(
        *FETCH_KEY, "page_number", "request_id", "source_file", exploded
    )


def _with_envelope(pages: DataFrame, reader: Reader) -> DataFrame:
    return pages.withColumn("envelope", reader(_BODY_AS_OBJECT, _ENVELOPE))


def _extract_record_list(reader: Reader) -> Column:
    """Return the envelope's record list, falling back to the whole body as a single record."""
    record_list = coalesce(
        "envelope.results", "envelope.accounts", array(reader("body", "string"))
    )
    return when(isnotnull("envelope"), record_list)
