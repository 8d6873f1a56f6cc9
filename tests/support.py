"""Helpers for building small test inputs and collecting results."""

import itertools
import json
import re
from collections import defaultdict
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import Warehouse
from tallyhouse.sources.landing import SCHEMAS
from tallyhouse.sources.sheets import SHEETS
from tallyhouse.sources.store import TableStore
from tallyhouse.supply.erp import CLEAN_TABLES

type Landed = list[tuple[str, dict]]

_id_counter = itertools.count(1)
_arrow_schemas: dict[str, pa.Schema] = {}


class Site:
    """Test environment with a data directory of initially empty landing tables and a table store."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.data_dir = str(root / "data")
        self.store_dir = str(root / "store")
        self.store = TableStore(spark, self.store_dir)
        for table in SCHEMAS:
            Path(self.data_dir, f"{table}.parquet").mkdir(parents=True)

    def land(self, *batches: Landed) -> "Site":
        """Append the rows to their landing tables, writing one new Parquet file per table."""
        records_by_table = defaultdict(list)
        for table, row in itertools.chain(*batches):
            records_by_table[table].append(row)
        for table, records in records_by_table.items():
            if table not in _arrow_schemas:
                _arrow_schemas[table] = to_arrow_schema(
                    StructType.fromDDL(SCHEMAS[table])
                )
            assert {name for row in records for name in row} <= set(
                _arrow_schemas[table].names
            )
            file_path = Path(
                self.data_dir,
                f"{table}.parquet",
                f"part-{next(_id_counter):06d}.parquet",
            )
            pq.write_table(
                pa.Table.from_pylist(records, _arrow_schemas[table]), file_path
            )
        return self

    def run(self, job, **options) -> DataFrame:
        return job(self.spark, self.data_dir, store_dir=self.store_dir, **options)

    def warehouse(self, **options) -> Warehouse:
        return Warehouse(self.spark, self.data_dir, self.store_dir, **options)


def rows(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the space-separated ``columns`` as sorted tuples, nulls first."""
    table = df.select(*columns.split()).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def evaluate(
    spark: SparkSession, expression, inputs: list, data_type: str = "string"
) -> list:
    """Evaluate an expression over column ``x`` for each input and return the results in input order."""
    input_df = spark.createDataFrame(
        pa.table({"n": range(len(inputs)), "x": inputs}), f"n long, x {data_type}"
    )
    return [
        result for _, result in rows(input_df.select("n", expression.alias("result")))
    ]


def read_documented_columns() -> dict[str, list[str]]:
    """Return each job's output columns as listed in the job catalog."""
    catalog = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    return {
        name: columns.split(", ")
        for name, columns in re.findall(r"(?m)^\| `(\w+)` \| .* \| (.*) \|$", catalog)
    }


def day(text: str) -> date:
    return date.fromisoformat(text)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def erp_row(model: str, row_id: int, **columns) -> Landed:
    table = next(table.landed_in for table in CLEAN_TABLES if table.model == model)
    return [(table, {"id": row_id, "model": model, **columns})]


def product(
    product_id: int, cost: float | None = None, variant: dict | None = None, **template
) -> Landed:
    """Build an active stock item with code ``P<id>`` and its own template and category."""
    template_id = 1000 + product_id
    template_defaults = {
        "is_active": True,
        "is_storable": True,
        "is_purchasable": True,
        "product_type": "consu",
    }
    template_defaults |= {
        "category_id": template_id,
        "name_json": json.dumps({"en_GB": f"part {product_id}"}),
    }
    variant_defaults = {
        "template_id": template_id,
        "is_active": True,
        "product_code": f"P{product_id}",
    }
    return [
        *erp_row(
            "category", template_id, title=template.pop("category", "All / Parts")
        ),
        *erp_row("template", template_id, **template_defaults | template),
        *erp_row(
            "variant",
            product_id,
            standard_price=json.dumps({"1": cost}),
            **variant_defaults | (variant or {}),
        ),
    ]


def make_bom(parent_product_id: int, components: dict[int, float], **header) -> Landed:
    """Build an active bill of materials for the template that ``product`` creates for ``parent_product_id``."""
    bom_id = next(_id_counter)
    defaults = {
        "template_id": 1000 + parent_product_id,
        "is_active": True,
        "bom_type": "normal",
        "product_qty": 1,
    }
    lines = (
        erp_row(
            "bom_line",
            next(_id_counter),
            bom_id=bom_id,
            product_id=component_id,
            product_qty=qty,
        )
        for component_id, qty in components.items()
    )
    return [*erp_row("bom", bom_id, **defaults | header), *itertools.chain(*lines)]


SHELF, BIN, OUTPOST, VENDOR, CUSTOMER, SHOP_FLOOR = range(1, 7)
LOCATIONS = [
    *erp_row("location", SHELF, kind="internal", parent_path="1/7/1/"),
    *erp_row("location", BIN, kind="internal", parent_path="1/7/1/2/"),
    *erp_row("location", OUTPOST, kind="internal", parent_path="1/70/"),
    *erp_row("location", VENDOR, kind="supplier"),
    *erp_row("location", CUSTOMER, kind="customer"),
    *erp_row("location", SHOP_FLOOR, kind="production", parent_path="1/7/6/"),
]


def make_quant(
    product_id: int, quantity: float | None, location_id: int = SHELF, **columns
) -> Landed:
    defaults = {
        "company": 1,
        "product_id": product_id,
        "quantity": quantity,
        "location_id": location_id,
    }
    return erp_row("quant", 10_000 + next(_id_counter), **defaults | columns)


def make_move(
    move_id: int,
    source: int | None,
    destination: int | None,
    quantity: float | None = 1,
    **columns,
) -> Landed:
    defaults = {
        "company": 1,
        "product_id": 1,
        "move_state": "done",
        "is_done": True,
        "done_at": at("2026-07-01"),
    }
    return erp_row(
        "move",
        move_id,
        location_id=source,
        location_dest_id=destination,
        quantity=quantity,
        **defaults | columns,
    )


def make_sheet(name: str, *lines: list, file_no: int = 1) -> Landed:
    """Build the rows of one sheet file: the header followed by ``lines``."""
    layout = next(layout for layout in SHEETS if layout.name == name)
    content = [*[list(layout.columns)] * layout.header_lines, *lines]
    return [
        (
            layout.landed_in,
            {"sheet": name, "file_no": file_no, "line_no": line_no, "cells": cells},
        )
        for line_no, cells in enumerate(content, 1)
    ]


def make_dump(dumped_at: str, *lines: str, file_no: int = 1) -> Landed:
    file_metadata = {"dumped_at": at(dumped_at), "file_no": file_no}
    return [
        ("erp_dump", {**file_metadata, "line_no": line_no, "line_text": text})
        for line_no, text in enumerate(lines, 1)
    ]


def make_crm_object(
    object_type: str, object_id: str, properties: dict | None = None, **columns
) -> Landed:
    defaults = {
        "object_type": object_type,
        "object_id": object_id,
        "properties_json": json.dumps(properties or {}),
    }
    return [("crm_mirror", defaults | columns)]


def make_edge(to_id: str, **columns) -> dict:
    return {
        "to_type": "line_items",
        "to_id": to_id,
        "category": "STANDARD",
        "type_id": "19",
    } | columns


def make_page(
    resource: str, started_at: str, body: list | dict | str | None, **columns
) -> Landed:
    """Build a successful API page for the run starting at ``started_at``. Arrival order follows creation order."""
    request = {
        "request_id": f"request-{next(_id_counter):06d}",
        "source_system": (
            "bank" if resource in ("transactions", "accounts", "expenses") else "crm"
        ),
        "run_id": f"run-{started_at}",
        "attempt": 1,
        "run_mode": "incremental",
        "run_started_at": at(started_at),
        "resource_name": resource,
        "page_number": 1,
        "requested_at": at(started_at),
        "status_code": 200,
        "body": json.dumps(body) if isinstance(body, list | dict) else body,
    }
    return [("api_pages", request | columns)]


def make_payment(
    transaction_id: str,
    created: str,
    amount: float = -10,
    currency: str = "CHF",
    **overrides,
) -> dict:
    """Build a completed card payment with one leg, keyed ``<transaction_id>:a``."""
    leg = {"leg_id": "a", "amount": amount, "currency": currency} | overrides.pop(
        "leg", {}
    )
    timestamps = {"created_at": created, "completed_at": created}
    return (
        {
            "id": transaction_id,
            "type": "card_payment",
            "state": "completed",
            "legs": [leg],
        }
        | timestamps
        | overrides
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def crash_before_publishing(table: str):
    """Simulate a crash after the wrapped job writes ``table`` but before the write is committed."""
    original_commit = TableStore._commit

    def failing_commit(store, name, *args):
        if name == table:
            raise SimulatedCrash(name)
        return original_commit(store, name, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match=table):
        patch.setattr(TableStore, "_commit", failing_commit)
        yield


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
