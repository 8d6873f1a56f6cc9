"""Append-only logs of bank transaction legs, accounts and expenses.

Each run appends the records it fetched as is. Downstream readers deduplicate the logs to get the latest state.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    nullifzero,
    zeroifnull,
)

from tallyhouse.functions import json
from tallyhouse.functions.text import null_if_empty
from tallyhouse.ingest.control import LoadBook
from tallyhouse.ingest.raw_archive import archive_root
from tallyhouse.operators.reshape import with_column_no_pushdown
from tallyhouse.session import run_concurrently, stage
from tallyhouse.sources.archive import write_raw_archive
from tallyhouse.sources.pages import (
    ARRIVAL_ORDER,
    PAGE_KEY,
    extract_deduplicated_records,
    records,
    filter_successful_pages,
)
from tallyhouse.warehouse import Warehouse

_COUNTERPARTY = json.shape("id", "description")
_LEG = json.shape(
    "leg_id",
    "account_id",
    "amount",
    "fee",
    "currency",
    "bill_amount",
    "bill_currency",
    "balance",
    "description",
    counterparty=_COUNTERPARTY,
)
_TRANSACTION = json.shape(
    "id",
    "type",
    "state",
    "created_at",
    "updated_at",
    "completed_at",
    "reference",
    "description",
    "amount",
    "currency",
    counterparty=_COUNTERPARTY,
    merchant=json.shape("name", "category_code"),
    card=json.shape("first_name", "last_name"),
    legs=json.LIST,
)
_ACCOUNT = json.shape(
    "id",
    "name",
    "currency",
    "state",
    "balance",
    "created_at",
    "updated_at",
    public="boolean",
)
_EXPENSE = json.shape(
    "id",
    "transaction_id",
    "transaction_type",
    "state",
    "expense_date",
    "submitted_at",
    "completed_at",
    "payer",
    "merchant",
    spent_amount=json.shape("amount", "currency"),
    splits=json.LIST,
    receipt_ids=json.LIST,
)
_LINEAGE_COLUMNS = [*ARRIVAL_ORDER, "raw_json", "source_file"]


def _flatten_legs(transactions: DataFrame) -> DataFrame:
    """Explode transactions to one row per leg; a transaction without legs produces one empty leg.

    Bill amount, bill currency and counterparty fall back to the transaction-level values.
    """
    leg_bill_amount = nullifzero(json.money("leg.bill_amount"))
    return (
        transactions.selectExpr(
            "*", "posexplode_outer(parsed.legs) AS (leg_index, leg)"
        )
        .withColumns(
            {"leg_index": zeroifnull("leg_index"), "leg": json.unpack("leg", _LEG)}
        )
        .withColumn("counterparty", coalesce("leg.counterparty", "parsed.counterparty"))
        .select(
            *_LINEAGE_COLUMNS,
            "leg_index",
            _leg_key().alias("leg_key"),
            col("record_id").alias("transaction_id"),
            json.text("parsed.type").alias("transaction_type"),
            json.text("parsed.state").alias("state"),
            json.iso_time("parsed.created_at").alias("created_at"),
            json.iso_time("parsed.updated_at").alias("updated_at"),
            json.iso_time("parsed.completed_at").alias("completed_at"),
            json.text("leg.account_id").alias("account_id"),
            json.text("leg.currency").alias("currency"),
            json.money("leg.amount").alias("amount"),
            json.money("leg.fee").alias("fee"),
            json.money("leg.balance").alias("balance"),
            coalesce(leg_bill_amount, json.money("parsed.amount")).alias("bill_amount"),
            coalesce(
                json.text("leg.bill_currency"), json.text("parsed.currency")
            ).alias("bill_currency"),
            null_if_empty(json.text("counterparty.id")).alias("counterparty_id"),
            json.text("counterparty.description").alias("counterparty_description"),
            json.text("leg.description").alias("leg_description"),
            json.text("parsed.description").alias("transaction_description"),
            json.text("parsed.reference").alias("payment_reference"),
            json.text("parsed.merchant.name").alias("merchant_name"),
            json.text("parsed.merchant.category_code").alias("merchant_category_code"),
            json.text("parsed.card.first_name").alias("card_first_name"),
            json.text("parsed.card.last_name").alias("card_last_name"),
        )
    )


def _flatten_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        *_LINEAGE_COLUMNS,
        col("record_id").alias("account_id"),
        json.text("parsed.name").alias("account_name"),
        json.text("parsed.currency").alias("currency"),
        json.text("parsed.state").alias("state"),
        json.money("parsed.balance").alias("balance"),
        col("parsed.public").alias("is_public"),
        json.iso_time("parsed.created_at").alias("created_at"),
        json.iso_time("parsed.updated_at").alias("updated_at"),
    )


def _flatten_expenses(expenses: DataFrame) -> DataFrame:
    return expenses.select(
        *_LINEAGE_COLUMNS,
        col("record_id").alias("expense_id"),
        json.text("parsed.transaction_id").alias("transaction_id"),
        json.text("parsed.transaction_type").alias("transaction_type"),
        json.text("parsed.state").alias("state"),
        json.iso_time("parsed.expense_date").alias("expense_date"),
        json.iso_time("parsed.submitted_at").alias("submitted_at"),
        json.iso_time("parsed.completed_at").alias("completed_at"),
        json.text("parsed.payer").alias("payer"),
        json.text("parsed.merchant").alias("merchant"),
        json.text("parsed.spent_amount.currency").alias("currency"),
        json.money("parsed.spent_amount.amount").alias("amount"),
        zeroifnull(array_size("parsed.splits")).alias("split_count"),
        zeroifnull(array_size("parsed.receipt_ids")).alias("receipt_count"),
        json.text(json.get_member("get(parsed.splits, 0)", "category")).alias(
            "category"
        ),
    )


@dataclass(frozen=True)
class Resource:
    """A bank API resource and its log table. If ``cursor`` is set, pages are in descending cursor order and overlap."""

    name: str
    log: str
    shape: str
    flatten: Callable[[DataFrame], DataFrame]
    cursor: str | None = None

    def own(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this resource's pages or records."""
        return df.filter(
            (col("source_system") == "bank") & (col("resource_name") == self.name)
        )

    def records(self, pages: DataFrame) -> DataFrame:
        """Extract this resource's records, removing duplicates caused by overlapping pages."""
        return (
            extract_deduplicated_records(self.own(pages))
            if self.cursor
            else records(self.own(pages))
        )

    def log_rows(self, fetched: DataFrame) -> DataFrame:
        """Flatten the valid records: those with an id and, if the resource uses one, a parseable cursor."""
        return self.flatten(self._parsed(fetched).filter("is_complete"))

    def rejected(self, fetched: DataFrame) -> DataFrame:
        return (
            self._parsed(fetched)
            .filter("NOT is_complete")
            .selectExpr(*_LINEAGE_COLUMNS)
        )

    def _parsed(self, fetched: DataFrame) -> DataFrame:
        record_id = null_if_empty(json.text("parsed.id"))
        has_cursor = (
            json.iso_time(f"parsed.{self.cursor}").isNotNull()
            if self.cursor
            else lit(True)
        )
        return with_column_no_pushdown(
            self.own(fetched), "parsed", json.unpack("record", self.shape)
        ).withColumns(
            {
                "record_id": record_id,
                "is_complete": record_id.isNotNull() & has_cursor,
                "raw_json": json.serialize("record"),
            }
        )


TRANSACTIONS = Resource(
    "transactions", "bank_leg_log", _TRANSACTION, _flatten_legs, cursor="created_at"
)
ACCOUNTS = Resource("accounts", "bank_account_log", _ACCOUNT, _flatten_accounts)
EXPENSES = Resource(
    "expenses", "bank_expense_log", _EXPENSE, _flatten_expenses, cursor="expense_date"
)
RESOURCES: Sequence[Resource] = (TRANSACTIONS, ACCOUNTS, EXPENSES)


def read_log(wh: Warehouse, resource: Resource) -> DataFrame:
    """Read a resource's stored log, or derive it from the landed pages if it doesn't exist yet."""
    stored = wh.stored(resource.log)
    if stored is not None:
        return stored
    return resource.log_rows(
        resource.records(filter_successful_pages(resource.own(wh.source("api_pages"))))
    )


def reusable_log(wh: Warehouse, resource: Resource) -> DataFrame:
    """Return ``read_log`` without the raw JSON, staged if needed so repeated reads don't reparse the pages."""
    log_df = read_log(wh, resource).drop("raw_json")
    return log_df if wh.has_stored(resource.log) else stage(log_df)


def load(wh: Warehouse) -> None:
    """Archive the pending bank pages and append their records to the logs.

    Every step is idempotent and the control tables are updated last, so an interrupted load can be rerun safely.
    """
    load_control = LoadBook(
        wh, "bank", wh.source("api_pages").filter("source_system = 'bank'")
    )
    pending = load_control.pending()
    if pending is None:
        return
    audit = load_control.audit(pending)
    pages = filter_successful_pages(pending, audit)
    deduplicated, accounts = run_concurrently(
        wh.spark,
        lambda: stage(extract_deduplicated_records(pages)),
        lambda: stage(ACCOUNTS.records(pages)),
    )
    write_tasks = [partial(write_raw_archive, deduplicated, archive_root(wh))]
    for resource in RESOURCES:
        fetched = deduplicated if resource.cursor else accounts
        write_tasks.append(
            partial(_append_to_log, wh, resource.log, resource.log_rows, fetched)
        )
        write_tasks.append(
            partial(
                _append_to_log,
                wh,
                f"bank_rejected_{resource.name}",
                resource.rejected,
                fetched,
            )
        )
    run_concurrently(wh.spark, *write_tasks)
    load_control.close(audit)


def _append_to_log(
    wh: Warehouse,
    log: str,
    rows_of: Callable[[DataFrame], DataFrame],
    fetched: DataFrame,
) -> None:
    wh.store.append_log(log, rows_of(fetched), PAGE_KEY)


def _leg_key() -> Column:
    """Build the ``transaction:leg`` key. A leg without an id uses its raw account, currency, amount and index."""
    fallback_key = concat_ws(
        ":",
        coalesce(json.text("leg.account_id"), lit("")),
        coalesce(json.text("leg.currency"), lit("")),
        coalesce(json.number_text("leg.amount"), lit("None")),
        col("leg_index").cast("string"),
    )
    return concat_ws(
        ":", "record_id", coalesce(null_if_empty(json.text("leg.leg_id")), fallback_key)
    )
