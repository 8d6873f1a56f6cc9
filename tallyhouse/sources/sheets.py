"""Manually maintained sheets and CSV exports, represented as ``(sheet, file_no, line_no, cells)``.

A *data line* follows its file's header and has at least one non-blank cell. An *entry* is the last
data line for each key; in a sheet without a key, every data line is an entry.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, get, lower

from tallyhouse.functions.text import as_date, as_number, is_blank, non_blank
from tallyhouse.operators.ranking import latest_by_key
from tallyhouse.session import stage
from tallyhouse.sources.csv_records import parse_csv_records
from tallyhouse.sources.lines import number_lines

TEXT, NUMBER, DATE = "text", "number", "date"
CELL_PARSERS = {TEXT: non_blank, NUMBER: as_number, DATE: as_date}
LINE_ORDER = ["file_no", "line_no"]


@dataclass(frozen=True)
class Sheet:
    """The schema of a sheet. ``columns`` maps column names to types, in cell order."""

    name: str
    landed_in: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    key_ignores_case: bool = False
    header_lines: int = 1

    def cell(self, column: str) -> Column:
        """Return the typed value of ``column``, or null if the cell is missing, blank or unparseable."""
        return CELL_PARSERS[self.columns[column]](
            get("cells", list(self.columns).index(column))
        )


PLANNING = Sheet(
    "planning",
    "sheet_rows",
    {
        "product_code": TEXT,
        "product_name": TEXT,
        "owner": TEXT,
        "buy_flag": TEXT,
        "take_rate": NUMBER,
        "demand_per_day": NUMBER,
        "lead_time_days": NUMBER,
        "moq": NUMBER,
        "safety_stock": NUMBER,
        "min_qty": NUMBER,
        "max_qty": NUMBER,
    },
    key=["product_code"],
    header_lines=6,
)
SPEND = Sheet(
    "spend",
    "sheet_rows",
    {"product_code": TEXT, "annual_spend_chf": NUMBER, "complexity": NUMBER},
    key=["product_code"],
    header_lines=12,
)
MEMBERS = Sheet(
    "members",
    "sheet_rows",
    {
        "member_name": TEXT,
        "email": TEXT,
        "role": TEXT,
        "status": TEXT,
        "tier": TEXT,
        "export_date": DATE,
    },
)
USAGE = Sheet(
    "usage",
    "sheet_rows",
    {
        "email": TEXT,
        "product": TEXT,
        "model": TEXT,
        "period_start": DATE,
        "period_end": DATE,
        "requests": NUMBER,
        "prompt_tokens": NUMBER,
        "completion_tokens": NUMBER,
        "spend_usd": NUMBER,
    },
)
ALIASES = Sheet(
    "aliases",
    "sheet_rows",
    {"system": TEXT, "alternate_email": TEXT, "canonical_email": TEXT, "person": TEXT},
    key=["system", "alternate_email"],
    key_ignores_case=True,
)
TEAMS = Sheet(
    "teams", "sheet_rows", {"cardholder": TEXT, "team": TEXT}, key=["cardholder"]
)
FROZEN_LICENCES = Sheet(
    "frozen_licences",
    "sheet_rows",
    {
        "licence_id": TEXT,
        "licence_type": TEXT,
        "currency": TEXT,
        "amount": NUMBER,
        "start_date": DATE,
        "end_date": DATE,
    },
)
FX_RATES = Sheet(
    "fx_rates",
    "setting_rows",
    {"rate_date": DATE, "eur_to_usd": NUMBER, "chf_to_usd": NUMBER},
    key=["rate_date"],
)
CLOUD_SKUS = Sheet(
    "cloud_skus",
    "setting_rows",
    {"sku": TEXT, "term_years": NUMBER},
    key=["sku"],
    key_ignores_case=True,
)
DEAL_STAGES = Sheet(
    "deal_stages",
    "setting_rows",
    {"stage_id": TEXT, "stage_label": TEXT},
    key=["stage_id"],
)
REVENUE_CATEGORIES = Sheet(
    "revenue_categories",
    "setting_rows",
    {"sku_revenue": NUMBER, "nrr_amount": NUMBER, "rr_amount": NUMBER},
    key=["sku_revenue"],
)
MANUAL_NRR = Sheet(
    "manual_nrr",
    "setting_rows",
    {"year": TEXT, "quarter": TEXT, "item": TEXT, "nrr_usd": NUMBER},
)
ARR_BASELINE = Sheet(
    "arr_baseline",
    "setting_rows",
    {"month_date": DATE, "licence_type": TEXT, "monthly_usd": NUMBER},
    key=["month_date", "licence_type"],
)
MERCHANT_RULES = Sheet(
    "merchant_rules",
    "setting_rows",
    {
        "attribute": TEXT,
        "pattern": TEXT,
        "label": TEXT,
        "basis": TEXT,
        "low": NUMBER,
        "high": NUMBER,
    },
)

SHEETS = (
    PLANNING,
    SPEND,
    MEMBERS,
    USAGE,
    ALIASES,
    TEAMS,
    FROZEN_LICENCES,
    FX_RATES,
    CLOUD_SKUS,
    DEAL_STAGES,
    REVENUE_CATEGORIES,
    MANUAL_NRR,
    ARR_BASELINE,
    MERCHANT_RULES,
)


def read_sheet_exports(spark: SparkSession, root: str) -> DataFrame:
    """Read the CSV files ``<root>/sheet=<name>/file_no=<n>/*`` as numbered lines of cells.

    Every record counts as a line, even if empty, and all cells are read as strings. Type conversion
    is deferred so that invalid cells can be reported.
    """
    file_columns = ["sheet", "file_no"]
    raw_lines = spark.read.schema(
        "line_text string, sheet string, file_no bigint"
    ).text(root, lineSep="\n")
    records = parse_csv_records(
        number_lines(raw_lines.select("*", "_metadata"), file_columns), file_columns
    )
    return stage(records, partition_by=["sheet"]).select("sheet", *LINE_ORDER, "cells")


def is_data_line(header_lines: Column | int) -> Column:
    return (col("line_no") > header_lines) & ~is_blank(array_join("cells", ""))


def parse_data_lines(
    df: DataFrame, sheet: Sheet, columns: Sequence[str] = ()
) -> DataFrame:
    """Return a sheet's data lines with their file and line numbers and typed ``columns`` (all by default)."""
    cells = [
        sheet.cell(name).alias(name)
        for name in sheet.columns
        if not columns or name in columns
    ]
    return df.filter(
        (col("sheet") == sheet.name) & is_data_line(sheet.header_lines)
    ).select(*LINE_ORDER, *cells)


def get_latest_entries(
    df: DataFrame, sheet: Sheet, columns: Sequence[str] = ()
) -> DataFrame:
    """Return a sheet's entries, keeping the entire last line per key and dropping lines with a null key column."""
    lines = parse_data_lines(df, sheet, columns and [*sheet.key, *columns])
    if not sheet.key:
        return lines
    key = [lower(name) for name in sheet.key] if sheet.key_ignores_case else sheet.key
    return latest_by_key(lines.dropna(subset=sheet.key), key, LINE_ORDER)
