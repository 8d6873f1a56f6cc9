"""Load sheets into typed tables and report unparseable cells for the sheet owners."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit

from tallyhouse.functions.rules import first_match
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sets import literal_rows, union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.sheets import (
    LINE_ORDER,
    CELL_PARSERS,
    SHEETS,
    TEXT,
    Sheet,
    parse_data_lines,
    get_latest_entries,
    is_data_line,
)
from tallyhouse.warehouse import Warehouse

BAD_CELLS = "sheet_bad_cells"
DATA_LINES = "sheet_data_lines"


def read_sheet_entries(wh: Warehouse, sheet: Sheet, *columns: str) -> DataFrame:
    """Read a sheet's entries from its loaded table, falling back to the landed lines. ``columns`` defaults to all."""
    entries = wh.stored(_table_name(sheet)) or get_latest_entries(
        wh.source(sheet.landed_in), sheet, columns
    )
    return entries.selectExpr(*(columns or sheet.columns))


def read_sheet_lines(wh: Warehouse, sheet: Sheet, *columns: str) -> DataFrame:
    """Like ``read_sheet_entries``, but return every data line, including those with a null or duplicate key."""
    is_loaded = wh.has_stored(DATA_LINES) and wh.has_stored(_table_name(sheet))
    lines = (
        wh.store.read_partition(DATA_LINES, sheet.name)
        if is_loaded
        else wh.source(sheet.landed_in)
    )
    return parse_data_lines(lines, sheet, columns)


def read_landed_sheet_lines(wh: Warehouse) -> DataFrame:
    """Read the lines of all declared sheets from their respective landing tables."""
    sheets_by_table: dict[str, list[str]] = {}
    for sheet in SHEETS:
        sheets_by_table.setdefault(sheet.landed_in, []).append(sheet.name)
    return union_all(
        *(
            wh.source(table).filter(col("sheet").isin(names))
            for table, names in sheets_by_table.items()
        )
    )


def load_sheets(wh: Warehouse, raw_lines: DataFrame) -> DataFrame:
    """Overwrite each sheet's typed table and the bad cells table, and return line counts per sheet.

    A sheet with no lines, not even a header, was not delivered, so its table is left unchanged rather than truncated.
    """

    def publish_sheet(sheet: Sheet) -> DataFrame:
        published = wh.store.replace(
            _table_name(sheet), get_latest_entries(raw_lines, sheet)
        )
        return published.selectExpr(f"'{sheet.name}' AS sheet", "'entry' AS kind")

    data_lines = raw_lines.filter(
        is_data_line(_case_by_sheet(lambda sheet: sheet.header_lines))
    )
    declared_lines = raw_lines.filter(
        col("sheet").isin([sheet.name for sheet in SHEETS])
    )
    delivered_sheets = declared_lines.select(collect_set("sheet")).first()[0]
    bad_cells, _, *published = run_concurrently(
        wh.spark,
        lambda: wh.store.replace(BAD_CELLS, _find_bad_cells(data_lines)),
        lambda: wh.store.rewrite(
            DATA_LINES, "sheet", declared_lines, lambda _: data_lines
        ),
        *(
            partial(publish_sheet, sheet)
            for sheet in SHEETS
            if sheet.name in delivered_sheets
        ),
    )
    tagged_rows = union_all(
        data_lines.select(
            "sheet",
            lit("line").alias("kind"),
            _case_by_sheet(_has_null_key).alias("is_keyless"),
        ),
        bad_cells.selectExpr("sheet", "'bad_cell' AS kind"),
        *published,
    )
    counts = tagged_rows.groupBy("sheet").agg(
        expr("count_if(kind = 'line') AS data_lines"),
        expr("count_if(kind = 'entry') AS entries"),
        expr("count_if(is_keyless) AS keyless_lines"),
        expr("count_if(kind = 'bad_cell') AS bad_cells"),
    )
    replaced_lines_expr = "data_lines - entries - keyless_lines AS replaced_lines"
    return counts.selectExpr(
        "sheet",
        "data_lines",
        "entries",
        "keyless_lines",
        replaced_lines_expr,
        "bad_cells",
    )


def _find_bad_cells(lines: DataFrame) -> DataFrame:
    """Return the non-blank numeric and date cells that fail to parse, across all sheets."""
    typed_columns = [
        (sheet.name, position, name, cell_type)
        for sheet in SHEETS
        for position, (name, cell_type) in enumerate(sheet.columns.items())
        if cell_type != TEXT
    ]
    schema = "sheet string, position int, column_name string, expected string"
    cells = lines.selectExpr(
        "sheet", *LINE_ORDER, "posexplode(cells) AS (position, found)"
    ).filter("found != ''")
    typed_cells = lookup(
        cells,
        literal_rows(lines.sparkSession, typed_columns, schema),
        ["sheet", "position"],
        "inner",
    )
    is_unparseable = first_match(
        (col("expected") == cell_type, parse("found").isNull())
        for cell_type, parse in CELL_PARSERS.items()
    )
    return typed_cells.filter(is_unparseable & ~is_blank("found")).drop("position")


def _has_null_key(sheet: Sheet) -> Column:
    return first_match(
        ((sheet.cell(name).isNull(), True) for name in sheet.key), default=False
    )


def _case_by_sheet(get_value: Callable[[Sheet], object]) -> Column:
    return first_match(
        (f"sheet = '{sheet.name}'", get_value(sheet)) for sheet in SHEETS
    )


def _table_name(sheet: Sheet) -> str:
    return f"sheet_{sheet.name}"
