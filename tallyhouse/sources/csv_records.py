"""Parse numbered lines into CSV records, supporting variable widths, empty records and files of any size.

Spark's CSV reader needs a fixed width, skips empty lines, and can't split a file with multiline cells.
Here each line's ending quote state is computed for both possible starting states. These states are accumulated
independently within each chunk, then one summary row per chunk is used to resolve the actual starting states.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    transform,
    when,
)

from tallyhouse.operators.joins import lookup

LINES_PER_CHUNK = 65_536

# Only a leading quote starts a quoted cell. Embedded quotes are doubled, and text after the closing quote is kept.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = rf'^(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
_NEXT_CELL = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'


def parse_csv_records(
    lines: DataFrame,
    file_columns: Sequence[str],
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Parse ``(line_no, line_text)`` into ``(line_no, cells)``, with ``line_no`` as the per-file record number."""
    text = col("line_text")
    chunk_key = [*file_columns, "chunk"]
    chunk_window = Window.partitionBy(*chunk_key).orderBy("line_no")
    file_window = Window.partitionBy(*file_columns).orderBy("chunk")

    # Whether the line ends inside a quoted cell, assuming its chunk starts outside (open_0) or inside (open_1) one.
    quote_states = {
        "open_0": text.rlike(_ENDS_IN_QUOTES),
        "open_1": concat(lit('"'), text).rlike(_ENDS_IN_QUOTES),
    }
    lines = _accumulate_quote_state(
        lines.withColumns(
            {"chunk": expr(f"line_no DIV {lines_per_chunk}"), **quote_states}
        ),
        chunk_window,
    )
    lines = lines.withColumns(
        {f"ended_{n}": count_if(~col(f"open_{n}")).over(chunk_window) for n in (0, 1)}
    )

    last_values = [
        max_by(name, "line_no").alias(name)
        for name in ("open_0", "open_1", "ended_0", "ended_1")
    ]
    record_count = expr("if(began_inside, ended_1, ended_0)")
    chunk_starts = (
        _accumulate_quote_state(
            lines.groupBy(*chunk_key).agg(*last_values), file_window
        )
        .withColumn("began_inside", lag("open_0", default=False).over(file_window))
        .select(
            *chunk_key,
            "began_inside",
            (F.sum(record_count).over(file_window) - record_count).alias(
                "ended_before"
            ),
        )
    )
    record_no = (
        col("ended_before")
        + record_count
        + expr("int(if(began_inside, open_1, open_0))")
    )
    return (
        lookup(lines, chunk_starts, chunk_key)
        .groupBy(*file_columns, record_no.alias("record"))
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n') AS text"
            )
        )
        .select(
            *file_columns,
            col("record").alias("line_no"),
            _split_cells(col("text")).alias("cells"),
        )
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Accumulate ``open_0`` and ``open_1`` over ``window``. Each row preserves, toggles or sets the quote state."""
    flip_count = col("flips")
    sets_state = col("open_0") == col("open_1")
    return (
        transitions.withColumn(
            "flips", count_if(col("open_0") & ~col("open_1")).over(window)
        )
        .withColumn(
            "last_set",
            last(when(sets_state, col("open_0").cast("int") + flip_count), True).over(
                window
            ),
        )
        .withColumns(
            {
                f"open_{n}": (coalesce("last_set", lit(n)) + flip_count) % 2 == 1
                for n in (0, 1)
            }
        )
        .drop("flips", "last_set")
    )


def _split_cells(record: Column) -> Column:
    def unquote_cell(cell: Column) -> Column:
        inner, suffix = (
            regexp_extract(cell, f'(?s)^"({_QUOTED_TEXT})"?(.*)', group)
            for group in (1, 2)
        )
        return when(
            cell.startswith('"'), concat(replace(inner, lit('""'), lit('"')), suffix)
        ).otherwise(cell)

    prefixed_record = concat(lit(","), rtrim(record, lit("\r")))
    return transform(regexp_extract_all(prefixed_record, lit(_NEXT_CELL)), unquote_cell)
