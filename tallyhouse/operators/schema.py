"""Schema alignment and drift detection between stored and incoming data."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``: add missing columns as null, drop extra columns and cast mismatched types."""
    source_types = dict(df.dtypes)
    exprs = []
    for field in schema:
        name = quoted(field.name)
        dtype = field.dataType.simpleString()
        value = name if field.name in source_types else "NULL"
        exprs.append(
            name
            if source_types.get(field.name) == dtype
            else f"CAST({value} AS {dtype}) AS {name}"
        )
    return df.selectExpr(*exprs)


def find_type_changes(
    stored: DataFrame, incoming: DataFrame
) -> dict[str, tuple[str, str]]:
    """Return the shared columns whose types differ, as ``{name: (stored_type, incoming_type)}``."""
    old_types = dict(stored.dtypes)
    return {
        name: (old_types[name], dtype)
        for name, dtype in incoming.dtypes
        if old_types.get(name, dtype) != dtype
    }
