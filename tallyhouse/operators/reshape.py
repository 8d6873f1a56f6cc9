"""Reshaping operators: flatten JSON properties into columns and explode transfers into ledger legs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from tallyhouse.functions import json


def with_json_members(
    df: DataFrame, json_column: str, members: Mapping[str, str]
) -> DataFrame:
    """Replace a JSON string column with one string column per member, given as ``{column: key}``.

    The JSON is parsed once, or not at all if no downstream step uses the columns.
    """
    parsed = df.withColumn(
        json_column, json.parse(json_column, json.shape(*members.values()))
    )
    member_columns = {
        name: json.text(f"{json_column}.`{key}`") for name, key in members.items()
    }
    return parsed.withColumns(member_columns).drop(json_column)


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column and block predicate pushdown on it. Use for expensive expressions such as parsing.

    Spark pushes a filter below an ordinary projection by inlining the expressions it references, which
    would parse the same text again for every condition. It doesn't push such a filter below a generator.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def to_signed_legs(
    transfers: DataFrame, source: str, destination: str, quantity: str
) -> DataFrame:
    """Explode each transfer into an outbound and an inbound ledger leg in a single scan.

    Adds ``leg`` ('src' or 'dest') and ``signed_qty``, and overwrites ``source`` with the leg's location.
    """
    legs = transfers.selectExpr("*", "explode(array('dest', 'src')) AS leg")
    return legs.withColumns(
        {
            source: F.expr(f"if(leg = 'dest', {destination}, {source})"),
            "signed_qty": F.expr(f"if(leg = 'dest', {quantity}, 0 - {quantity})"),
        }
    ).drop(destination)
