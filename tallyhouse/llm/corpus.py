"""Corpus tables and the row-handling conventions shared by all operators.

- Null text is treated as empty, and text is never truncated.
- Operators read ``doc_id`` and ``text`` only. Other columns may have any name and hold nulls; filters preserve them.
- Row-wise operators return a result for every row, including duplicates.
- Operators that compare documents identify each by its **key**: its id plus a hash of its text. Rows that match on
  both are the same document. Rows with different text are different documents, even if their ids are equal or null.
- Keys sort by id, nulls last, so ties are broken by the smallest id.
- Empty input produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

from tallyhouse.llm.runtime import configure_session


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def row_key(id_column: str = "doc_id") -> Column:
    """Build a struct join key that is never null, so that joins keep rows with a null id.

    Its type is unchanged by a Parquet round trip. Otherwise a join would cast it and trigger another shuffle.
    """
    key = struct(isnull(id_column), id_column, xxhash64(text_or_empty()))
    return key.cast("struct<unnamed: boolean, id: bigint, hash: bigint>")


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Return the ``key`` and ``text`` of every row."""
    configure_session(docs.sparkSession)
    return docs.select(row_key().alias("key"), text_or_empty().alias("text"))


def deduplicate(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per value of ``keys``. Spark also drops duplicates before the shuffle, so hot keys are safe."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return (
        df.withColumn("_copy_number", row_number)
        .filter("_copy_number = 1")
        .drop("_copy_number")
    )


def keep_documents(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for every ``key`` in ``keys_to_keep``."""
    return (
        deduplicate(_wrap_in_struct(docs), "key")
        .join(keys_to_keep.select("key"), "key", "left_semi")
        .select("row.*")
    )


def drop_documents(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key isn't in ``keys_to_drop``."""
    return (
        _wrap_in_struct(docs)
        .join(keys_to_drop.select("key"), "key", "left_anti")
        .select("row.*")
    )


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with internal columns."""
    return docs.select(row_key().alias("key"), struct("*").alias("row"))
