"""Streaming sinks that write to stored tables with exactly-once results."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.operators.sets import literal_rows
from tallyhouse.sources.store import TableStore


def process_available_batches(
    stream: DataFrame,
    store: TableStore,
    name: str,
    handle_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process every file that has landed since the last checkpoint of the stream ``name``, then stop.

    After a crash, the last micro-batch is replayed with the same ID, so ``handle_batch`` must be idempotent.
    """
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", (store.root / "_checkpoints" / name).path)
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def upsert_aggregates(
    aggregates: DataFrame, store: TableStore, table_name: str, key: Sequence[str]
) -> DataFrame:
    """Upsert all available output of a streaming aggregation into ``table_name`` and return that table.

    Spark keeps the running aggregates in its state store and emits those changed by each micro-batch. They are
    absolute values, not deltas, so writes are idempotent. After every batch the table has one row per key.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append(
            table_name,
            batch_df.withColumn("batch_id", lit(batch_id)),
            key,
            order=["batch_id"],
        )

    process_available_batches(aggregates, store, table_name, upsert_batch)
    return store.read(
        table_name, default=literal_rows(store.spark, [], aggregates.schema.toDDL())
    ).drop("batch_id")
