"""Change data capture (CDC). Each merge takes the stored rows and a batch and returns the table's next state.

All merges are idempotent and use null-safe key comparison.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    expr,
    get,
    lit,
    max_by,
    min_by,
    octet_length,
    sha2,
    sort_array,
    split,
    split_part,
    struct,
    to_json,
    transform,
    when,
)

from tallyhouse.functions.rules import first_match
from tallyhouse.operators.joins import (
    drop_matching,
    flag_matching,
    keep_matching,
    lookup,
)
from tallyhouse.operators.schema import quoted
from tallyhouse.operators.sets import union_all

# Uncompressed size of headers and lines. Aggregating and writing them takes about three times as much memory.
TEXT_BYTES_PER_TASK = 64 << 20


class Changes(NamedTuple):
    """The ``rows`` to upsert and the keys they replace. A key in ``replaced`` with no new row is deleted."""

    rows: DataFrame
    replaced: DataFrame


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    replaced: DataFrame | None = None,
) -> DataFrame:
    """Insert or replace whole rows by key. Keys in ``replaced`` that are missing from the batch are deleted."""
    keys_to_remove = batch if replaced is None else replaced
    return union_all(
        drop_matching(stored, keys_to_remove, keys, nulls_equal=True), batch
    )


def merge_increment(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep_first: Sequence[str] = (),
) -> DataFrame:
    """Merge any number of changes per key, keeping the entire latest row by ``order``, including its nulls.

    Order columns that exist only in ``changes`` sort lowest for the stored row. ``keep_first`` columns come from
    the key's earliest row instead. Unchanged rows only go through an anti join, which avoids a shuffle as long as
    the changed keys are small enough to broadcast. Stage ``changes`` so that Spark knows its size.
    """
    value_columns = [
        name for name in stored.columns if name not in (*keys, *keep_first)
    ]
    sort_key = struct(*order)
    merged = (
        union_all(keep_matching(stored, changes, keys, nulls_equal=True), changes)
        .groupBy(*keys)
        .agg(
            max_by(struct(*value_columns), sort_key).alias("_last"),
            *(min_by(name, sort_key).alias(name) for name in keep_first),
        )
        .selectExpr(
            *(
                f"_last.{name}" if name in value_columns else name
                for name in stored.columns
            )
        )
    )
    return upsert(stored, merged, keys, replaced=changes)


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``_row_key``: the ``id`` if the table has one, otherwise a hash of the row's non-null values."""
    if "id" in df.columns:
        return df.withColumn("_row_key", col("id").cast("string"))
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    row_struct = struct(*map(quoted, sorted(df.columns)))
    row_json = to_json(
        row_struct,
        {"timestampFormat": timestamp_format, "timestampNTZFormat": timestamp_format},
    )
    return df.withColumn("_row_key", sha2(row_json, 256))


def merge_snapshot(
    stored: DataFrame | None, snapshot: DataFrame, taken_at: datetime
) -> DataFrame:
    """Merge one full snapshot of a typed table into its mirror, soft-deleting rows missing from the snapshot.

    Snapshot rows are upserted, and restored if they were soft-deleted. New columns are added, and columns
    missing from the snapshot keep their stored values. Existing tombstones keep their deletion timestamp.
    """
    snapshot_time = lit(taken_at)
    incoming = (
        with_row_key(snapshot)
        .filter("_row_key IS NOT NULL")
        .dropDuplicates(["_row_key"])
    )
    incoming = incoming.withColumns(
        {"_synced_at": snapshot_time, "_deleted_at": lit(None).cast("timestamp")}
    )
    if stored is None:
        return incoming
    dropped_cols = [
        quoted(name) for name in stored.columns if name not in incoming.columns
    ]
    active = (
        incoming.join(stored.select("_row_key", *dropped_cols), "_row_key", "left")
        if dropped_cols
        else incoming
    )
    deleted_at = coalesce("_deleted_at", snapshot_time)
    deleted = stored.join(incoming, "_row_key", "left_anti")
    return union_all(
        deleted.withColumns({"_synced_at": deleted_at, "_deleted_at": deleted_at}),
        active,
    )


def merge_snapshot_series(
    stored: DataFrame | None,
    incoming: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Apply ``merge_snapshot`` semantics to multiple tables and any backlog of snapshots in a single pass.

    ``snapshots`` maps each ``table_name`` to ``applied_at``, an array of its snapshot times, including those of
    empty snapshots. ``keys`` must include ``table_name``. ``incoming`` has at most one row per key and ``taken_at``,
    which bounds the list collected per key. It holds tab-separated column names in ``header`` and their values in
    ``line``. ``stored`` and the result have ``synced_at`` and ``deleted_at`` instead of ``taken_at``.
    """
    incoming = incoming.selectExpr(
        "*", "taken_at AS synced_at", "timestamp(NULL) AS deleted_at"
    )
    # A stored row has a null taken_at, so it sorts before every snapshot.
    row_version = struct(
        "taken_at", "synced_at", "deleted_at", struct("header", "line").alias("content")
    )
    merged = (
        _repartition_by_key_range(
            incoming if stored is None else union_all(stored, incoming), keys
        )
        .groupBy(*keys)
        .agg(sort_array(collect_list(row_version)).alias("seen"))
        .select(
            *keys,
            element_at("seen", -1).alias("last"),
            aggregate("seen.content", get("seen.content", 0), _overlay_columns).alias(
                "content"
            ),
        )
    )
    first_missing_at = "array_min(filter(applied_at, time -> last.taken_at IS NULL OR time > last.taken_at))"
    return lookup(merged, snapshots, "table_name").selectExpr(
        *keys,
        "content.*",
        f"coalesce(last.deleted_at, {first_missing_at}, last.synced_at) AS synced_at",
        f"coalesce(last.deleted_at, {first_missing_at}) AS deleted_at",
    )


def reconcile_inventory(
    stored: DataFrame,
    listed_keys: DataFrame,
    inventories: DataFrame,
    keys: Sequence[str],
    scope: Sequence[str],
) -> DataFrame:
    """Soft-delete active rows that are missing from a complete inventory of their ``scope``.

    ``inventories`` has an ``inventory_at`` for each scope whose listing is complete. A partial listing can't
    confirm a deletion, so rows in other scopes are left unchanged. ``outcome`` holds the reconciliation result,
    and ``missing_since`` marks the rows that were soft-deleted by an inventory.
    """
    stored = with_missing_since(stored)
    flagged = flag_matching(
        lookup(stored, inventories, scope),
        listed_keys,
        keys,
        "_is_listed",
        nulls_equal=True,
    )
    outcome = first_match(
        [
            ("deleted_at IS NOT NULL", "already_deleted"),
            ("inventory_at IS NULL", "uncertain"),
            ("_is_listed", "present"),
        ],
        default="missing",
    )
    return (
        flagged.withColumn("outcome", outcome)
        .withColumn(
            "deleted_at", expr("if(outcome = 'missing', inventory_at, deleted_at)")
        )
        .withColumn(
            "missing_since",
            expr("if(outcome = 'missing', inventory_at, missing_since)"),
        )
        .drop("inventory_at", "_is_listed")
    )


def with_missing_since(stored: DataFrame) -> DataFrame:
    """Add a null ``missing_since`` column if the table has not been reconciled with an inventory yet."""
    return (
        stored
        if "missing_since" in stored.columns
        else stored.selectExpr("*", "timestamp(NULL) AS missing_since")
    )


def _repartition_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by table and key so that each partition can be aggregated in a task's memory.

    Adaptive query execution would size partitions by shuffle bytes, where compression hides the header repeated
    in every row. Range partitioning also keeps adjacent keys together, which improves compression on write.
    """
    text_bytes = (
        df.select(F.sum(octet_length("header") + octet_length("line"))).first()[0] or 0
    )
    num_partitions = max(
        text_bytes // TEXT_BYTES_PER_TASK + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartitionByRange(num_partitions, *dict.fromkeys(["table_name", *keys]))


def _overlay_columns(old: Column, new: Column) -> Column:
    """Return the new header and line, appending any columns that exist only in ``old``."""
    old_names = split(old.header, "\t")
    dropped = array_except(old_names, split(new.header, "\t"))
    values = transform(
        dropped,
        lambda name: split_part(old.line, lit("\t"), array_position(old_names, name)),
    )
    header = concat_ws("\t", new.header, dropped)
    line = concat_ws("\t", new.line, values)
    return when(old.header == new.header, new).otherwise(
        struct(header.alias("header"), line.alias("line"))
    )
