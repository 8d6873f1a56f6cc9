"""Publish Parquet tables atomically, so that an interrupted job never leaves one partially written.

Every write goes to a new folder. A small manifest file, created last, lists the folders that make
up the table. Readers use the latest manifest, so a job may also rewrite a table that it is
reading. Nothing is overwritten or deleted. Only one application at a time may write to a table.
"""

import dataclasses
import json
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from itertools import groupby
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import drop_matching
from tallyhouse.operators.ranking import latest_by_key
from tallyhouse.operators.schema import quoted, conform_to_schema
from tallyhouse.operators.sets import union_all
from tallyhouse.sources.folder import Folder

type Audit = Callable[[DataFrame], None]

_WRITE_DIR_PREFIX = "write_id=w"
_PARTITION_COLUMN = "table_partition"
_APPENDS_PER_COMPACTION = 8


@dataclass(frozen=True)
class TablePart:
    """One data folder of a table: a snapshot with a ``label``, a ``partition``, or a number of ``appends``.

    If ``key`` is set, the table is deduplicated on read, keeping the last row per key by ``order``.
    """

    folder: str
    schema: str
    label: str | None = None
    partition: str | None = None
    appends: int = 1
    key: Sequence[str] = ()
    order: Sequence[str] = ()


class TableStore:
    """Reads and publishes versioned tables under one root folder."""

    _pointer_lock, _merge_lock = threading.Lock(), threading.Lock()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def exists(self, name: str) -> bool:
        return self._newest_pointer(name) is not None

    def version(self, name: str) -> int:
        """Return the table's version, which is its number of commits."""
        return int((self._newest_pointer(name) or "0").removesuffix(".json"))

    def names(self) -> list[str]:
        return [name for name in map(unquote, self.root.names()) if self.exists(name)]

    def register_views(self) -> None:
        """Register each table's current version as a temp view, and its latest snapshot as ``<name>_current``."""
        for name in self.names():
            parts = self.parts(name)
            self._read(name, parts).createOrReplaceTempView(quoted(name))
            if snapshots := {part.label: part for part in parts if part.label}:
                self._read(name, [snapshots[max(snapshots)]]).createOrReplaceTempView(
                    quoted(f"{name}_current")
                )

    def unused_folders(self, name: str) -> list[str]:
        """Return the paths of superseded and uncommitted writes. They can be deleted while no job uses the table."""
        table_dir = self._folder(name)
        entries = [entry for entry in table_dir.names() if "=" in entry]
        write_dirs = {entry for entry in entries if entry.startswith(_WRITE_DIR_PREFIX)}
        write_dirs |= {
            f"{label}/{entry}"
            for label in set(entries) - write_dirs
            for entry in (table_dir / label).names()
        }
        referenced_dirs = {
            part.folder.partition(f"/{_PARTITION_COLUMN}=")[0]
            for part in self.parts(name)
        }
        return sorted(
            (table_dir / folder).path for folder in write_dirs - referenced_dirs
        )

    def parts(self, name: str) -> list[TablePart]:
        """Return the table's current parts, oldest first."""
        manifest = self._newest_pointer(name)
        return (
            [
                TablePart(**part)
                for part in json.loads(self._versions(name).read_text(manifest))
            ]
            if manifest
            else []
        )

    def snapshot_days(self, name: str) -> list[date]:
        return [
            date.fromisoformat(part.label.partition("=")[2])
            for part in self.parts(name)
            if part.label
        ]

    def read(self, name: str, default: DataFrame | None = None) -> DataFrame:
        """Read the table using the schema of its latest write, or return ``default`` if it doesn't exist."""
        parts = self.parts(name)
        if parts:
            return self._read(name, parts)
        if default is None:
            raise LookupError(f"No table {name!r} in {self.root.path}")
        return default

    def read_partition(self, name: str, partition: str) -> DataFrame:
        """Read the folders that ``rewrite`` would read for one partition. They may include other partitions' rows."""
        parts = self.parts(name)
        return self._read_some(
            name, parts, [part for part in parts if part.partition in (None, partition)]
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        audit: Audit | None = None,
        partition: str | None = None,
    ) -> DataFrame:
        """Replace the table and return it. ``audit`` validates the written rows and can raise to abort the commit.

        If ``partition`` is given, the table is partitioned for use with ``rewrite``.
        """
        new_parts = self._write(name, df, partition)
        return self._commit(name, new_parts, lambda existing: False, audit)

    def rewrite(
        self,
        name: str,
        partition: str,
        affected_rows: DataFrame,
        transform: Callable[[DataFrame | None], DataFrame],
        audit: Audit | None = None,
    ) -> DataFrame:
        """Rewrite the partitions found in ``affected_rows`` by applying ``transform``, and return the table.

        ``partition`` is a low-cardinality SQL expression, such as a month or a type. Other partitions keep their
        files, so ``transform`` must not move rows into them. It receives None if the table doesn't exist.
        """
        existing_parts = self.parts(name)
        if not existing_parts:
            return self.replace(name, transform(None), audit, partition)
        affected_partitions = {
            None,
            *affected_rows.select(collect_set(_partition_name(partition))).first()[0],
        }
        df = self._read_some(
            name,
            existing_parts,
            [part for part in existing_parts if part.partition in affected_partitions],
        )
        parts = [
            *(
                part
                for part in existing_parts
                if part.partition not in affected_partitions
            ),
            *self._write(name, transform(df), partition),
        ]
        return self._commit(name, parts, lambda part: False, audit)

    def replace_snapshot(
        self,
        name: str,
        df: DataFrame,
        column: str,
        day: date,
        audit: Audit | None = None,
    ) -> DataFrame:
        """Replace the partition ``column = day`` with ``df``, even if it is empty, and return the partition."""
        label = f"{column}={day.isoformat()}"
        part = TablePart(
            f"{label}/{_generate_write_dir_name()}", df.schema.json(), label
        )
        df.drop(column).write.parquet(self._path(name, part))
        return self._commit(
            name, [part], lambda existing: existing.label != label, audit
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> None:
        """Append rows without rewriting the table. With a ``key``, which must be unique in ``df``, this is an upsert.

        Readers then see only the last row per key by ``order``. When the last eight folders hold the same number of
        appends they are compacted transparently to readers, so a million appends leave fewer than fifty folders.
        """
        (part,) = self._write(name, df)
        self._commit(
            name,
            [dataclasses.replace(part, key=key, order=order)],
            lambda existing: True,
        )
        with self._merge_lock:
            while len(tail := self._alike_tail(name)) >= _APPENDS_PER_COMPACTION:
                (part,), appends = (
                    self._write(name, self._read(name, tail)),
                    tail[-1].appends * _APPENDS_PER_COMPACTION,
                )
                compacted = dataclasses.replace(
                    tail[-1], folder=part.folder, appends=appends
                )
                self._commit(name, [compacted], lambda existing: existing not in tail)

    def append_log(
        self, name: str, df: DataFrame, source_key: Sequence[str]
    ) -> DataFrame:
        """Append the rows whose ``source_key`` (such as their page key) is new, and return the full log.

        The call is idempotent and writes no file if there are no new rows. ``df`` is first checked
        for emptiness, so it should come directly from staged data. If the first ``source_key``
        column is a timestamp, the duplicate check skips older log files.
        """
        new_rows = df
        if self.exists(name):
            recent_rows = self.read(name).filter(
                col(source_key[0]) >= df.select(F.min(source_key[0])).scalar()
            )
            new_rows = drop_matching(df, recent_rows, source_key)
        if not new_rows.isEmpty():
            self.append(name, new_rows)
        return self.read(name, default=df.limit(0))

    def _write(
        self, name: str, df: DataFrame, partition: str | None = None
    ) -> list[TablePart]:
        root_part = TablePart(_generate_write_dir_name(), df.schema.toNullable().json())
        if not partition:
            df.write.parquet(self._path(name, root_part))
            return [root_part]
        output_df = df.withColumn(_PARTITION_COLUMN, _partition_name(partition))
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            self._path(name, root_part)
        )
        entries = [
            entry
            for entry in (self._folder(name) / root_part.folder).names()
            if entry.startswith(_PARTITION_COLUMN)
        ]
        partition_values = {
            f"{root_part.folder}/{entry}": unquote(entry.partition("=")[2])
            for entry in entries
        }
        return [
            TablePart(folder, root_part.schema, partition=value)
            for folder, value in partition_values.items()
        ] or [root_part]

    def _commit(
        self,
        name: str,
        new_parts: list[TablePart],
        should_keep: Callable[[TablePart], bool],
        audit: Audit | None = None,
    ) -> DataFrame:
        written_df = self._read(name, new_parts)
        if audit:
            audit(written_df)
        with self._pointer_lock:
            parts = [
                asdict(part)
                for part in [*filter(should_keep, self.parts(name)), *new_parts]
            ]
            self._versions(name).create_text(
                f"{self.version(name) + 1:010d}.json", json.dumps(parts)
            )
        return written_df

    def _alike_tail(self, name: str) -> list[TablePart]:
        groups = groupby(self.parts(name), lambda part: (part.appends, part.schema))
        return [list(group) for _, group in groups][-1]

    def _read(self, name: str, parts: list[TablePart]) -> DataFrame:
        scans = []
        for (schema_json, _), group in groupby(
            parts, lambda part: (part.schema, part.partition is None)
        ):
            schema = StructType.fromJson(json.loads(schema_json))
            reader = self.spark.read.schema(schema).option(
                "basePath", self._folder(name).path
            )
            scans.append(reader.parquet(*(self._path(name, part) for part in group)))
        df = union_all(*(conform_to_schema(scan, schema) for scan in scans))
        latest_part = parts[-1]
        return (
            latest_by_key(df, latest_part.key, latest_part.order)
            if latest_part.key and len(parts) > 1
            else df
        )

    def _read_some(
        self, name: str, parts: list[TablePart], selected_parts: list[TablePart]
    ) -> DataFrame:
        return (
            self._read(name, selected_parts)
            if selected_parts
            else self._read(name, parts[-1:]).limit(0)
        )

    def _folder(self, name: str) -> Folder:
        return self.root / quote(name, safe="")

    def _path(self, name: str, part: TablePart) -> str:
        return f"{self._folder(name).path}/{part.folder}"

    def _versions(self, name: str) -> Folder:
        return self._folder(name) / "_versions"

    def _newest_pointer(self, name: str) -> str | None:
        return self._versions(name).last_name("*.json")


def _generate_write_dir_name() -> str:
    return f"{_WRITE_DIR_PREFIX}{uuid.uuid4().hex}"


def _partition_name(partition: str) -> Column:
    """Return the partition value as a string. Null and empty values map to "none", as neither can name a folder."""
    return expr(f"coalesce(nullif(string({partition}), ''), 'none')")
