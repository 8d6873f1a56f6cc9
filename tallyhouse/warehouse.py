"""Execution context for models: landed source tables, settings and the store of published tables."""

import functools
import threading
from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.types import StructType

from tallyhouse.operators.schema import conform_to_schema
from tallyhouse.session import configure, scratch_dir
from tallyhouse.settings import Settings
from tallyhouse.sources.landing import SCHEMAS, read_landed
from tallyhouse.sources.store import TableStore

type Model = Callable[["Warehouse"], DataFrame]


class Warehouse:
    """Provides access to source tables and model results for a single run.

    ``data_dir`` contains the landed tables; ``sources`` overrides any of them with a DataFrame.
    Published tables are written to ``store_dir``. If it is omitted, a new scratch directory is used,
    so the run starts with an empty store and its output is not retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None = None,
        settings: Settings | None = None,
        sources: dict[str, DataFrame] | None = None,
    ):
        self.spark = configure(spark)
        self.data_dir = data_dir
        self.settings = settings or Settings()
        self._store = TableStore(spark, store_dir) if store_dir else None
        self.keeps_results = store_dir is not None
        self._given = dict(sources or {})
        self._sources = dict(self._given)
        self._results: dict[Model, Future[DataFrame]] = {}
        self._published: set[Model] = set()
        self._lock = threading.RLock()

    @property
    def store(self) -> TableStore:
        with self._lock:
            if self._store is None:
                self._store = TableStore(self.spark, scratch_dir(self.spark))
            return self._store

    def source(self, name: str) -> DataFrame:
        """Return a source table from its stored ERP mirror, falling back to the landed files.

        Files are listed only once, so all models in a run see the same rows.
        """
        with self._lock:
            if name not in self._sources:
                self._sources[name] = self._loaded_from_erp(name) or read_landed(
                    self.spark, self.data_dir, name
                )
            return self._sources[name]

    def has_stored(self, name: str) -> bool:
        return self._store is not None and self._store.exists(name)

    def stored(self, name: str) -> DataFrame | None:
        """Read a table stored by an earlier job, or return ``None`` if it does not exist."""
        return self.store.read(name) if self.has_stored(name) else None

    def reopened(self, settings: Settings | None = None) -> "Warehouse":
        """Return a new ``Warehouse`` with the same inputs and store, so that models see newly stored data."""
        return Warehouse(
            self.spark,
            self.data_dir,
            self.store.root.path,
            settings or self.settings,
            self._given,
        )

    def await_published(self, table: Model) -> Future[DataFrame]:
        """Return a future that blocks downstream models until it is resolved with the published ``table``."""
        self._published.add(table)
        self._results[table] = Future()
        return self._results[table]

    def publishes(self, table: Model) -> bool:
        return table in self._published

    def published_or(self, table: Model, fallback: Model) -> DataFrame:
        """Return ``table`` if the build publishes it, else ``fallback``, which gives the same rows with fewer joins."""
        return table(self) if self.publishes(table) else fallback(self)

    def result_of(self, table: Model) -> DataFrame:
        """Return a model's memoized DataFrame. The first caller builds it while concurrent callers wait."""
        new_future: Future[DataFrame] = Future()
        with self._lock:
            future = self._results.setdefault(table, new_future)
        if future is new_future:
            try:
                new_future.set_result(self.compute(table))
            except BaseException as error:
                new_future.set_exception(error)
        return future.result()

    def compute(self, table: Model) -> DataFrame:
        """Run a model's definition directly, bypassing any memoized or published result."""
        return table.__wrapped__(self)

    def _loaded_from_erp(self, name: str) -> DataFrame | None:
        """Read the ERP dump mirror or else the database replica, marking rows removed at the source as deleted."""
        mirror = self.stored(f"erp_table_{name}") or self.stored(f"erp_replica_{name}")
        if mirror is None:
            return None
        conformed = conform_to_schema(
            mirror, StructType.fromDDL(f"{SCHEMAS[name]}, _deleted_at timestamp")
        )
        return conformed.withColumn(
            "deleted_at", coalesce("deleted_at", "_deleted_at")
        ).drop("_deleted_at")


def model(definition: Model) -> Model:
    """Mark a function as a table definition that downstream models can call.

    The DataFrame is memoized per warehouse. If a build publishes the table, callers wait for the
    published copy, which also ensures that tables are built in dependency order.
    """

    @functools.wraps(definition)
    def wrapper(wh: Warehouse) -> DataFrame:
        return wh.result_of(wrapper)

    return wrapper
