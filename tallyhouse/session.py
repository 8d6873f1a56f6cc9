"""Spark session setup, shared scratch space and concurrent actions."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folder import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Use UTC, keep the other JSON fields when one has the wrong type, and split skewed join partitions.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied unless already set on the session: keep generated methods small enough for JIT compilation,
# lower the skew join thresholds, and keep streaming state off-heap.
DEFAULT_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# These only affect performance, and can't be changed on an existing session supplied by the caller.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Start a session for warehouse jobs. Without ``master``, spark-submit decides where it runs."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map=STARTUP_SETTINGS | (config or {})).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results and skew handling, plus any defaults not already set."""
    defaults = {
        name: value
        for name, value in DEFAULT_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in (defaults | REQUIRED_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


def scratch_dir(spark: SparkSession) -> str:
    """Create a temporary directory that all executors can access.

    It is created under the checkpoint directory, falling back to Spark's warehouse directory. It is deleted
    when the enclosing ``scratch_scope`` exits or, if there is none, when the application ends.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    root = (
        Folder(spark, checkpoint_dir)
        if checkpoint_dir
        else Folder(spark, spark.conf.get("spark.sql.warehouse.dir")) / "scratch"
    )
    folder = root / f"tallyhouse-{uuid.uuid4().hex}"
    cleanup = folder.create_temporary()
    if scope := _scope.get():
        scope.callback(cleanup)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit. Consume or save their data before then."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def stage(df: DataFrame, partition_by: Sequence[str] = (), **options: str) -> DataFrame:
    """Materialize ``df`` in shared scratch space and read it back. ``options`` are passed to the Parquet writer.

    The copy survives executor loss and has no lineage. It also gives Spark accurate size statistics, so a
    join broadcasts it if it is under the broadcast threshold and shuffles it otherwise.
    """
    spark = df.sparkSession
    path = f"{scratch_dir(spark)}/rows"
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently[T](
    spark: SparkSession, *actions: Callable[[], T], threads: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently; raise the first failure after all have finished."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
