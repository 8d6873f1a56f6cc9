"""Runtime helpers for the corpus operators: session settings, intermediate tables and Arrow-based Python UDFs."""

import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import batched, chain, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallyhouse.session import configure, scratch_dir

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = 10_000

_ship_library_lock = threading.Lock()

type Batches = Iterator[pa.RecordBatch]


def configure_session(spark: SparkSession) -> SparkSession:
    """Enable skew join handling, and limit Arrow batches by byte size, since text lengths vary widely."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")
    return configure(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back, so that it survives executor loss.

    The upstream shuffle files are not needed after the write, so Spark is told to clean them up immediately.
    """
    spark = configure_session(df.sparkSession)
    path = f"{scratch_dir(spark)}/rows"
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    if cleanup_was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
    return spark.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy work on small data, which Spark would otherwise coalesce."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` without requiring this library to be installed on the executors."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def text_udf(
    spark: SparkSession,
    func_factory: Callable[[], Callable[[str], object]],
    return_type: str,
) -> Callable[..., Column]:
    """Create an Arrow UDF over a text column. Each task calls ``func_factory`` once to get the function to apply."""
    _prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.array(map(func, texts.to_pylist()), arrow_type)

    return arrow_udf(apply, return_type)


def flat_map(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each row's values, excluding ``passthrough_cols``.

    Each tuple it yields becomes a row with ``passthrough_cols`` followed by the columns of ``schema``. Output is
    streamed in batches, so one call may yield any number of rows.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            indexed_args = enumerate(
                _iter_rows(batch.drop_columns(list(passthrough_cols)))
            )
            for chunk in batched(
                ((index, row) for index, args in indexed_args for row in func(*args)),
                _BATCH_ROWS,
            ):
                source_indices, rows = zip(*chunk)
                columns = [
                    batch[name].take(list(source_indices)) for name in passthrough_cols
                ] + _to_batch(rows, arrow_schema).columns
                yield pa.record_batch(columns, [*passthrough_cols, *arrow_schema.names])

    return map_batches(
        df,
        apply,
        StructType([*(df.schema[name] for name in passthrough_cols), *added_schema]),
    )


def map_groups(
    df: DataFrame, group_col: str, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Group by ``group_col`` and call ``func`` with each key and one tuple per other column to yield output rows.

    The caller must bound the group size. Unlike ``applyInArrow``, many small groups share one batch.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Batches) -> Batches:
        groups = groupby(chain.from_iterable(map(_iter_rows, batches)), itemgetter(0))
        output_rows = (
            row
            for key, group_rows in groups
            for row in func(key, *list(zip(*group_rows))[1:])
        )
        return (
            _to_batch(rows, arrow_schema) for rows in batched(output_rows, _BATCH_ROWS)
        )

    partitioned = df.repartition(
        task_count(df.sparkSession), group_col
    ).sortWithinPartitions(group_col)
    return map_batches(
        partitioned.select(group_col, *df.drop(group_col).columns), apply, schema
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
        schema=schema,
    )


def _prepare_workers(spark: SparkSession) -> None:
    with _ship_library_lock:
        _ship_library(configure_session(spark).sparkContext)


@cache
def _ship_library(context: SparkContext) -> None:
    """Zip the library's source and distribute it to all executors, including those added later."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    archive_path = Path(
        SparkFiles.getRootDirectory(),
        uuid.uuid4().hex,
        f"{package_dir.name}-source.zip",
    )
    archive_path.parent.mkdir()
    with zipfile.ZipFile(archive_path, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                str(file.relative_to(package_dir.parent)), file.read_bytes()
            )
    context.addPyFile(str(archive_path))
