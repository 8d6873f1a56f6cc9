"""Store a corpus as a single stream of token ids in compact files that support random access.

A store is a directory. ``codes`` holds the segment files (see ``addressable_codes``), each containing whole documents.
``segments`` is a Parquet manifest of those files and their documents. Spark commits the manifest last, and every task
attempt uses unique file names, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, shiftright, spark_partition_id

from tallyhouse.llm import addressable_codes
from tallyhouse.llm.addressable_codes import CodeFile
from tallyhouse.llm.corpus import select_key_and_text, deduplicate
from tallyhouse.llm.offsets import with_offsets
from tallyhouse.llm.runtime import (
    Batches,
    map_batches,
    map_groups,
    configure_session,
    task_count,
)
from tallyhouse.llm.tokenization import END_ID, ID_TYPE, make_batch_tokenizer
from tallyhouse.sources.folder import Folder

_SEGMENT_SCHEMA = (
    "number int, file string, n_tokens long, doc_ids array<long>, lengths array<long>"
)
_LOOKUP_BITS = 16
_DOCUMENTS_PER_BATCH = 512


class TokenStore:
    """A token store in ``folder``, which executors must be able to open with Arrow: a shared mount, HDFS, S3 or GCS."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = configure_session(spark)
        self._folder = Folder(spark, folder)
        self._codes = f"{self._folder.uri}/codes"

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str | None = None,
        end_id: int = END_ID,
        segment_tokens: int = 1 << 23,
    ) -> None:
        """Tokenize each document, append ``end_id``, and write the documents in ascending id order.

        A segment ends with the document that brings it to ``segment_tokens``. Null or empty text yields only ``end_id``.
        Duplicate rows are stored once, and documents without an id sort last. An existing store is never overwritten.
        """
        sorted_docs = deduplicate(
            select_key_and_text(docs).repartitionByRange("key"), "key"
        ).sortWithinPartitions("key")
        tokenize = make_batch_tokenizer(self._spark, tokenizer_file, end_id)
        codes = self._codes
        segments = map_batches(
            sorted_docs,
            lambda batches: _write_segments(codes, segment_tokens, tokenize(batches)),
            _SEGMENT_SCHEMA,
        )
        segments.withColumn("task", spark_partition_id()).write.parquet(
            (self._folder / "segments").path
        )

    def segments(self) -> DataFrame:
        """Return one row per segment file, with its ``start`` offset in the stream and its document ids and lengths."""
        manifest = self._spark.read.schema(f"{_SEGMENT_SCHEMA}, task int").parquet(
            (self._folder / "segments").path
        )
        return with_offsets(manifest, "task", "number", "n_tokens", "start").drop(
            "task", "number"
        )

    def documents(self) -> DataFrame:
        """Read the stored documents: doc_id, start (token offset in the stream), n_tokens and ids."""
        read_segments = partial(_read_segments, self._codes)
        segments = self.segments().repartition(task_count(self._spark))
        return map_batches(
            segments,
            read_segments,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct stream ``position``, dropping null and out-of-range positions."""
        last_position = col("start") + col("n_tokens") - 1
        regions = sequence(
            shiftright("start", _LOOKUP_BITS), shiftright(last_position, _LOOKUP_BITS)
        )
        file_regions = self.segments().select(
            "file",
            "start",
            last_position.alias("last"),
            explode(regions).alias("region"),
        )
        distinct_positions = positions.select(col("position").cast("long")).distinct()
        lookups = distinct_positions.withColumn(
            "region", shiftright("position", _LOOKUP_BITS)
        ).join(file_regions, "region")
        lookups = lookups.filter("position BETWEEN start AND last").select(
            "region", "file", "start", "position"
        )
        return map_groups(
            lookups,
            "region",
            partial(_lookup_tokens, self._codes),
            "position long, token_id long",
        )


def _write_segments(codes: str, segment_tokens: int, batches: Batches) -> Batches:
    fs, folder = FileSystem.from_uri(codes)
    fs.create_dir(folder)
    for segment_number, (doc_ids, lengths, token_bytes) in enumerate(
        _fill_segments(batches, segment_tokens)
    ):
        file_name = f"{uuid.uuid4().hex}.dac"
        with fs.open_output_stream(f"{folder}/{file_name}") as file:
            file.write(addressable_codes.encode(np.frombuffer(token_bytes, ID_TYPE)))
        yield pa.record_batch(
            {
                "number": pa.array([segment_number], pa.int32()),
                "file": [file_name],
                "n_tokens": [sum(lengths)],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [lengths],
            }
        )


def _fill_segments(
    batches: Batches, segment_tokens: int
) -> Iterator[tuple[list, list[int], bytearray]]:
    """Pack documents into segments, yielding each segment's document ids, document lengths and token bytes."""
    doc_ids = []
    lengths = []
    token_bytes = bytearray()
    for batch in batches:
        for doc_id, data in zip(
            batch["key"].field("id").to_pylist(), batch["ids"].to_pylist()
        ):
            doc_ids.append(doc_id)
            lengths.append(len(data) // ID_TYPE.itemsize)
            token_bytes += data
            if len(token_bytes) >= segment_tokens * ID_TYPE.itemsize:
                yield doc_ids, lengths, token_bytes
                doc_ids = []
                lengths = []
                token_bytes = bytearray()
    if doc_ids:
        yield doc_ids, lengths, token_bytes


def _read_segments(codes: str, batches: Batches) -> Batches:
    fs, folder = FileSystem.from_uri(codes)
    for segment in (row for batch in batches for row in batch.to_pylist()):
        with fs.open_input_file(f"{folder}/{segment['file']}") as file:
            token_ids = CodeFile(file).read_all().astype(ID_TYPE, copy=False)
        offsets = np.cumsum([0, *segment["lengths"]])
        buffers = [
            None,
            pa.py_buffer((offsets * ID_TYPE.itemsize).astype(np.int32)),
            pa.py_buffer(token_ids),
        ]
        documents = {
            "doc_id": pa.array(segment["doc_ids"], pa.int64()),
            "start": segment["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers),
        }
        yield from pa.table(documents).to_batches(_DOCUMENTS_PER_BATCH)


def _lookup_tokens(
    codes: str, _region: int, names: tuple, starts: tuple, positions: tuple
) -> Iterator[tuple[int, int]]:
    fs, folder = FileSystem.from_uri(codes)
    for (file_name, start), lookups in groupby(
        sorted(zip(names, starts, positions)), lambda row: row[:2]
    ):
        with fs.open_input_file(f"{folder}/{file_name}") as file:
            token_ids = CodeFile(file)
            yield from (
                (position, token_ids[position - start]) for *_, position in lookups
            )
