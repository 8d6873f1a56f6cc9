"""Pack documents into fixed-length training sequences, splitting only documents that exceed the sequence length.

Chunks are sorted by length and assigned to shards round-robin, so each shard has the corpus's length distribution and
packs nearly as well as the full corpus would. Every shard is solved by several islands of a grouping genetic algorithm
(``bin_evolution``). Each island is a row that Spark may process on any executor; between epochs, a shuffle migrates
each island's best packing to the next island of its shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from tallyhouse.llm.bin_evolution import Island
from tallyhouse.llm.corpus import select_key_and_text, deduplicate
from tallyhouse.llm.offsets import with_offsets
from tallyhouse.llm.runtime import flat_map, materialize, task_count
from tallyhouse.llm.tokenization import END_ID, ID_TYPE, token_count, tokenize

CAPACITY = 1024


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings. Each island produces ``generations`` offspring in each of the ``epochs``."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 20
    seed: int = 0


def chunk_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and split them into chunks. Columns: key, doc_id, piece, start, length, ids.

    Every chunk after a document's first has ``capacity`` tokens. Null or empty text produces only ``end_id``.
    """
    num_tokens = token_count("ids")

    def build_chunk(end: Column, number: Column) -> Column:
        start = greatest(end - capacity, lit(0))
        ids = substring(
            "ids", start * ID_TYPE.itemsize + 1, (end - start) * ID_TYPE.itemsize
        )
        return struct(
            number.alias("piece"),
            start.alias("start"),
            (end - start).alias("length"),
            ids.alias("ids"),
        )

    chunk_ends = sequence((num_tokens - 1) % capacity + 1, num_tokens, lit(capacity))
    encoded = tokenize(select_key_and_text(docs), tokenizer_file, end_id)
    return encoded.select(
        "key", col("key.id").alias("doc_id"), inline(transform(chunk_ends, build_chunk))
    )


def pack(
    chunks: DataFrame, capacity: int = CAPACITY, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each row of ``chunks`` (key, piece, length and any other columns).

    A sequence has at most ``capacity`` tokens and no gaps. Duplicate chunks are packed once. The result is
    deterministic for the given chunks and seed, regardless of partitioning or task retries.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    ranked = materialize(_rank_by_length(chunks))
    partial_chunks = ranked.filter(col("length") < capacity)
    num_shards = max(-(-partial_chunks.count() // search.shard_pieces), 1)

    # The sequence id is the rank of its first chunk. A full-length chunk forms its own sequence.
    bin_window = Window.partitionBy(col("rank") % num_shards, "bin").orderBy("rank")
    assignments = _evolve(partial_chunks, num_shards, capacity, search).select(
        "rank",
        F.min("rank").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(bin_window) - col("length")).alias("offset"),
    )
    plan = ranked.join(assignments, "rank", "left").select(
        "key",
        "piece",
        coalesce("sequence_id", "rank").alias("sequence_id"),
        coalesce("offset", lit(0)).alias("offset"),
    )
    return (
        deduplicate(chunks, "key", "piece")
        .join(plan, ["key", "piece"])
        .select(*chunks.columns, "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus chunk ``offsets`` and ``doc_ids`` for attention masks."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    ).alias("ids")
    metadata_cols = [
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
    ]
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select("sequence_id", ids, *metadata_cols)
    )


def _rank_by_length(chunks: DataFrame) -> DataFrame:
    """Rank distinct chunks from 0, shortest first. Salting avoids skew when most chunks have the same length."""
    salt = pmod(xxhash64("key", "piece"), lit(isqrt(chunks.count()) + 1)).alias("salt")
    salted = chunks.select("key", "piece", "length", salt).distinct()
    bucket_offsets = with_offsets(
        salted.groupBy("length", "salt").count(), "length", "salt", "count", "first"
    )
    rank = (
        col("first")
        + row_number().over(
            Window.partitionBy("length", "salt").orderBy("key", "piece")
        )
        - 1
    )
    return salted.join(bucket_offsets, ["length", "salt"]).select(
        "key", "piece", "length", rank.alias("rank")
    )


def _evolve(
    partial_chunks: DataFrame, num_shards: int, capacity: int, search: SearchConfig
) -> DataFrame:
    """Run the genetic search and return (rank, length, bin) for every chunk in each shard's best packing."""
    num_tasks = min(
        task_count(partial_chunks.sparkSession), num_shards * search.islands
    )
    sizes = sort_array(collect_list(col("length").cast("int"))).alias("sizes")
    sizes_by_shard = partial_chunks.groupBy(
        (col("rank") % num_shards).alias("shard")
    ).agg(sizes)
    island_ids = explode(sequence(lit(0), lit(search.islands - 1))).alias("island")
    islands = sizes_by_shard.select(
        "shard",
        island_ids,
        "sizes",
        array().cast("array<array<int>>").alias("packings"),
    )

    schema = "shard long, island int, sizes array<int>, packings array<array<int>>, cost array<long>"
    for epoch in range(search.epochs):
        islands = (
            _migrate(islands, search.islands, num_tasks)
            if epoch
            else islands.repartition(num_tasks, "shard", "island")
        )
        islands = flat_map(
            islands, [], partial(_run_epoch, capacity, search, epoch), schema
        )

    best_packing = F.min(
        struct("cost", "island", "sizes", col("packings")[0].alias("bins"))
    ).alias("best")
    items = posexplode(
        arrays_zip(col("best.sizes").alias("length"), col("best.bins").alias("bin"))
    )
    assignments = (
        islands.groupBy("shard")
        .agg(best_packing)
        .select("shard", items.alias("slot", "item"))
    )
    return assignments.select(
        (col("slot").cast("long") * num_shards + col("shard")).alias("rank"), "item.*"
    )


def _migrate(islands: DataFrame, num_islands: int, num_tasks: int) -> DataFrame:
    """Copy each island's best packing into the population of the next island in the ring."""
    neighbour = ((col("island") + 1) % num_islands).alias("island")
    routes = array(
        struct("island", "packings"),
        struct(neighbour, F.slice("packings", 1, 1).alias("packings")),
    )
    migrated = islands.select("shard", "sizes", inline(routes)).repartition(
        num_tasks, "shard", "island"
    )
    packings = sort_array(flatten(collect_list("packings"))).alias("packings")
    return migrated.groupBy("shard", "island").agg(
        first("sizes").alias("sizes"), packings
    )


def _run_epoch(
    capacity: int,
    search: SearchConfig,
    epoch: int,
    shard: int,
    number: int,
    sizes: list[int],
    packings: list[list[int]],
) -> Iterator[tuple]:
    island = Island(sizes, capacity, [search.seed, shard, number, epoch])
    population = island.evolve(packings, search.population, search.generations)
    yield shard, number, sizes, population, island.cost(population[0])
