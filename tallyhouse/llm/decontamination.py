"""Find documents that contain benchmark test items, including edited or reordered copies.

Texts are compared as words, ignoring case and punctuation. A **seed** is an n-gram of ``min_match`` words. Documents
and items are joined on shared seeds, each candidate pair is tiled (``string_tiling``), and a document is contaminated
if the tiles cover enough of the item. Two filters keep the join small without introducing false negatives:

- A fixed-size Bloom filter of the benchmark's seeds (``sieve``) discards most corpus words during the scan.
- Prefix filtering excludes an item's most frequent seeds as long as they alone can't reach the coverage threshold.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    posexplode,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
)

from tallyhouse.llm.corpus import (
    drop_documents,
    select_key_and_text,
    deduplicate,
    row_key,
    text_or_empty,
)
from tallyhouse.llm.rolling_hash import RollingHash
from tallyhouse.llm.runtime import flat_map, materialize, task_count
from tallyhouse.llm.string_tiling import greedy_string_tiling
from tallyhouse.llm.words import SPACE, to_normalized_code_points, to_words
from tallyhouse.operators.joins import lookup

MIN_MATCH, MIN_COVERAGE = 4, 0.5


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    sieve_bits: int = 26,
) -> DataFrame:
    """Return document-item pairs where tiles of ``min_match`` or more words cover at least ``min_coverage`` of an item.

    ``benchmark`` has item_id and text. The result has key, doc_id, item_id, coverage and tiles. Each tile holds its
    zero-based word offsets in the item and in the document, and its length.

    Texts that are null, empty or shorter than ``min_match`` words never match. Documents and items are deduplicated.
    The Bloom filter has 2 ** ``sieve_bits`` bits regardless of benchmark size; saturating it only affects performance.
    """
    item_texts = deduplicate(
        benchmark.select(
            row_key("item_id").alias("item"), text_or_empty().alias("text")
        ),
        "item",
    )
    item_schema = "item_words array<string>, seeds array<long>"
    items = materialize(
        flat_map(item_texts, ["item"], partial(_tokenize_item, min_match), item_schema)
    )

    extract_excerpt = partial(
        _extract_excerpt, min_match, _build_seed_bitmap(items, sieve_bits), sieve_bits
    )
    excerpt_schema = "places array<int>, doc_words array<string>, seeds array<long>"
    excerpts = materialize(
        deduplicate(
            flat_map(
                select_key_and_text(docs), ["key"], extract_excerpt, excerpt_schema
            ),
            "key",
        )
    )

    pairs = (
        _find_candidate_pairs(excerpts, items, min_match, min_coverage)
        .join(items.drop("seeds"), "item")
        .repartition(task_count(docs.sparkSession), "key")
        .join(excerpts.drop("seeds"), "key")
        .select(
            "key", col("item.id").alias("item_id"), "item_words", "places", "doc_words"
        )
    )
    tile_schema = "coverage double, tiles array<struct<item_start: int, doc_start: int, length: int>>"
    overlaps = flat_map(
        pairs,
        ["key", "item_id"],
        partial(_score_overlap, min_match, min_coverage),
        tile_schema,
    )
    return overlaps.select(
        "key", col("key.id").alias("doc_id"), "item_id", "coverage", "tiles"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the rows of ``docs`` that don't overlap any benchmark item, preserving all columns."""
    overlaps = find_overlaps(docs, benchmark, min_match, min_coverage)
    return drop_documents(docs, materialize(overlaps.select("key").distinct()))


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the distinct (key, item) pairs that share at least one of the item's required seeds."""
    doc_seeds = excerpts.select("key", explode("seeds").alias("seed"))
    item_seeds = items.select(
        "item",
        size("item_words").alias("n_words"),
        posexplode("seeds").alias("at", "seed"),
    )
    shared_seeds = lookup(
        item_seeds, doc_seeds.groupBy("seed").count(), "seed", "inner"
    )
    by_frequency = sort_array(
        collect_list(struct("count", "at", "seed")), asc=False
    ).alias("seeds")
    ranked = (
        shared_seeds.groupBy("item", "n_words")
        .agg(by_frequency)
        .select("item", "n_words", "seeds.at", "seeds.seed")
    )
    required_seeds = flat_map(
        ranked,
        ["item"],
        partial(_select_required_seeds, min_match, min_coverage),
        "seed long",
    )
    return doc_seeds.join(required_seeds, "seed").select("key", "item").distinct()


def _select_required_seeds(
    min_match: int,
    min_coverage: float,
    n_words: int,
    starts: list[int],
    seeds: list[int],
) -> list[tuple[int]]:
    """Skip the most frequent seeds while they cover less than ``min_coverage``. A match must have one of the rest."""
    covered: set[int] = set()
    for index, start in enumerate(starts):
        covered.update(range(start, start + min_match))
        if len(covered) / n_words >= min_coverage:
            return [(seed,) for seed in set(seeds[index:])]
    return []


def _build_seed_bitmap(items: DataFrame, sieve_bits: int) -> Broadcast:
    """Broadcast a bitmap of the benchmark's seeds, indexed by their leading bits and stored as 64-bit blocks."""
    bit_indices = items.select(explode("seeds").alias("seed")).select(
        shiftrightunsigned("seed", 64 - sieve_bits).alias("bit")
    )
    blocks = (
        bit_indices.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(max(1 << sieve_bits >> 6, 1), np.uint64)
    bitmap[blocks[0].to_numpy()] = blocks[1].to_numpy().view(np.uint64)
    return items.sparkSession.sparkContext.broadcast(bitmap)


def _seeds(code_points: np.ndarray, min_match: int) -> np.ndarray:
    word_boundaries = np.flatnonzero(code_points == SPACE)
    return RollingHash(code_points).between(
        word_boundaries[:-min_match], word_boundaries[min_match:]
    )


def _tokenize_item(min_match: int, text: str) -> Iterator[tuple]:
    code_points = to_normalized_code_points(text)
    yield to_words(code_points), _seeds(code_points, min_match).view(np.int64)


def _extract_excerpt(
    min_match: int, sieve: Broadcast, sieve_bits: int, text: str
) -> Iterator[tuple]:
    """Yield the word positions, words and hashes of seeds that pass the Bloom filter. Tiles can't occur elsewhere."""
    code_points = to_normalized_code_points(text)
    seeds = _seeds(code_points, min_match)
    bit_indices = seeds >> 64 - sieve_bits
    hits = np.flatnonzero(sieve.value[bit_indices >> 6] >> (bit_indices & 63) & 1)
    if len(hits):
        positions = np.unique(hits[:, None] + np.arange(min_match)).tolist()
        words = to_words(code_points)
        yield positions, [words[position] for position in positions], np.unique(
            seeds[hits]
        ).view(np.int64)


def _score_overlap(
    min_match: int,
    min_coverage: float,
    item_words: list[str],
    places: list[int],
    doc_words: list[str],
) -> Iterator[tuple]:
    # Insert a null sentinel after each contiguous run so that tiles can't span gaps in the excerpt.
    words_by_position = dict.fromkeys(position + 1 for position in places) | dict(
        zip(places, doc_words)
    )
    places = sorted(words_by_position)
    tiles = greedy_string_tiling(
        item_words, [words_by_position[position] for position in places], min_match
    )
    coverage = sum(tile.length for tile in tiles) / len(item_words)
    if coverage >= min_coverage:
        yield coverage, [
            (tile.item_start, places[tile.doc_start], tile.length)
            for tile in sorted(tiles)
        ]
