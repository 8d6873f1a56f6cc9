import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import packing
from tallyhouse.llm.bin_evolution import Island, bin_count_lower_bound
from tests.llm import brute_force
from tests.llm.samples import documents, make_text
from tests.support import rows


def make_triplet_sizes(num_bins: int, seed: int) -> list[int]:
    """Generate size triplets that each fill a bin of 1,000 exactly, a hard case for best-fit decreasing."""
    rng, sizes = random.Random(seed), []
    for _ in range(num_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        sizes += [first, second, 1000 - first - second]
    return sizes


def make_pieces_df(spark, sizes):
    return spark.createDataFrame(
        [(n, 0, size) for n, size in enumerate(sizes)],
        "key long, piece int, length long",
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40), st.integers(0, 99))
def test_packings_are_valid_and_never_worse_than_best_fit_decreasing(sizes, seed):
    island = Island(sizes, 20, [seed])
    population = island.evolve([], 3, 10)
    for assignment in [*population, island.cross(population[0], population[-1])]:
        assert (
            1 <= np.bincount(assignment, sizes).min()
            and np.bincount(assignment, sizes).max() <= 20
        )
    lower_bound = bin_count_lower_bound(np.array(sizes), 20)
    assert (
        sum(sizes) / 20
        <= lower_bound
        <= population[0].max() + 1
        <= brute_force.best_fit_decreasing(sizes, 20)
    )


def test_genetic_search_outperforms_best_fit_decreasing(spark):
    sizes = make_triplet_sizes(120, seed=1)
    packed_df = packing.pack(
        make_pieces_df(spark, sizes), 1000, packing.SearchConfig(shard_pieces=180)
    )
    placements = rows(packed_df, "sequence_id offset length")
    brute_force.assert_gapless(placements, 1000)
    assert len(placements) == len(sizes)
    assert (
        len({sequence for sequence, _, _ in placements})
        <= 128
        < brute_force.best_fit_decreasing(sizes, 1000)
    )


def test_migration_copies_best_packing_to_next_island(spark):
    populations = [
        (0, island, [5], [[10 * island], [10 * island + 1]]) for island in range(3)
    ]
    islands_df = spark.createDataFrame(
        populations,
        "shard long, island int, sizes array<int>, packings array<array<int>>",
    )
    assert rows(packing._migrate(islands_df, 3, 2), "island packings") == [
        (0, [[0], [1], [20]]),
        (1, [[0], [10], [11]]),
        (2, [[10], [20], [21]]),
    ]


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = make_pieces_df(spark, [7] * 150 + [10, 3, 2, 1, 4] * 30)
    config = packing.SearchConfig(shard_pieces=64, epochs=2)
    single_partition, multi_partition = (
        rows(packing.pack(pieces_df.repartition(n), 10, config)) for n in (1, 5)
    )
    assert single_partition == multi_partition


def test_only_long_documents_are_chunked_and_sequences_preserve_tokens(spark):
    texts = [
        None,
        "a" + " a" * 14,
        "a" + " a" * 15,
        "a" + " a" * 30,
        *(make_text(n, n) for n in range(12)),
    ]
    packed_df = packing.pack(
        packing.chunk_documents(documents(spark, *texts), 16),
        16,
        packing.SearchConfig(epochs=1),
    )
    pieces = rows(packed_df, "doc_id piece start length sequence_id offset")
    assert [piece[:4] for piece in pieces[:6]] == [
        (0, 0, 0, 1),
        (1, 0, 0, 16),
        (2, 0, 0, 1),
        (2, 1, 1, 16),
        (3, 0, 0, 16),
        (3, 1, 16, 16),
    ]
    sequences = dict(rows(packing.assemble_sequences(packed_df), "sequence_id ids"))
    restored = [b""] * len(texts)
    for doc_id, _, _, length, sequence_id, offset in pieces:
        restored[doc_id] += sequences[sequence_id][4 * offset : 4 * (offset + length)]
    assert restored == [
        brute_force.packed_ids(brute_force.token_ids(text)) for text in texts
    ]
