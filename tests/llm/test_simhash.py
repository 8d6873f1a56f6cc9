import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import simhash, vantage_trees
from tallyhouse.llm.components import find_component_roots
from tests.llm import brute_force
from tests.llm.samples import documents, make_text
from tests.support import rows, values


def make_clustered_points(seed: int) -> np.ndarray:
    """Generate random points, chains of 1- to 4-bit flips, a dense cluster, and a cluster sharing its high 32 bits."""
    rng = random.Random(seed)

    def flip_bits(point: int, count: int, bit_width: int = 64) -> int:
        return point ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    points = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(1500))]
    for _ in range(1500):
        points.append(flip_bits(rng.choice(points), rng.randint(1, 4)))
    points += [flip_bits(points[2], rng.randint(2, 5)) for _ in range(1000)]
    points += [
        flip_bits(points[3], rng.randint(3, 9), bit_width=32) for _ in range(1000)
    ]
    return np.unique(np.array(points, np.uint64))


def brute_force_close_pairs(
    points: np.ndarray, max_distance: int
) -> set[tuple[int, int]]:
    is_close = np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    return set(map(tuple, np.argwhere(is_close).tolist()))


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "one\tTWO", "a b c d", "É é x y z", "a b " * 40_000 + "c"],
)
def test_fingerprint_matches_reference_simhash(text):
    assert simhash.fingerprint(text) % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_close_pairs_from_both_trees_match_brute_force(distance):
    points = make_clustered_points(distance)
    blocks = (
        block
        for mask in vantage_trees.HALF_MASKS
        for block in vantage_trees.find_close_pairs(points, mask, distance)
    )
    actual = {
        (min(pair), max(pair))
        for left, right in blocks
        for pair in zip(left.tolist(), right.tolist())
    }
    assert actual == brute_force_close_pairs(points, distance)


def test_vantage_tree_prunes_nearly_all_comparisons():
    points = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    _, leaves = vantage_trees.VantageTree(
        points, vantage_trees.HALF_MASKS[0], 3, leaf_size=256
    ).route(points)
    assert np.bincount(leaves).max() <= 256
    assert (np.bincount(leaves) ** 2).sum() < 0.02 * len(points) ** 2


def test_sharding_preserves_connected_components(spark):
    points = make_clustered_points(7)
    signed = points.view(np.int64).tolist()
    edges_df = vantage_trees.find_spanning_links(
        spark.createDataFrame(pa.table({"fingerprint": signed})), 3, shard_size=200
    )
    expected = brute_force.connected_components(
        signed, ((signed[a], signed[b]) for a, b in brute_force_close_pairs(points, 3))
    )
    assert dict(rows(find_component_roots(edges_df))) == {
        node: root for node, root in expected.items() if node != root
    }


def test_finds_components_of_long_chain_and_large_star_graphs(spark):
    chain_df = spark.range(100).selectExpr("id AS node", "id + 1 AS other")
    star_df = spark.range(1000, 3000).selectExpr("2999L AS node", "id AS other")
    assert rows(
        find_component_roots(chain_df.union(star_df)).groupBy("root").count()
    ) == [(0, 100), (1000, 1999)]


def test_keeps_one_document_per_near_duplicate_group(spark):
    long_text = make_text(3000, 1)
    docs_df = documents(
        spark,
        make_text(3000, 2),
        long_text + " more",
        long_text.upper(),
        None,
        " ",
        long_text,
    )
    assert values(simhash.drop_near_duplicates(docs_df), "doc_id") == [0, 1, 3]
