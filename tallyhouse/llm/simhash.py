"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Documents are linked if their fingerprints are within a small Hamming distance, and each connected component is a
group. The search (``vantage_trees``) runs on distinct fingerprints, so exact duplicates add no search cost.
"""

from itertools import batched, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_intdigest

from tallyhouse.llm.components import find_component_roots
from tallyhouse.llm.corpus import keep_documents, select_key_and_text
from tallyhouse.llm.runtime import flat_map, materialize
from tallyhouse.llm.vantage_trees import find_spanning_links
from tallyhouse.operators.joins import lookup

SHINGLE_WORDS, MAX_DISTANCE = 3, 3

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits that are set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words forms a single
    shingle, and one without words has the fingerprint 0.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    bit_votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hashes
        )
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document: key, doc_id, fingerprint, component_id (the smallest id in its group) and kept.

    Null, empty and blank texts have the fingerprint 0 and are linked like any other. For duplicate rows and missing
    ids, see ``corpus``.
    """
    hashed = flat_map(
        select_key_and_text(docs),
        ["key"],
        lambda text: [(fingerprint(text, shingle_words),)],
        "fingerprint long",
    )
    fingerprints = materialize(hashed.distinct())
    roots = find_component_roots(
        find_spanning_links(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    min_keys = members.groupBy("root").agg(F.min("key").alias("first"))
    return lookup(members, min_keys, "root").select(
        "key",
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("first.id").alias("component_id"),
        (col("key") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    return keep_documents(
        docs,
        find_near_duplicate_groups(docs, shingle_words, max_distance).filter("kept"),
    )
