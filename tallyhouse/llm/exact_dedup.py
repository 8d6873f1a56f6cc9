"""Exact deduplication by content hash, with a byte comparison to rule out collisions. Uses only DataFrame functions.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space. Null and
empty texts are treated as equal. See ``corpus`` for how duplicate rows and missing ids are handled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    md5,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.llm.corpus import keep_documents, select_key_and_text, deduplicate
from tallyhouse.llm.runtime import materialize
from tallyhouse.operators.joins import keep_matching, lookup

# Matches any whitespace run except a single space, where the replacement would be a no-op.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_BLOOM_CELL_BITS = 20


def find_duplicate_groups(
    docs: DataFrame, content_hash: Callable[[Column], Column] = md5
) -> DataFrame:
    """Return one row per document: key, doc_id, keep_id, group_size, kept, and text_sha256 of the normalized text.

    Each duplicate group keeps the document with the smallest id. Documents are grouped by their 128-bit
    ``content_hash``, and only those that share a hash are compared byte by byte. A group is never collected into one
    task: it is partially aggregated in each task first, and the joins back to its members are split for large groups.
    """
    texts = select_key_and_text(docs)
    content = (
        regexp_replace("text", _IRREGULAR_WHITESPACE, " ")
        .cast("binary")
        .alias("content")
    )
    digest = content_hash(col("content")).alias("hash")
    checksum = sha2("content", 256).alias("text_sha256")
    hashed = materialize(
        texts.select("key", content).select("key", digest, checksum).distinct()
    )

    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1")
    candidates = _lookup_texts(
        texts,
        materialize(keep_matching(hashed, duplicate_hashes, "hash").select("key")),
    )
    members = materialize(candidates.select("key", content).select("*", digest))
    groups = members.groupBy("hash", "content").agg(
        F.min("key").alias("keeper"), count("*").alias("size")
    )
    verified = lookup(members, groups, ["hash", "content"]).select(
        "key", "keeper", "size"
    )

    canonical_key = coalesce("keeper", "key")
    return hashed.join(verified, "key", "left").select(
        "key",
        col("key.id").alias("doc_id"),
        canonical_key["id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (canonical_key == col("key")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per distinct normalized text, preserving all columns."""
    return keep_documents(docs, find_duplicate_groups(docs).filter("kept"))


def _lookup_texts(
    texts: DataFrame, keys: DataFrame, cell_bits: int = _BLOOM_CELL_BITS
) -> DataFrame:
    """Return one row of ``texts`` per key in ``keys``, filtering out most other rows before the shuffle.

    The keys are added to a Bloom filter of at most 2 ** ``cell_bits`` 64-bit cells, so it is safe to broadcast. False
    positives are dropped right after the single shuffle, so a saturated filter adds no further cost.
    """
    cell_index = shiftrightunsigned(xxhash64("key"), 64 - cell_bits)
    bitmask = expr(
        "shiftleft(1L, int(xxhash64(key) & 63)) | shiftleft(1L, int(xxhash64(key) >> 6 & 63))"
    )
    bloom = keys.groupBy(cell_index.alias("cell")).agg(bit_or(bitmask).alias("marked"))
    might_contain = (cell_index == bloom.cell) & (
        bitmask.bitwiseAND(bloom.marked) == bitmask
    )
    return deduplicate(
        texts.join(broadcast(bloom), might_contain, "left_semi"), "key"
    ).join(keys, "key", "left_semi")
