"""Remove long passages that occur more than once in the corpus, using a sparse, distributed suffix array.

A **window** is ``min_length`` consecutive bytes of a document, and its **anchor** is the position of its minimizer
(the n-gram with the smallest hash). Equal windows have equal anchors, so only the suffixes at anchors need sorting,
about one in 185. The windows that share an anchor form its **context**. Contexts are partitioned by n-gram into
suffix array buckets. Each bucket is ordered by deep-shallow sorting (``suffix_sort``), and the common prefixes of
adjacent suffixes determine exactly which windows repeat.

Identical contexts are deduplicated and shuffled once, with their occurrence count. A skewed n-gram that still has too
many contexts, such as one from a footer on every page, is split up by re-anchoring its contexts with longer n-grams.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.corpus import select_key_and_text, deduplicate
from tallyhouse.llm.rolling_hash import RollingHash
from tallyhouse.llm.runtime import flat_map, map_groups, materialize
from tallyhouse.llm.suffix_sort import common_prefix_length, deep_shallow_argsort
from tallyhouse.operators.joins import keep_matching

MIN_LENGTH = 400

_FIRST_GRAM, _NARROWING = 32, 8
_BLOCK_WINDOWS = 1 << 18


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_size: int = 2000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs elsewhere in the corpus.

    The other occurrence may be in the same document and may overlap. All occurrences are removed, and matches never
    cross document boundaries. The result has one row per document: doc_id, n_bytes, the maximal removed ``spans``
    (start, end) as UTF-8 byte offsets, and the ``kept`` bytes. A span boundary may split a multi-byte character.

    Nothing is removed from null, empty or short texts. Fully duplicated rows count as one document (see
    ``corpus``). ``bucket_size`` limits how many suffixes are sorted together and does not affect the result.
    """
    texts = select_key_and_text(docs).select(
        "key",
        lit(1).cast("long").alias("copies"),
        col("text").cast("binary").alias("data"),
    )
    repeated_spans = materialize(
        _find_repeated_spans(
            texts, min_length, min(_FIRST_GRAM, (min_length + 1) // 2), bucket_size
        )
    )
    spans = repeated_spans.groupBy("key").agg(
        sort_array(collect_list(array("start", "end"))).alias("spans")
    )
    texts_with_spans = (
        deduplicate(texts, "key")
        .join(spans, "key", "left")
        .select(col("key.id").alias("doc_id"), "data", "spans")
    )
    schema = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return flat_map(texts_with_spans, ["doc_id"], _remove_spans, schema)


def _find_repeated_spans(
    texts: DataFrame, min_length: int, gram: int, bucket_size: int
) -> DataFrame:
    """Return spans (key, start, end) that together cover the repeated windows of ``texts`` (key, copies, data)."""
    schema = "gram long, digest binary, start int, length int, anchor int"
    occurrences = materialize(
        flat_map(
            texts,
            ["key", "copies"],
            partial(_extract_contexts, min_length, gram),
            schema,
        )
    )
    repeated_grams = (
        occurrences.groupBy("gram")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
    )
    occurrences = materialize(
        keep_matching(occurrences, repeated_grams, "gram").distinct()
    )

    contexts = materialize(_deduplicate_contexts(occurrences, texts))
    skewed_grams = materialize(
        contexts.groupBy("gram")
        .count()
        .filter(col("count") > bucket_size)
        .select("gram")
    )
    buckets = contexts.join(skewed_grams, "gram", "left_anti")
    context_spans = map_groups(
        buckets,
        "gram",
        partial(_find_repeats_in_bucket, min_length),
        "digest binary, low int, high int",
    )
    if not skewed_grams.isEmpty():
        # Recursion stops at the latest when the n-gram fills the window, since each n-gram then has one context.
        skewed_contexts = contexts.join(skewed_grams, "gram", "left_semi").select(
            col("digest").alias("key"), "copies", "data"
        )
        next_gram_length = min_length - (min_length - gram) // _NARROWING
        context_spans = context_spans.union(
            _find_repeated_spans(
                skewed_contexts, min_length, next_gram_length, bucket_size
            )
        )
    occurrence_spans = occurrences.join(materialize(context_spans), "digest")
    return occurrence_spans.selectExpr(
        "key", "start + low AS start", "start + high AS end"
    )


def _deduplicate_contexts(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate contexts by 128-bit digest, counting their copies and reading the bytes from one occurrence."""
    first_occurrence = F.min(struct("key", "start", "length", "anchor")).alias("place")
    context_counts = occurrences.groupBy("digest", "gram").agg(
        F.sum("copies").alias("copies"), first_occurrence
    )
    context_struct = struct(
        "gram", "digest", "copies", "place.anchor", "place.start", "place.length"
    )
    contexts_by_key = context_counts.groupBy(col("place.key").alias("key")).agg(
        collect_list(context_struct).alias("wanted")
    )

    def with_bytes(context: Column) -> Column:
        data = substring("data", context["start"] + 1, context["length"])
        return context.dropFields("start", "length").withField("data", data)

    return (
        deduplicate(texts.drop("copies"), "key")
        .join(contexts_by_key, "key")
        .select(inline(transform("wanted", with_bytes)))
    )


def _extract_contexts(min_length: int, gram: int, data: bytes) -> Iterator[tuple]:
    """Yield (n-gram hash, digest, start, length, anchor offset) for each context of a text."""
    for block_start in range(0, len(data) - min_length + 1, _BLOCK_WINDOWS):
        block = data[block_start : block_start + _BLOCK_WINDOWS + min_length - 1]
        anchors = _leftmost_minima(
            RollingHash(np.frombuffer(block, np.uint8)).windows(gram),
            min_length - gram + 1,
        )
        context_starts = [
            0,
            *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(),
        ]
        for (start, next_start), anchor in zip(
            pairwise([*context_starts, len(anchors)]), anchors[context_starts].tolist()
        ):
            context = block[start : next_start + min_length - 1]
            gram_hash = xxh64_intdigest(block[anchor : anchor + gram]) - 2**63
            yield gram_hash, blake2b(
                context, digest_size=16
            ).digest(), block_start + start, len(context), anchor - start


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes, by their upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima & index_mask


def _find_repeats_in_bucket(
    min_length: int,
    _gram: int,
    digests: Sequence,
    copies: Sequence,
    anchors: Sequence,
    contexts: Sequence,
) -> Iterator[tuple[bytes, int, int]]:
    """Yield the span that repeated windows cover in each context. It is contiguous, since all contain the anchor.

    Two contexts share a window if their matching bytes before and after the anchor total at least ``min_length``.
    Suffix array intervals are merged in descending order of longest common prefix (LCP). Each interval stays sorted
    by the reversed bytes before the anchor, so an entry's best match is adjacent to it.
    """
    suffixes = [context[anchor:] for context, anchor in zip(contexts, anchors)]
    reversed_prefixes = [
        context[:anchor][::-1] for context, anchor in zip(contexts, anchors)
    ]
    match_extents = {
        index: (anchors[index], len(suffixes[index]))
        for index, count in enumerate(copies)
        if count > 1
    }

    suffix_array = deep_shallow_argsort(suffixes)
    lcp_array = [
        common_prefix_length(suffixes[left], suffixes[right])
        for left, right in pairwise(suffix_array)
    ]
    interval_by_index = {
        index: [(reversed_prefixes[index], index)] for index in suffix_array
    }
    for bytes_after, (left, right) in sorted(
        zip(lcp_array, pairwise(suffix_array)), reverse=True
    ):
        smaller, larger = sorted(
            (interval_by_index[left], interval_by_index[right]), key=len
        )
        for entry in smaller:
            insert_at = bisect_left(larger, entry)
            for neighbour in larger[max(insert_at - 1, 0) : insert_at + 1]:
                bytes_before = common_prefix_length(entry[0], neighbour[0])
                for _, index in (
                    (entry, neighbour)
                    if bytes_before + bytes_after >= min_length
                    else ()
                ):
                    max_before, max_after = match_extents.get(index, (0, 0))
                    match_extents[index] = max(max_before, bytes_before), max(
                        max_after, bytes_after
                    )
            larger.insert(insert_at, entry)
            interval_by_index[entry[1]] = larger
    for index, (bytes_before, bytes_after) in match_extents.items():
        yield digests[index], anchors[index] - bytes_before, anchors[
            index
        ] + bytes_after


def _remove_spans(data: bytes, spans: list[list[int]] | None) -> Iterator[tuple]:
    merged: list[tuple[int, int]] = []
    for start, end in spans or ():
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    gaps = pairwise([(0, 0), *merged, (len(data), len(data))])
    yield len(data), merged, b"".join(data[start:end] for (_, start), (end, _) in gaps)
