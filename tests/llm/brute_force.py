"""Brute-force reference implementations of the corpus operators."""

import math
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import groupby

import xxhash
from tokenizers import Tokenizer

from tallyhouse.llm.tokenization import default_tokenizer_file


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def find_known_secrets(text: str) -> list[tuple[str, int, int]]:
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    secrets = [
        *(
            ("assign", *match.span())
            for match in re.finditer(assign_regex, text, re.I | re.A)
            if len(match[2]) >= 6
        ),
        *(
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ),
        *(
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ),
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def peak_entropy(value: str, window: int) -> float | None:
    histograms = (
        Counter(value[start : start + window]).values()
        for start in range(len(value) - window + 1)
    )
    return max(
        (
            sum(-n / window * math.log2(n / window) for n in counts)
            for counts in histograms
        ),
        default=None,
    )


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


def token_ids(text: str | None) -> list[int]:
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


def packed_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def crc32(ids: Sequence[int]) -> int:
    return zlib.crc32(packed_ids(ids))


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> int:
    free_space: list[int] = []
    for size in sorted(sizes, reverse=True):
        best_fit = min((space for space in free_space if space >= size), default=None)
        if best_fit is not None:
            free_space.remove(best_fit)
        free_space.append((capacity if best_fit is None else best_fit) - size)
    return len(free_space)


def greedy_tiles(
    item: Sequence, doc: Sequence, min_match: int
) -> list[tuple[int, int, int]]:
    item, doc, tiles = list(item), list(doc), []

    def match_length(item_pos: int, doc_pos: int) -> int:
        pairs = list(zip(item[item_pos:], doc[doc_pos:]))
        return next(
            (length for length, (a, b) in enumerate(pairs) if a != b), len(pairs)
        )

    while True:
        matches = [
            (-match_length(i, j), i, j)
            for i, a in enumerate(item)
            for j, b in enumerate(doc)
            if a == b
        ]
        neg_length, i, j = min(matches, default=(0, 0, 0))
        if -neg_length < min_match:
            return tiles
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length], doc[j : j - neg_length] = [object()] * -neg_length, [
            object()
        ] * -neg_length


def remove_repeated_spans(
    texts: dict[int, str], length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes of each text."""
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}

    def hash_windows(data: bytes) -> list[int]:
        return [
            hash(data[start : start + length])
            for start in range(len(data) - length + 1)
        ]

    counts = Counter(
        window_hash for data in encoded.values() for window_hash in hash_windows(data)
    )
    results = {}
    for doc_id, data in encoded.items():
        removal_mask = bytearray(len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def simhash(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def find_exact_notices(
    text: str, phrases: dict[str, str]
) -> tuple[int, list[tuple[int, str]]]:
    """Return the word count and the (start word index, label) of each exact phrase match."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    return len(words), matches


def assert_gapless(placements: list[tuple[int, int, int]], capacity: int) -> None:
    """Assert that (sequence_id, offset, length) rows fill each sequence contiguously from 0, within ``capacity``."""
    for _, segments in groupby(sorted(placements), lambda segment: segment[0]):
        next_offset = 0
        for _, offset, length in segments:
            assert offset == next_offset
            next_offset += length
        assert next_offset <= capacity
