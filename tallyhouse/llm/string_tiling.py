"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Tiles are token runs common to two sequences that do not overlap in either one. They may appear in any order, so a
passage whose sentences were reordered is still matched.
"""

import heapq
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.rolling_hash import RollingHash


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def greedy_string_tiling(
    item: Sequence[Hashable], doc: Sequence[Hashable], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, until none has at least ``min_match`` tokens.

    Ties are broken by earliest start in the item, then in the document. Each pass uses rolling hashes to find runs
    of at least the current search length, and the next pass halves that length.
    """
    token_ids: dict[Hashable, int] = {}
    sequences = [
        _TokenSequence(
            [token_ids.setdefault(token, len(token_ids)) for token in tokens]
        )
        for tokens in (item, doc)
    ]
    tiles = []
    for exponent in reversed(
        range((min(len(item), len(doc)) // min_match).bit_length())
    ):
        tiles += _mark_runs(*sequences, min_match << exponent)
    return tiles


class _TokenSequence:
    def __init__(self, tokens: list[int]):
        self.tokens = np.array(tokens, np.int64)
        self.free = np.ones(len(tokens), bool)
        self._hashes = RollingHash(self.tokens)

    def free_windows(self, length: int) -> Iterator[tuple[int, int, int | None]]:
        """Yield each unmarked window's start, hash and preceding token (None if marked or absent)."""
        marked_counts = np.append(0, (~self.free).cumsum())
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        for start, window_hash in zip(
            starts.tolist(), self._hashes.between(starts, starts + length).tolist()
        ):
            yield start, window_hash, (
                int(self.tokens[start - 1]) if start and self.free[start - 1] else None
            )


def _mark_runs(
    item: _TokenSequence, doc: _TokenSequence, min_length: int
) -> Iterator[Tile]:
    """Mark runs as tiles, longest first. If a run overlaps an earlier tile, requeue its unmarked parts."""
    heap = sorted(
        (-run.length, run.item_start, run.doc_start)
        for run in _find_maximal_runs(item, doc, min_length)
    )
    while heap:
        neg_length, item_start, doc_start = heapq.heappop(heap)
        item_free = item.free[item_start : item_start - neg_length]
        doc_free = doc.free[doc_start : doc_start - neg_length]
        both_free = item_free & doc_free
        if both_free.all():
            item_free[:] = doc_free[:] = False
            yield Tile(item_start, doc_start, -neg_length)
        elif np.count_nonzero(both_free) >= min_length:
            for start, end in (
                np.flatnonzero(np.diff(both_free, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if end - start >= min_length:
                    heapq.heappush(
                        heap, (start - end, item_start + start, doc_start + start)
                    )


def _find_maximal_runs(
    item: _TokenSequence, doc: _TokenSequence, min_length: int
) -> Iterator[Tile]:
    """Yield the unmarked common runs of at least ``min_length`` tokens that can't be extended at either end."""
    windows_by_hash = defaultdict(lambda: defaultdict(list))
    for item_start, window_hash, prev_token in item.free_windows(min_length):
        windows_by_hash[window_hash][prev_token].append(item_start)
    for doc_start, window_hash, prev_token in (
        doc.free_windows(min_length) if windows_by_hash else ()
    ):
        for item_prev_token, item_starts in windows_by_hash.get(
            window_hash, {}
        ).items():
            if prev_token is None or prev_token != item_prev_token:
                runs = (
                    Tile(
                        item_start,
                        doc_start,
                        _run_length(item, item_start, doc, doc_start),
                    )
                    for item_start in item_starts
                )
                yield from (run for run in runs if run.length >= min_length)


def _run_length(
    item: _TokenSequence, item_start: int, doc: _TokenSequence, doc_start: int
) -> int:
    max_length = min(len(item.tokens) - item_start, len(doc.tokens) - doc_start)
    item_slice = slice(item_start, item_start + max_length)
    doc_slice = slice(doc_start, doc_start + max_length)
    is_match = (
        (item.tokens[item_slice] == doc.tokens[doc_slice])
        & item.free[item_slice]
        & doc.free[doc_slice]
    )
    return max_length if is_match.all() else int(is_match.argmin())
