"""Find license notices in text, tolerating typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly. A single
Aho-Corasick pass finds all seeds, and fuzzy matching with a bounded edit distance verifies a small window around each.

Texts and notices are normalized to words joined by single spaces. A word is a run of ASCII letters, ASCII digits and
non-ASCII characters. Only A to Z are lowercased.
"""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.runtime import flat_map


class Notice(NamedTuple):
    label: str
    phrase: str


# Common short-form license notices.
BASE_NOTICES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)
NOTICES = (
    *BASE_NOTICES,
    Notice("mit", "permission is hereby granted free of charge"),
    Notice("apache-1", "apache license version 1"),
    Notice("bsd", "under the bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("isc", "under the isc license"),
    Notice("mpl", "under the mpl license"),
    Notice("mpl", "mozilla public license"),
    Notice("gpl", "under the gpl license"),
    Notice("gpl-2", "gnu general public license version 2"),
    Notice("gpl-3", "gnu general public license version 3"),
    Notice("lgpl", "under the lgpl license"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "under the agpl license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("cc0", "cc0 1 0 universal"),
    Notice("public-domain", "released into the public domain"),
    Notice("all-rights-reserved", "all rights reserved"),
)

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


class Hit(NamedTuple):
    """A matched notice that starts at word index ``first_word`` and spans code points [``start``, ``end``)."""

    start: int
    end: int
    first_word: int
    label: str
    phrase: str
    edits: int
    score: float


class _Match(NamedTuple):
    """A notice matched in the normalized text. Matches sort by fewest edits first."""

    edits: int
    start: int
    end: int
    notice: Notice


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, error_rate: float = 0.1
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``hits`` (an array of ``Hit`` in text order) for each row.

    A match may have up to ``error_rate`` edits per character, rounded down, and ``score`` is 1 minus the edits per
    character. Matches must align with word boundaries, and numbers must match exactly because they identify versions.
    All exact hits are reported; a fuzzy hit is dropped if it overlaps a better one.

    Null or empty text has no words or hits. Rows are scanned independently, including duplicates and null ids.
    """
    fields = "start: long, end: long, first_word: long, label: string, phrase: string, edits: int, score: double"
    finder = NoticeFinder(notices, error_rate)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return flat_map(
        texts,
        ["doc_id"],
        lambda text: [finder.find(text)],
        f"n_words long, hits array<struct<{fields}>>",
    )


class NoticeFinder:
    """Fuzzy notice matcher with a seed automaton and one pattern per notice and allowed edit count."""

    def __init__(self, notices: Sequence[Notice], error_rate: float):
        self._notices = [
            Notice(label, b" ".join(_words(phrase)).decode())
            for label, phrase in notices
        ]
        self._patterns, postings_by_seed = [], {}
        for notice_id, (_, phrase) in enumerate(self._notices):
            edit_limits = range(int(len(phrase) * error_rate) + 1)
            self._patterns.append(
                [_compile_fuzzy_pattern(phrase, max_edits) for max_edits in edit_limits]
            )
            for start, end in pairwise(
                len(phrase) * i // len(edit_limits) for i in range(len(edit_limits) + 1)
            ):
                postings_by_seed.setdefault(phrase[start:end], []).append(
                    (notice_id, end - 1)
                )
        self._seeds = ahocorasick.Automaton()
        for seed, postings in postings_by_seed.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def find(self, text: str) -> tuple[int, list[Hit]]:
        """Return the word count and the hits for ``text``."""
        words = _words(text)
        normalized = f" {b' '.join(words).decode()} "
        candidates = {
            (i, last - offset)
            for last, postings in self._seeds.iter(normalized)
            for i, offset in postings
        }
        matches = _resolve_overlaps(
            {
                match
                for candidate in candidates
                for match in self._verify(normalized, *candidate)
            }
        )
        if not matches:
            return len(words), []

        spans = [word.span() for word in _WORD.finditer(text)]
        word_starts = list(
            accumulate(
                (len(word) + 1 for word in normalized[1:-1].split(" ")), initial=1
            )
        )
        hits = []
        for edits, start, end, (label, phrase) in matches:
            first, last = (
                bisect_left(word_starts, start),
                bisect_left(word_starts, end) - 1,
            )
            hits.append(
                Hit(
                    spans[first][0],
                    spans[last][1],
                    first,
                    label,
                    phrase,
                    edits,
                    1 - edits / len(phrase),
                )
            )
        return len(words), sorted(hits)

    def _verify(self, normalized: str, notice_id: int, start: int) -> Iterator[_Match]:
        """Yield the notice's match with the fewest edits that begins near ``start``, if any."""
        notice = self._notices[notice_id]
        margin = len(self._patterns[notice_id])
        versions = set(filter(str.isdigit, notice.phrase.split()))
        search_window = max(start - margin, 0), start + len(notice.phrase) + margin
        for edits, pattern in enumerate(self._patterns[notice_id]):
            for match in pattern.finditer(normalized, *search_window, overlapped=True):
                if versions <= set(re.findall("[0-9]+", match[0])):
                    yield _Match(edits, *match.span(), notice)
                    return


def _resolve_overlaps(matches: set[_Match]) -> list[_Match]:
    """Return all exact matches, plus the fuzzy matches that do not overlap a better one."""
    covered_positions, selected = set(), []
    for match in sorted(matches):
        if not match.edits or covered_positions.isdisjoint(
            range(match.start, match.end)
        ):
            covered_positions.update(range(match.start, match.end))
            selected.append(match)
    return selected


def _compile_fuzzy_pattern(phrase: str, max_edits: int) -> regex.Pattern:
    return regex.compile(
        rf"(?<= )(?! )(?:{regex.escape(phrase)}){{e<={max_edits}}}(?<! )(?= )"
    )


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()
