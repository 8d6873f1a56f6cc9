"""Tests for license notice detection. Misspellings in the notices are intentional."""

import random

import pytest

from tallyhouse.llm.license_scan import NOTICES, Notice, NoticeFinder

FINDER = NoticeFinder(NOTICES, 0.1)


def find_hits(text: str, finder: NoticeFinder = FINDER) -> list[tuple]:
    return [
        (hit.label, text[hit.start : hit.end], hit.edits)
        for hit in finder.find(text)[1]
    ]


def test_span_offsets_refer_to_original_text():
    text = "Ünï😀 -- Released UNDER the\n  MIT_License; see (CC-BY-NC 4.0), cc by nc"
    assert find_hits(text) == [
        ("mit", "UNDER the\n  MIT_License", 0),
        ("cc-by-nc", "CC-BY-NC", 0),
        ("cc-by-nc", "cc by nc", 0),
    ]
    n_words, hits = FINDER.find(text)
    assert (n_words, [hit.first_word for hit in hits]) == (15, [2, 7, 12])


@pytest.mark.parametrize(
    ("label", "notice", "edits"),
    [
        ("mit", "under the MIT Licence", 1),
        ("mit", "undr theMIT license", 2),
        ("apache-2", "Apache Lisence, Version 2", 2),
        ("gpl-3", "GNU Genral Pub1ic Licence, version 3", 3),
        ("mpl", "under the MPL license", 0),
        ("gpl-2", "GNU General Public License version 2", 0),
    ],
)
def test_reports_closest_notice_with_edit_distance(label, notice, edits):
    assert find_hits(f"Published {notice}. Thanks") == [(label, notice, edits)]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "...",
        "acc by nc",
        "cc by ncé",
        "under the table",
        "Apache License, Version 7",
        "a driving license",
    ],
)
def test_text_without_notice_returns_no_hits(text):
    assert find_hits(text) == []


def test_seed_matching_finds_notice_regardless_of_edit_positions():
    phrase = "redistribution and use in source and binary forms"
    rng = random.Random(1)
    finder = NoticeFinder([Notice("bsd", phrase)], 0.1)
    letter_positions = [pos for pos, character in enumerate(phrase) if character != " "]
    for edits in (1, 2, 3, 4, 5) * 60:
        mutated = list(phrase)
        for pos in rng.sample(letter_positions, edits):
            mutated[pos] = (
                "z"
                if edits > 4
                else rng.choice(["z", mutated[pos] + "z", "" if pos < 14 else "q"])
            )
        hits = find_hits(f"before {''.join(mutated)} after", finder)
        assert [distance <= edits for *_, distance in hits] == [True] * (edits <= 4)


def test_finds_all_occurrences_in_long_text():
    assert len(find_hits("some filler, under the MIT license. " * 3000)) == 3000
