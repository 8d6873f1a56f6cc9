import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import find_overlaps
from tallyhouse.llm.string_tiling import greedy_string_tiling
from tests.llm import brute_force
from tests.llm.samples import documents, make_text, table, make_words
from tests.support import rows

TOKENS = st.lists(st.integers(0, 2), max_size=40)


@settings(deadline=None, max_examples=400)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_string_tiling_matches_brute_force(item, doc, min_match):
    assert greedy_string_tiling(item, doc, min_match) == brute_force.greedy_tiles(
        item, doc, min_match
    )


def test_detects_reordered_and_edited_items(spark):
    item = make_words(40, 1)
    sentences = [" ".join(item[start : start + 5]) for start in range(0, 40, 5)]
    docs = documents(
        spark,
        f"{make_text(7, 2)} {', '.join(item).upper()}! {make_text(50, 3)}",
        f". {make_text(3, 4)}. ".join(reversed(sentences)),
        " ".join(
            "changed" if index % 8 == 7 else word for index, word in enumerate(item)
        ),
        " ".join(item[:20]),
        " ".join(item[:19]),
        " ".join([sentences[0]] * 8),
        " ".join(sorted(item)),
    )
    actual = rows(
        find_overlaps(docs, table(spark, "benchmark", [(9, " ".join(item))])),
        "doc_id item_id coverage tiles",
    )
    assert [row[:3] for row in actual] == [
        (0, 9, 1.0),
        (1, 9, 1.0),
        (2, 9, 0.875),
        (3, 9, 0.5),
    ]
    assert actual[0][3] == [{"item_start": 0, "doc_start": 7, "length": 40}]
    assert [tile["doc_start"] for tile in actual[1][3]] == [
        56,
        48,
        40,
        32,
        24,
        16,
        8,
        0,
    ]


@pytest.mark.parametrize("sieve_bits", [3, 26])
def test_candidate_filters_have_no_false_negatives(spark, sieve_bits):
    rng = random.Random(5)
    items, docs = (
        [rng.choices("abcde", k=rng.randint(0, max_words)) for _ in range(25)]
        for max_words in (14, 50)
    )
    expected = []
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            covered = sum(
                length for *_, length in brute_force.greedy_tiles(item, doc, 3)
            )
            if covered and covered / len(item) >= 0.6:
                expected.append((doc_id, item_id, covered / len(item)))
    benchmark = table(
        spark,
        "benchmark",
        [*enumerate(map(" ".join, items)), (3, " ".join(items[3])), (None, None)],
    )
    actual = find_overlaps(
        documents(spark, *map(" ".join, docs)), benchmark, 3, 0.6, sieve_bits
    )
    assert 20 < len(expected) < 300
    assert rows(actual, "doc_id item_id coverage") == expected


def test_phrase_common_to_all_items_and_documents_yields_no_candidate_pairs(spark):
    items = spark.range(50).selectExpr(
        "id AS item", "array_repeat('w', 20) AS item_words", "array(1L, -id) AS seeds"
    )
    excerpts = spark.range(500).selectExpr("id AS key", "array(1L) AS seeds")
    assert decontamination._find_candidate_pairs(excerpts, items, 4, 0.5).isEmpty()


def test_empty_benchmark_keeps_all_rows(spark):
    docs = documents(spark, make_text(20, 1), None)
    assert rows(
        decontamination.drop_contaminated(docs, table(spark, "benchmark", []))
    ) == rows(docs)
