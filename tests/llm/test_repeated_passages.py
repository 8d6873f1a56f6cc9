import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.repeated_passages import remove_repeats
from tallyhouse.llm.suffix_sort import deep_shallow_argsort
from tests.llm import brute_force
from tests.llm.samples import documents, make_text
from tests.support import rows


def collect_removals(spark, texts, **options) -> dict:
    results = rows(
        remove_repeats(documents(spark, *texts), **options), "doc_id kept spans"
    )
    return {
        doc_id: ([(span["start"], span["end"]) for span in spans], kept)
        for doc_id, kept, spans in results
    }


@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20]), max_size=12),
    st.sampled_from([0, 16, 64]),
)
def test_deep_shallow_sort_returns_suffix_array(parts, shallow_depth):
    text = b"".join(parts)
    suffixes = [text[start:] for start in range(len(text) + 1)] * 2
    assert deep_shallow_argsort(suffixes, shallow_depth) == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )


def test_removal_requires_400_bytes_within_one_document(spark):
    exact = make_text(99, 1)[:400]
    short = make_text(99, 2)[:399]
    split = make_text(99, 3)[:500]
    texts = [
        f"A{exact}B",
        f"CC{exact}",
        f"D{short}E",
        f"F{short}G",
        split[:250],
        split[250:],
        split,
    ]
    removals = collect_removals(spark, [*texts, "x" * 400, "y" * 401, "é" * 201])
    spans = {doc_id: spans for doc_id, (spans, _) in removals.items() if spans}
    assert spans == {0: [(1, 401)], 1: [(2, 402)], 8: [(0, 401)], 9: [(0, 402)]}
    assert removals[0][1] == b"AB"


@pytest.mark.parametrize(("length", "bucket_size"), [(12, 2000), (80, 2000), (80, 3)])
def test_removal_of_random_shared_passages_matches_brute_force(
    spark, length, bucket_size
):
    rng = random.Random(length)
    source = "".join(rng.choices("abcdé", k=30 * length))

    def sample_passage() -> str:
        start = rng.randrange(len(source))
        return source[
            start : start + rng.randint(length // 2, 3 * length // 2)
        ] + rng.choice(["", "x", "yz"])

    texts = [
        "".join(sample_passage() for _ in range(rng.randint(0, 5))) for _ in range(80)
    ] + ["ab" * length]
    expected = brute_force.remove_repeated_spans(dict(enumerate(texts)), length)
    assert 20 < sum(bool(spans) for spans, _ in expected.values()) < 75
    assert (
        collect_removals(spark, texts, min_length=length, bucket_size=bucket_size)
        == expected
    )


def test_very_long_document_is_fully_searched(spark):
    long_text = make_text(90_000, 1)
    texts = [long_text, long_text[262_000:262_500], long_text[-400:]]
    assert collect_removals(spark, texts) == brute_force.remove_repeated_spans(
        dict(enumerate(texts)), 400
    )


def test_long_single_character_run_is_fully_removed(spark):
    assert collect_removals(spark, [f"a{'-' * 50_000}b"]) == {0: ([(1, 50_001)], b"ab")}
