"""Run every corpus job on the full sample tables and compare its output with a reference computation."""

import html
import re
import zlib
from hashlib import sha256
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import jobs
from tests.llm import brute_force
from tests.llm.samples import make_arrow_table, read_sample_texts
from tests.plain_sql import assert_same_rows, query_expected_rows
from tests.support import rows


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return dict(sorted(read_sample_texts(sample_dir).items()))


@pytest.fixture(scope="module")
def tokens(texts) -> dict[int, list[int]]:
    return {doc_id: brute_force.token_ids(text) for doc_id, text in texts.items()}


def test_secret_report(spark, sample_dir, texts):
    report = rows(jobs.secret_report(spark, sample_dir))
    for (doc_id, *counts, digest, spans, _), expected_id in zip(
        report, texts, strict=True
    ):
        findings = brute_force.find_known_secrets(texts[doc_id])
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in findings]
        assert (doc_id, digest) == (
            expected_id,
            sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert counts == [
            sum(finding[0] == kind for finding in findings)
            for kind in ("assign", "access", "hex")
        ]
        assert [
            span for span in spans.split(",") if span and not span.startswith("entropy")
        ] == expected_spans
    assert any(n_entropy for *_, n_entropy in report)


def test_exact_duplicates(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    assert_same_rows(
        jobs.exact_duplicates(spark, sample_dir).toArrow(),
        query_expected_rows(connection, "exact_duplicates"),
    )


def test_page_texts(spark, sample_dir):
    expected = []
    for page_id, page in sorted(read_sample_texts(sample_dir, "pages").items()):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, text, len(text)))
    assert rows(jobs.page_texts(spark, sample_dir), "page_id text n_chars") == expected


def test_token_files(spark, sample_dir, tokens):
    lengths = list(map(len, tokens.values()))
    expected = zip(
        tokens,
        accumulate(lengths, initial=0),
        lengths,
        map(brute_force.crc32, tokens.values()),
    )
    assert rows(jobs.token_files(spark, sample_dir)) == list(expected)


def test_benchmark_leaks(spark, sample_dir, texts):
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W_]+", text.lower())

    def get_ngrams(words: list[str]) -> set[tuple]:
        return set(zip(words, words[1:], words[2:], words[3:]))

    items = [
        (words, get_ngrams(words))
        for words in map(tokenize, read_sample_texts(sample_dir, "benchmark").values())
    ]
    expected = []
    for doc_id, words in zip(texts, map(tokenize, texts.values())):
        doc_ngrams = get_ngrams(words)
        tilings = (
            (item, brute_force.greedy_tiles(item, words, 4))
            for item, ngrams in items
            if doc_ngrams & ngrams
        )
        leaks = [
            coverage
            for item, tiles in tilings
            if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5
        ]
        expected.append((doc_id, bool(leaks), len(leaks), max(leaks, default=0)))
    assert any(row[1] for row in expected)
    assert rows(jobs.benchmark_leaks(spark, sample_dir)) == expected


def test_toxicity_scores_are_accurate_without_held_out_label_leakage(
    spark, sample_dir, tmp_path
):
    large_dir = Path(sample_dir).with_name("sf0.1")
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(large_dir / "labels.parquet").to_pylist()
    }
    held_out = {
        doc_id
        for doc_id in read_sample_texts(str(large_dir))
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    (tmp_path / "documents.parquet").symlink_to(large_dir / "documents.parquet")
    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out)) for doc_id, toxic in labels.items()
    ]
    pq.write_table(
        make_arrow_table("labels", flipped_labels), tmp_path / "labels.parquet"
    )

    scored = rows(jobs.toxicity_scores(spark, str(tmp_path)))
    assert {doc_id for doc_id, is_held_out, *_ in scored if is_held_out} == held_out
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scored
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, is_held_out, _, predicted in scored
        if is_held_out and doc_id in labels
    ]
    assert outcomes.count((1, 0)) <= 0.12 * outcomes.count((1, 1))
    assert outcomes.count((0, 1)) <= 0.005 * outcomes.count((0, 0))


def test_passage_removal(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, (spans, remaining) in brute_force.remove_repeated_spans(
            texts, 400
        ).items()
    ]
    assert rows(jobs.passage_removal(spark, sample_dir)) == expected


def test_near_duplicates(spark, sample_dir, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    roots = brute_force.connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in texts
    ]
    assert rows(jobs.near_duplicates(spark, sample_dir)) == expected


def test_license_report(spark, sample_dir, texts):
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    report = rows(jobs.license_report(spark, sample_dir))
    for (*base_fields, labels, score, _), (doc_id, text) in zip(
        report, texts.items(), strict=True
    ):
        n_words, matches = brute_force.find_exact_notices(text, phrases)
        starts = [start for start, _ in matches] or [None]
        licenses = sorted({label for _, label in matches})
        assert base_fields == [
            doc_id,
            n_words,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(licenses),
        ]
        assert set(licenses) <= set(labels.split(",")) and bool(labels) == (
            0 < score <= 1
        )
    assert any("gpl-3" in row[6] for row in report)


def test_packing_plan(spark, sample_dir, tokens):
    expected = [
        (doc_id, piece, start, end - start, brute_force.crc32(ids[start:end]))
        for doc_id, ids in tokens.items()
        for piece, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -1024))])
        )
    ]
    plan = rows(jobs.packing_plan(spark, sample_dir))
    assert [row[:5] for row in plan] == expected
    brute_force.assert_gapless(
        [(sequence, offset, length) for *_, length, _, sequence, offset in plan], 1024
    )
    assert len({row[5] for row in plan}) <= brute_force.best_fit_decreasing(
        [row[3] for row in plan], 1024
    )
