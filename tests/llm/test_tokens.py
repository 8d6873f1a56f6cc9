import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import addressable_codes, tokenization
from tallyhouse.llm.addressable_codes import CodeFile
from tallyhouse.llm.token_store import TokenStore
from tests.llm import brute_force
from tests.llm.samples import documents, make_text, table
from tests.support import rows, spark_settings

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'a1Zé×\x00\x1c\x7f\x85\xa0\u1680\u2003\u2028\u3000中😀",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder() -> tokenization.Encoder:
    return tokenization.Encoder(
        Path(tokenization.default_tokenizer_file()).read_text(encoding="utf-8")
    )


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    actual = encoder.encode(pa.array(["sliced off", *texts])[1:])
    assert [[*ids, 2] for ids in actual] == list(map(brute_force.token_ids, texts))


def test_full_word_cache_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenization, "_MEMORY_BYTES", 2000)
    for text in (make_text(300, seed % 3) for seed in range(6)):
        assert [*encoder.encode(pa.array([text]))[0], 2] == brute_force.token_ids(text)


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Hello,  World.\nAgain"
    actual = tokenization.Encoder(path.read_text(encoding="utf-8")).encode(
        pa.array([text])
    )
    assert (
        list(actual[0])
        == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("count", [0, 1, 63, 64, 512, 513, 3000])
@pytest.mark.parametrize("widths", [None, [32], [8, 8, 8, 8], [1, 2, 3, 26], [31, 1]])
def test_codes_round_trip_with_bulk_and_indexed_reads(count, widths):
    rng = random.Random(count)
    numbers = [rng.getrandbits(rng.choice([0, 3, 9, 16, 32])) for _ in range(count)]
    codes = CodeFile(
        pa.BufferReader(addressable_codes.encode(np.array(numbers, np.uint32), widths))
    )
    assert codes.read_all().tolist() == list(codes) == numbers


def test_random_access_reads_few_bytes():
    class CountingReader(pa.BufferReader):
        fetched = 0

        def read_at(self, size, offset):
            self.fetched += size
            return super().read_at(size, offset)

    reader = CountingReader(addressable_codes.encode(np.arange(1_000_000), [8, 8, 4]))
    codes, reader.fetched = CodeFile(reader), 0
    assert codes[999_935] == 999_935
    assert reader.fetched <= 3 * 73


def test_automatic_widths_compress_better_than_fixed_widths():
    numbers = np.random.default_rng(0).zipf(1.5, 50_000).clip(0, 60_000)
    fixed_widths = ([16], [8, 8], [4, 4, 4, 4], [2] * 8)
    assert len(addressable_codes.encode(numbers)) < min(
        len(addressable_codes.encode(numbers, w)) for w in fixed_widths
    )


def test_rejects_invalid_input_and_corrupt_files():
    encoded = addressable_codes.encode(np.arange(1000))
    for corrupted in (encoded[:-1], b"x" + encoded[1:]):
        with pytest.raises(ValueError):
            CodeFile(pa.BufferReader(corrupted))
    with pytest.raises(ValueError):
        addressable_codes.encode(np.array([256]), [4, 4])


def test_store_is_contiguous_and_ordered_by_doc_id_across_tasks_and_segments(
    spark, tmp_path
):
    texts = {
        doc_id: make_text(doc_id % 50, doc_id)
        for doc_id in random.Random(0).sample(range(-500, 10**6), 200)
    }
    ids = [brute_force.token_ids(texts[doc_id]) for doc_id in sorted(texts)]
    store = TokenStore(spark, str(tmp_path / "all tokens"))
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.write(
            table(spark, "documents", [*texts.items(), *texts.items()]),
            segment_tokens=700,
        )
    (tmp_path / "all tokens" / "codes" / "left-by-a-lost-executor.dac").write_bytes(
        b"half a file"
    )

    assert store.segments().count() > 16
    starts = accumulate(map(len, ids), initial=0)
    assert rows(store.documents()) == list(
        zip(sorted(texts), starts, map(len, ids), map(brute_force.packed_ids, ids))
    )
    stream = [token for document in ids for token in document]
    positions_df = spark.range(-7, len(stream) + 20, 7).toDF("position")
    assert rows(store.tokens_at(positions_df)) == list(enumerate(stream))[::7]


def test_write_does_not_overwrite_existing_store(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, "first"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        store.write(documents(spark, "second", "third"))
    assert store.documents().count() == 1
