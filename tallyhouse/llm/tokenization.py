"""Tokenize text into token ids using a tokenizer file from the ``tokenizers`` library.

Ids are serialized as binary values of little-endian unsigned 32-bit integers, the format that trainers read.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length
from pyspark.sql.types import BinaryType, StructType
from tokenizers import Tokenizer

from tallyhouse.llm.runtime import Batches, map_batches

END_ID = 2
ID_TYPE = np.dtype("<u4")

_MEMORY_BYTES = 48 << 20
_WORDS_PER_CALL = 256


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize(
    texts: DataFrame, tokenizer_file: str | None = None, end_id: int = END_ID
) -> DataFrame:
    """Map (key, text) rows to (key, ids), preserving order. ``end_id`` is appended to every text, even if empty."""
    encode_batches = make_batch_tokenizer(texts.sparkSession, tokenizer_file, end_id)
    return map_batches(
        texts,
        encode_batches,
        StructType([texts.schema["key"]]).add("ids", BinaryType()),
    )


def make_batch_tokenizer(
    spark: SparkSession, tokenizer_file: str | None, end_id: int
) -> Callable[[Batches], Batches]:
    """Build a batch-level ``tokenize`` for use in a task. ``tokenizer_file`` is read on the driver and broadcast."""
    definition = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def encode_batches(batches: Batches) -> Batches:
        encoder = _get_encoder(broadcast_definition.value)
        end_bytes = np.array(end_id, ID_TYPE).tobytes()
        for batch in batches:
            ids = [
                token_ids.tobytes() + end_bytes
                for token_ids in encoder.encode(batch["text"])
            ]
            yield pa.record_batch(
                [batch["key"], pa.array(ids, pa.binary())], ["key", "ids"]
            )

    return encode_batches


def token_count(ids: Column | str) -> Column:
    return (length(ids) / ID_TYPE.itemsize).cast("long")


class Encoder:
    """Produces the same ids as the tokenizer, several times faster when word-level caching is possible.

    A plain byte-level tokenizer never merges across its pre-tokenizer's split points. Texts are therefore split
    at those points, each distinct word is encoded once, and the ids are reassembled with Arrow.
    Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_level_encoding(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        if not self._by_word:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        words, first_word_indices = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = ids.offsets.to_numpy()[first_word_indices]
        values = ids.values.to_numpy().astype(ID_TYPE, copy=False)
        return [values[start:end] for start, end in zip(offsets[:-1], offsets[1:])]

    def _recall(self, words: pa.StringArray) -> pa.ListArray:
        """Get ids for distinct words via the cache. Eviction keeps the older half, which has the frequent words."""
        while self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new = words.take(cache_misses)
        self._words, self._ids = pa.concat_arrays([self._words, new]), pa.concat_arrays(
            [self._ids, self._learn(new)]
        )
        return self._ids.take(cache_indices)

    def _learn(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words in batches, then recover the word boundaries from the tokens' byte lengths."""
        encodings = (
            self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
            for batch in batched(words.to_pylist(), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(encodings), np.uint32)
        ends = np.searchsorted(
            self._token_bytes[ids].cumsum(),
            pc.binary_length(words).to_numpy().cumsum(),
            "right",
        )
        return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return one encoder per worker process, so later tasks reuse its word cache.

    Tokenizer parallelism is disabled by default because Spark allocates one core per task.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _supports_word_level_encoding(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_keys = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )

    def is_split_safe(token: dict) -> bool:
        needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return (
            token["content"].isascii()
            and not needs_context
            and set(token["content"]).isdisjoint(" \n.,")
        )

    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or definition["normalizer"]
            or any(map(model.get, unsupported_keys))
        )
        and all(map(is_split_safe, definition["added_tokens"]))
    )


def _pretokenize(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into words (zero-copy). Return the words and the index of each text's first word.

    Regardless of context, the byte-level regex always splits before a space or newline that follows a visible
    character, after such a newline if a letter follows, and between a letter and a period or comma.
    """
    texts = texts.cast(pa.string())
    text_offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    buffer = texts.buffers()[2] or pa.py_buffer(b"")
    data = np.frombuffer(buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]

    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    is_visible = data > 0x20
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= data[:-2] - np.uint8(0xE1) > 2
    is_newline = (data[1:] == ord("\n")) & is_visible[:-1]
    is_punctuation = (data[1:] == ord(".")) | (data[1:] == ord(","))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & is_visible[:-1]
        | is_newline
        | is_punctuation & is_letter[:-1]
    )
    is_boundary[2:-1] |= is_newline[:-1] & is_letter[2:]
    is_boundary[text_offsets - text_offsets[0]] = True
    word_offsets = (np.flatnonzero(is_boundary) + text_offsets[0]).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(), len(word_offsets) - 1, [None, pa.py_buffer(word_offsets), buffer]
    )
    return words, np.searchsorted(word_offsets, text_offsets)
