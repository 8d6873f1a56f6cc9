"""Store unsigned 32-bit integers as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks, low bits first. Level 0 holds the first chunk of every value, level 1 the second
chunk of those that have one, and so on. Each level's bitmap holds the continuation bits, and a bit's rank (the
number of set bits before it) is the value's index in the next level. A rank directory answers rank queries from
one entry and 64 bytes of bitmap.

Layout, all little-endian::

    magic (8 bytes), number of levels (u32), then per level its chunk width and number of chunks (u32 each)
    per level: the chunks, bit-packed and padded to a multiple of 64 chunks
               the bitmap, padded to 512 bits             (not in the last level)
               the rank of every 512th bit (u32)          (not in the last level)
"""

import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MAGIC = b"TOKDAC01"
_HEADER = struct.Struct("<8sI")
_LEVEL = struct.Struct("<II")
_WORD_BITS, _RANK_BITS, _RANK_BYTES = 64, 512, 4
_BATCH_SIZE = 1 << 18


def encode(values: np.ndarray, widths: Sequence[int] | None = None) -> bytes:
    """Encode ``values`` as file contents. The chunk ``widths`` default to those that minimize the file size."""
    widths = widths or find_optimal_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"{values.max()} does not fit into chunks of {widths} bits")
    header, body, remaining = (
        [_HEADER.pack(_MAGIC, len(widths))],
        [],
        values.astype(np.uint32, copy=False),
    )
    for level, width in enumerate(widths, 1):
        header.append(_LEVEL.pack(width, len(remaining)))
        body += [
            _pack(batch & np.uint32((1 << width) - 1), width)
            for batch in _iter_batches(remaining, _BATCH_SIZE)
        ]
        if level < len(widths):
            has_next_chunk = remaining >= 1 << width
            bitmap = np.packbits(
                _pad_and_reshape(has_next_chunk, _RANK_BITS), axis=1, bitorder="little"
            )
            popcounts = np.bitwise_count(bitmap).sum(axis=1)
            body += [
                bitmap.tobytes(),
                (popcounts.cumsum() - popcounts).astype("<u4").tobytes(),
            ]
            remaining = remaining[has_next_chunk]
            remaining >>= width
    return b"".join(header + body)


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size, including bitmaps and rank directories."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    overhead_bits = 1 + 8 * _RANK_BYTES / _RANK_BITS
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        chunk_count = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                chunk_count * (high - low + overhead_bits * (high < max_bits)) + size,
                [high - low, *widths],
            )
            for high, (size, widths) in best.items()
        )
    return best[0][1]


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class CodeFile:
    """Random-access reader for an open file. ``codes[i]`` decodes only that value, using at most 73 bytes per level."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, level_count = _HEADER.unpack(file.read_at(_HEADER.size, 0))
        if magic != _MAGIC:
            raise ValueError("Not a file of directly addressable codes")
        self._levels = []
        offset = _HEADER.size + level_count * _LEVEL.size
        for width, count in _LEVEL.iter_unpack(
            file.read_at(level_count * _LEVEL.size, _HEADER.size)
        ):
            bitmap_offset = offset + -(-count // _WORD_BITS) * width * 8
            blocks = -(-count // _RANK_BITS)
            self._levels.append(
                _Level(
                    width,
                    count,
                    offset,
                    bitmap_offset,
                    bitmap_offset + blocks * _RANK_BITS // 8,
                )
            )
            offset = self._levels[-1].ranks_at + blocks * _RANK_BYTES
        if file.size() != self._levels[-1].bitmap_at:
            raise ValueError("The file's size is not the one that its header gives")

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < len(self):
            raise IndexError(index)
        value = shift = 0
        for level in self._levels:
            value |= (
                self._bits(level.chunks_at, index * level.width, level.width) << shift
            )
            if level is self._levels[-1]:
                break
            block, bit_offset = divmod(index, _RANK_BITS)
            bitmap = self._bits(level.bitmap_at, block * _RANK_BITS, bit_offset + 1)
            if not bitmap >> bit_offset:
                break
            index = (
                self._bits(level.ranks_at + block * _RANK_BYTES, 0, 8 * _RANK_BYTES)
                + bitmap.bit_count()
                - 1
            )
            shift += level.width
        return value

    def read_all(self) -> np.ndarray:
        """Decode all values in order. Each level is scattered by the previous level's bitmap, so no ranks are read."""
        values = None
        for level in reversed(self._levels):
            packed = self._file.read_at(
                level.bitmap_at - level.chunks_at, level.chunks_at
            )
            groups = np.frombuffer(packed, "<u8").reshape(-1, level.width)
            chunks = np.empty(level.count, np.uint32)
            for batch, words in zip(
                _iter_batches(chunks, _BATCH_SIZE),
                _iter_batches(groups, _BATCH_SIZE // _WORD_BITS),
            ):
                batch[:] = _unpack(words)[: len(batch)]
            if values is not None:
                bitmap = np.frombuffer(
                    self._file.read_at(
                        level.ranks_at - level.bitmap_at, level.bitmap_at
                    ),
                    np.uint8,
                )
                values <<= level.width
                chunks[
                    np.unpackbits(bitmap, count=level.count, bitorder="little").view(
                        bool
                    )
                ] |= values
            values = chunks
        return values

    def _bits(self, section_offset: int, start_bit: int, bit_count: int) -> int:
        byte_offset, bit_offset = divmod(start_bit, 8)
        data = self._file.read_at(
            (bit_offset + bit_count + 7) // 8, section_offset + byte_offset
        )
        return int.from_bytes(data, "little") >> bit_offset & (1 << bit_count) - 1


def _pack(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack ``chunks``. A group of 64 fills exactly ``width`` words, so each lane is vectorized across groups."""
    lanes = np.ascontiguousarray(_pad_and_reshape(chunks, _WORD_BITS).T)
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for lane, word, shift, crosses_boundary in _iter_lane_offsets(width):
        values = lanes[lane].astype(np.uint64)
        words[word] |= values << shift
        if crosses_boundary:
            words[word + 1] |= values >> _WORD_BITS - shift
    return words.T.tobytes()


def _unpack(groups: np.ndarray) -> np.ndarray:
    words = np.ascontiguousarray(groups.T)
    width = groups.shape[1]
    lanes = np.empty((_WORD_BITS, words.shape[1]), np.uint32)
    for lane, word, shift, crosses_boundary in _iter_lane_offsets(width):
        values = words[word] >> shift
        if crosses_boundary:
            values |= words[word + 1] << _WORD_BITS - shift
        lanes[lane] = values & (1 << width) - 1
    return lanes.T.ravel()


def _iter_lane_offsets(width: int) -> Iterator[tuple[int, int, int, bool]]:
    for lane in range(_WORD_BITS):
        word, shift = divmod(lane * width, _WORD_BITS)
        yield lane, word, shift, shift + width > _WORD_BITS


def _iter_batches(values: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    """Yield views of up to ``batch_size`` values to keep temporary arrays small."""
    return (
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    )


def _pad_and_reshape(values: np.ndarray, row_length: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % row_length)).reshape(-1, row_length)
