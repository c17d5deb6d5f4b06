"""Words and their hashes for whole Arrow batches, in numpy.

A text column is one byte buffer with offsets. Words are found and hashed over that
buffer at once, a few megabytes at a time, so no Python object is made per word.
Hashes depend on the bytes alone and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at a time; a longer text is handled on its own.
CHUNK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, CHUNK_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if count <= 8 * CHUNK_BYTES:
            _powers[base] = known
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


class SpanHasher:
    """Hash of any span of a byte buffer in constant time, after one pass over it."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers(_MULTIPLIER, len(data)), out=self._sums[1:])
        self._inverse = powers(_INVERSE, len(data) + 1)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; rows are never cut."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, min(stop, rows)
        row = min(stop, rows)


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


#: Bytes between words of ASCII letters, digits and non-ASCII characters, in lower case.
NOT_ALPHANUMERIC = np.ones(256, dtype=bool)
NOT_ALPHANUMERIC[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; every other byte as it is."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               is_gap: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the first word of each row (with the total at the end).

    Words are runs of bytes outside ``is_gap``; a row's end also ends a word.
    """
    inside = ~is_gap[data]
    begins, ends = inside.copy(), np.zeros(len(data) + 1, dtype=bool)
    begins[1:] &= ~inside[:-1]
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words within each row, and each row's first one.

    A row with fewer words, but not none, has its whole sequence as one shingle.
    """
    counts = np.diff(first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    starts = np.repeat(first[:-1] - bounds[:-1], sizes) + np.arange(bounds[-1])
    lengths = np.repeat(np.minimum(counts, width), sizes)
    result = np.zeros(len(starts), dtype=np.uint64)
    for i in range(width):
        more = lengths > i
        if more.all():
            result = mix(result * np.uint64(_MULTIPLIER) + words[starts + i])
        else:
            result[more] = mix(result[more] * np.uint64(_MULTIPLIER) + words[starts[more] + i])
    return result, bounds


def pack_sorted(keys: np.ndarray, low: int) -> bytes:
    """Sorted keys of ``low + 16`` bits: low parts plainly, high parts as a bit for each step."""
    steps = np.zeros(len(keys) + (1 << 16), dtype=bool)
    steps[(keys >> np.uint64(low)).astype(np.int64) + np.arange(len(keys))] = True
    kept = keys & np.uint64((1 << low) - 1)
    return len(keys).to_bytes(8, "little") + kept.astype(f"<u{low // 8}").tobytes() + np.packbits(steps).tobytes()


def unpack_sorted(data: bytes, low: int) -> np.ndarray:
    """The keys again."""
    count = int.from_bytes(data[:8], "little")
    kept = np.frombuffer(data, dtype=f"<u{low // 8}", offset=8, count=count).astype(np.uint64)
    steps = np.unpackbits(np.frombuffer(data, dtype=np.uint8, offset=8 + count * low // 8), count=count + (1 << 16))
    return kept | (np.flatnonzero(steps) - np.arange(count)).astype(np.uint64) << np.uint64(low)
