"""Byte-level subword ids for whole batches of texts.

Texts repeat their words, so merging is done once for each piece and remembered: pieces
are found over the whole byte buffer in numpy, and their hashes lead to known ids.
"""

from __future__ import annotations

import base64
import re
import unicodedata
from functools import lru_cache

import numpy as np
import tiktoken

from tradelens.llm import scan

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Pieces remembered, and the ids that each may have there.
SLOTS, WIDTH = 1 << 19, 7


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point."""
    classes = np.full(0x110000, _OTHER, dtype=np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))[0]
        if category in "LN":
            classes[code] = _LETTER if category == "L" else _NUMBER
    classes[_SPACES] = _SPACE
    return classes


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """For each byte, the class of the character it belongs to."""
    table = _classes()
    classes = table[:256][data]
    leads = np.flatnonzero(data >= 0xC0)
    if len(leads):
        padded = np.concatenate([data, np.zeros(3, dtype=np.uint8)]).astype(np.int64)
        first, rest = padded[leads], [padded[leads + i] & 63 for i in (1, 2, 3)]
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        code = np.select([size == 2, size == 3], [(first & 31) << 6 | rest[0], (first & 15) << 12 | rest[0] << 6 | rest[1]],
                         (first & 7) << 18 | rest[0] << 12 | rest[1] << 6 | rest[2])
        kind = table[code]
        for i in range(4):
            classes[leads[size > i] + i] = kind[size > i]
    return classes


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start; no merge crosses from one piece to the next.

    A piece is a run of letters, of numbers or of other characters, with one space before
    it, or an English contraction's end. Of other white space, the last character stands apart.
    """
    classes = _byte_classes(data)
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    starts = first.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]
    starts[-1] = True
    runs = np.flatnonzero(starts)
    ends = runs[1:]
    joined = ends[(classes[runs[:-1]] == _SPACE) & ~first[ends]]  # white space with a word after it
    last = joined - 1
    while (inner := (data[last] & 0xC0) == 0x80).any():
        last = last - inner
    starts[last] = True
    starts[joined[data[last] == 32]] = False
    marks = np.flatnonzero(data == 39)
    marks = marks[starts[marks]]
    if len(marks):
        row_end = offsets[np.searchsorted(offsets, marks, side="right")]
        padded = np.concatenate([data, np.zeros(2, dtype=np.uint8)])
        one, two = padded[marks + 1], padded[marks + 2]
        short = np.isin(one, list(b"stmd")) & (marks + 2 <= row_end)
        long = np.isin(one.astype(int) << 8 | two, [int.from_bytes(x, "big") for x in (b"re", b"ve", b"ll")]) & (marks + 3 <= row_end)
        starts[marks[short | long] + 1] = False
        starts[marks[short] + 2] = True
        starts[marks[long] + 3] = True
    return np.flatnonzero(starts[:-1])


#: The vocabulary's special token and its id.
END_OF_TEXT, END_OF_TEXT_ID = b"<|endoftext|>", 50256


class SubwordEncoder:
    """Encodes texts with a file of ranks; only ``encode_marked`` knows special tokens."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._merge = self.encoding._core_bpe.encode_single_piece
        self._hashes = np.zeros(SLOTS, dtype=np.uint64)
        self._counts = np.zeros(SLOTS, dtype=np.uint8)
        self._ids = np.zeros(SLOTS * WIDTH + scan.CHUNK_BYTES, dtype=np.uint32)  # at the end, those of new pieces

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows of a UTF-8 buffer, and where each row's ids begin."""
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = scan.SpanHasher(data).hash(starts, ends)
        slots = (hashes >> np.uint64(40)).astype(np.int64) & (SLOTS - 1)
        counts, places = self._counts[slots].astype(np.int64), slots * WIDTH
        missing = np.flatnonzero((self._hashes[slots] != hashes) | (counts == 0))
        if len(missing):
            _, one, same = np.unique(hashes[missing], return_index=True, return_inverse=True)
            one, raw = missing[one], data.tobytes()
            fresh = [self._merge(raw[a:b]) for a, b in zip(starts[one].tolist(), ends[one].tolist(), strict=True)]
            sizes = np.array([len(x) for x in fresh])
            flat = np.fromiter((i for x in fresh for i in x), dtype=np.uint32, count=int(sizes.sum()))
            begins = np.cumsum(sizes) - sizes
            if len(flat) > len(self._ids) - SLOTS * WIDTH:
                self._ids = np.concatenate([self._ids[: SLOTS * WIDTH], flat])
            self._ids[SLOTS * WIDTH :][: len(flat)] = flat
            counts[missing], places[missing] = sizes[same], SLOTS * WIDTH + begins[same]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        ids = self._ids[np.repeat(places - bounds[:-1], counts) + np.arange(bounds[-1])]
        if len(missing):
            kept = np.flatnonzero(sizes <= WIDTH)
            _, latest = np.unique(slots[one[kept]], return_index=True)
            kept = kept[latest]
            at = slots[one[kept]]
            self._hashes[at], self._counts[at] = hashes[one[kept]], sizes[kept]
            for i in range(WIDTH):
                has = sizes[kept] > i
                self._ids[at[has] * WIDTH + i] = flat[begins[kept[has]] + i]
        return ids, bounds[np.searchsorted(starts, offsets)]

    def encode_marked(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, but an ``END_OF_TEXT`` inside a row is one token, ``END_OF_TEXT_ID``."""
        found = np.array([m.start() for m in re.finditer(re.escape(END_OF_TEXT), data.tobytes())], dtype=np.int64)
        ends = found + len(END_OF_TEXT)
        inside = np.searchsorted(offsets, found, side="right") == np.searchsorted(offsets, ends)
        found, ends = found[inside], ends[inside]
        if not len(found):
            return self.encode(data, offsets)
        # each marker becomes a row of its own, whose ids are replaced
        cuts = np.unique(np.concatenate([offsets, found, ends]))
        ids, bounds = self.encode(data, cuts)
        marked = np.searchsorted(cuts, found)
        kept = np.ones(len(ids), dtype=bool)
        for i in marked.tolist():
            ids[bounds[i]] = END_OF_TEXT_ID
            kept[bounds[i] + 1 : bounds[i + 1]] = False
        return ids[kept], np.concatenate([[0], np.cumsum(kept)])[bounds[np.searchsorted(cuts, offsets)]]


@lru_cache(maxsize=2)
def encoder(ranks_path: str) -> SubwordEncoder:
    """One encoder for each file and process."""
    return SubwordEncoder(ranks_path)
