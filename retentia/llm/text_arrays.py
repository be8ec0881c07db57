"""Words and word hashes of whole Arrow text columns, as numpy arrays.

Helpers for functions that run inside ``mapInArrow`` tasks: they look at the
UTF-8 bytes of many texts at once instead of looping over strings. Memory is
bounded by working through a column in slices of about ``SLICE_BYTES``. A longer
text is a slice of its own; its words are found piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000
#: Words whose shingles are hashed at a time.
WORDS_AT_ONCE = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = _byte_values()

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# Bytes that end a word: ASCII white space, or everything in ASCII but letters
# and digits. Bytes of non-ASCII characters always belong to a word.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x80:] = True
ALPHANUMERIC[ord("0"):ord("9") + 1] = True
ALPHANUMERIC[ord("a"):ord("z") + 1] = True


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and BASE^-i modulo 2^64 for i in [0, n)."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    with np.errstate(over="ignore"):
        up = np.full(n, _BASE, dtype=np.uint64)
        down = np.full(n, inverse, dtype=np.uint64)
        up[0] = down[0] = 1
        return np.cumprod(up), np.cumprod(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers for at least ``n`` positions (sizes are rounded up so the cache holds)."""
    size = 1 << (max(n, SLICE_BYTES) - 1).bit_length()
    up, down = _powers(size)
    return up[:n], down[:n]


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts.

    ``offsets`` has one entry more than the run has texts and starts at 0; a
    null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class Words(NamedTuple):
    """Hash of each word, and the number of words before each text offset."""

    hashes: np.ndarray
    bounds: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """The words of a slice of texts, A-Z lower-cased.

    Words are maximal runs of ``word_bytes`` within one text; texts never
    share a word. Equal words have equal hashes wherever they stand.
    """
    hashes, starts, begin = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while begin < len(data):
        end = _word_end(data, begin + 2 * SLICE_BYTES, word_bytes)
        edges = offsets[(offsets > begin) & (offsets < end)] - begin
        found, at = _words_of_piece(data[begin:end], edges, word_bytes)
        hashes.append(found)
        starts.append(begin + at)
        begin = end
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets))


def _word_end(data: np.ndarray, at: int, word_bytes: np.ndarray) -> int:
    """First place from ``at`` on that no word continues across."""
    while at < len(data):
        ends = np.flatnonzero(~word_bytes[_LOWER[data[at:at + SLICE_BYTES]]])
        if len(ends):
            return at + int(ends[0])
        at += SLICE_BYTES
    return len(data)


def _words_of_piece(data: np.ndarray, edges: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the words; no word crosses one of the ``edges`` between texts."""
    low = _LOWER[data]
    inside = word_bytes[low]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    up, down = powers(len(data))
    sums = np.cumsum(BYTE_VALUES[low] * up)
    hashes = (sums[ends] - np.where(starts > 0, sums[starts - 1], np.uint64(0))) * down[starts]
    return mix(hashes), starts


def shingles(word_hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a text, and the text of each.

    A text with fewer words, but not none, has one shingle of all its words.
    """
    parts = [_shingles_from(word_hashes, bounds, size, start) for start in range(0, len(word_hashes), WORDS_AT_ONCE)]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*parts))


def _shingles_from(word_hashes: np.ndarray, bounds: np.ndarray, size: int, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that begin with one of ``WORDS_AT_ONCE`` words from ``start`` on."""
    place = np.arange(start, min(start + WORDS_AT_ONCE, len(word_hashes)))
    text = np.searchsorted(bounds, place, side="right") - 1
    left = bounds[text + 1] - place
    total = np.zeros(len(place), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            reach = word_hashes[start + k:start + k + len(place)]
            total *= _BASE
            total[:len(reach)] += np.where(left[:len(reach)] > k, reach, np.uint64(0))
    keep = (left >= size) | ((place == bounds[text]) & (left < size))
    return mix(total[keep]), text[keep]
