"""Words of many texts as 64-bit hashes, computed for whole Arrow batches at once.

A word is a run of bytes other than ASCII white space (space, tab to carriage return). Its hash
is a polynomial over its bytes modulo 2**64, read off running sums of the whole batch, and
scrambled at the end. Runs of words are hashed the same way from the hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F  # odd, so each has an inverse modulo 2**64
BYTES_AT_ONCE = 1 << 21

_spaces = np.zeros(256, dtype=bool)
_spaces[[9, 10, 11, 12, 13, 32]] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values whose every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_byte_values = scrambled(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**0 .. base**n and their inverses modulo 2**64."""
    up = np.full(n + 1, base, dtype=np.uint64)
    down = np.full(n + 1, pow(base, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each pair, equal for equal runs wherever they stand."""
    up, down = _powers(base, len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return scrambled((sums[ends] - sums[starts]) * down[starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words; empty if there are fewer words."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _runs(words, starts, starts + length, WORD_BASE)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word in a piece of text."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_spaces[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return _runs(_byte_values[data], starts, ends, BYTE_BASE), starts


def hashed_texts(texts: pa.Array, lower: bool = False) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; none for a null text. ``lower`` folds A-Z.

    Works on about ``BYTES_AT_ONCE`` bytes at a time, cut between texts, or at white space
    within a longer one.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    if texts.null_count:  # a null may cover bytes
        texts = texts.fill_null(b"")
        return (yield from hashed_texts(texts, lower))
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BYTES_AT_ONCE, "right")) - 1)
        begin, end = int(offsets[first]), int(offsets[last])
        if last == first + 1 and end - begin > BYTES_AT_ONCE:
            yield _long_text(data[begin:end], lower)
        else:
            piece = data[begin:end]
            # A separator after each text keeps words of neighbours apart.
            spaced = np.full(len(piece) + last - first, 32, dtype=np.uint8)
            lengths = np.diff(offsets[first : last + 1])
            spaced[np.arange(len(piece)) + np.repeat(np.arange(last - first), lengths)] = piece
            hashes, starts = _word_hashes(_lower[spaced] if lower else spaced)
            ends = np.searchsorted(starts, np.cumsum(lengths + 1))
            yield from np.split(hashes, ends[:-1])
        first = last


def _long_text(data: np.ndarray, lower: bool) -> np.ndarray:
    found, at = [], 0
    while at < len(data):
        end = min(len(data), at + BYTES_AT_ONCE)
        while end < len(data) and not _spaces[data[end]]:  # to the end of the word
            gap = np.flatnonzero(_spaces[data[end : end + BYTES_AT_ONCE]])
            end = end + int(gap[0]) if len(gap) else min(len(data), end + BYTES_AT_ONCE)
        found.append(_word_hashes(_lower[data[at:end]] if lower else data[at:end])[0])
        at = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)
