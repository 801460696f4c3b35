"""Vectorised scans of UTF-8 text inside a task.

Texts arrive as Arrow columns; their bytes are scanned in place with numpy, so
no Python object is made per word. Hashes are 64-bit polynomials over random
byte codes, equal for equal bytes wherever they stand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes scanned at once: bounds the temporary arrays of a task.
SLICE_BYTES = 2 << 20
_STEP = 1 << 20
_BASE = 0x9E3779B97F4A7C13  # 3 modulo 4, so that powers differ in their low bits
_WINDOW = np.uint64(0xD6E8FEB86659FD93)

# White space of a word rule "anything but space, tab and line ends".
BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True

_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_codes(fold_case: bool = False) -> np.ndarray:
    """The random code of each byte; with `fold_case` A-Z count as a-z."""
    codes = _CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def text_buffer(column) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.cast(pa.large_string()).combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(column, max_bytes: int = SLICE_BYTES):
    """Yield (first row, end row, bytes, offsets) of runs of whole texts of about `max_bytes`."""
    buf, offsets = text_buffer(column)
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + max_bytes, side="right")) - 1)
        yield i, j, buf[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS
    if len(_POWERS[0]) < n:
        size = max(n, _STEP)
        factors = np.repeat(np.array([[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64), size, axis=1)
        factors[:, 0] = 1
        _POWERS = tuple(np.cumprod(factors, axis=1))
    return _POWERS


_POWERS = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(buf: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to the next one; bytes of code 0 do not count."""
    out = np.empty(len(starts), np.uint64)
    ends = np.append(starts[1:], len(buf))
    i = 0
    while i < len(starts):
        a = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, a + _STEP)))
        b = ends[j - 1] if ends[j - 1] - a <= 2 * _STEP or j == i + 1 else ends[j - 2]
        j = j if b == ends[j - 1] else j - 1
        power, inverse = _powers(int(b - a))
        at = starts[i:j] - a
        out[i:j] = np.add.reduceat(codes[buf[a:b]] * power[:b - a], at) * inverse[at]
        i = j
    return mix(out)


def words(buf: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more at the end)."""
    if not len(buf):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~separator[buf]
    first = np.zeros(len(buf) + 1, bool)
    first[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (first[:-1] | ~before))
    after = np.concatenate([inside[1:], [False]])
    ends = np.flatnonzero(inside & (first[1:] | ~after)) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(buf: np.ndarray, starts: np.ndarray, separator: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of each word that `words` found with the same separators."""
    return span_hashes(buf, starts, np.where(separator, np.uint64(0), byte_codes(fold_case)))


def window_hashes(hashes: np.ndarray, n: int, at: np.ndarray | None = None) -> np.ndarray:
    """Hash of `n` consecutive words from the positions `at`, or from each but the last n - 1."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size if at is None else len(at), np.uint64)
    for i in range(n if len(out) else 0):
        out = out * _WINDOW + (hashes[i:i + size] if at is None else hashes[at + i])
    return mix(out)


def window_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Whether `n` words of the same text start at each position that `window_hashes` returns."""
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(first[-1])
    return left[:max(0, len(left) - n + 1)] >= n


def cover(starts: np.ndarray, n: int, total: int) -> np.ndarray:
    """Flag the positions that the windows of length `n` at `starts` cover."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + n, total), -1)
    return np.cumsum(change[:-1]) > 0
