"""Words and windows of many texts at once, as 64-bit hashes in numpy arrays.

Texts of an Arrow column are read as one byte buffer.  A polynomial hash with prefix sums
gives the hash of any word or window in constant time, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 2 << 20
SLICE_ROWS = 30_000

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` modulo 2^64."""
    if len(_powers[base]) < size:
        steps = np.full(size + (size >> 2), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    out = values ^ (values >> np.uint64(31))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(32)
    return out


def byte_codes(separators: Iterable[int], lower: bool) -> np.ndarray:
    """A code for each byte value: 0 for separators; A-Z as a-z when ``lower``."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    if lower:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


#: Words of letters and digits: every byte above 0x7F belongs to a word.
LETTERS_AND_DIGITS = byte_codes(
    [b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123)], lower=True
)
#: Words between white space, as written, and in lower case.
WHITE_SPACE = (0x20, *range(0x09, 0x0E))
AS_WRITTEN = byte_codes(WHITE_SPACE, lower=False)
LOWER_CASE = byte_codes(WHITE_SPACE, lower=True)


def sliced(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut batches to at most ``rows`` texts of about ``most`` bytes together, or a single one."""
    for batch in batches:
        if batch.num_rows:
            ends = text_bytes(batch.column(column))[1][1:]
            start = 0
            while start < batch.num_rows:
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
                stop = min(stop, start + rows)
                yield batch.slice(start, stop - start)
                start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column without nulls, and where each text starts and the last ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


class Words(NamedTuple):
    """Words of several texts in order; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words_of(data: np.ndarray, at: np.ndarray, codes: np.ndarray) -> Words:
    """Split texts into words: runs of bytes whose code is not 0, within one text."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(at), np.int64))
    coded = codes[data]
    inside = coded != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < n)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = ranges_hashed(prefix_sums(coded), starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, at))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Prefix sums of the polynomial hash, one longer than ``codes``."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(BASE, len(codes)), out=sums[1:])
    return sums


def ranges_hashed(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range of symbols; equal ranges have equal hashes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def windows_hashed(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` symbols from each position on, as far as they fit."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(hashes)
    return mixed((sums[size:] - sums[:-size]) * powers(INVERSE, len(sums) - size))


def whole_windows(first: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of the first ``count`` positions start a window that stays in its text."""
    inside = np.ones(count, bool)
    for end in first[1:]:
        inside[max(0, end - size + 1) : end] = False
    return inside


def covered(length: int, starts: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Which of ``length`` positions lie in a range of ``size`` from one of the starts."""
    edges = np.bincount(starts, minlength=length + 1)[: length + 1].astype(np.int64)
    edges -= np.bincount(np.minimum(starts + size, length), minlength=length + 1)[: length + 1]
    return np.cumsum(edges[:length]) > 0
