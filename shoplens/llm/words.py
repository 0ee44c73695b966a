"""Words of many texts at once, as numpy arrays over Arrow string buffers.

Texts are cut into words and hashed without a Python object per word, so a
task spends a few nanoseconds per byte.  Equal words have equal 64-bit hashes
in every task and on every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone, whole.
CHUNK_BYTES = 1 << 17

_BYTES = np.arange(256, dtype=np.uint8)
#: Space and the control characters from tab to carriage return.
SPACES = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: Everything but ASCII letters, digits and the bytes of other alphabets.
NOT_ALPHANUMERIC = ~(
    (_BYTES >= 128)
    | ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse, modulo 2**64."""
    ones = lambda factor: np.concatenate(
        [[np.uint64(1)], np.full(size - 1, factor, np.uint64)]
    ).cumprod(dtype=np.uint64)
    return ones(_BASE), ones(pow(_BASE, -1, 2**64))


def window_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the slices ``codes[start:end]``; equal slices hash alike."""
    size = 1 << max(16, int(len(codes)).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of consecutive rows of a batch.

    ``first[i]:first[i + 1]`` are the words of row ``row + i``; ``starts`` and
    ``ends`` are byte positions in ``data``.
    """

    row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and first word of each run of ``length`` words inside a row."""
        n = np.maximum(self.counts - length + 1, 0)
        rows = np.repeat(np.arange(self.n_rows), n)
        skipped = np.concatenate([[0], np.cumsum(n)])[:-1]
        return rows, np.arange(len(rows)) + np.repeat(self.first[:-1] - skipped, n)


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data, offsets


def read_words(
    texts: pa.Array, lower: bool = True, gaps: np.ndarray = SPACES
) -> Iterator[Words]:
    """Words of a string column, a chunk of whole rows at a time.

    ``gaps`` says which bytes separate words; ``lower`` folds A-Z.
    """
    if not len(texts):
        return
    data, offsets = _buffers(texts)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        part = data[offsets[row] : offsets[stop]]
        cuts = offsets[row : stop + 1] - offsets[row]
        if lower:
            part = _LOWER[part]
        yield _split(row, part, cuts, gaps)
        row = stop


def _split(row: int, data: np.ndarray, cuts: np.ndarray, gaps: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[cuts] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    first = np.searchsorted(starts, cuts)
    hashes = window_hashes(_BYTE_CODES[data], starts, ends)
    return Words(row, data, starts, ends, first, hashes)
