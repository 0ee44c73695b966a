"""A log-frequency Bloom filter: approximate counts of hashed keys in few bits.

A key seen n times is stored once for each of the levels 1 to 1 + log2(n).  Its
level is read back by probing one level after the other until one is missing,
so counts are never underestimated and rarely overestimated.

The bits are built in segments, each by one task from all counts of its keys.
They are broadcast in one array of bounded size, or in several, one after the
other, where no count may be lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import mix
from shoplens.storage import staged

#: Largest filter, in bits: 64 MB.
MOST_BITS = 1 << 29
#: Bits for each key occurrence, below that size.
_BITS_PER_KEY = 2
#: Keys that a task gathers before it sends their counts on, and that one
#: segment is built from.
_GATHERED = 1 << 21
_PROBES = 2


@dataclass
class CountFilter:
    """``least`` is the count from which keys are stored.

    ``bits`` has the segments from ``first`` on, of ``segments`` in all.
    """

    bits: np.ndarray | None
    segments: int
    least: int
    first: int = 0
    held: int | None = None

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether the segment of each key is in this part."""
        at = _segment(keys, self.segments).astype(np.int64) - self.first
        return (at >= 0) & (at < (self.held or self.segments))

    def _at(self, keys: np.ndarray, level: int) -> list[np.ndarray]:
        each = len(self.bits) * 8 // (self.held or self.segments)
        return [p - self.first * each for p in _positions(keys, level, self.segments, each * self.segments)]

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key: 0 if absent, else 1 + log2 of its count over ``least``."""
        found = np.zeros(len(keys), np.int64)
        left, level = np.arange(len(keys)), 0
        while len(left):
            level += 1
            at = self._at(keys[left], level)
            left = left[np.logical_and.reduce([self.bits[p >> 3] >> (p & 7) & 1 for p in at]).astype(bool)]
            found[left] = level
            if level == 60:
                break
        return found

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Middle of the range of counts that a key's level stands for."""
        levels = self.levels(keys)
        return np.where(levels > 0, 0.75 * self.least * 2.0**levels - 0.5 * (self.least == 1), 0.0)

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is stored; an overfull filter says so of more keys."""
        at = self._at(keys, 1)
        return np.logical_and.reduce([self.bits[p >> 3] >> (p & 7) & 1 for p in at]).astype(bool)


def _positions(keys: np.ndarray, level: int, segments: int, bits: int) -> list[np.ndarray]:
    each = bits // segments
    start = _segment(keys, segments).astype(np.int64) * each
    code = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    halves = (code & np.uint64(0xFFFFFFFF), code >> np.uint64(32))
    return [start + (h % np.uint64(each)).astype(np.int64) for h in halves[:_PROBES]]


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    return (keys >> np.uint64(48)) & np.uint64(segments - 1)


def in_segment_of(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
    """``keys`` changed such that each has the segment of its other key."""
    low = np.uint64((1 << 48) - 1)
    return (keys & low) | (others & ~low)


def _power_of_two(n: float) -> int:
    return 1 << max(0, int(np.ceil(np.log2(max(n, 1)))))


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, where = np.unique(np.concatenate(keys), return_inverse=True)
    return every, np.bincount(where, np.concatenate(counts), len(every)).astype(np.int64)


def build_filter(
    rows: DataFrame,
    keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    expected: int,
    every_key: bool = False,
) -> CountFilter:
    """Count the keys that ``keys_of`` finds in ``rows`` and store the counts.

    ``expected`` is about the number of key occurrences; it sets the number of
    segments and of bits.  Once the filter has its largest size, only keys
    with at least so many occurrences are stored that it is never overfull.
    With ``every_key`` all keys are stored at any size, for use with ``has``.
    """
    wanted = _power_of_two(max(expected * _BITS_PER_KEY, 1 << 16))
    bits = min(wanted, MOST_BITS)
    least = 1 if every_key else wanted // bits
    segments = min(_power_of_two(expected / _GATHERED), 1 << 16)
    return _gathered(_filled_segments(rows, keys_of, segments, bits, least), bits, CountFilter(None, segments, least, 0, segments))


def build_parts(
    rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], expected: int
) -> Iterator[CountFilter]:
    """Like ``build_filter``, with all counts at any size: filters of bounded
    size that each hold a share of the segments."""
    bits = _power_of_two(max(expected * _BITS_PER_KEY, 1 << 16))
    parts = max(1, bits // MOST_BITS)
    segments = max(parts, min(_power_of_two(expected / _GATHERED), 1 << 16))
    filled = _filled_segments(rows, keys_of, segments, bits, 1)
    if parts > 1:
        filled = staged(filled, "count-segments")
    held = segments // parts
    for first in range(0, segments, held):
        own = filled.where(F.col("segment").between(first, first + held - 1)) if parts > 1 else filled
        yield _gathered(own, bits // parts, CountFilter(None, segments, 1, first, held))


def _gathered(filled: DataFrame, bits: int, part: CountFilter) -> CountFilter:
    """``part`` with its bits, from the rows of its segments."""
    table = filled.toArrow()
    whole = np.zeros((part.held, bits // part.held // 8), np.uint8)
    for segment, own in zip(table["segment"].to_pylist(), table["bits"]):
        whole[segment - part.first] = np.frombuffer(own.as_buffer(), np.uint8)
    part.bits = whole.reshape(-1)
    return part


def _filled_segments(
    rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], segments: int, bits: int, least: int
) -> DataFrame:
    """The ``bits`` of each ``segment`` that has keys."""

    def send(keys: list[np.ndarray]) -> pa.RecordBatch:
        every, counts = np.unique(np.concatenate(keys), return_counts=True)
        segment = _segment(every, segments)
        order = np.argsort(segment, kind="stable")
        cuts = np.searchsorted(segment[order], np.arange(segments + 1))
        parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_pydict(
            {
                "segment": pa.array(range(segments), pa.int32()),
                "keys": pa.array([every[p].tobytes() for p in parts], pa.binary()),
                "counts": pa.array([counts[p].astype(np.int64).tobytes() for p in parts], pa.binary()),
            }
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                n += len(keys)
                if n >= _GATHERED:
                    yield send(held)
                    held, n = [], 0
        if held:
            yield send(held)

    def fill(segment: int, keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        every, n = _summed(keys, counts)
        own = np.zeros(bits // segments, bool)
        level = 1
        while (stay := n >= least << (level - 1)).any():
            every, n = every[stay], n[stay]
            for p in _positions(every, level, segments, bits):
                own[p - segment * (bits // segments)] = True
            level += 1
        packed = np.packbits(own, bitorder="little").tobytes()
        return pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "bits": [packed]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, keys, counts = -1, [], []
        for batch in batches:
            for segment, k, c in zip(*(column.to_pylist() for column in batch.columns)):
                if segment != now and keys:
                    yield fill(now, keys, counts)
                    keys, counts = [], []
                elif len(keys) >= 64:
                    keys, counts = ([x] for x in _summed(keys, counts))
                now = segment
                keys.append(np.frombuffer(k, np.uint64))
                counts.append(np.frombuffer(c, np.int64))
        if keys:
            yield fill(now, keys, counts)

    blocks = rows.mapInArrow(count, "segment int, keys binary, counts binary")
    return (
        blocks.repartition(min(segments, 2000), "segment")
        .sortWithinPartitions("segment")
        .mapInArrow(merge, "segment int, bits binary")
    )
