"""Numpy views of Arrow text columns: bytes, word bounds and word hashes.

Spark hands a task its rows as Arrow batches; these helpers look at the UTF-8
bytes of a text column in place, so that work on every word of a corpus runs
in numpy instead of in a Python loop.  A word is a run of bytes other than
space and the control characters 0x09 to 0x0D, which is the same as the
pattern ``[^\\x20\\x09-\\x0D]+`` on the decoded text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20

GAP = np.zeros(256, bool)
GAP[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20240501)
_BYTE_CODES = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def cuts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Start and length of runs of rows with about ``max_bytes`` of text; a longer text stays whole."""
    _, bounds = flat(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop - start
        start = stop


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` per piece."""
    for batch in batches:
        for start, length in cuts(batch.column(column), max_bytes):
            yield batch.slice(start, length)


def text_function(work: Callable[[pa.Array], pa.Array], result: str) -> Callable[[str], Column]:
    """A column function that calls ``work`` on some texts at a time and returns one value per text."""

    def run(texts: pa.Array) -> pa.Array:
        parts = [work(texts.slice(start, length)) for start, length in cuts(texts)]
        return pa.concat_arrays(parts) if parts else work(texts)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(run, result)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row starts (one more for the end); null is empty."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word (one more for the end)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds), np.int64)
    gap = GAP[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = gap[:-1]
    edge[bounds] = True
    starts = np.flatnonzero(edge[:-1] & ~gap)
    edge[:-1] = gap
    edge[bounds] = True
    edge[-1] = True
    ends = np.flatnonzero(edge[1:] & ~gap) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of the hash base, or of its inverse, modulo 2**64."""
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from one running sum over all bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power("up", len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power("down", len(data))[starts])


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two neighbouring ranges from the hashes of the two."""
    return mixed(left * np.uint64(0xD6E8FEB86659FD93) + (right ^ np.uint64(0xA0761D6478BD642F)))
