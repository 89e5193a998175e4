"""Whole texts as arrays: the words of an Arrow batch and their 64-bit hashes.

Texts stay UTF-8 bytes. A word is a run of word bytes inside one text, and
its hash is a polynomial over its lower-cased bytes (A-Z only), taken from
running sums, so no Python object is made per word. Equal words have equal
hashes everywhere; different words share one with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Bytes hashed at once: the temporary arrays take eight times as much.
_CHUNK = 1 << 18


def _values(separators: list[int]) -> np.ndarray:
    """Each byte's value in a hash: 0 for separators, A-Z as a-z."""
    values = np.arange(1, 257, dtype=np.uint64)
    values[65:91] += np.uint64(32)
    values[separators] = 0
    return values


#: Words between ASCII white space.
SPACED = _values([9, 10, 11, 12, 13, 32])
#: Words of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = _values([b for b in range(128) if not chr(b).isalnum()])


@dataclass
class Words:
    """Word i is data[starts[i]:ends[i]]; text t owns the words bounds[t] to bounds[t + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins and ends; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if texts.offset:
        texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + 1) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[: offsets[-1]] if data is not None and offsets[-1] else np.zeros(0, np.uint8)
    return data[offsets[0] :], offsets - offsets[0]


def words(texts: pa.Array, values: np.ndarray) -> Words:
    """Words of every whole text in the batch, ``values`` saying what separates them."""
    data, offsets = utf8(texts)
    inside = (values != 0)[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    power, inverse = _powers(_BASE, _CHUNK), _powers(_INVERSE, _CHUNK)
    i = 0
    while i < len(starts):
        a = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, a + _CHUNK, side="right")))
        b = ends[j - 1]
        if b - a > len(power):  # one word longer than a chunk
            power, inverse = _powers(_BASE, b - a), _powers(_INVERSE, b - a)
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum(values[data[a:b]] * power[: b - a], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - a] - sums[starts[i:j] - a]) * inverse[starts[i:j] - a]
        i = j
    return Words(data, starts, ends, np.searchsorted(starts, offsets), mixed(hashes))


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold ``size`` bytes at most, or are one text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        i = 0
        while i < len(ends):
            before = ends[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(i, j - i)
            i = j


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut batches that are sorted by ``keys`` so that no group is in two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = np.ones(batch.num_rows, dtype=bool)
        for key in keys:
            column = batch.column(key).to_numpy(zero_copy_only=False)
            last &= column == column[-1]
        cut = batch.num_rows - int(np.argmin(last[::-1])) if not last.all() else 0
        if not cut and held and any(held[-1].column(k)[-1] != batch.column(k)[-1] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def each_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table for each value of ``key``, by which the batches are sorted."""
    for table in whole_groups(batches, [key]):
        column = table.column(key).to_numpy()
        cuts = np.flatnonzero(np.r_[True, column[1:] != column[:-1], True])
        for a, b in zip(cuts, cuts[1:]):
            yield table.slice(a, b - a)
