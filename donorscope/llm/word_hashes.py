"""Hashes of words and byte windows for whole batches of texts, without a loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once. The arrays for it, eight times as large, stay small enough for the
#: allocator to use their memory again; larger ones cost more in page faults than the hashing itself.
SLICE_BYTES = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, starts) for runs of rows of a text column; NULL reads as empty.

    Row i of a run is ``bytes[starts[i]:starts[i + 1]]``. A run holds about ``SLICE_BYTES``.
    """
    column = pc.fill_null(column.cast(pa.binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finaliser of two multiply-xorshift steps)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def sequence_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """One hash per sequence, from the hashes of its first, second, ... members."""
    whole = parts[0]
    for more in parts[1:]:
        whole = mix(whole * np.uint64(_BASE) + more)
    return whole


def lower_range_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges with A-Z lower-cased."""
    return range_hashes(prefix_sums(data, _LOWER), begins, ends)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def prefix_sums(data: np.ndarray, table: np.ndarray = _BYTE) -> np.ndarray:
    """Running sums of byte values times powers of the base, modulo 2^64; entry i covers i bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * _powers(_BASE, len(data)), out=sums[1:], dtype=np.uint64)
    return sums


def range_hashes(sums: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [begin, end), equal for equal bytes wherever they stand."""
    undo = _powers(pow(_BASE, -1, 2**64), len(sums))
    return mix((sums[ends] - sums[begins]) * undo[begins] + (ends - begins).astype(np.uint64))


def word_begins(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each byte whether a word begins there; texts that follow each other share no word."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = starts[starts < len(data)]
    begins[edges] = inside[edges]
    return begins


def runs(inside: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of marked bytes begin and end; texts that follow each other share no run."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[starts] = True
    before, after = np.concatenate([[False], inside[:-1]]), np.concatenate([inside[1:], [False]])
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def word_ranges(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of texts begin and end."""
    return runs(~_SPACE[data], starts)


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z lower-cased, and for each text where its words begin among them."""
    begins, ends = word_ranges(data, starts)
    return range_hashes(prefix_sums(data, _LOWER), begins, ends), np.searchsorted(begins, starts)


def shingle_sets(column: pa.Array, size: int = 2) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its shingles of ``size`` words.

    A text with fewer words has all of them as its one shingle; one without words has none.
    """
    for _, data, starts in text_slices(column):
        hashes, bounds = words(data, starts)
        joined = hashes[:max(len(hashes) - size + 1, 0)].copy()
        for k in range(1, size):
            joined = mix(joined * np.uint64(_BASE) + hashes[k:k + len(joined)])
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= size:
                yield np.unique(joined[first:last - size + 1])
            elif last > first:
                one = hashes[first:first + 1]
                for k in range(first + 1, last):
                    one = mix(one * np.uint64(_BASE) + hashes[k:k + 1])
                yield one ^ np.uint64(last - first)
            else:
                yield hashes[:0]
