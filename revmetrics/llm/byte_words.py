"""Words of many texts at once: spans and 64-bit hashes from their UTF-8 bytes.

Lower-casing A-Z and splitting at ASCII characters never cut a longer UTF-8
character, so both work on bytes, for a whole Arrow column in one go.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; bounds memory when a text is very long.
BLOCK = 1 << 19
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# A random number for each byte, and the same with A-Z taken as a-z.
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
WORD_CODES = BYTE_CODES[LOWER]
_BASE = 0x9E3779B97F4A7C15


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true outside the given inclusive ranges."""
    flags = np.ones(256, dtype=bool)
    for low, high in ranges:
        flags[low:high + 1] = False
    return flags


# Runs without ASCII white space; and runs of letters, digits and non-ASCII characters.
NOT_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; equal values stay equal."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_sums(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any run of ``data`` follows, as in ``run_hashes``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    power = powers(BLOCK if len(data) <= BLOCK else 1 << len(data).bit_length())[0]
    np.cumsum(codes[data] * power[:len(data)], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the runs from ``start`` to before ``end``; equal runs have equal hashes wherever they stand."""
    inverse = powers(BLOCK if len(sums) <= BLOCK + 1 else 1 << (len(sums) - 1).bit_length())[1]
    return mixed((sums[end] - sums[start]) * inverse[start])


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without nulls laid end to end, and its texts' offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return flat[ends[0]:ends[-1]], ends - ends[0]


@dataclass
class Words:
    """Words of a column in order: where they lie, their hashes, and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)


def column_words(column: pa.Array, letters: np.ndarray) -> Words:
    """Split every text of a column into words of ``letters``, A-Z taken as a-z."""
    data, offsets = column_bytes(column)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = letters[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, _hashes(data, start, end), np.searchsorted(start, offsets))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(start), dtype=np.uint64)
    k = 0
    while k < len(start):
        low = start[k]
        stop = max(k + 1, int(np.searchsorted(end, low + BLOCK, side="right")))
        sums = prefix_sums(data[low:end[stop - 1]], WORD_CODES)
        hashes[k:stop] = run_hashes(sums, start[k:stop] - low, end[k:stop] - low)
        k = stop
    return hashes
