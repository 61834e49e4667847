"""Words, word runs and hashes of whole text columns, computed on Arrow buffers.

A column is read as UTF-8 bytes in slices of whole documents, so memory does
not follow the batch size, and every step works on all words of a slice at
once.  All separators used here are ASCII, which makes splitting bytes the
same as splitting characters.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def byte_class(pattern: bytes) -> np.ndarray:
    """True for each of the 256 bytes that ``pattern`` holds."""
    table = np.zeros(256, bool)
    table[np.frombuffer(pattern, np.uint8)] = True
    return table


#: Blanks between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = byte_class(b" \t\n\v\f\r")
#: ASCII characters that are neither letters nor digits, for words of letters and digits only.
NOT_ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))


@cache
def _codes(fold: bool) -> np.ndarray:
    """A random 64-bit number per byte; with ``fold``, A-Z count as a-z."""
    codes = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold:
        codes[65:91] = codes[97:123]
    return codes


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. n - 1 modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Slice:
    """Some documents of a column: text bytes back to back, and where each begins and the last ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The documents of a string column in slices of about ``limit`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, len(column))
        part = bounds[first : last + 1]
        yield Slice(first, data[part[0] : part[-1]], part - part[0])
        first = last
    pa.default_memory_pool().release_unused()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_codes(fold)[data] * _power(_STEP, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_BACK, len(data) + 1)[starts])


@dataclass
class Words:
    """Words of a slice: byte spans, and the number of the first word of each document."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(part: Slice, separators: np.ndarray) -> Words:
    """Maximal runs of bytes that are no separators; none crosses documents."""
    inside = ~separators[part.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = part.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(part.data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, part.bounds))


def runs(hashes: np.ndarray, words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a document, and the word that each begins at."""
    at = np.arange(max(0, len(hashes) - length + 1))
    if len(at):
        at = at[at + length <= np.repeat(words.first[1:], words.counts)[: len(at)]]
    return _run_hash(hashes, at, length), at


def _run_hash(hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    total = np.full(len(at), length, np.uint64)
    for j in range(length):
        total = (total + hashes[at + j]) * np.uint64(_STEP) ^ (total >> np.uint64(29))
    return mix(total)


def shingle_sets(part: Slice, length: int) -> list[np.ndarray]:
    """Per document the sorted distinct hashes of its runs of ``length`` words, A-Z folded.

    A document with fewer words has its whole sequence as the one member;
    one without words has none.
    """
    words = split_words(part, BLANKS)
    hashes = span_hashes(part.data, words.starts, words.ends, fold=True)
    found, at = runs(hashes, words, length)
    cut = np.searchsorted(at, words.first)
    sets = []
    for k, n in enumerate(words.counts.tolist()):
        if n >= length:
            own = np.sort(found[cut[k] : cut[k + 1]])
            new = np.ones(len(own), bool)
            new[1:] = own[1:] != own[:-1]
            sets.append(own[new])
        elif n:
            sets.append(_run_hash(hashes, words.first[k : k + 1], n))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
