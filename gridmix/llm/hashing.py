"""Hashes of words, shingles and byte windows of whole Arrow text columns, computed with numpy.

Texts stay in the column's own UTF-8 buffer; polynomial prefix hashes over it
give the hash of any byte range in constant time, so no per-word Python runs.
One polynomial is taken modulo 2^64, where regular texts can collide, and one
modulo a prime, where they don't.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
#: Tasks that read as much text as this give freed memory back at their end.
MUCH_TEXT = 1 << 22
SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_ORDER_FACTORS = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
PRIME = (1 << 31) - 1
_PRIME_BASE = 1_234_567_891
_PRIME_INVERSE = pow(_PRIME_BASE, -1, PRIME)
_PRIME_VALUES, _FOLDED_PRIME_VALUES = _BYTE_VALUES % np.uint64(PRIME), _FOLDED_VALUES % np.uint64(PRIME)
_powers: dict[tuple[int, bool], np.ndarray] = {}

WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII characters other than letters and digits; anything beyond ASCII belongs to a word
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


@dataclass
class Texts:
    """Texts laid end to end: ``data[offsets[i]:offsets[i + 1]]`` is text i; a null text is empty."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts_of(column: pa.Array) -> Texts:
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(whole[bounds[0] : bounds[-1]], bounds - bounds[0])


def _return_memory() -> None:
    """Gives freed memory back to the system; a worker process would keep it while it waits for its next task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Parts of the batches of about ``size`` bytes of text each, which bounds the memory of the arrays built from them."""
    total = 0
    for batch in batches:
        texts = texts_of(batch.column(column))
        total += len(texts.data)
        start = 0
        while start < len(texts):
            stop = int(np.searchsorted(texts.offsets, texts.offsets[start] + size, "right")) - 1
            stop = min(max(stop, start + 1), len(texts))
            low, high = texts.offsets[start], texts.offsets[stop]
            yield batch.slice(start, stop - start), Texts(texts.data[low:high], texts.offsets[start : stop + 1] - low)
            start = stop
    if total >= MUCH_TEXT:
        _return_memory()


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _reduced(values: np.ndarray) -> np.ndarray:
    """Values below 2^62, in place, modulo PRIME."""
    for _ in range(2):
        high = values >> np.uint64(31)
        values &= np.uint64(PRIME)
        values += high
    values[values == PRIME] = 0
    return values


def _power_table(base: int, size: int, prime: bool = False) -> np.ndarray:
    table = _powers.get((base, prime))
    if table is None or len(table) < size:
        table = np.ones(1, dtype=np.uint64)
        while len(table) < max(size, SLICE_BYTES + 1):
            step = np.uint64(pow(base, len(table), PRIME if prime else 1 << 64))
            table = np.concatenate([table, _reduced(table * step) if prime else table * step])
        _powers[base, prime] = table
    return table[:size]


def prefix_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Two rows of sums up to each byte, one for each polynomial."""
    prefix = np.zeros((2, len(data) + 1), dtype=np.uint64)
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    values *= _power_table(_BASE, len(data))
    np.cumsum(values, out=prefix[0, 1:])
    values = (_FOLDED_PRIME_VALUES if fold_case else _PRIME_VALUES)[data]
    values *= _power_table(_PRIME_BASE, len(data), prime=True)
    np.cumsum(_reduced(values), out=prefix[1, 1:])
    return prefix


def _shifted(sums: np.ndarray, residues: np.ndarray, starts: np.ndarray | slice, size: int) -> np.ndarray:
    """Hashes of the bytes that give these differences of prefix sums, wherever they start."""
    residues = _reduced(_reduced(residues) * _power_table(_PRIME_INVERSE, size, prime=True)[starts])
    return mixed(sums * _power_table(_BASE_INVERSE, size)[starts] ^ mixed(residues))


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range; equal bytes give equal hashes wherever they stand."""
    return _shifted(prefix[0][ends] - prefix[0][starts], prefix[1][ends] - prefix[1][starts], starts, prefix.shape[1])


def window_hashes(prefix: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes that start at each position."""
    count = prefix.shape[1] - width
    if count <= 0:
        return np.zeros(0, np.uint64)
    return _shifted(*(prefix[:, width:] - prefix[:, :count]), slice(count), prefix.shape[1])


def word_ranges(texts: Texts, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of the first word of each text (with a last bound)."""
    inside = ~separators[texts.data]
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[texts.offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, texts.offsets)


def word_hashes(texts: Texts, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, ASCII letters in lower case, and the word bounds of each text."""
    starts, ends, bounds = word_ranges(texts, separators)
    found = np.zeros(len(starts), np.uint64)
    # a very long text is hashed part by part
    blocks = np.searchsorted(starts, np.arange(0, len(texts.data) + SLICE_BYTES, SLICE_BYTES))
    for first, last in zip(blocks[:-1].tolist(), blocks[1:].tolist()):
        if last > first:
            low, high = starts[first], ends[last - 1]
            prefix = prefix_hashes(texts.data[low:high], fold_case=True)
            found[first:last] = range_hashes(prefix, starts[first:last] - low, ends[first:last] - low)
    return found, bounds


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, length, dtype=np.uint64)
    for i in range(length):
        total += words[i : i + count] * _ORDER_FACTORS[i]
    return mixed(total)


def run_sets(texts: Texts, separators: np.ndarray, lengths: list[int]) -> Iterator[np.ndarray]:
    """The distinct hashes of all runs of so many words in each text."""
    words, bounds = word_hashes(texts, separators)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        yield np.unique(np.concatenate([sequence_hashes(words[low:high], length) for length in lengths]))


def shingle_sets(texts: Texts, separators: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than SHINGLE_WORDS words is one shingle; a text without
    words has none.
    """
    words, bounds = word_hashes(texts, separators)
    shingles = sequence_hashes(words, SHINGLE_WORDS)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low >= SHINGLE_WORDS:
            found = np.sort(shingles[low : high - SHINGLE_WORDS + 1])
            keep = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
        elif high > low:
            yield sequence_hashes(words[low:high], high - low)
        else:
            yield np.zeros(0, np.uint64)
