"""Words of Arrow text columns as NumPy arrays: bounds and 64-bit hashes without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is handled in pieces of about this many bytes (a longer text is a piece of its own), which bounds memory.
PIECE_BYTES = 1 << 21

_STEP, _WORD_STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and what each byte counts as."""

    is_word: np.ndarray
    fold: np.ndarray


def _alphabet(separators: list[tuple[int, int]], lower: bool) -> Alphabet:
    is_word, fold = np.ones(256, bool), np.arange(256, dtype=np.uint8)
    for low, high in separators:
        is_word[low : high + 1] = False
    if lower:
        fold[65:91] += 32
    return Alphabet(is_word, fold)


#: Words between ASCII white space, as written and with A-Z lower-cased.
SPACED = _alphabet([(9, 13), (32, 32)], lower=False)
SPACED_LOWER = _alphabet([(9, 13), (32, 32)], lower=True)
#: Runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
PLAIN_LOWER = _alphabet([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)], lower=True)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_of(base: np.uint64, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64; those for a usual piece are kept, longer ones are made anew."""
    known = _powers.get(int(base))
    if known is None or len(known[0]) < length:
        size = max(length, PIECE_BYTES + 1)
        both = []
        for factor in (int(base), pow(int(base), -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        known = both[0], both[1]
        if size == PIECE_BYTES + 1:
            _powers[int(base)] = known
    return known


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """A polynomial hash of values[start:end] for each span, equal for equal content wherever it stands."""
    powers, inverses = _powers_of(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64) * _STEP)


@dataclass
class Words:
    """The words of some texts: text i has words first[i] to first[i + 1], each a span of bytes in data."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def places(self) -> np.ndarray:
        """The place of each word in its text, from 0."""
        return np.arange(len(self.starts)) - np.repeat(self.first[:-1], self.counts)

    def hashes(self) -> np.ndarray:
        return _span_hashes(_byte_values()[self.data], self.starts, self.ends, _STEP)

    def stems(self, size: int) -> np.ndarray:
        """Hashes of the first size bytes of each word."""
        return _span_hashes(_byte_values()[self.data], self.starts, np.minimum(self.ends, self.starts + size), _STEP)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def window_hashes(hashes: np.ndarray, starts: np.ndarray, length: int | np.ndarray, lane: int = 0) -> np.ndarray:
    """A hash of the words start to start + length for each start; lanes give independent values."""
    values = mix(hashes + np.uint64(lane) * _STEP) if lane else hashes
    return _span_hashes(values, starts, starts + length, _WORD_STEP)


def byte_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a large text or binary column without nulls, and the offsets of its values."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), bounds


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its texts; null counts as empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    return byte_buffers(column.cast(pa.large_string()))


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in record batches of about size bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_buffers(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def find_words(column: pa.Array, alphabet: Alphabet) -> Words:
    """Find the words of every text in the column; words never reach from one text into the next."""
    data, bounds = text_buffers(column)
    data = alphabet.fold[data[bounds[0] : bounds[-1]]]
    bounds = bounds - bounds[0]
    inside = alphabet.is_word[data]
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after[:-1] = inside
    before[bounds] = False
    edge = after.copy()
    edge[bounds] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~edge[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds))
