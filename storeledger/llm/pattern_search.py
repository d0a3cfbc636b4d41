"""Search for many word sequences at once, in the manner of Wu and Manber, over arrays of word hashes.

For each length, the last two words of a position (the block) tell how far the search may skip: a shift table holds, for each
block, the distance from its last place in any pattern to the pattern's end. Where it is zero, the patterns that end on
this block are compared word by word. Many stretches of text are searched side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from storeledger.llm.words import mix

#: Words of text that one search lane covers.
STRETCH = 512


@dataclass
class Patterns:
    """Distinct patterns of one length, in the order of their last blocks."""

    words: np.ndarray
    blocks: np.ndarray
    shifts: np.ndarray

    @property
    def length(self) -> int:
        return self.words.shape[1]


def _blocks(hashes: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """The hash of the block of size words that ends at each place."""
    return mix(hashes[ends] * np.uint64(3) + hashes[ends - 1]) if size == 2 else hashes[ends]


def compile_patterns(words: np.ndarray) -> tuple[Patterns, np.ndarray]:
    """Tables for patterns given as rows of word hashes, and the number of each row's distinct pattern."""
    length, size = words.shape[1], min(2, words.shape[1])
    distinct, number = np.unique(words, axis=0, return_inverse=True)
    number = number.reshape(-1)
    flat, rows = distinct.reshape(-1), np.arange(len(distinct)) * length
    bits = max(12, int(np.ceil(np.log2(max(1, distinct.size)))) + 4)
    shifts = np.full(1 << bits, length - size + 1, np.int64)
    for end in range(size - 1, length):
        np.minimum.at(shifts, _blocks(flat, rows + end, size) >> np.uint64(64 - bits), length - 1 - end)
    last = _blocks(flat, rows + length - 1, size)
    order = np.argsort(last, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return Patterns(distinct[order], last[order], shifts), place[number]


def search(patterns: Patterns, hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All occurrences: start and pattern number. places holds each word's place in its own text, so no match spans two texts."""
    length, size = patterns.length, min(2, patterns.length)
    shift_bits = np.uint64(64 - (len(patterns.shifts) - 1).bit_length())
    ends = np.arange(length - 1, len(hashes), STRETCH)
    stops = np.minimum(ends + STRETCH, len(hashes))
    hits = []
    while len(ends):
        shift = patterns.shifts[_blocks(hashes, ends, size) >> shift_bits]
        hits.append(ends[shift == 0])
        ends = ends + np.maximum(shift, 1)
        ends, stops = ends[ends < stops], stops[ends < stops]
    at = np.concatenate(hits) if hits else np.zeros(0, np.int64)
    at = at[places[at] >= length - 1]
    block = _blocks(hashes, at, size)
    low, high = np.searchsorted(patterns.blocks, block, "left"), np.searchsorted(patterns.blocks, block, "right")
    at, number = np.repeat(at, high - low), np.arange((high - low).sum()) - np.repeat(np.cumsum(high - low) - (high - low) - low, high - low)
    for back in range(length):
        same = hashes[at - back] == patterns.words[number, length - 1 - back]
        at, number = at[same], number[same]
    return at - length + 1, number
