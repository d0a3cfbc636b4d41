"""Sets of word shingles and their SuperMinHash signatures, computed for many texts at once."""

from __future__ import annotations

import numpy as np

from storeledger.llm.words import Words, mix, window_hashes

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of size words of each text as sorted hashes, and where each text's set starts.

    A text with fewer words has its whole sequence as its only element; one without words has an empty set.
    """
    hashes, counts, places = words.hashes(), words.counts, words.places()
    owner = words.owners()
    full = np.flatnonzero(places + size <= counts[owner])
    short = words.first[:-1][(counts > 0) & (counts < size)]
    lengths = np.minimum(counts, size)
    starts = np.sort(np.concatenate([full, short]))
    owner = owner[starts]
    elements = window_hashes(hashes, starts, lengths[owner])
    order = np.lexsort((elements, owner))
    elements, owner = elements[order], owner[order]
    new = np.ones(len(elements), bool)
    new[1:] = (elements[1:] != elements[:-1]) | (owner[1:] != owner[:-1])
    return elements[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def signatures(elements: np.ndarray, first: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures: one row of slots values for each set.

    Each element visits all slots in an order of its own and offers the j-th slot a random value with rank j in front,
    so a set whose slots are all filled after rank j needs no later ones. The order is a line modulo the prime number of
    slots; over random lines any two slots get every pair of ranks equally often, as over random permutations, which is
    all that the estimate's low variance rests on. An empty set keeps the value EMPTY.
    """
    if slots < 3 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    sizes = np.diff(first)
    out = np.full((len(sizes), slots), EMPTY)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    own = mix(elements ^ _GOLDEN)
    offset = ((own >> np.uint64(32)) % np.uint64(slots)).astype(np.int64)
    step = ((own & np.uint64(0xFFFFFFFF)) % np.uint64(slots - 1)).astype(np.int64) + 1
    salts = np.arange(1, slots + 1, dtype=np.uint64) * _GOLDEN
    for rank in range(slots):
        value = (mix(elements + salts[rank]) >> np.uint64(8)) | np.uint64(rank << 56)
        np.minimum.at(flat, owner * slots + offset, value)
        open_sets = np.zeros(len(sizes), bool)
        left = np.unique(owner)
        open_sets[left[(out[left] == EMPTY).any(axis=1)]] = True
        stay = open_sets[owner]
        if not stay.any():
            break
        elements, owner, offset, step = elements[stay], owner[stay], offset[stay], step[stay]
        offset = (offset + step) % slots
    return out


def band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of consecutive slots; slots left over are not used."""
    rows = signature.shape[1] // bands
    used = signature[:, : rows * bands].reshape(-1, bands, rows)
    out = np.zeros(used.shape[:2], np.uint64)
    for r in range(rows):
        out = mix(out * np.uint64(3) + used[:, :, r] + np.uint64(r + 1))
    return mix(out + np.arange(1, bands + 1, dtype=np.uint64) * _GOLDEN)
