"""A hidden Markov model over word classes: training counts and exact likelihoods, computed for many texts at once.

Symbols are stored relative to how common they are, so the products stay near one and need little rescaling. Texts are cut into
segments of equal length. In training each segment is a sequence; for scoring each segment becomes a matrix that carries any
state distribution across it, and multiplying a text's matrices in order gives its exact likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SEGMENT = 64


@dataclass
class Model:
    """start: states of a text's first symbol, and of a segment's; move[i, j]: from state i to j; ratio[symbol, state]: how much likelier
    the state makes the symbol than its share in all text; share: that share."""

    start: np.ndarray
    move: np.ndarray
    ratio: np.ndarray
    share: np.ndarray


def first_model(counts: np.ndarray, states: int) -> Model:
    """States that prefer random halves of the symbols, to start training from."""
    share = (counts + 1) / (counts.sum() + len(counts))
    ratio = np.exp(np.random.default_rng(1).normal(0, 0.7, (len(counts), states)))
    ratio /= (ratio * share[:, None]).sum(axis=0)
    move = np.full((states, states), 0.1 / max(states - 1, 1))
    np.fill_diagonal(move, 0.9 if states > 1 else 1.0)
    return Model(np.full((2, states), 1 / states), move, ratio, share)


def _segments(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text of each segment, the longest first."""
    sizes = np.diff(first)
    number = -(-sizes // SEGMENT)
    text = np.repeat(np.arange(len(sizes)), number)
    place = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    start = first[:-1][text] + place * SEGMENT
    length = np.minimum(first[1:][text] - start, SEGMENT)
    order = np.argsort(-length, kind="stable")
    return start[order], length[order], text[order]


def expected_counts(model: Model, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One Baum-Welch step's counts: segment starts (of texts, of others) by state, moves between states, and symbols by state."""
    states = len(model.move)
    start, length, _ = _segments(first)
    opens = np.isin(start, first[:-1])
    active = np.searchsorted(-length, -np.arange(SEGMENT), "left")
    ahead, emitted = [], []
    state = np.where(opens[:, None], model.start[0], model.start[1])
    for t in range(SEGMENT):
        n = active[t]
        if not n:
            break
        state = state[:n] @ model.move if t else state[:n]
        emitted.append(model.ratio[symbols[start[:n] + t]])
        state = state * emitted[t]
        state /= state.sum(axis=1, keepdims=True)
        ahead.append(state)
    moves, posterior = np.zeros((states, states)), np.zeros((len(symbols), states))
    back = np.ones((0, states))
    for t in reversed(range(len(ahead))):
        n, later = len(ahead[t]), len(back)
        if later:
            weighted = back * emitted[t + 1]
            pulled = weighted @ model.move.T
            scale = (ahead[t][:later] * pulled).sum(axis=1, keepdims=True)
            moves += (ahead[t][:later] / scale).T @ weighted * model.move
            back = pulled / scale
        back = np.concatenate([back, np.ones((n - later, states))])
        found = ahead[t] * back
        posterior[start[:n] + t] = found
    opening = posterior[start]
    by_symbol = np.stack([np.bincount(symbols, posterior[:, k], len(model.share)) for k in range(states)], axis=1)
    return np.stack([opening[opens].sum(axis=0), opening[~opens].sum(axis=0)]), moves, by_symbol


def improved(model: Model, starts: np.ndarray, moves: np.ndarray, by_symbol: np.ndarray) -> Model:
    """The model that the counts suggest; every state keeps a small part of the overall symbol shares and moves."""
    start = (starts + 1) / (starts + 1).sum(axis=1, keepdims=True)
    move = (moves + 1) / (moves + 1).sum(axis=1, keepdims=True)
    prior = 10.0 * len(model.share) * model.share[:, None]
    emit = (by_symbol + prior) / (by_symbol + prior).sum(axis=0)
    return Model(start, move, emit / model.share[:, None], model.share)


def log_likelihoods(model: Model, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The natural log probability of each text's symbols; a text without symbols has probability one."""
    states, texts = len(model.move), len(first) - 1
    start, length, text = _segments(first)
    active = np.searchsorted(-length, -np.arange(SEGMENT), "left")
    carry = np.tile(np.eye(states), (len(start), 1, 1))
    logs = np.zeros(len(start))
    for t in range(SEGMENT):
        n = active[t]
        if not n:
            break
        # The first symbol of a text is drawn from the start states; each later one follows a move.
        step = (carry[:n].reshape(-1, states) @ model.move).reshape(n, states, states) if t else carry[:n]
        carry[:n] = step * model.ratio[symbols[start[:n] + t]][:, None, :]
        if t % 8 == 7 or t == SEGMENT - 1:
            top = carry[:n].max(axis=(1, 2))
            carry[:n] /= top[:, None, None]
            logs[:n] += np.log(top)
    order = np.lexsort((start, text))
    carry, logs, text = carry[order], logs[order], text[order]
    begins = np.searchsorted(text, np.arange(texts + 1))
    out = np.bincount(text, logs, texts) + np.add.reduceat(np.append(np.log(model.share[symbols]), 0), np.minimum(first[:-1], len(symbols))) * (np.diff(first) > 0)
    left, state = np.flatnonzero(np.diff(begins)), np.tile(model.start[0], (texts, 1))
    place = 0
    while len(left):
        moved = state[left] if not place else state[left] @ model.move
        moved = np.einsum("ni,nij->nj", moved, carry[begins[left] + place])
        total = moved.sum(axis=1, keepdims=True)
        state[left] = moved / total
        out[left] += np.log(total[:, 0])
        place += 1
        left = left[begins[left] + place < begins[left + 1]]
    return out
