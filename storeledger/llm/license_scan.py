"""Licence notices in texts: fixed phrases, and templates with optional and replaceable regions.

A template is written as plain words with markup: {...} holds words that may be left out, <n> stands for one to n words of any
kind. Each template becomes an automaton over words, which accepts a stretch of text only if all mandatory words stand there in
order. Automata start only where a template's first mandatory words stand.

Defined results: words are runs of digits, ASCII letters and non-ASCII characters, A-Z counting as a-z; null and empty texts have no
words, places or labels and score 0; rows are judged one by one, so repeated ids and other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from storeledger.llm.words import PLAIN_LOWER, find_words, pieces

#: Phrases whose places are counted, with their labels.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
#: More wording that names a licence. It adds to the labels but not to the places.
MENTIONS = (
    ("gnu lesser general public license", "lgpl"),
    ("creative commons attribution", "cc-by"),
)
#: How a notice grants a licence that it names.
GRANTS = ("licensed under", "released under", "distributed under", "available under", "under the terms of")
#: What a notice names after such words.
NAMED = (
    ("{the terms of} {the} gnu general public license", "gpl-grant"),
    ("{the terms of} {the} gnu lesser general public license", "lgpl-grant"),
    ("{the terms of} {the} apache license {version} 2 0", "apache-grant"),
    ("{the terms of} {the} {a} {creative commons} cc by {nc} {nd} {sa} <1>", "cc-by-grant"),
    ("{the terms of} {the} {a} creative commons attribution", "cc-by-grant"),
    ("{the terms of} {the} mit license", "mit-grant"),
)
MIT_TEXT = """
    permission is hereby granted free of charge to any person obtaining a copy of <8> to deal in the software without restriction including
    without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
    persons to whom the software is furnished to do so subject to the following conditions the above copyright notice and this permission
    notice {including the next paragraph} shall be included in all copies or substantial portions of the software the software is provided
    as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a
    particular purpose and noninfringement in no event shall <8> be liable for any claim damages or other liability whether in an action of
    contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software"""
BSD_TEXT = """
    redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are
    met {1} redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer {2}
    redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the
    documentation and or other materials provided with the distribution {{3} all advertising materials mentioning features or use of this
    software must display the following acknowledgement this product includes software developed by <12>} {{3} {4} neither the name of <12>
    nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written
    permission} this software is provided by <12> as is and any express or implied warranties including but not limited to the implied
    warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <12> be liable for any direct
    indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services
    loss of use data or profits or business interruption however caused and on any theory of liability whether in contract strict liability
    or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of such
    damage"""
#: Wording that grants a licence, with its labels. A licence text counts only with all its conditions and its disclaimer.
TEMPLATES = (
    *((f"{grant} {name}", label) for name, label in NAMED for grant in GRANTS),
    (MIT_TEXT, "mit-grant"),
    (MIT_TEXT.replace("noninfringement", "non infringement"), "mit-grant"),
    (BSD_TEXT, "bsd-grant"),
)

_SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


class Automaton:
    """States numbered from 0; the last one accepts. Moves name a word's hash, or None for any word."""

    def __init__(self, template: str):
        tokens = template.replace("{", " { ").replace("}", " } ").split()
        self.moves: list[list[tuple[int | None, int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        opened: list[int] = []
        for token in tokens:
            here = len(self.moves) - 1
            if token == "{":
                opened.append(here)
            elif token == "}":
                self.skips[opened.pop()].append(here)
            elif token.startswith("<"):
                first = here
                for _ in range(int(token[1:-1])):
                    self._step(None)
                for state in range(first + 1, len(self.moves) - 1):
                    self.skips[state].append(len(self.moves) - 1)
            else:
                self._step(_hash(token))
        if not self.moves[0] or self.skips[0] or self.moves[0][0][0] is None:
            raise ValueError("a template must start with a mandatory word")
        #: The words that every text of the template begins with.
        self.opening: list[int] = []
        for moves, skips in zip(self.moves[:-1], self.skips):
            if skips or moves[0][0] is None:
                break
            self.opening.append(moves[0][0])

    def _step(self, word: int | None) -> None:
        self.moves[-1].append((word, len(self.moves)))
        self.moves.append([])
        self.skips.append([])

    def _reached(self, states: set[int]) -> set[int]:
        waiting, found = list(states), set(states)
        while waiting:
            new = [s for s in self.skips[waiting.pop()] if s not in found]
            found.update(new)
            waiting += new
        return found

    def accepts(self, words: np.ndarray) -> bool:
        """Whether the words begin with a text of the template."""
        states = {0}
        for word in words.tolist():
            states = self._reached({after for s in states for wanted, after in self.moves[s] if wanted is None or wanted == word})
            if len(self.moves) - 1 in states:
                return True
            if not states:
                return False
        return False


def _hash(word: str) -> int:
    return int(find_words(pa.array([word]), PLAIN_LOWER).hashes()[0])


def _standing(phrase: list[int], hashes: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Where the words of the phrase stand in a row within one text."""
    at = np.flatnonzero((hashes == phrase[0]) & (left >= len(phrase)))
    for i, word in enumerate(phrase[1:], 1):
        at = at[hashes[at + i] == word]
    return at


@cache
def _compiled(phrases: tuple, mentions: tuple, templates: tuple) -> tuple[list, list, list]:
    known, named = ([([_hash(w) for w in text.split()], label) for text, label in some] for some in (phrases, mentions))
    return known, named, [(Automaton(text), label) for text, label in templates]


def scan_licenses(docs: DataFrame, phrases: tuple[tuple[str, str], ...] = PHRASES, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  mentions: tuple[tuple[str, str], ...] = MENTIONS) -> DataFrame:
    """One row per document: how many places hold a phrase (n_base), the first and last of them, the labels of the phrases and of everything
    found, and a score: 1 for a granted licence, 0.5 for a mere mention."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, named, automata = _compiled(phrases, mentions, templates)
        for piece in pieces(batches):
            words = find_words(piece.column("text"), PLAIN_LOWER)
            hashes, owners, places = words.hashes(), words.owners(), words.places()
            left = words.counts[owners] - places
            found = []
            base, mentioned, granted = ([set() for _ in range(piece.num_rows)] for _ in range(3))
            for phrase, label in known:
                at = _standing(phrase, hashes, left)
                found.append(at)
                for owner in np.unique(owners[at]).tolist():
                    base[owner].add(label)
            for phrase, label in named:
                for owner in np.unique(owners[_standing(phrase, hashes, left)]).tolist():
                    mentioned[owner].add(label)
            for automaton, label in automata:
                for at in _standing(automaton.opening, hashes, left).tolist():
                    owner = owners[at]
                    if label not in granted[owner] and automaton.accepts(hashes[at : at + min(left[at], 4 * len(automaton.moves))]):
                        granted[owner].add(label)
            at = np.sort(np.concatenate(found))
            number = np.bincount(owners[at], minlength=piece.num_rows)
            bounds = np.concatenate([[0], np.cumsum(number)])
            some = number > 0
            first, last = np.zeros(piece.num_rows, np.int64), np.zeros(piece.num_rows, np.int64)
            first[some], last[some] = places[at[bounds[:-1][some]]], places[at[bounds[1:][some] - 1]]
            yield pa.record_batch([
                piece.column("doc_id"), pa.array(words.counts), pa.array(number), pa.array(first, mask=~some), pa.array(last, mask=~some),
                pa.array([",".join(sorted(x)) for x in base]), pa.array([",".join(sorted(x | y | z)) for x, y, z in zip(base, mentioned, granted)]),
                pa.array([1.0 if z else 0.5 if x or y else 0.0 for x, y, z in zip(base, mentioned, granted)]),
            ], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, _SCHEMA)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every stored document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
