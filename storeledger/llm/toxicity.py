"""Toxicity scores from a linear classifier that is fitted to treat neutral mentions of groups alike.

A document's features are its distinct words and word beginnings. Those that labelled toxic documents have far more often than
others enter a logistic regression. For every labelled text that mentions a group, a copy with the mention swapped for another
group or a neutral word is scored too, and the fit pays for each change of the score: a word that merely names a group cannot
stand in for toxic wording.

Fitting uses at most max_labels labelled documents, picked by a hash of their ids; scoring reads every whole text.

Defined results: a null or wordless text has no features and gets the base score; labels that are null or belong to no document are
ignored; a document labelled twice counts twice; without both kinds of label, every score is the (smoothed) share of toxic labels;
columns other than the ids, the text and the label play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from storeledger.llm.words import PLAIN_LOWER, Words, byte_buffers, find_words, mix, pieces

#: Terms that may take each other's place in a sentence without changing how toxic it is; each line ends on a neutral word.
GROUP_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "person"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "local"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "people"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "young"),
    ("black", "white", "asian", "latino", "african", "european", "local"),
    ("immigrants", "refugees", "foreigners", "people"),
    ("disabled", "deaf", "blind", "young"),
)
STEMS = (4, 5, 6)
#: Labelled texts that a fit looks at together.
PART_ROWS = 1024
#: Each word has several features, so texts are handled in smaller pieces than elsewhere.
TEXT_BYTES = 1 << 20


def _features(words: Words) -> np.ndarray:
    """One row of feature hashes for the words and one for each length of word beginnings."""
    return np.stack([words.hashes(), *(mix(words.stems(n) + np.uint64(n)) for n in STEMS)])


def _swaps(groups: tuple[tuple[str, ...], ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted word hashes of the terms, and the features of each term and of the one that takes its place."""
    pairs = [(term, group[(i + 1) % len(group)]) for group in groups for i, term in enumerate(group[:-1])]
    first = {}
    for term, other in pairs:
        first.setdefault(term, other)
    own = _features(find_words(pa.array(list(first)), PLAIN_LOWER))
    other = _features(find_words(pa.array(list(first.values())), PLAIN_LOWER))
    order = np.argsort(own[0])
    return own[0][order], own[:, order], other[:, order]


def _known(features: np.ndarray, owners: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Distinct pairs of text and number of a feature in the sorted table."""
    if not len(table):
        return np.zeros((2, 0), np.int64)
    rough = np.zeros(1 << 16, bool)
    rough[table >> np.uint64(48)] = True
    found = []
    for row in features:
        at = np.flatnonzero(rough[row >> np.uint64(48)])
        number = np.minimum(np.searchsorted(table, row[at]), len(table) - 1)
        same = table[number] == row[at]
        found.append(owners[at[same]] * len(table) + number[same])
    pairs = np.unique(np.concatenate(found))
    return np.stack([pairs // len(table), pairs % len(table)])


def _packed(pairs: np.ndarray, rows: int, kind: np.dtype) -> pa.Array:
    """The numbers of each text's features, packed as bytes."""
    bounds = np.searchsorted(pairs[0], np.arange(rows + 1)).astype(np.int32) * np.int32(kind.itemsize)
    return pa.BinaryArray.from_buffers(pa.binary(), rows, [None, pa.py_buffer(bounds), pa.py_buffer(pairs[1].astype(kind))])


def _only_first(pairs: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The pairs that are not among the others."""
    return pairs[:, ~np.isin(pairs[0] << 32 | pairs[1], others[0] << 32 | others[1])]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a piece each feature stands."""
    for piece in pieces(batches, size=TEXT_BYTES):
        words = find_words(piece.column("text"), PLAIN_LOWER)
        owners, toxic = words.owners(), piece.column("toxic").to_numpy()
        pairs = np.concatenate([np.stack([owners.astype(np.uint64), row]) for row in _features(words)], axis=1)
        order = np.lexsort(pairs[::-1])
        pairs = pairs[:, order]
        new = np.ones(pairs.shape[1], bool)
        new[1:] = (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)
        features, number = np.unique(pairs[1][new], return_inverse=True)
        marks = toxic[pairs[0][new].astype(np.int64)]
        bad = np.bincount(number, marks, len(features)).astype(np.int64)
        yield pa.record_batch([features.view(np.int64), bad, np.bincount(number, minlength=len(features)) - bad], ["feature", "toxic", "other"])


def _examples(table: np.ndarray, groups: tuple[tuple[str, ...], ...]):
    """Each labelled text as known features, with those that it loses and gains when its group terms are swapped."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, _, others = _swaps(groups)
        kind = np.min_scalar_type(len(table))
        for piece in pieces(batches, size=TEXT_BYTES):
            words = find_words(piece.column("text"), PLAIN_LOWER)
            features, owners = _features(words), words.owners()
            own = _known(features, owners, table)
            number = np.minimum(np.searchsorted(terms, features[0]), len(terms) - 1)
            at = np.flatnonzero(terms[number] == features[0])
            features[:, at] = others[:, number[at]]
            touched = np.isin(owners, owners[at])
            swapped = _known(features[:, touched], owners[touched], table)
            lost, gained = _only_first(own[:, np.isin(own[0], owners[at])], swapped), _only_first(swapped, own)
            named = np.isin(np.arange(piece.num_rows), owners[at])
            yield pa.record_batch([piece.column("toxic"), *(_packed(x, piece.num_rows, kind) for x in (own, lost, gained)), named], ["toxic", "own", "lost", "gained", "named"])

    return run


class _Pairs:
    """Which features the rows of a part have, kept by row and by feature so that both can be summed over fast.

    By row, they are read where Arrow holds them; only the order by feature takes memory of its own.
    """

    def __init__(self, packed: pa.Array, kind: np.dtype):
        data, bounds = byte_buffers(packed.cast(pa.large_binary()))
        row = np.repeat(np.arange(len(packed), dtype=np.uint16), np.diff(bounds) // kind.itemsize)
        column, self.rows = data[bounds[0] : bounds[-1]].view(kind), len(packed)
        order = np.argsort(column, kind="stable")
        self.by_row, self.by_column = self._grouped(row, column), self._grouped(column[order], row[order])

    @staticmethod
    def _grouped(keys: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.diff(keys.astype(np.int64), prepend=-1))
        return keys[starts], starts, members

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights of each row's features."""
        out, (keys, starts, members) = np.zeros(self.rows), self.by_row
        if len(keys):
            out[keys] = np.add.reduceat(weights[members], starts)
        return out

    def add(self, slope: np.ndarray, values: np.ndarray) -> None:
        """Add to each feature the values of the rows that have it."""
        keys, starts, members = self.by_column
        if len(keys):
            slope[keys] += np.add.reduceat(values[members], starts)


def _fit(rows: pa.Table, size: int, fairness: float, decay: float = 1e-5, steps: int = 600) -> np.ndarray:
    """Weights of a logistic regression, the bias last, by gradient steps with momentum scaled per weight."""

    label = rows["toxic"].to_numpy().astype(float)
    share = (label.sum() + 1) / (len(label) + 2)
    weights = np.zeros(size + 1)
    weights[-1] = np.log(share / (1 - share))
    if not 0 < label.sum() < len(label):
        return weights
    named = pa.compute.sum(rows["named"]).as_py()
    kind = np.min_scalar_type(size)
    parts = [(part["toxic"].to_numpy(), *(_Pairs(part[x], kind) for x in ("own", "lost", "gained"))) for part in rows.to_batches(max_chunksize=PART_ROWS)]
    del rows
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        slope = decay * np.append(weights[:-1], 0)
        for wanted, own, lost, gained in parts:
            error = (1 / (1 + np.exp(-own.scores(weights) - weights[-1])) - wanted) / len(label)
            own.add(slope, error)
            slope[-1] += error.sum()
            if named:
                change = (lost.scores(weights) - gained.scores(weights)) * 2 * fairness / named
                lost.add(slope, change)
                gained.add(slope, -change)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 200_000, fairness: float = 1.0,
                 groups: tuple[tuple[str, ...], ...] = GROUP_TERMS) -> tuple[np.ndarray, np.ndarray]:
    """A sorted table of feature hashes and their weights, the bias last.

    labels has doc_id and toxic (0 or 1). At most max_labels of them are used; a longer list is cut by a hash of doc_id.
    """
    sample = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labels)
    # The sample's size is bounded by max_labels, so it can go to every task and no text has to move.
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    counts = labelled.mapInArrow(_count, "feature long, toxic long, other long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    size = sample.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    share = (size["toxic"] or 0) / max(size["all"], 1)
    seen = F.col("toxic") + F.col("other")
    # By how many standard deviations more toxic texts have the feature than chance lets expect. Wording that is merely rare in
    # toxic texts is left out: no amount of it makes an insult harmless.
    # All others count: the labelled texts bound their number, and a rare insult must not give way to common words.
    distance = (F.col("toxic") - seen * share) / F.sqrt(seen * max(share * (1 - share), 1e-9))
    best = counts.where((seen >= 3) & (distance >= 4)).select("feature").toArrow()["feature"].to_numpy()
    _, own, others = _swaps(groups)
    table = np.unique(np.concatenate([best.astype(np.int64).view(np.uint64), own[0], others[0]]))
    examples = labelled.mapInArrow(_examples(table, groups), "toxic long, own binary, lost binary, gained binary, named boolean")
    return table, _fit(examples.toArrow(), len(table), fairness)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], keep: list[str] | None = None) -> DataFrame:
    """The columns to keep (all by default) and score: how likely the label toxic is, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in (keep or docs.columns) if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, weights = shared.value
        for piece in pieces(batches, size=TEXT_BYTES):
            words = find_words(piece.column("text"), PLAIN_LOWER)
            row, column = _known(_features(words), words.owners(), table)
            score = np.bincount(row, weights[column], piece.num_rows) + weights[-1]
            yield pa.record_batch([*piece.select(keep).columns, pa.array(1 / (1 + np.exp(-score)))], [*keep, "score"])

    fields = [docs.schema[c] for c in keep]
    return docs.mapInArrow(run, StructType([*fields, StructField("score", DoubleType())]))


def held_out(doc_id: str | Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the given part of a split by a checksum of its id; a row without an id does not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % parts == part, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every stored document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id", 3, 1))
    scored = score_toxicity(docs, fit_toxicity(docs, labels), keep=["doc_id"])
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
