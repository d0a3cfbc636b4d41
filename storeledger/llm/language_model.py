"""Language-model scores: a word model and a hidden Markov model, both learned from the collection.

Every text is a sequence of words and one end. The word model knows how often each word occurs. The hidden Markov model
sees words as members of a fixed number of classes; latent states, trained by Baum-Welch over all training texts, say which classes
follow each other, and a word's share within its class comes from its count. Its score is the exact log10 probability of the text,
summed over all state sequences by the forward recursion.

Word counts stay distributed: blocks of documents ask for the counts of their own words (see blocks). Only the state model, whose
size is fixed by states and classes, is sent to all tasks.

Defined results: a null or empty text is a lone end; rows without an id, or with a repeated one, are scored like any others; other
columns are ignored. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from storeledger.llm import blocks
from storeledger.llm.markov_model import Model, expected_counts, first_model, improved, log_likelihoods
from storeledger.llm.toxicity import held_out
from storeledger.llm.words import SPACED_LOWER, Words, find_words, pieces
from storeledger.session import written

CLASS_BITS = 12
CLASSES = 1 << CLASS_BITS
#: The end of a text is a class of its own.
END = CLASSES

_RESULT = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("logs", pa.float64()), ("score", pa.float64())])


def _classes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def _symbols(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of every word with an end after each text, and where each text starts."""
    return np.insert(_classes(hashes), words.first[1:], END), words.first + np.arange(len(words.first))


def _trained(docs: DataFrame, states: int, steps: int) -> tuple[Model, np.ndarray]:
    """The state model and the number of training tokens of each class."""
    spark = docs.sparkSession
    texts = docs.where("learn").select("text")

    def gather(model: Model | None) -> np.ndarray:
        """Counts by state (or one count without a model) for every symbol, then for starts and moves, summed over all texts."""
        shared = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: np.ndarray | int = 0
            for piece in pieces(batches):
                words = find_words(piece.column("text"), SPACED_LOWER)
                symbols, first = _symbols(words, words.hashes())
                if shared.value is None:
                    total = total + np.bincount(symbols, minlength=CLASSES + 1)[:, None].astype(float)
                else:
                    starts, moves, by_symbol = expected_counts(shared.value, symbols, first)
                    total = total + np.concatenate([by_symbol, starts, moves])
            if isinstance(total, np.ndarray):
                for row in range(0, len(total), 256):
                    yield pa.record_batch([np.full(1, row), pa.array([total[row : row + 256].ravel().tolist()])], ["row", "counts"])

        width = 1 if model is None else states
        parts = texts.mapInArrow(run, "row long, counts array<double>").select("row", F.posexplode("counts"))
        # As many sums as the model has numbers, whatever the size of the collection.
        sums = parts.groupBy("row", "pos").agg(F.sum("col").alias("n")).collect()
        out = np.zeros((CLASSES + 1 + (0 if model is None else 2 + states)) * width)
        for r in sums:
            out[r["row"] * width + r["pos"]] = r["n"]
        return out.reshape(-1, width)

    counts = gather(None)[:, 0]
    model = first_model(counts, states)
    for _ in range(steps):
        found = gather(model)
        model = improved(model, found[CLASSES + 1 : CLASSES + 3], found[CLASSES + 3 :], found[: CLASSES + 1])
    return model, counts


def _sum_counts(keys: np.ndarray, counts: np.ndarray, _: np.ndarray) -> np.ndarray:
    """How often a word occurs in the training texts of all blocks."""
    _, number = np.unique(keys, return_inverse=True)
    sums = np.zeros(number.max() + 1, np.int64)
    np.add.at(sums, number, counts)
    return sums[number]


def score_texts(docs: DataFrame, states: int = 8, steps: int = 4) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    docs has doc_id, text and learn, which marks the training texts. base_score is the word model's log10 probability, with one added
    to each count and to the number of distinct tokens; score is the hidden Markov model's.
    """
    spark, buckets = docs.sparkSession, blocks.bucket_count(docs)
    texts = blocks.with_blocks(docs.select("doc_id", "text", "learn"), ids_bits=9)

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = [(hashes, piece.column("learn").to_numpy(zero_copy_only=False)[words.owners()]) for piece, words, hashes in blocks.block_words(table, SPACED_LOWER)]
        keys, number = np.unique(np.concatenate([h for h, _ in found]), return_inverse=True)
        counts = np.bincount(number, np.concatenate([w for _, w in found]), len(keys)).astype(np.int64)
        return blocks.ask(key[0].as_py(), keys, counts, buckets)

    questions = written(texts.groupBy("block").applyInArrow(ask, blocks.QUESTIONS), "word-questions")

    def distinct(table: pa.Table) -> pa.Table:
        """Distinct training words of one key range, by class."""
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(table["more"].to_pylist()), np.int64)
        names, sizes = np.unique(_classes(np.unique(keys[counts > 0])), return_counts=True)
        return pa.table({"class": names, "words": sizes})

    by_class = questions.groupBy("bucket").applyInArrow(distinct, "class long, words long").groupBy("class").agg(F.sum("words").alias("words"))
    words_in = np.zeros(CLASSES + 1)
    for r in by_class.collect():
        words_in[r["class"]] = r["words"]
    model, tokens_in = _trained(docs, states, steps)
    tokens, ends = int(tokens_in.sum()), int(tokens_in[END])
    distinct_tokens = int(words_in.sum()) + (ends > 0)
    shared = spark.sparkContext.broadcast((model, np.log10(tokens_in + words_in + 1)))

    def score(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        model, sizes = shared.value
        counts, _ = blocks.read_answers(answers, "i8")
        parts = list(blocks.block_words(table, SPACED_LOWER))
        keys = np.unique(np.concatenate([hashes for _, _, hashes in parts])) if parts else None
        out = []
        for piece, words, hashes in parts:
            count, owners, rows = counts[np.searchsorted(keys, hashes)], words.owners(), piece.num_rows
            logs = np.log10(count + 1)
            symbols, first = _symbols(words, hashes)
            within = np.bincount(owners, logs - sizes[_classes(hashes)], rows)
            known = np.bincount(owners, count > 0, rows).astype(np.int64) + (ends > 0)
            out.append(pa.table([piece.column("doc_id"), words.counts + 1, known, np.bincount(owners, logs, rows) + np.log10(ends + 1),
                                 within + log_likelihoods(model, symbols, first) / np.log(10)], schema=_RESULT))
        return pa.concat_tables(out) if out else _RESULT.empty_table()

    answers = blocks.answered(questions, _sum_counts, "i8")
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, "doc_id long, n_tokens long, n_known long, logs double, score double")
    base = F.col("logs") - F.col("n_tokens") * float(np.log10(tokens + distinct_tokens + 1))
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Both models' scores of every stored document, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", (~held_out("doc_id", 7, 2)).alias("learn"))
    return score_texts(docs).select("doc_id", held_out("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
