"""Removal of passages that already stand earlier in the collection.

A window is a run of consecutive words. Every word inside a window whose word sequence also starts earlier (in a document
with a smaller id, or earlier in the same document) is removed. Comparing all windows would move the whole collection
several times over, so short anchors come first: an anchor is hashed only where its position modulo 13 lies in the
difference cover {0, 1, 3, 9}. Any two positions, moved on by the same suitable 0 to 12 words, both fall on the cover, so
equal windows always share an aligned anchor. Only windows around anchors that occur more than once are then extended to
full length and compared.

Defined results: a null, empty or short text has no window and keeps all its words; rows that share a doc_id count as
documents of their own, in the order of their texts; rows without an id come first, in an order that depends on their
texts alone; other columns are ignored. Word sequences are compared by 96 bits of hash. Memory follows the texts of one
block of 256 neighbouring ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storeledger.llm import blocks
from storeledger.llm.words import SPACED, Words, window_hashes

PERIOD, COVER = 13, (0, 1, 3, 9)


def _anchors(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where anchors start in texts that have a window, and their hashes."""
    length = window - PERIOD + 1
    counts = np.repeat(words.counts, words.counts)
    places = words.places()
    covered = np.zeros(PERIOD, bool)
    covered[list(COVER)] = True
    at = np.flatnonzero(covered[places % PERIOD] & (places + length <= counts) & (counts >= window))
    return at, window_hashes(hashes, at, length)


def _windows(words: Words, window: int) -> np.ndarray:
    return np.flatnonzero(words.places() + window <= np.repeat(words.counts, words.counts))


def _recurs(keys: np.ndarray, twice: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Whether a key stands in several blocks, or several times in its own."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    answer = np.empty(len(keys), np.uint8)
    answer[order] = same[1:] | same[:-1]
    return answer | twice


def _stands_earlier(keys: np.ndarray, checks: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Whether an earlier block holds the same key."""
    order = np.lexsort((block, checks, keys))
    same = np.zeros(len(keys), np.uint8)
    same[1:] = (keys[order][1:] == keys[order][:-1]) & (checks[order][1:] == checks[order][:-1])
    answer = np.empty(len(keys), np.uint8)
    answer[order] = same
    return answer


def _suspects(parts: list, recurring: np.ndarray, window: int) -> list[np.ndarray]:
    """For each piece, the windows that hold an anchor known to recur."""
    anchors = [_anchors(words, hashes, window) for _, words, hashes in parts]
    keys = np.unique(np.concatenate([h for _, h in anchors]))
    length, out = window - PERIOD + 1, []
    for (_, words, _), (at, found) in zip(parts, anchors):
        marks = np.zeros(len(words.starts) + 1, np.int64)
        hit = at[recurring[np.searchsorted(keys, found)] > 0]
        np.add.at(marks, np.maximum(hit - (window - length), 0), 1)
        np.add.at(marks, hit + 1, -1)
        starts = _windows(words, window)
        out.append(starts[np.cumsum(marks)[starts] > 0])
    return out


def _first_in_block(parts: list, starts: list[np.ndarray], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct windows of a block, their check values, the number of each window's distinct one, and whether it stands earlier in the block."""
    keys = np.concatenate([window_hashes(h, at, window) for (_, _, h), at in zip(parts, starts)])
    checks = np.concatenate([window_hashes(h, at, window, lane=1) for (_, _, h), at in zip(parts, starts)]).astype(np.uint32)
    order = np.lexsort((np.arange(len(keys)), checks, keys))
    new = np.ones(len(keys), bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | (checks[order][1:] != checks[order][:-1])
    number, repeated = np.empty(len(keys), np.int64), np.empty(len(keys), bool)
    number[order] = np.cumsum(new) - 1
    repeated[order] = ~new
    return keys[order][new], checks[order][new], number, repeated


def _cut(words: Words, removed: np.ndarray) -> pa.Array:
    """The words of each text that are not removed, joined by single spaces."""
    kept = np.flatnonzero(~removed)
    owner = words.owners()[kept]
    marks = np.zeros(len(words.data) + 1, np.int8)
    marks[words.starts[kept]] += 1
    marks[words.ends[kept]] -= 1
    stays = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
    gaps = words.ends[kept][:-1][owner[1:] == owner[:-1]]
    stays[gaps] = True
    data = words.data.copy()
    data[gaps] = 32
    sizes = np.bincount(owner, words.ends[kept] - words.starts[kept] + 1, len(words.first) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(np.maximum(sizes - 1, 0))])
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[stays])).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, window: int = 20, buckets: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, other columns to keep, n_words, n_removed and kept_text, the remaining words joined by single spaces."""
    if window <= PERIOD:
        raise ValueError(f"a window needs more than {PERIOD} words")
    buckets = buckets or blocks.bucket_count(docs)
    texts = blocks.with_blocks(docs.select("doc_id", "text", *(c for c in keep if c not in ("doc_id", "text"))))
    names = ["doc_id", *(c for c in keep if c != "doc_id")]
    counted = "n_words long, n_removed long, kept_text string"
    schema = StructType([*(docs.schema[c] for c in names), *StructType.fromDDL(counted)])

    def ask_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = [_anchors(words, hashes, window)[1] for _, words, hashes in blocks.block_words(table, SPACED)]
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        return blocks.ask(key[0].as_py(), keys, (counts > 1).astype(np.uint8), buckets)

    def ask_windows(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        recurring, _ = blocks.read_answers(answers, "u1")
        parts = list(blocks.block_words(table, SPACED))
        if not recurring.any():
            return blocks.ask(key[0].as_py(), np.zeros(0, np.uint64), np.zeros(0, np.uint32), buckets)
        starts = _suspects(parts, recurring, window)
        keys, checks, _, _ = _first_in_block(parts, starts, window)
        marks = [np.isin(np.arange(len(words.starts)), at, assume_unique=True) for (_, words, _), at in zip(parts, starts)]
        return blocks.ask(key[0].as_py(), keys, checks, buckets, np.packbits(np.concatenate(marks)).tobytes())

    def remove(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        earlier, note = blocks.read_answers(answers, "u1")
        parts = list(blocks.block_words(table, SPACED))
        removed = [np.zeros(len(words.starts), bool) for _, words, _ in parts]
        if note:
            cuts = np.cumsum([len(words.starts) for _, words, _ in parts])
            marks = np.split(np.unpackbits(np.frombuffer(note, np.uint8), count=int(cuts[-1])), cuts[:-1])
            starts = [np.flatnonzero(m) for m in marks]
            _, _, number, repeated = _first_in_block(parts, starts, window)
            gone = np.split(repeated | (earlier[number] > 0), np.cumsum([len(s) for s in starts])[:-1])
            for i, (at, out) in enumerate(zip(starts, gone)):
                change = np.zeros(len(removed[i]) + 1, np.int64)
                change[at[out]] += 1
                np.add.at(change, at[out] + window, -1)
                removed[i] = np.cumsum(change)[:-1] > 0
        rows = [pa.table([*piece.select(names).columns, words.counts, np.bincount(words.owners()[out], minlength=piece.num_rows), _cut(words, out)], names=schema.names)
                for (piece, words, _), out in zip(parts, removed)]
        return pa.concat_tables(rows) if rows else to_arrow_schema(schema).empty_table()

    anchors = blocks.answered(texts.groupBy("block").applyInArrow(ask_anchors, blocks.QUESTIONS), _recurs, "u1")
    windows = blocks.answered(texts.groupBy("block").cogroup(anchors.groupBy("block")).applyInArrow(ask_windows, blocks.QUESTIONS), _stands_earlier, "u4")
    return texts.groupBy("block").cogroup(windows.groupBy("block")).applyInArrow(remove, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every stored document once repeated passages of 20 words are gone: counts and a digest of the kept words."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
