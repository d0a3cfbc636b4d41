"""Blocks of documents that ask each other about keys they hold.

Documents are grouped into blocks of neighbouring ids, small enough for one task. A block sends its distinct 64-bit keys
to buckets by key range, packed as bytes; a bucket sees what all blocks hold in its range and sends each block an answer
per key, in the order of the keys. A key that stands in very many documents reaches its bucket once from each block only,
and no document text moves but in the one exchange that forms the blocks, which Spark reuses for every step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from storeledger.llm.words import Alphabet, Words, find_words, pieces

QUESTIONS = "bucket long, block long, part long, keys binary, more binary"
ANSWERS = "block long, part long, answer binary"
#: The part under which a block sends a note to itself.
NOTE = -1
#: Blocks of rows without an id count up from here, below every block of ids.
FIRST_WITHOUT_ID = -(1 << 62)

_ARROW_QUESTIONS = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("more", pa.binary())])
_ARROW_ANSWERS = pa.schema([("block", pa.int64()), ("part", pa.int64()), ("answer", pa.binary())])


def bucket_count(docs: DataFrame) -> int:
    """Some buckets for each shuffle partition, so that a bucket's share shrinks as the job is given more partitions."""
    return 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_blocks(docs: DataFrame, ids_bits: int = 8) -> DataFrame:
    """The rows with the block of 2^ids_bits neighbouring ids that each belongs to.

    Rows without an id may be a large share of all, so a hash of their texts spreads them over blocks of their own, which come
    before all others; equal texts share a block.
    """
    spread = F.pmod(F.xxhash64("text"), F.lit(8 * bucket_count(docs))) + F.lit(FIRST_WITHOUT_ID)
    return docs.select("*", F.coalesce(F.shiftright("doc_id", ids_bits), spread).alias("block"))


def in_order(table: pa.Table) -> pa.RecordBatch | None:
    """The rows of a block by doc_id, then text, the same in every step; none for a block without rows."""
    if not table.num_rows:
        return None
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    return table.to_batches()[0]


def block_words(table: pa.Table, alphabet: Alphabet) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
    """The texts of a block, piece by piece: rows, words and the words' hashes."""
    batch = in_order(table)
    for piece in pieces(iter([batch] if batch is not None else [])):
        words = find_words(piece.column("text"), alphabet)
        yield piece, words, words.hashes()


def _parts(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int]]:
    width = np.uint64((1 << 64) // buckets + 1)
    cuts = np.searchsorted(keys, np.arange(1, buckets, dtype=np.uint64) * width)
    bounds = np.concatenate([[0], cuts, [len(keys)]])
    for part in np.flatnonzero(np.diff(bounds)):
        yield int(part), int(bounds[part]), int(bounds[part + 1])


def ask(block: int, keys: np.ndarray, more: np.ndarray, buckets: int, note: bytes | None = None) -> pa.Table:
    """The questions of one block: keys are distinct and sorted, with one more value each."""
    rows = [(part, block, part, keys[a:b].tobytes(), more[a:b].tobytes()) for part, a, b in _parts(keys, buckets)]
    if note is not None:
        rows.append((block % buckets, block, NOTE, note, b""))
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 5, _ARROW_QUESTIONS)], schema=_ARROW_QUESTIONS)


def answered(questions: DataFrame, decide: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], more_type: str) -> DataFrame:
    """Answer the questions of all blocks; decide gets the keys, their other values and their blocks, and returns a value for each key."""

    def bucket(table: pa.Table) -> pa.Table:
        blocks, parts = table["block"].to_numpy(), table["part"].to_numpy()
        keys, more = table["keys"].to_pylist(), table["more"].to_pylist()
        del table
        asked = np.flatnonzero(parts != NOTE)
        out = [(int(blocks[i]), NOTE, keys[i]) for i in np.flatnonzero(parts == NOTE)]
        if len(asked):
            sizes = np.array([len(keys[i]) // 8 for i in asked])
            all_keys = np.frombuffer(b"".join([keys[i] for i in asked]), np.uint64)
            all_more = np.frombuffer(b"".join([more[i] for i in asked]), more_type)
            answer = decide(all_keys, all_more, np.repeat(blocks[asked], sizes))
            cuts = np.cumsum(sizes)
            out += [(int(blocks[i]), int(parts[i]), answer[b - n : b].tobytes()) for i, n, b in zip(asked, sizes, cuts)]
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*out), _ARROW_ANSWERS)], schema=_ARROW_ANSWERS)

    return questions.groupBy("bucket").applyInArrow(bucket, ANSWERS)


def read_answers(table: pa.Table, kind: str) -> tuple[np.ndarray, bytes]:
    """A block's answers in the order of its keys, and the note that it sent to itself."""
    found = dict(zip(table["part"].to_pylist(), table["answer"].to_pylist()))
    note = found.pop(NOTE, b"")
    return np.frombuffer(b"".join(found[k] for k in sorted(found)), kind), note
