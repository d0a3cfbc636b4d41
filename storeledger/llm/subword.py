"""SentencePiece encoding and decoding with the vocabulary of a given model file.

A text is cut into marked words: each starts with its spaces (the vocabulary's marks) or where two characters meet that stand side by side in
no piece of the vocabulary, so that no piece can reach across. Each distinct marked word is encoded once. Sorted, the words form a trie that is walked depth first: the forward pass over a word starts from the
scores at the prefix it shares with the word before. At each place the pass keeps the best-scoring path whose pieces may stand side by
side. In a unigram model any may; in a byte-pair model only those that merging would leave side by side, which admits
exactly the pieces that the SentencePiece library returns. Characters outside the vocabulary become byte pieces. So does the mark
character itself where a text holds it (the library takes it for a space), so that every text can be restored.

Defined results: a null text has null ids; an empty text has no ids; decoding returns the text that was encoded, and null for null;
other columns stay. The model must keep white space as it is and have all byte pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from storeledger.llm.words import Words, text_buffers

MARK = "▁"
#: Text whose new words are encoded together, and text whose words are found at once.
BATCH_BYTES, PART_BYTES = 1 << 22, 1 << 19
#: Pairs of pieces and encoded words that a task remembers; beyond that it starts afresh.
_KEPT_PAIRS, _KEPT_WORDS = 250_000, 400_000


class Vocabulary:
    """The pieces of a model file and the rules by which they may follow each other."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte pieces")
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i).replace(MARK, " "): i for i in plain}
        self.scores = {text: model.get_score(i) for text, i in self.pieces.items()}
        # Which bytes stand side by side in some piece; inside a character all do.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for text in self.pieces:
            data = np.frombuffer(text.encode(), np.uint8)
            self.joined[data[:-1], data[1:]] = True
        self.longest = max(map(len, self.pieces))
        # Byte-pair models score pieces by rank: whole numbers from zero down.
        self.merges = all(score == int(score) for score in self.scores.values())
        # Pieces that merging would take apart or never build cannot stand in an encoding.
        self.standing = {text: i for text, i in self.pieces.items() if not self.merges or self.merged(text) == [text]}
        self.score_of = [model.get_score(i) for i in range(size)]
        self.together: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        """Start without remembered words: their sorted hashes, and where the ids of each begin and end."""
        self.names, self.begins, self.ends, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def remember(self, names: np.ndarray, encoded: list[list[int]]) -> None:
        ends = len(self.ids) + np.cumsum([len(x) for x in encoded], dtype=np.int64)
        names, begins = np.concatenate([self.names, names]), np.concatenate([self.begins, [len(self.ids)], ends[:-1]])
        order = np.argsort(names, kind="stable")
        self.names, self.begins, self.ends = names[order], begins[order], np.concatenate([self.ends, ends])[order]
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in encoded for i in x), np.int32)])

    def merged(self, text: str) -> list[str]:
        """Join the neighbours whose union scores best, again and again; short texts only."""
        parts, scores = list(text), self.scores
        while True:
            best, at = None, 0
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether merging leaves the two pieces side by side."""
        return not self.merges or self.merged(before + piece) == [before, piece]

    def encode_sorted(self, words: list[str]) -> list[list[int]]:
        """The ids of each word, for words in sorted order."""
        out, previous, standing, scores, together, longest = [], "", self.standing, self.score_of, self.together, self.longest
        # For each prefix of the word: the id of the last piece on its best path (-1: a character outside the vocabulary), where that
        # piece starts, and the path's score.
        last, begins, totals = [-1], [0], [0.0]
        for word in words:
            shared = len(os.path.commonprefix((previous, word)))
            del last[shared + 1 :], begins[shared + 1 :], totals[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                found, place, total = -2, 0, 0.0
                for start in range(end - longest if end > longest else 0, end):
                    number = standing.get(word[start:end])
                    if number is None or (before := last[start]) == -2:
                        continue
                    if start and before >= 0:
                        pair = before << 32 | number
                        fits = together.get(pair)
                        if fits is None:
                            if len(together) >= _KEPT_PAIRS:
                                together.clear()
                            fits = together[pair] = self.may_follow(word[begins[start] : start], word[start:end])
                        if not fits:
                            continue
                    score = totals[start] + scores[number]
                    if found == -2 or score > total:
                        found, place, total = number, start, score
                    if self.merges:  # no other path can be admitted
                        break
                if found == -2 and word[end - 1] not in standing:
                    found, place, total = -1, end - 1, totals[end - 1] - 1e6
                last.append(found)
                begins.append(place)
                totals.append(total)
            previous, ids, end = word, [], len(word)
            while end:
                start = begins[end]
                ids += [last[end]] if last[end] >= 0 else [self.bytes[b] for b in reversed(word[start:end].encode())]
                end = start
            out.append(ids[::-1])
        return out


@cache
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(name))


@cache
def _spelling(name: str) -> list[bytes]:
    """What each id spells; nothing for ids that stand for no text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=SparkFiles.get(name))
    silent = (model.is_control, model.is_unknown, model.is_unused)
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else b"" if any(f(i) for f in silent) else model.id_to_piece(i).replace(MARK, " ").encode()
            for i in range(model.get_piece_size())]


def _marked_words(data: np.ndarray, bounds: np.ndarray, joined: np.ndarray) -> Words:
    """Each text's marked words; a text starts with a space that belongs to its first word but not to the data."""
    cut = np.ones(len(data), bool)
    cut[1:] = ~joined[data[:-1], data[1:]]
    cut[bounds[bounds < len(data)]] = True
    starts = np.flatnonzero(cut)
    return Words(data, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, bounds))


def _slices(batch: pa.RecordBatch, text: str, most: int) -> Iterator[pa.RecordBatch]:
    """The rows in parts of at most so many bytes of text; a longer text is a part of its own."""
    bounds, start = text_buffers(batch.column(text))[1], 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def _encoded(batch: pa.RecordBatch, text: str, vocabulary: Vocabulary) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Parts of the batch with the ids of their texts."""
    if len(vocabulary.names) > _KEPT_WORDS:
        vocabulary.forget()
    parts, new = [], {}
    for part in _slices(batch, text, PART_BYTES):
        data, bounds = text_buffers(part.column(text))
        data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
        words = _marked_words(data, bounds, vocabulary.joined)
        opens = np.isin(words.starts, bounds)
        names = words.hashes() ^ np.where(opens, np.uint64(1), np.uint64(0))
        distinct, where = np.unique(names, return_index=True)
        for i in where[~np.isin(distinct, vocabulary.names, assume_unique=True)].tolist():
            if names[i] not in new:
                new[names[i]] = " " * bool(opens[i]) + words.word(i).decode()
        parts.append((part, names, words.first))
    if new:
        texts = sorted((word, name) for name, word in new.items())
        vocabulary.remember(np.array([name for _, name in texts], np.uint64), vocabulary.encode_sorted([word for word, _ in texts]))
    for part, names, first in parts:
        found = np.searchsorted(vocabulary.names, names)
        begin, size = vocabulary.begins[found], vocabulary.ends[found] - vocabulary.begins[found]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = vocabulary.ids[np.arange(total[-1]) - np.repeat(total[:-1] - begin, size)]
        lists = pa.ListArray.from_arrays(pa.array(total[first].astype(np.int32)), pa.array(ids))
        yield part, pa.compute.if_else(part.column(text).is_valid(), lists, None) if part.column(text).null_count else lists


def _restored(ids: pa.Array, spelling: list[bytes]) -> pa.Array:
    """The texts that lists of ids spell, without the space that opens each encoded text."""
    values = (None if x is None else x.tolist() for x in (v.values and v.values.to_numpy() for v in ids))
    return pa.array([None if x is None else b"".join([spelling[i] for i in x])[1:].decode() for x in values], pa.string())


def encode(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids", keep: list[str] | None = None, restored: str | None = None) -> DataFrame:
    """The columns to keep (all by default) and the ids of each text. The model file is sent to every executor.

    restored names one more column for the text that the ids decode to, to check the encoding in the same pass.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name, keep = os.path.basename(model_file), [c for c in (keep or docs.columns) if c not in (ids, restored)]
    more = [restored] if restored else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _slices(batch, text, BATCH_BYTES):
                for part, found in _encoded(group, text, _vocabulary(name)):
                    back = [_restored(found, _spelling(name)) for _ in more]
                    yield pa.record_batch([*part.select(keep).columns, found, *back], [*keep, ids, *more])

    return docs.mapInArrow(run, StructType([*[docs.schema[c] for c in keep], StructField(ids, ArrayType(IntegerType())), *(StructField(c, StringType()) for c in more)]))


def decode(encoded: DataFrame, model_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """All columns, with the text that the ids spell."""
    encoded.sparkSession.sparkContext.addFile(model_file)
    name, keep = os.path.basename(model_file), [c for c in encoded.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.select(keep).columns, _restored(batch.column(ids), _spelling(name))], [*keep, text])

    return encoded.mapInArrow(run, StructType([*[encoded.schema[c] for c in keep], StructField(text, StringType())]))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every stored document, with a digest of the text that they decode to.

    The model is piece_bpe_32k.model in the folder that the environment variable TOKENIZER_DIR names.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode(spark.read.parquet(f"{folder}/documents.parquet"), model_file, keep=["doc_id"], restored="text")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", F.sha2("text", 256).alias("decoded_sha256"))
