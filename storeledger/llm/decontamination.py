"""Benchmark decontamination: find documents that hold wording of test items.

A window is a run of consecutive words of a benchmark item; an item with fewer words is one window as a whole. The items'
windows are searched in all documents by skipping (see pattern_search), and every document word inside an occurrence is hit.

The benchmark is a stated set of questions put to all documents. It is taken in parts of bounded size; each part is sent to all
tasks, and each part after the first costs one more pass over the documents.

Defined results: words are runs of digits, ASCII letters and non-ASCII characters, A-Z counting as a-z; a null text has no words;
items without words match nothing; an item without an id hits words but is not listed; rows that repeat an item or a document are
treated like any others; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from storeledger.llm.pattern_search import compile_patterns, search
from storeledger.llm.words import PLAIN_LOWER, find_words, pieces
from storeledger.session import written

#: Benchmark text that is searched for at once.
PART_CHARS = 20_000_000


def _compile(items: list[tuple[str | None, str]], window: int) -> list:
    """For each window length: the patterns, and for each pattern the ids of the items that have it."""
    words = find_words(pa.array([text for _, text in items], pa.string()), PLAIN_LOWER)
    hashes, counts = words.hashes(), words.counts
    out = []
    for length in np.unique(np.minimum(counts[counts > 0], window)):
        fits = (counts >= window) if length == window else counts == length
        starts = np.flatnonzero(fits[words.owners()] & (words.places() + length <= np.repeat(counts, counts)))
        patterns, number = compile_patterns(hashes[starts[:, None] + np.arange(length)])
        pairs = np.unique(np.stack([number, words.owners()[starts]]), axis=1)
        first = np.searchsorted(pairs[0], np.arange(len(patterns.words) + 1))
        out.append((patterns, first, pairs[1]))
    return out


def _search(shared, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, tables = shared.value
        for piece in pieces(batches):
            words = find_words(piece.column("text"), PLAIN_LOWER)
            hashes, places, owners = words.hashes(), words.places(), words.owners()
            change = np.zeros(len(hashes) + 1, np.int64)
            found = []
            for patterns, first, items in tables:
                at, number = search(patterns, hashes, places)
                np.add.at(change, at, 1)
                np.add.at(change, at + patterns.length, -1)
                sizes = first[number + 1] - first[number]
                spread = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - first[number], sizes)
                found.append(np.stack([np.repeat(owners[at], sizes), items[spread]]))
            hit = np.flatnonzero(np.cumsum(change)[:-1] > 0)
            pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
            pairs = pairs[:, [names[i] is not None for i in pairs[1]]]
            rows = np.arange(piece.num_rows + 1)
            hits = pa.ListArray.from_arrays(np.searchsorted(owners[hit], rows).astype(np.int32), pa.array(places[hit]))
            items = pa.ListArray.from_arrays(np.searchsorted(pairs[0], rows).astype(np.int32), pa.array([names[i] for i in pairs[1]], pa.string()))
            found = [pa.array(words.counts), hits, items]
            yield pa.record_batch([*piece.select(keep).columns, *found], [*keep, "n_words", "hits", "items"])

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_chars: int = PART_CHARS, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns to keep, n_words, hits (the places of its hit words) and items (the ids of items found in it, as text)."""
    spark = docs.sparkSession
    questions = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    total = questions.agg(F.sum(F.char_length("text"))).first()[0] or 0
    parts = -(-total // part_chars) or 1
    taken = [c for c in keep if c not in ("n_words", "hits", "items")]
    none = F.array().cast("array<long>").alias("hits_before"), F.array().cast("array<string>").alias("items_before")
    found = docs.select(*dict.fromkeys(["text", *taken]), *none)
    for part in range(parts):
        rows = questions.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        shared = spark.sparkContext.broadcast(([r.item for r in rows], _compile([(r.item, r.text) for r in rows], window)))
        more = part < parts - 1
        carried = [c for c in found.columns if more or c in taken or c.endswith("_before")]
        schema = StructType([*(found.schema[c] for c in carried), *StructType.fromDDL("n_words long, hits array<long>, items array<string>")])
        found = found.mapInArrow(_search(shared, carried), schema)
        hits, items = (F.array_sort(F.array_union(f"{c}_before", c)) for c in ("hits", "items"))
        if more:
            found = written(found.select(*dict.fromkeys(["text", *taken]), hits.alias("hits_before"), items.alias("items_before")), "decontamination")
    return found.select(*taken, "n_words", hits.alias("hits"), items.alias("items"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark wording every stored document holds, and from which items."""
    found = benchmark_hits(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
