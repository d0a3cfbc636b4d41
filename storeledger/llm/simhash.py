"""Near-duplicate documents by SimHash: 64-bit fingerprints, pigeonhole blocks, Hamming distance and union-find groups.

Every run of words in a text votes with the bits of its hash, and a bit of the fingerprint is set if over half of the runs set it, so
texts that share most of their wording differ in few bits. The steps:

1. Texts with equal fingerprints form a class, and one row for each class goes on, however many copies there are.
2. A fingerprint is cut into blocks. Two fingerprints that differ in at most d bits agree on all blocks but d, so they meet under one of
   the choices of that many blocks. More blocks make longer keys: their number follows the number of classes, so that unrelated
   fingerprints rarely meet, and no choice of it loses a pair.
3. Members of a bucket are compared by Hamming distance. One that has been reached is not compared again, and only the links that joined
   it are written, never all pairs. Buckets beyond TILE members are dealt over tiles that meet two by two, each meeting in a task of its own.
4. Union-find joins the links to components.

Defined results: A-Z count as a-z; a text with fewer words than a run has its whole sequence as its only run; a null, empty or blank text
has fingerprint zero and is linked like any other; rows that repeat a doc_id are compared one by one; a row without a doc_id takes part in
links and gets the smallest id of its component, null if there is none; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from storeledger.llm.components import components, smallest_members
from storeledger.session import written

#: Members of a bucket that one task compares with each other or with as many others.
TILE = 4096
#: Buckets of up to this many members are compared all at once, by their distance in the sorted rows.
SMALL = 16
#: Hashes whose bits are counted at once.
_COUNTED = 1 << 16
_SEED = 42


def fingerprint(text: str | None, size: int) -> bytes:
    """The fingerprint of a text over runs of size words, most significant byte first."""
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return bytes(8)
    marks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    starts, ends = [0, *(marks + 1).tolist()], [*marks.tolist(), len(joined)]
    ends = ends[size - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts, ends)], ">u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _COUNTED):
        votes += np.unpackbits(hashes[i : i + _COUNTED].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def simhash_fingerprints(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """doc_id and fingerprint, a bigint that holds the 64 bits, for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = b"".join(fingerprint(text.as_py(), shingle) for text in batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.frombuffer(prints, ">i8").astype(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(blocks: int, distance: int) -> list[int]:
    """For each choice of all blocks but distance, the bits that these blocks cover, as signed 64-bit numbers."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    single = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(single, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def block_number(classes: int, distance: int) -> int:
    """The fewest blocks whose keys tell that many fingerprints apart."""
    bits = log2(max(classes, 2))
    return next((b for b in range(distance + 1, 3 * distance + 2) if 64 * (b - distance) // b >= bits), 3 * distance + 1)


def _reached(prints: np.ndarray, distance: int) -> tuple[list[int], list[int]]:
    """Links that join all members which close pairs connect: each member is reached once, and only those not yet reached are compared."""
    left, rest = np.arange(len(prints)), prints
    froms: list[int] = []
    tos: list[int] = []
    waiting: list[int] = []
    while len(left):
        if not waiting:
            waiting, left, rest = [int(left[0])], left[1:], rest[1:]
        here = waiting.pop()
        close = np.bitwise_count(rest ^ prints[here]) <= distance
        if close.any():
            new = left[close].tolist()
            froms += [here] * len(new)
            tos += new
            waiting += new
            left, rest = left[~close], rest[~close]
    return froms, tos


def _bucket_links(buckets: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows sorted by bucket, as places of rows."""
    starts = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
    sizes = np.diff(np.append(starts, len(buckets)))
    small = np.repeat(sizes <= SMALL, sizes)
    froms, tos = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for apart in range(1, min(SMALL, len(buckets))):
        same = (buckets[apart:] == buckets[:-apart]) & small[apart:]
        if not same.any():
            break
        at = np.flatnonzero(same)
        at = at[np.bitwise_count(prints[at] ^ prints[at + apart]) <= distance]
        froms.append(at)
        tos.append(at + apart)
    for start, size in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
        a, b = _reached(prints[start : start + size], distance)
        froms.append(np.array(a, np.int64) + start)
        tos.append(np.array(b, np.int64) + start)
    return np.concatenate(froms), np.concatenate(tos)


def _linked(distance: int):
    """Links within each bucket of a partition whose rows are sorted by bucket."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def found(upto: int) -> pa.RecordBatch:
            a, b = _bucket_links(buckets[:upto], prints[:upto], distance)
            signed = prints.view(np.int64)
            return pa.record_batch([pa.array(signed[a]), pa.array(signed[b])], ["a", "b"])

        for batch in batches:
            buckets = np.concatenate([buckets, batch.column("bucket").to_numpy()])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            # The last bucket may go on in the next batch.
            whole = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0
            if whole:
                yield found(whole)
                buckets, prints = buckets[whole:], prints[whole:]
        if len(buckets):
            yield found(len(buckets))

    return linked


def close_fingerprints(classes: DataFrame, distance: int) -> DataFrame:
    """Links a, b between distinct fingerprints that differ in at most distance bits: enough of them to connect all that such pairs connect."""
    masks = block_masks(block_number(classes.count(), distance), distance)
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))) for i, mask in enumerate(masks)))
    placed = classes.select("fingerprint", F.explode(keys).alias("bucket"))
    large = placed.groupBy("bucket").count().where(F.col("count") > TILE).select("bucket", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    placed = placed.join(large, "bucket", "left").withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.coalesce("tiles", F.lit(1))).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: t != F.col("tile"))
    placed = placed.withColumn("with", F.explode(F.when(F.col("tiles").isNull(), F.array("tile")).otherwise(others)))
    meeting = F.xxhash64("bucket", F.least("tile", "with"), F.greatest("tile", "with"))
    placed = placed.select(F.when(F.col("tiles").isNull(), F.col("bucket")).otherwise(meeting).alias("bucket"), "fingerprint")
    return placed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_linked(distance), "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 5, distance: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (bigint), component_id (the smallest doc_id that links reach) and kept, true for that document."""
    prints = written(simhash_fingerprints(docs, shingle), "fingerprints")
    classes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "classes")
    roots = components(close_fingerprints(classes, distance))
    linked = smallest_members(roots, classes.withColumnRenamed("fingerprint", "node")).withColumnRenamed("node", "fingerprint")
    named = classes.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every stored document, over runs of four words."""
    groups = simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
