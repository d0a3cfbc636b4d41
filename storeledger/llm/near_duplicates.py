"""Near-duplicate documents: SuperMinHash signatures, banding, confirmation on full sets and union-find groups.

Two documents are linked when the Jaccard similarity of their sets of word shingles reaches a threshold; a component is
everything that links can reach, and its smallest doc_id stays. The steps:

1. Every text becomes a set of hashed shingles with a signature. Texts with equal sets form a class, and only one text of
   each class goes on, so thousands of exact copies cost no more than one.
2. Signatures are cut into bands. Sets that agree on a band meet in a bucket, where each is paired with one leader only.
3. Pairs are confirmed on the full sets; union-find joins the links to components.
4. Buckets that still hold several components may hide links between members that are not leaders. Each member then stands for
   itself by what sets it apart from its leader, found in step 3; from those differences the exact overlap of any two members
   follows, and tiles of bounded size compare the members of different components without writing out their pairs.

With 40 bands of 6 slots, a pair of similarity 0.8 shares a bucket with probability 1 - 5e-6.

Defined results: A-Z count as a-z; a text with fewer words than a shingle has its whole sequence as its only shingle; a null or
blank text has an empty set, is linked with nothing and stays; rows that repeat a doc_id are compared one by one, and a row without one
stays only if its whole component has none; other columns are ignored. Sets are told apart by 64-bit hashes, and their elements compared by 40 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from storeledger.llm.components import components, smallest_members
from storeledger.llm.minhash import band_hashes, shingle_sets, signatures
from storeledger.llm.words import SPACED_LOWER, find_words, mix, pieces
from storeledger.session import written

SLOTS, BANDS = 241, 40
#: Members of a bucket that are compared at once.
TILE = 2048


def _set_ids(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each set that does not depend on the order of its elements."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements + np.uint64(1)))])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            elements, first = shingle_sets(find_words(piece.column("text"), SPACED_LOWER), size)
            signature = signatures(elements, first, SLOTS)
            bands = band_hashes(signature, BANDS).view(np.int64)
            yield pa.record_batch([
                piece.column("doc_id"), piece.column("text_hash"), pa.array(np.diff(first)), pa.array(_set_ids(elements, first)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, len(bands) * BANDS + 1, BANDS, dtype=np.int32)), pa.array(bands.ravel())),
            ], ["doc_id", "text_hash", "n_shingles", "set_id", "bands"])

    return sketch


def _pack(elements: np.ndarray) -> bytes:
    """The first 40 bits of each sorted element."""
    return np.ascontiguousarray((elements >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return wide.view("<u8").ravel()


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            elements, first = shingle_sets(find_words(piece.column("text"), SPACED_LOWER), size)
            packed = [_pack(elements[a:b]) for a, b in zip(first[:-1], first[1:])]
            yield pa.record_batch([pa.array(_set_ids(elements, first)), pa.array(packed, pa.binary())], ["set_id", "elements"])

    return sets


_COMPARED = "leader long, set_id long, linked boolean, size long, leader_size long, lost long, apart binary"


def _compare(percent: int):
    """Whether a set is linked with its leader, how many of the leader's elements it lacks, and all elements that only one of them has."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for packed, lead in zip(batch.column("elements").to_pylist(), batch.column("lead").to_pylist()):
                own, lead = _unpack(packed), _unpack(lead)
                apart = np.setxor1d(own, lead, assume_unique=True)
                shared = (len(own) + len(lead) - len(apart)) // 2
                packed = _pack(apart << np.uint64(24))
                rows.append((100 * shared >= percent * (shared + len(apart)), len(own), len(lead), len(lead) - shared, packed))
            kinds = (pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)]
            yield pa.record_batch([batch.column("leader"), batch.column("set_id"), *columns], ["leader", "set_id", "linked", "size", "leader_size", "lost", "apart"])

    return compare


def _compared(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every bucket member compared with its leader on the full sets, once for each leader it has."""
    pairs = shared.where("set_id > leader").select("leader", "set_id").distinct()
    lead = sets.select(F.col("set_id").alias("leader"), F.col("elements").alias("lead"))
    both = pairs.join(lead, "leader").join(sets, "set_id").select("leader", "set_id", "lead", "elements")
    return written(both.mapInArrow(_compare(percent), _COMPARED), "compared")


def _across(percent: int):
    """Links between members of a tile that belong to different components.

    With a leader L, members A and B that lack a and b of its elements share |L| - a - b elements and those in which both differ from L.
    """

    def across(table: pa.Table) -> pa.Table:
        ids, roots, sizes, lost, side = (table[c].to_numpy() for c in ("set_id", "root", "size", "lost", "side"))
        leader_size = int(table["leader_size"][0].as_py())
        apart = [_unpack(x) for x in table["apart"].to_pylist()]
        first = np.concatenate([[0], np.cumsum([len(x) for x in apart])])
        known, codes = np.unique(np.concatenate(apart), return_inverse=True)
        marked = np.zeros(len(known), np.int64)
        own = bool((side == 2).all())
        # Members of the tile's largest component need no turn of their own: all others are compared with them.
        names, counts = np.unique(roots, return_counts=True)
        turns = np.flatnonzero(roots != names[counts.argmax()]) if own else np.flatnonzero(side == 0)
        found: list[tuple[int, int]] = []
        for i in turns:
            marked[codes[first[i] : first[i + 1]]] = 1
            sums = np.concatenate([[0], np.cumsum(marked[codes])])
            shared = leader_size - lost - lost[i] + sums[first[1:]] - sums[first[:-1]]
            marked[codes[first[i] : first[i + 1]]] = 0
            linked = (roots != roots[i]) & (100 * shared >= percent * (sizes + sizes[i] - shared))
            found += [(int(ids[i]), int(ids[j])) for j in np.flatnonzero(linked if own else linked & (side == 1))]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return across


def _hidden_links(shared: DataFrame, roots: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """Links between bucket members that the leaders' links have not joined."""
    root = F.coalesce("root", "set_id").alias("root")
    members = written(shared.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select("bucket", "leader", "set_id", root), "members")
    mixed = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")).where("low < high")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    # A leader differs from itself in nothing; its size stands with any of its members.
    leads = compared.groupBy("leader").agg(F.max("leader_size").alias("size")).select(
        "leader", F.col("leader").alias("set_id"), "size", F.col("size").alias("leader_size"), F.lit(0).cast("long").alias("lost"), F.lit(b"").alias("apart"))
    known = compared.select(leads.columns).unionAll(leads)
    placed = (members.join(mixed.select("bucket", tiles.alias("tiles")), "bucket").join(known, ["leader", "set_id"])
              .withColumn("tile", F.pmod(F.xxhash64("set_id"), F.col("tiles")).cast("int")))
    # A tile meets itself and every other tile of its bucket once; side 2 marks a tile that meets itself.
    meetings = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "bucket", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"),
        F.when(F.col("tile") == F.col("with"), 2).when(F.col("tile") < F.col("with"), 0).otherwise(1).alias("side"),
        "set_id", "root", "size", "leader_size", "lost", "apart")
    return meetings.groupBy("bucket", "low", "high").applyInArrow(_across(percent), "a long, b long").distinct()


def _hash(text: Column | str = "text") -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, text_hash (of its whole text), n_shingles, component_id and kept, true for the document that stays of each component."""
    texts = docs.select("doc_id", "text", _hash().alias("text_hash"))
    sketched = written(texts.mapInArrow(_sketch(shingle), "doc_id long, text_hash long, n_shingles long, set_id long, bands array<long>"), "sketches")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    classes = sketched.where("n_shingles > 0").groupBy("set_id").agg(F.min(row).alias("first"), F.any_value("bands").alias("bands"))
    classes = written(classes, "classes")

    banded = classes.select("set_id", F.explode("bands").alias("bucket"))
    leaders = banded.groupBy("bucket").agg(F.min("set_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    shared = written(banded.join(leaders, "bucket").select("bucket", "set_id", "leader"), "buckets")
    nodes = classes.join(shared.select("set_id").distinct(), "set_id", "left_semi").select("first.*")
    same = texts.doc_id.eqNullSafe(nodes.doc_id) & (texts.text_hash == nodes.text_hash)
    sets = texts.join(nodes, same, "left_semi").mapInArrow(_sets(shingle), "set_id long, elements binary")
    # Rows that repeat both id and text would otherwise be compared once for each pair of them.
    sets = written(sets.dropDuplicates(["set_id"]), "sets")

    compared = _compared(shared, sets, percent)
    roots = components(compared.where("linked").select("leader", "set_id"))
    roots = components(_hidden_links(shared, roots, compared, percent).unionAll(roots.toDF("a", "b")))

    linked = smallest_members(roots, classes.select(F.col("set_id").alias("node"), "first")).withColumnRenamed("node", "set_id")
    named = classes.join(linked, "set_id", "left").select("set_id", F.coalesce("smallest", "first").alias("first"))
    grouped = sketched.select("doc_id", "text_hash", "n_shingles", "set_id").join(named, "set_id", "left")
    kept = F.col("first").isNull() | row.eqNullSafe(F.col("first"))
    return grouped.select("doc_id", "text_hash", "n_shingles", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"), kept.alias("kept"))


def without_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows that stay: one of each component, and all without words. Rows are told apart by doc_id and text, so a repeated id takes no other text with it."""
    groups = written(near_duplicate_groups(docs, shingle, percent), "near-duplicates").where("n_shingles > 0")

    def among(keys: DataFrame) -> Column:
        return docs.doc_id.eqNullSafe(keys.doc_id) & (_hash(docs.text) == keys.text_hash)

    gone = groups.where("not kept").select("doc_id", "text_hash")
    left = docs.join(gone, among(gone), "left_anti")
    again = groups.where("kept").groupBy("doc_id", "text_hash").count().where("count > 1")
    if again.isEmpty():
        return left
    return left.join(again, among(again), "left_anti").unionAll(left.join(again, among(again), "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every stored document, over pairs of words."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle=2)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
