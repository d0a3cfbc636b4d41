"""A text collection made ready for training: toxic texts, copies, repeated passages and benchmark wording go, then texts become piece ids.

Each stage takes what the one before it kept, written as Parquet and read again, so a lost executor or a restart costs one stage at most.
Columns other than doc_id and text pass through all stages unchanged, whatever their names; n_chars, if there, follows the text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from storeledger.llm.decontamination import benchmark_hits
from storeledger.llm.near_duplicates import without_near_duplicates
from storeledger.llm.substring_dedup import remove_repeated_passages
from storeledger.llm.subword import encode
from storeledger.llm.toxicity import fit_toxicity, score_toxicity
from storeledger.session import written

KEPT = ("doc_id", "text", "rest")


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns in one, so that none can bear the name of an operator's result."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in KEPT[:2]]
    return docs.select("doc_id", "text", F.struct(*others or [F.lit(0)]).alias("rest"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Packed rows with the columns of docs again."""
    return rows.select(*(F.col(c) if c in KEPT[:2] else F.col("rest").getField(c).alias(c) for c in docs.columns))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that score below 0.7, learned from the labels."""
    model = fit_toxicity(docs, labels)
    return unpacked(score_toxicity(packed(docs), model).where("score < 0.7"), docs)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """All documents without the passages that stand earlier; texts without any keep their white space."""
    left = remove_repeated_passages(packed(docs), keep=KEPT)
    out = unpacked(left.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))), docs)
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else out


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any window of ten words from a benchmark item."""
    return unpacked(benchmark_hits(packed(docs), benchmark, keep=KEPT).where(F.size("hits") == 0), docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_repeated_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the ids of their pieces as piece_ids, and the text as read back from them."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(docs, model_file, ids="piece_ids", keep=[c for c in docs.columns if c != "text"], restored="text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("piece ids", to_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus/{name.replace(' ', '-')}")
    return docs
