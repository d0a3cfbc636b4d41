"""Whitening of embeddings: principal components by Golub-Kahan-Lanczos bidiagonalisation of the centred vectors.

Entries are counted in whole steps of 1/256, so counts, sums and squared deviations are exact. Every distinct vector counts once in the
fit, so a vector repeated in a third of all rows weighs no more than any other. The distinct vectors are packed into blocks and written
once. One pass over them does both products of a step: u = Xv for the centred rows X, then the transpose of X times u. New vectors on
either side are freed twice of all earlier ones. Only sums as long as a vector reach the driver, where the singular values of the small
bidiagonal matrix give the components and their deviations.

A step for each dimension finds all components, also where deviations are equal; fewer steps find the largest ones nearly.

Defined results: rows without a vector, or with entries that are null, not finite or beyond MOST steps, are left out; a shorter vector is
filled up with zeros; rows that repeat a vec_id are whitened one by one, those without one too; components without any deviation are left
out, so a table without two different vectors gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from storeledger.session import written

#: Entries are counted in steps of 1 / SCALE, up to MOST steps in size.
SCALE, MOST = 256, 1 << 40
#: Vectors in one packed block.
BLOCK = 4096
#: A length below this part of the largest one is taken for zero.
_TINY = 1e-13


@dataclass
class Whitening:
    """A fitted whitening: components are rows, by falling deviation; variances are theirs, and total is that of all dimensions."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def mean(self) -> np.ndarray:
        return (self.sums / self.count).astype(float)

    @property
    def weights(self) -> np.ndarray:
        return self.components.T / np.sqrt(self.variances)


def in_steps(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The usable rows with their vector in whole steps as column x."""
    def usable(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < MOST / SCALE)

    steps = F.transform(vector, lambda c: F.floor(SCALE * c.cast("double")))
    return rows.where(F.col(vector).isNotNull() & F.forall(vector, usable)).withColumn("x", steps)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as the rows of a matrix, filled up with zeros."""
    values, lengths = column.flatten().to_numpy(), column.value_lengths().to_numpy()
    if (lengths == size).all():
        return values.reshape(-1, size)
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = values
    return out


def _packed(distinct: DataFrame, size: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            yield pa.record_batch([pa.array([x[i : i + BLOCK].tobytes() for i in range(0, len(x), BLOCK)], pa.binary())], ["block"])

    return written(distinct.mapInArrow(pack, "block binary"), "vectors")


def _sums(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of part(block) over all blocks, added up by place before anything reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column("block"):
                new = part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, size))
                total = new if total is None else total + new
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    rows = blocks.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows)])


def _freed(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The vector without its parts along the others, which are unit columns."""
    for _ in range(2):
        vector = vector - others @ (others.T @ vector)
    return vector


def _bidiagonal(blocks: DataFrame, mean: np.ndarray, scale: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Right vectors V and the upper bidiagonal matrix B with XV = UB.

    Each left vector u is kept as the z for which u = Xz, so it is never written, and its parts along earlier ones are found from the rows.
    """
    size, rng = len(mean), np.random.default_rng(0)
    right, left, crossed = np.zeros((size, 0)), np.zeros((size, 0)), np.zeros((size, 0))
    bidiagonal = np.zeros((steps, steps))
    v = rng.standard_normal(size)
    v /= np.linalg.norm(v)
    for j in range(steps):
        right = np.column_stack([right, v])
        z = v - left @ (crossed.T @ v)

        def products(x: np.ndarray, z=z, left=left) -> np.ndarray:
            rows = x - mean
            u = rows @ z
            return np.concatenate([[u @ u], (rows @ left).T @ u, rows.T @ u])

        sums = _sums(blocks, size, products, "double")
        square, along, back = sums[0], sums[1 : j + 1], sums[j + 1 :]
        z, back = z - left @ along, back - crossed @ along
        alpha = float(np.sqrt(max(square - along @ along, 0.0)))
        if alpha <= _TINY * scale:
            alpha, z, back = 0.0, np.zeros(size), np.zeros(size)
        else:
            z, back = z / alpha, back / alpha
        left, crossed = np.column_stack([left, z]), np.column_stack([crossed, back])
        bidiagonal[j, j] = alpha
        if j + 1 < steps:
            v = _freed(back - alpha * v, right)
            beta = float(np.linalg.norm(v))
            if beta <= _TINY * scale:
                # Nothing new can be reached from here: go on from any direction not yet seen.
                beta, v = 0.0, _freed(rng.standard_normal(size), right)
            bidiagonal[j, j + 1] = beta
            v = _freed(v / np.linalg.norm(v), right)
            v /= np.linalg.norm(v)
    return right, bidiagonal


def fit_whitening(vectors: DataFrame, components: int = 4, steps: int | None = None) -> tuple[Whitening | None, float]:
    """Fit on the distinct vectors x (in whole steps), and return the largest entry by which their whitened covariance misses the identity."""
    size = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    if not size:
        return None, 0.0
    filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("x")))
    blocks = _packed(vectors.select(filled.alias("x")).distinct(), size)
    sums = _sums(blocks, size, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), "long").astype(object)
    count, sums = sums[0], sums[1:]
    mean = (sums / count).astype(float)
    total = float(_sums(blocks, size, lambda x: np.array([np.square(x - mean).sum()]), "double")[0])
    steps = min(steps or size, size)
    right, bidiagonal = _bidiagonal(blocks, mean, np.sqrt(total), steps)
    _, deviations, rows = np.linalg.svd(bidiagonal)
    found = deviations[:components] > _TINY * max(np.sqrt(total), 1)
    whitening = Whitening(count, sums, (rows[:components] @ right.T)[found], np.square(deviations[:components][found]) / count, total / count)
    if not found.any():
        return None, 0.0
    weights, m = whitening.weights, int(found.sum())

    def moments(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ weights
        return np.concatenate([y.sum(axis=0), (y.T @ y).ravel()])

    both = _sums(blocks, size, moments, "double") / count
    covariance = both[m:].reshape(m, m) - np.outer(both[:m], both[:m])
    return whitening, float(np.abs(covariance - np.eye(m)).max())


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """One row per vector x and component: vec_id, component (from 1), whitened, and deviation, the exact squared distance of count * x from the sums."""
    count, sums, mean, weights = fitted.count, fitted.sums, fitted.mean, fitted.weights
    size, m = weights.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            reach = count * int(np.abs(x).max(initial=0)) + max(abs(s) for s in sums)
            # Plain 64-bit numbers where they hold every sum, whole numbers of any length elsewhere.
            kind = np.int64 if size * reach * reach < 1 << 63 else object
            apart = np.square(x.astype(kind) * kind(count) - sums.astype(kind)) if kind is np.int64 else (x.astype(object) * count - sums) ** 2
            deviation = pa.array([str(d) for d in apart.sum(axis=1).tolist()], pa.string())
            each = np.repeat(np.arange(len(x)), m)
            yield pa.record_batch([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, m + 1, dtype=np.int32), len(x))),
                deviation.take(pa.array(each)), pa.array(((x - mean) @ weights).ravel()),
            ], ["vec_id", "component", "deviation", "whitened"])

    out = vectors.select("vec_id", "x").mapInArrow(run, "vec_id long, component int, deviation string, whitened double")
    return out.withColumn("deviation", F.col("deviation").try_cast("decimal(38,0)"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored embedding on the four components of greatest deviation. A squared distance that a bigint can't hold is null."""
    vectors = in_steps(spark.read.parquet(f"{folder}/embeddings.parquet")).select("vec_id", "x")
    fitted, error = fit_whitening(vectors)
    if fitted is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    explained = F.element_at(F.array(*(F.lit(float(v / fitted.total)) for v in fitted.variances)), F.col("component"))
    return whiten(vectors, fitted).select("vec_id", "component", F.lit(fitted.count).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
                                          "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
