"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are a tall matrix A, spread over many tasks.  Each pass adds
up the products of A's orthogonalised columns, a small matrix, and the driver
factors it: A = QR, with Q nearer to orthonormal after each pass.  The first
factor is shifted so that it exists for badly conditioned vectors too.  The
factors multiplied give R, and R's singular values and vectors are those of A.

Vectors are fitted and whitened on a grid of whole numbers, each distinct one
fitted once, so that counts, sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import slices
from tarmac.session import new_work_path
from tarmac.sources.tables import read_table

# A vector's entry c stands at floor(GRID * c) + ORIGIN.
GRID, ORIGIN = 64, 1_000_000
COMPONENTS = 16
PASSES = 3
# Directions with less than this share of the largest variance count as constant.
LEAST_VARIANCE = 1e-12


def on_grid(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): vectors as whole numbers; those that are null, empty or hold null or non-finite entries go."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x: Column = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID).cast("bigint") + ORIGIN)
    return vectors.where("size(embedding) > 0").where(finite).select("vec_id", x.alias("x"))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's vectors, which have equal lengths, as rows of whole numbers."""
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def column_products(points: DataFrame, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Products of all pairs of columns of ``project(x)``, summed over all rows.

    Each task sends one matrix of the vectors' dimension, whatever its number of rows.
    """
    def partial(batches):
        total = 0
        for batch in slices(batches):
            rows = project(matrix(batch))
            total = total + rows.T @ rows
        if np.ndim(total):
            row, column = np.tril_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])],
                                             names=["row", "column", "product"])

    sums = (points.mapInArrow(partial, "row bigint, column bigint, product double").groupBy("row", "column")
            .agg(F.sum("product").alias("product")).toArrow().to_pandas())
    size = int(sums["row"].max()) + 1
    products = np.zeros((size, size))
    products[sums["row"], sums["column"]] = products[sums["column"], sums["row"]] = sums["product"]
    return products


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``rows`` distinct vectors; ``directions`` has a unit column per component."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.rows * x - self.sums) / self.rows

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared distances from the mean, times ``rows`` squared; None beyond 64 bits."""
        away = self.rows * x - self.sums
        if np.abs(away).max(initial=0).astype(float) ** 2 * away.shape[1] < 2.0 ** 62:
            return (away ** 2).sum(1).tolist()
        exact = (away.astype(object) ** 2).sum(1)
        return [value if value < 2 ** 63 else None for value in exact]


def fit_whitening(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on distinct vectors ``x`` of equal length; None if they don't vary.

    There are at most ``components`` of them, and no more than the vectors have varying directions.
    """
    def add_up(batches):
        for batch in slices(batches):
            sums = matrix(batch).sum(0)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int64()), pa.array(sums),
                                              pa.array([batch.num_rows] * len(sums), pa.int64())], names=["at", "total", "rows"])

    totals = (points.mapInArrow(add_up, "at bigint, total bigint, rows bigint").groupBy("at")
              .agg(F.sum("total").alias("total"), F.sum("rows").alias("rows")).toArrow().to_pandas().sort_values("at"))
    if not len(totals):
        return None
    rows, sums = int(totals["rows"].iloc[0]), totals["total"].to_numpy()

    def orthogonal(basis: np.ndarray, factor: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        return lambda x: np.linalg.solve(factor.T, ((rows * x - sums) / rows @ basis).T).T

    size = len(sums)
    products = column_products(points, orthogonal(np.eye(size), np.eye(size)))
    variance, vectors = np.linalg.eigh(products)
    # Only directions in which the vectors vary have a factor.
    basis = vectors[:, variance > LEAST_VARIANCE * max(variance[-1], 0)]
    if not basis.shape[1] or variance[-1] <= 0:
        return None
    size, products = basis.shape[1], basis.T @ products @ basis
    shift = 11 * (rows * size + size * (size + 1)) * np.finfo(float).eps / 2 * variance[-1]
    factor = np.linalg.cholesky(products + shift * np.eye(size)).T
    for _ in range(PASSES - 1):
        factor = np.linalg.cholesky(column_products(points, orthogonal(basis, factor))).T @ factor
    _, lengths, turned = np.linalg.svd(factor)
    directions = basis @ turned.T
    directions *= np.sign(directions[np.abs(directions).argmax(0), np.arange(size)])
    variances = lengths ** 2 / rows
    fitted = Whitening(rows, sums, directions[:, :components], variances[:components], (variances / variances.sum())[:components])
    error = np.abs(column_products(points, fitted.whitened) / rows - np.eye(min(size, components))).max()
    return Whitening(rows, sums, fitted.directions, fitted.variances, fitted.explained, float(error))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) per vector and component.

    ``vectors`` has vec_id and embedding; other columns are not read.  Left out are
    vectors that are null, empty, not of the most frequent length (of equally
    frequent ones the shorter) or that hold null or non-finite entries.  ``n``
    counts distinct vectors, ``deviation`` is n squared times a vector's squared
    distance from their mean, and ``identity_error`` says how far the whitened
    distinct vectors' covariance is from the identity.  Vectors that are all equal have no components.
    """
    spark, placed = vectors.sparkSession, on_grid(vectors)
    folder = new_work_path(spark, "distinct-vectors")
    placed.select("x").distinct().write.parquet(folder)
    points = spark.read.parquet(folder)
    usual = points.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    same_size = F.size("x") == (usual["size"] if usual else 0)
    fitted = fit_whitening(points.where(same_size), components)
    schema = ("component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    result = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {schema}"
    if fitted is None:
        return spark.createDataFrame([], result)

    def run(batches):
        count = len(fitted.variances)
        for batch in slices(batches):
            x, size = matrix(batch), batch.num_rows
            ids = batch.column("vec_id").take(pa.array(np.repeat(np.arange(size), count)))
            columns = [pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)), pa.array([fitted.rows] * size * count, pa.int64()),
                       pa.array([value for value in fitted.deviations(x) for _ in range(count)], pa.int64()),
                       pa.array(fitted.whitened(x).ravel()), pa.array(np.tile(fitted.explained, size)),
                       pa.array([fitted.identity_error] * size * count, pa.float64())]
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["vec_id", *(part.split()[0] for part in schema.split(", "))])

    return placed.where(same_size).mapInArrow(run, result)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitened components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
