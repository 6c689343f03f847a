"""Whitening of embeddings: equal spread along each main direction.

The covariance of all distinct vectors is summed up on the workers.  Only that
small matrix comes to the caller, who finds its eigenvectors in single
precision and refines them by matrix products in higher precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.llm.common import checkpointed, read_table

#: Steps between whole numbers that embedding entries are rounded down to.
GRID = 256
#: Vectors multiplied at once; sums of their products stay exact in double precision.
BLOCK = 4096


# --- eigenvectors -------------------------------------------------------------------------


def _clusters(values: np.ndarray, gap: float) -> Iterator[slice]:
    """Runs of two or more eigenvalues, sorted, that lie no further apart than ``gap``."""
    start = 0
    for at in range(1, len(values) + 1):
        if at == len(values) or abs(values[at] - values[at - 1]) > gap:
            if at - start > 1:
                yield slice(start, at)
            start = at


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Correct approximate eigenvectors of a symmetric matrix to double precision.

    Each round measures how far the vectors are from being orthogonal and from
    making the matrix diagonal, and corrects both at once by matrix products;
    the error is squared each time.  The correction divides by differences of
    eigenvalues, so vectors whose eigenvalues nearly agree are only made
    orthogonal and then turned among themselves by a small eigenproblem of
    their own.  Returns eigenvalues, largest first, and vectors as columns.
    """
    wide = matrix.astype(np.longdouble)
    x = vectors.astype(np.longdouble)
    size, tiny = len(wide), np.finfo(np.float64).eps / 8
    scale = np.abs(wide).sum(axis=1).max()
    values = np.einsum("ij,ij->j", x, wide @ x)
    if not scale:
        return values.astype(float), x.astype(float)
    for _ in range(rounds):
        order = np.argsort(-values, kind="stable")
        x = x[:, order]
        off_unit = np.eye(size, dtype=np.longdouble) - x.T @ x
        turned = x.T @ (wide @ x)
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(off_unit))
        error = np.linalg.norm((turned - np.diag(values)).astype(float)) + scale * np.linalg.norm(off_unit.astype(float))
        gap = 2 * float(error)
        apart = values[None, :] - values[:, None]
        near = np.abs(apart) <= gap
        step = np.where(near, off_unit / 2, (turned + values * off_unit) / np.where(near, 1, apart))
        x = x + x @ step
        if np.abs(step).max() < tiny and not any(True for _ in _clusters(values, gap)):
            break
        for same in _clusters(values, gap):
            part = x[:, same]
            middle = values[same].mean()
            rest = part.T @ (wide @ part) - middle * (part.T @ part)
            largest = np.abs(rest).max()
            if largest:
                _, turn = np.linalg.eigh((rest / largest).astype(float))
                x[:, same] = part @ turn[:, ::-1]
        x = x + x @ (np.eye(size) - x.T @ x) / 2
        values = np.einsum("ij,ij->j", x, wide @ x)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float), x[:, order].astype(float)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix."""
    scale = np.abs(matrix).max(initial=0) or 1
    _, rough = np.linalg.eigh((matrix / scale).astype(np.float32))
    return refine_eigenvectors(matrix, rough[:, ::-1])


# --- sums over all vectors ----------------------------------------------------------------


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """The ``grid`` column as matrices of ``size`` columns; short vectors end in zeros."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            lists = batch.slice(at, BLOCK).column("grid")
            lengths = lists.value_lengths().to_numpy()
            rows = np.zeros((len(lengths), size), np.int64)
            rows[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy()
            yield rows


def _products(vectors: DataFrame, size: int, shift: np.ndarray, turn: np.ndarray | None = None) -> np.ndarray:
    """Sums of products of all pairs of entries, after taking ``shift`` away.

    With ``turn`` the shifted vectors are multiplied by it first.  Each task
    sends its sums row by row, and Spark adds them up.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for rows in _blocks(batches, size):
            centred = rows - shift
            if turn is not None:
                centred = centred @ turn
            total = total + centred.T.astype(float) @ centred.astype(float)
        if not np.isscalar(total):
            i, j = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "v"])

    width = size if turn is None else turn.shape[1]
    sums = np.zeros((width, width))
    for i, j, v in vectors.mapInArrow(summed, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        sums[i, j] = v
    return sums


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` found; entries are on the grid of whole numbers."""

    n: int
    #: Sum of each dimension over the distinct vectors.
    sums: tuple[int, ...]
    #: Eigenvalues of the covariance, largest first, and the share of each in their sum.
    values: np.ndarray
    explained: np.ndarray
    #: A column for each component; products with it have variance 1.
    scaled: np.ndarray
    #: The largest entry by which the covariance of the whitened vectors misses the identity.
    identity_error: float | None


def on_grid(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows with a whole, finite vector, and the vector as whole numbers in ``grid``.

    Rows whose vector is null, or holds a null, NaN or infinite entry, go.
    An input column ``grid`` is replaced.
    """
    entry = F.col(vector_col)
    sound = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.where(entry.isNotNull() & sound).withColumn(
        "grid", F.transform(entry, lambda c: F.floor(c.cast("double") * GRID).cast("long"))
    )


def fit_whitening(gridded: DataFrame, components: int = 4) -> Whitening:
    """Learn the main directions from every distinct vector of :func:`on_grid`.

    Repeated vectors count once.  Vectors shorter than the longest end in
    zeros.  A direction without any spread gets no scale: its components come
    out as NaN.  Without vectors there are no components.
    """
    vectors = checkpointed(gridded.select("grid").distinct())
    n, size = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("grid")), F.lit(0))).first()
    totals = vectors.select(F.posexplode("grid").alias("at", "x")).groupBy("at").agg(F.sum("x")).collect()
    sums = np.zeros(size, np.int64)
    for at, total in totals:
        sums[at] = total
    if not size:
        return Whitening(n, (), np.empty(0), np.empty(0), np.empty((0, 0)), None)
    # Whole numbers near the mean keep the sums of products exact; what is left
    # of the mean is less than 1 and comes off afterwards.
    near = np.rint(sums / n).astype(np.int64)
    left = ((sums - n * near).astype(np.longdouble)) / n
    covariance = _products(vectors, size, near).astype(np.longdouble) / n - np.outer(left, left)
    values, directions = eigenvectors(covariance)
    trace = float(np.trace(covariance))
    kept = slice(0, min(components, size))
    values, directions = values[kept], directions[:, kept]
    # Rounding leaves a direction without spread with a tiny eigenvalue.
    spread = np.where(values > trace * size * np.finfo(float).eps, values, np.nan)
    scaled = directions / np.sqrt(spread)
    found = ~np.isnan(spread)
    error = None
    if found.any():
        white = _products(vectors, size, sums / n, scaled[:, found]) / n
        error = float(np.abs(white - np.eye(len(white))).max())
    explained = values / trace if trace else np.full(len(values), np.nan)
    return Whitening(n, tuple(sums.tolist()), values, explained, scaled, error)


def whiten(gridded: DataFrame, fit: Whitening) -> DataFrame:
    """``gridded`` with ``whitened`` (an array, a component each) and ``deviation``.

    The deviation is the squared distance from the mean times the square of
    the fit's ``n``, as an exact whole number.  Repeated rows stay; input
    columns with these two names are replaced.
    """
    sums, mean, scaled, n = np.array(fit.sums, np.int64), np.array(fit.sums) / max(fit.n, 1), fit.scaled, fit.n

    def whitened(lists: pa.Array) -> pa.Array:
        found, squares = [], []
        for rows in _blocks(iter([pa.RecordBatch.from_arrays([lists], ["grid"])]), len(sums)):
            found.append((rows - mean) @ scaled)
            # (n x - S)^2 in parts that fit into 64 bits, put together in whole numbers of any size.
            own, mixed = np.einsum("ij,ij->i", rows, rows), rows @ sums
            squares += [n * n * a - 2 * n * b + total for a, b in zip(own.tolist(), mixed.tolist())]
        flat = np.concatenate([np.empty((0, scaled.shape[1])), *found])
        ends = pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32())
        arrays = pa.ListArray.from_arrays(ends, pa.array(flat.ravel()))
        return pa.StructArray.from_arrays([arrays, pa.array(squares, pa.decimal128(38, 0))], ["w", "d"])

    total = sum(s * s for s in fit.sums)
    result = gridded.withColumn("_white", F.arrow_udf(whitened, "struct<w: array<double>, d: decimal(38,0)>")("grid"))
    return result.withColumns({"whitened": F.col("_white.w"), "deviation": F.col("_white.d")}).drop("_white")


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every sound embedding, a row each.

    A component without spread is null, and so is a deviation beyond 64 bits.
    """
    gridded = on_grid(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    fit = fit_whitening(gridded)
    shares = F.array(*[F.lit(float(share)) for share in fit.explained]).cast("array<double>")
    return whiten(gridded, fit).select(
        "vec_id",
        F.col("deviation").try_cast("long").alias("deviation"),
        F.posexplode("whitened").alias("at", "whitened"),
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        F.when(~F.isnan("whitened"), F.col("whitened")).alias("whitened"),
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(fit.identity_error).cast("double").alias("identity_error"),
    )
