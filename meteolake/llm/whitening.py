"""Whitening of embeddings: uncorrelated components of variance one.

The covariance of all vectors is summed up in Spark; only this square matrix,
whose size depends on the length of a vector and not on their number, reaches
the driver.  Its leading eigenvectors are found there by contour integration
(FEAST): solves with the covariance shifted by complex numbers around an
interval of eigenvalues project a few vectors onto the wanted eigenspace, and a
small eigenproblem in that space (Rayleigh-Ritz) yields the components.  The
signs of the pivots of a shifted covariance count the eigenvalues above the
shift, which places the interval and proves that none in it is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.vectors import matrix

#: Components are rounded down to this many steps per unit, so that sums are exact.
STEPS = 1024
#: Added to every rounded component.
OFFSET = 100_000
#: Entries up to here are whole steps in a double.
LARGEST = 2.0**43
#: Points of the quadrature on half of the contour; the other half is its mirror image.
POINTS = 8
#: A component with less than this share of the variance has none.
LEAST_SHARE = 1e-13


@dataclass
class Whitening:
    """What turns vectors into whitened components; all arrays are in steps."""

    count: int
    sums: np.ndarray
    components: np.ndarray  # unit vectors, one a column
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Whitened components of integer vectors; a component without variance is NaN."""
        middle = self.sums // self.count
        rest = (self.sums - middle * self.count) / self.count
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.variances > LEAST_SHARE * self.total_variance, 1 / np.sqrt(self.variances), np.nan)
        return ((rows - middle) - rest) @ self.components * scale


def count_above(matrix_: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of a symmetric matrix above ``shift``, by the signs of its pivots."""
    rest, above = matrix_ - shift * np.eye(len(matrix_)), 0
    least = np.finfo(float).eps * max(np.abs(matrix_).max(), abs(shift), 1e-300)
    while len(rest):
        pivot = rest[0, 0] if abs(rest[0, 0]) > least else -least
        above += bool(pivot > 0)
        rest = rest[1:, 1:] - np.outer(rest[1:, 0], rest[0, 1:] / pivot)
    return above


def _gap_below(covariance: np.ndarray, wanted: int, top: float) -> tuple[float, int]:
    """A shift in a gap of the spectrum with at least ``wanted`` eigenvalues above it, and their number."""

    def eigenvalue(number: int) -> float:
        low, high = -1e-3 * top, top
        for _ in range(45):
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(covariance, middle) >= number else (low, middle)
        return (low + high) / 2

    last = eigenvalue(wanted)
    while wanted < len(covariance):
        after = eigenvalue(wanted + 1)
        if last - after > 1e-6 * top:
            return (last + after) / 2, wanted
        last, wanted = after, wanted + 1
    return -1e-3 * top, wanted


def leading_eigenvectors(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance, falling, and their unit eigenvectors (columns)."""
    size = len(covariance)
    wanted = min(wanted, size)
    top = 1.01 * np.abs(covariance).sum(axis=1).max()  # no eigenvalue lies above a row sum
    if not top:
        return np.zeros(wanted), np.eye(size)[:, :wanted]
    low, inside = _gap_below(covariance, wanted, top)
    centre, radius = (low + top) / 2, (top - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    angles = np.pi * (nodes + 1) / 2
    around = np.exp(1j * angles)
    width = min(size, max(2 * inside, inside + 8))
    space = np.random.default_rng(1).standard_normal((size, width))
    for _ in range(60):
        projected = np.zeros_like(space)
        for turn, weight in zip(around, weights):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - covariance, space.astype(complex))
            projected += weight / 2 * radius * (turn * solved).real
        basis, _ = np.linalg.qr(projected)
        small = basis.T @ covariance @ basis
        values, turned = np.linalg.eigh((small + small.T) / 2)
        space = basis @ turned
        found = np.flatnonzero(values > low)
        wrong = np.linalg.norm(covariance @ space[:, found] - space[:, found] * values[found], axis=0)
        if len(found) == inside and wrong.max() <= 1e-14 * top * np.sqrt(size):
            break
    if len(found) != inside:
        raise ArithmeticError(f"{inside} eigenvalues lie in the interval, but {len(found)} were found")
    order = found[::-1][:wanted]
    return np.maximum(values[order], 0), space[:, order]


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite (``LARGEST`` and more count as infinite)."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST)), F.lit(False))


def in_steps(column: pa.Array) -> np.ndarray:
    """Vectors as integers: ``STEPS`` to a unit, rounded down, plus ``OFFSET``."""
    return np.floor(matrix(column) * STEPS).astype(np.int64) + OFFSET


def _moments(rows: DataFrame, width: int, of) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``of(vectors)`` and of its products by pairs of columns, added up in Spark."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            if batch.num_rows:
                values = of(in_steps(batch.column(0)))
                total += np.vstack([values.sum(axis=0), values.T @ values])
        at = np.arange(total.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "value"])

    added = rows.select("vector").mapInArrow(products, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((width + 1) * width)
    total[added["at"].to_numpy()] = added["value"].to_numpy()
    total = total.reshape(width + 1, width)
    return total[0], total[1:]


def fit(rows: DataFrame, components: int) -> Whitening | None:
    """The whitening of all ``vector``s, which are equally long; None without rows."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                count, total = count + batch.num_rows, total + in_steps(batch.column(0)).sum(axis=0)
        if count:
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, np.arange(len(total))]), pa.array(np.r_[count, total])], ["at", "value"])

    added = rows.select("vector").mapInArrow(sums, "at long, value long").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toArrow()
    if added.num_rows < 2:
        return None
    count, *total = added["value"].to_pylist()
    total = np.array(total, np.int64)
    middle, width = total // count, len(total)
    # Centred by whole numbers first, so that the products stay small and exact.
    shifted, products = _moments(rows, width, lambda x: (x - middle).astype(float))
    mean = shifted / count
    covariance = products / count - np.outer(mean, mean)
    variances, vectors = leading_eigenvectors(covariance, components)
    whitening = Whitening(count, total, vectors, variances, float(np.trace(covariance)))

    # The check reads the data again: it measures what ``apply`` really gives.
    shifted, products = _moments(rows, len(variances), lambda x: np.nan_to_num(whitening.apply(x)))
    real = variances > LEAST_SHARE * whitening.total_variance
    off = products / count - np.outer(shifted, shifted) / count**2 - np.diag(real.astype(float))
    whitening.identity_error = float(np.abs(off).max())
    return whitening


def squared_distance(rows: np.ndarray, count: int, sums: np.ndarray) -> list[int]:
    """Sum of (count * x - sums) squared over the columns of each row, exactly."""
    middle = sums // count
    away, rest = rows - middle, sums - middle * count
    if np.abs(away).max(initial=0) < (1 << 52) // count:
        away = away * count - rest
        # In two halves of 26 bits, whose products fit 64 bits.
        high, low = away >> 26, away & (1 << 26) - 1
        parts = ((a * b).sum(axis=1).tolist() for a, b in ((high, high), (high, low), (low, low)))
        return [(a << 52) + (b << 27) + c for a, b, c in zip(*parts)]
    return [sum((x * count - r) ** 2 for x, r in zip(row, rest.tolist())) for row in away.tolist()]


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened leading components of every vector, fitted on all of them.

    One row for each vector and component: the id column, ``component`` (from
    1, by falling variance), ``n`` (vectors fitted on), ``deviation`` (sum over
    the dimensions of (n * x - sum of x) squared; null beyond 64 bits),
    ``deviation_exact`` (the same, up to 38 digits), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error`` (the largest difference between the covariance of the
    result and the identity).  x is an entry in steps of 1/1024 plus 100,000.

    Vectors that are null, or hold null or non-finite entries, are left out,
    and so are those whose length is not the commonest (of equally common ones
    the longest).  Repeated rows count each time and give repeated results;
    rows without an id are kept.  A component without variance has a null
    ``whitened``.  An empty table gives no rows; other columns are left out.
    """
    rows = vectors.where(finite(F.col(vector_col)) & (F.size(vector_col) > 0)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("vector") == (usual["size"] if usual else 0))
    whitening = fit(rows, components) if usual else None

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = in_steps(batch.column(1))
            values = whitening.apply(x)
            size, width = values.shape
            away = pa.array(squared_distance(x, whitening.count, whitening.sums), pa.decimal128(38, 0))
            owner = pa.array(np.repeat(np.arange(size), width))
            shares = whitening.variances / (whitening.total_variance or 1.0)
            columns = [
                batch.column(0).take(owner),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), size)),
                pa.array(np.full(size * width, whitening.count)),
                away.take(owner),
                pa.array(values.ravel(), from_pandas=True),  # NaN becomes null
                pa.array(np.tile(shares, size)),
                pa.array(np.full(size * width, whitening.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation_exact", "whitened", "explained", "identity_error"])

    kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation_exact decimal(38,0), whitened double, explained double, identity_error double"
    short = F.expr("try_cast(deviation_exact AS bigint)").alias("deviation")
    found = rows.mapInArrow(apply, schema)
    return found.select(F.col("id").alias(id_col), "component", "n", short, "whitened", "explained", "identity_error", "deviation_exact")
