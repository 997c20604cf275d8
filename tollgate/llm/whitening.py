"""Whitening of embeddings onto their leading principal components, by slicing the spectrum.

The covariance is summed exactly in whole numbers, so it does not depend on how rows are dealt out. How many
of its eigenvalues lie above a number is the count of positive pivots in the LDLᵀ factors of the covariance
shifted by this number. Such counts isolate each leading eigenvalue, Rayleigh quotient iteration then
converges on it within a few steps, and two more counts prove that it has the place it is numbered with.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.session import stored

#: Entries are taken in steps of 1 / SCALE and moved by OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Entries of this size or more count as not finite; smaller ones keep every sum exact.
TOO_LARGE = 2.0**40
_EPS = np.finfo(float).eps


def whole_numbers(vector: Column) -> Column:
    """The entries of ``vector`` as whole numbers; null if one is null, not finite or too large."""
    good = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < TOO_LARGE, F.lit(False)))
    return F.when(good, F.transform(vector, lambda c: (F.floor(c.cast("double") * SCALE) + OFFSET).cast("long")))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``matrix``."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        v = a[i + 1 :, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[i + 1 :, i:] -= 2 * np.outer(v, v @ a[i + 1 :, i:])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy()


class Spectrum:
    """Leading eigenvalues and eigenvectors of a covariance."""

    def __init__(self, covariance: np.ndarray):
        self.matrix = covariance
        self.diagonal, self.beside = tridiagonal(covariance)
        self.norm = float(np.abs(covariance).sum(axis=1).max(initial=0))
        #: Eigenvalues up to this size can't be told from zero.
        self.noise = 4 * len(covariance) * _EPS * self.norm

    def above(self, shift: float) -> int:
        """Number of eigenvalues above ``shift``: positive pivots of the shifted matrix."""
        count, pivot = 0, 1.0
        tiny = _EPS * _EPS * self.norm + np.finfo(float).tiny
        for entry, side in zip(self.diagonal.tolist(), [0.0, *self.beside.tolist()]):
            pivot = entry - shift - side * side / pivot
            if abs(pivot) < tiny:
                pivot = -tiny
            count += pivot > 0
        return count

    def _solve(self, shift: float, right: np.ndarray) -> np.ndarray:
        """Solution of the shifted system; a shift that is exactly an eigenvalue moves by the noise."""
        try:
            return np.linalg.solve(self.matrix - shift * np.eye(len(right)), right)
        except np.linalg.LinAlgError:
            return np.linalg.solve(self.matrix - (shift + self.noise) * np.eye(len(right)), right)

    def _converge(self, start: float, found: list[np.ndarray], seed: int) -> tuple[float, np.ndarray, float]:
        """Rayleigh quotient iteration near ``start``, at right angles to the vectors found before."""
        basis = np.array(found).reshape(len(found), len(self.matrix))

        def unit(v: np.ndarray) -> np.ndarray:
            for _ in range(2):
                v = v - basis.T @ (basis @ v)
                v = v / np.linalg.norm(v)
            return v

        vector = unit(np.random.default_rng(seed).standard_normal(len(self.matrix)))
        best = (start, vector, np.inf)
        for step in range(12):
            # Two steps with a fixed shift turn the vector to the nearest eigenvalue.
            shift = start if step < 2 else best[0]
            vector = unit(self._solve(shift, best[1]))
            value = float(vector @ self.matrix @ vector)
            error = float(np.linalg.norm(self.matrix @ vector - value * vector))
            if step > 2 and error >= best[2] / 2:
                return min(best, (value, vector, error), key=lambda x: x[2])
            best = (value, vector, error)
        return best

    def leading(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``most`` eigenvalues above the noise, falling, and their unit eigenvectors as columns."""
        values: list[float] = []
        vectors: list[np.ndarray] = []
        for number in range(1, min(most, self.above(self.noise)) + 1):
            low, high = 0.0, self.norm * (1 + 8 * _EPS) + self.noise
            while True:
                middle = (low + high) / 2
                low, high = (middle, high) if self.above(middle) >= number else (low, middle)
                if high - low > self.noise and (self.above(low) - self.above(high) > 1 or high - low > 0.01 * high):
                    continue
                value, vector, error = self._converge((low + high) / 2, vectors, number)
                room = error + self.noise
                if self.above(value + room) < number <= self.above(value - room):
                    break
                if high - low <= self.noise:
                    raise ArithmeticError(f"eigenvalue {number} could not be certified")
            values.append(value)
            vectors.append(vector * np.sign(vector[np.argmax(np.abs(vector))]))
        order = np.argsort(-np.array(values), kind="stable")
        return np.array(values)[order], np.array(vectors).reshape(len(values), len(self.matrix))[order].T


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of whole numbers, exact."""
    largest = int(np.abs(rows).max(initial=0))
    if largest * largest * len(rows) < 2**53:
        return (rows.T.astype(float) @ rows.astype(float)).astype(np.int64)
    return rows.T.astype(object) @ rows.astype(object)


def summed(fit: DataFrame, part) -> np.ndarray:
    """Sum of the arrays that ``part`` makes of blocks of vectors, flattened."""
    exact = "cell int, total decimal(38,0)"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                block = part(np.stack(batch["x"])).ravel().astype(object)
                total = block if total is None else total + block
        if total is not None:
            yield pd.DataFrame({"cell": range(len(total)), "total": [Decimal(int(x)) for x in total]})

    rows = fit.mapInPandas(partial, exact).groupBy("cell").agg(F.sum("total").alias("total")).collect()
    return np.array([int(r.total) for r in sorted(rows)], object)


def whiten(vectors: DataFrame, components: int = 16, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Whitened coordinates of every vector, one row per vector and component.

    Rows take no part if their vector is null, empty, holds a null, non-finite or too large entry, or has
    another length than most vectors (of equally common lengths, the larger holds). Mean and covariance
    are those of the distinct vectors. Components with no variance are left out, so equal vectors alone
    give no rows. Columns: the id, component, n (distinct vectors), deviation (exact squared distance from
    the mean, times n squared; null beyond 64 bits), whitened, explained (the component's share of the
    variance) and identity_error (how far the covariance of the whitened vectors is from the identity).
    """
    rows = vectors.select(F.col(f"`{vec_id}`").alias("id"), whole_numbers(F.col(f"`{vector}`")).alias("x")).where("size(x) > 0")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    rows = rows.where(F.size("x") == size)
    fit = stored(rows.select("x").distinct())
    n = fit.count()
    sums = summed(fit, lambda x: x.sum(axis=0)) if n else np.zeros(0, object)
    near = (sums // max(n, 1)).astype(np.int64)
    # Sums of products around the whole-numbered mean, and what is left of the mean.
    products = summed(fit, lambda x: exact_products(x - near)).reshape(size, size) if n else np.zeros((0, 0), object)
    rest = sums - n * near.astype(object)
    covariance = ((n * products - np.outer(rest, rest)) / max(n * n, 1)).astype(float)
    values, axes = Spectrum(covariance).leading(components)
    k, turn = len(values), axes / np.sqrt(values)
    explained = values / covariance.trace() if k else values

    def deviations(x: np.ndarray) -> np.ndarray:
        """n * x - sums, exact."""
        largest = int(np.abs(x - near).max(initial=0)) + 1
        if largest * n < 2**62:
            return (x - near) * n - rest.astype(np.int64)
        return (x - near).astype(object) * n - rest

    def coordinates(x: np.ndarray) -> np.ndarray:
        return (deviations(x) / n).astype(float) @ turn

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k, k))
        for batch in batches:
            if len(batch):
                y = coordinates(np.stack(batch["x"]))
                total += y.T @ y
        yield pd.DataFrame({"cell": range(k * k), "total": total.ravel()})

    cells = fit.mapInPandas(spread, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect() if k else []
    around = np.array([r.total for r in sorted(cells)]).reshape(k, k) / max(n, 1)
    error = float(np.abs(around - np.eye(k)).max(initial=0))

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch) or not k:
                continue
            x = np.stack(batch["x"])
            away = deviations(x)
            if away.dtype != object and float(np.abs(away).max()) ** 2 * size < 2**62:
                squares = pd.array((away * away).sum(axis=1), "Int64")
            else:
                exact = (away.astype(object) ** 2).sum(axis=1)
                squares = pd.array([v if v < 2**63 else None for v in exact], "Int64")
            yield pd.DataFrame({
                "id": batch["id"].repeat(k),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": n,
                "deviation": squares.repeat(k),
                "whitened": coordinates(x).ravel(),
                "explained": np.tile(explained, len(x)),
                "identity_error": error,
            })

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.mapInPandas(project, schema).withColumnRenamed("id", vec_id)
