"""Whiten embeddings: turn them to their main directions and give each unit variance.

The leading eigenvectors of the covariance are found by a block Jacobi-Davidson method. The
covariance itself is never built: Spark multiplies it with a few columns at a time, as
centred products summed over all rows, and only sums of that shape (dimensions x columns)
reach the driver. Around these products:

- Rayleigh-Ritz picks the best approximations within the subspace searched so far;
- a few MINRES steps solve the projected correction equation, which says where to search next;
- a vector whose residual has reached double precision is locked, and the search goes on
  beside it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root

COMPONENTS = 32
SPARE = 8  # columns searched beside the wanted ones, which speeds up the last of these
INNER_STEPS = 4
MOST_STEPS = 200
PRECISION = 1e-13  # residual, as a share of the largest eigenvalue
Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """``components`` (dimensions x k) are unit eigenvectors by falling eigenvalue ``variances``.

    The mean is ``origin`` + ``mean``, kept apart so that centring loses no digits. ``total`` is
    the variance over all dimensions, and ``identity_error`` the largest entry by which the
    covariance of the ``n`` whitened vectors differs from the identity.
    """
    n: int
    origin: np.ndarray
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.origin - self.mean) @ (self.components / np.sqrt(self.variances))


def usable_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """``rows`` whose vector is not null, holds finite numbers alone, and has the usual length.

    The usual length is that of most such vectors, the shorter one of two as common.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    whole = rows.where(F.col(vector_col).isNotNull()).where(finite)
    sizes = whole.groupBy(F.size(vector_col).alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), "size").first()
    return whole.where(F.size(vector_col) == (usual["size"] if usual else 0))


def fit_whitening(rows: DataFrame, vector_col: str = "embedding", count: int = COMPONENTS) -> Whitening | None:
    """Fit on all ``rows``, which :func:`usable_vectors` has passed; None if there are none.

    At most ``count`` components are returned. Directions in which the vectors do not differ
    cannot be scaled to unit variance and are left out, so equal vectors have no component.
    Repeated rows count each time. The vectors are packed into blocks in the checkpoint
    folder; every pass reads them there, and a lost executor costs its tasks of one pass.
    """
    first = rows.select(vector_col).first()
    if first is None or not first[0]:
        return None
    checkpoint_root(rows.sparkSession)
    origin = np.array(first[0], np.float64)
    size = len(origin)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"block": [(_matrix(batch.iloc[:, 0]) - origin).tobytes()]})

    blocks = rows.select(F.col(vector_col).cast("array<double>")).mapInPandas(pack, "block binary").checkpoint()
    read = lambda data: np.frombuffer(data).reshape(-1, size)
    sums = _summed(blocks, lambda b: np.append(read(b).sum(axis=0), len(read(b))))
    n, mean = int(sums[-1]), sums[:-1] / sums[-1]
    total = float(_summed(blocks, lambda b: np.atleast_1d(((read(b) - mean) ** 2).sum()))[0]) / n

    def product(columns: np.ndarray) -> np.ndarray:
        def centred(block: bytes) -> np.ndarray:
            rows = read(block) - mean
            return (rows.T @ (rows @ columns)).ravel()
        return _summed(blocks, centred).reshape(columns.shape) / n

    values, components = leading_eigenpairs(product, size, count) if total > 0 else (np.zeros(0), np.zeros((size, 0)))
    varies = values > 1e-12 * total
    fitted = Whitening(n, origin, mean, components[:, varies], values[varies], total, 0.0)

    def moments(block: bytes) -> np.ndarray:
        white = fitted.apply(read(block) + origin)
        return np.append(white.T @ white, white.sum(axis=0))
    k = int(varies.sum())
    if k:
        found = _summed(blocks, moments) / n
        covariance = found[:k * k].reshape(k, k) - np.outer(found[k * k:], found[k * k:])
        fitted.identity_error = float(np.abs(covariance - np.eye(k)).max())
    return fitted


def whitened(vectors: Column, model: Whitening) -> Column:
    """Each vector's whitened components, the leading one first, as array<double>."""
    @F.pandas_udf("array<double>")
    def turn(batch: pd.Series) -> pd.Series:
        return pd.Series(list(model.apply(_matrix(batch))), dtype=object)
    return turn(vectors.cast("array<double>"))


def leading_eigenpairs(product: Product, size: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies a symmetric positive matrix of ``size`` rows with columns.
    """
    count = min(count, size)
    locked = np.zeros((size, 0))
    basis = _orthonormal(np.random.default_rng(seed).standard_normal((size, min(size, count + SPARE))), locked)
    images, scale = product(basis), 0.0
    for _ in range(MOST_STEPS):
        values, turn = np.linalg.eigh(_symmetric(basis.T @ images))
        values, turn = values[::-1], turn[:, ::-1]
        basis, images, scale = basis @ turn, images @ turn, max(scale, float(values[0]))
        residuals = images - basis * values
        residuals -= locked @ (locked.T @ residuals)
        # Where the search has reached all dimensions, what is left is rounding alone.
        exact = locked.shape[1] + basis.shape[1] == size
        good = exact | (np.linalg.norm(residuals, axis=0) <= PRECISION * scale)
        left = count - locked.shape[1]
        fixed = left if good[:left].all() else int(np.argmin(good[:left]))
        locked = np.hstack([locked, basis[:, :fixed]])
        if locked.shape[1] == count:
            break
        basis, images = basis[:, fixed:], images[:, fixed:]
        left -= fixed
        sought, at, wrong = basis[:, :left], values[fixed:fixed + left], residuals[:, fixed:fixed + left]
        known = np.hstack([locked, sought])
        beside = lambda x: x - known @ (known.T @ x)
        step = _minres(lambda x: beside(product(x) - x * at), -beside(wrong), INNER_STEPS)
        if basis.shape[1] > 3 * (count + SPARE):  # start again from the best part of a wide subspace
            basis, images = basis[:, :count + SPARE], images[:, :count + SPARE]
        more = _orthonormal(np.hstack([step, wrong]), np.hstack([locked, basis]))[:, :max(left, SPARE)]
        basis, images = np.hstack([basis, more]), np.hstack([images, product(more)])
    else:
        raise ArithmeticError(f"{count - locked.shape[1]} eigenvectors are not exact after {MOST_STEPS} steps")
    values, turn = np.linalg.eigh(_symmetric(locked.T @ product(locked)))
    return values[::-1], locked @ turn[:, ::-1]


def _minres(apply: Product, target: np.ndarray, steps: int) -> np.ndarray:
    """Columns x that bring ``apply(x)`` near ``target``, each by a MINRES recurrence of its own."""
    x, w, w_old, v_old = (np.zeros_like(target) for _ in range(4))
    beta = np.linalg.norm(target, axis=0)
    v, eta = _divided(target, beta), beta.copy()
    c, c_old, s, s_old = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        p = apply(v)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * v_old
        after = np.linalg.norm(p, axis=0)
        delta = c * alpha - c_old * s * beta
        rho = np.hypot(delta, after)
        w, w_old = _divided(v - s_old * beta * w_old - (s * alpha + c_old * c * beta) * w, rho), w
        c, c_old, s, s_old = _divided(delta, rho), c, _divided(after, rho), s
        x, eta = x + c * eta * w, -s * eta
        v, v_old, beta = _divided(p, after), v, after
    return x


def _divided(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a / b, and 0 where b is 0."""
    return np.divide(a, b, out=np.zeros_like(a), where=np.broadcast_to(b > 0, a.shape))


def _orthonormal(columns: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """Unit columns that span what ``columns`` add to the orthonormal ``beside``."""
    kept = beside
    for column in columns.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - kept @ (kept.T @ column)
        left = np.linalg.norm(column)
        if kept.shape[1] < len(column) and left > 1e-8 * size:
            column = column / left
            column = column - kept @ (kept.T @ column)
            kept = np.hstack([kept, (column / np.linalg.norm(column))[:, None]])
    return kept[:, beside.shape[1]:]


def _symmetric(a: np.ndarray) -> np.ndarray:
    return (a + a.T) / 2


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 0))


def _summed(blocks: DataFrame, measure: Callable[[bytes], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over all blocks; partitions add up their own first."""
    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for block in batch["block"]:
                total = measure(block) if total is None else total + measure(block)
        if total is not None:
            yield pd.DataFrame({"at": np.arange(len(total)), "value": total})

    rows = blocks.mapInPandas(part, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    found = np.zeros(len(rows))
    for row in rows:
        found[row["at"]] = row["value"]
    return found
