"""Whitening embeddings by shifted Cholesky QR over rows that stay on the cluster.

Centred rows A are factored into orthonormal columns and a triangle R by passes over the
table: each pass sums the Gram matrix of ``A R^-1``, factors it and multiplies the factor onto
R.  A small shift lets the first factorisation succeed however badly conditioned A is; the
passes after it take the shift out again.  R has the singular values and right vectors of A,
and its size depends on the number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSES = 3
# Components whose deviation is below this part of the largest one count as constant.
LEAST_PART = 1e-10
UNIT = np.finfo(float).eps / 2


@dataclass(frozen=True)
class Whitening:
    """What a table of vectors was found to be like; ``components`` has one unit row for each
    direction, by falling ``variances``, of which all dimensions together have ``total``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` isn't null or empty and has only finite numbers."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows; they must have the same length."""
    lengths = np.unique(column.value_lengths())
    if len(lengths) > 1:
        raise ValueError(f"vectors differ in length: {lengths.tolist()}")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(column: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean; of whole numbers, the difference is exact before it is divided."""
    rows = _matrix(column)
    if rows.dtype.kind == "i" and n * float(np.abs(rows).max(initial=0)) < 2**62:
        return (n * rows.astype(np.int64) - sums) / n
    return rows - sums / n


def _summed(vectors: DataFrame, values: Callable[[pa.Array], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of ``values`` over all vectors; None without any.

    Each task adds up its own rows, and Spark adds up the tasks entry by entry, so the driver
    gets a single array.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = values(batch.column("embedding")).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array([total.tolist()], pa.list_(pa.int64() if kind == "long" else pa.float64()))], names=["part"])

    parts = vectors.select("embedding").mapInArrow(partial, f"part array<{kind}>")
    entries = parts.select(F.posexplode("part").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x"))
    found = entries.agg(F.array_sort(F.collect_list(F.struct("at", "x"))).alias("all")).select("all.x").first()[0]
    return np.array(found) if found else None


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor of ``gram``, shifted by more if it isn't positive."""
    size = np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, UNIT * size)


def fit_whitening(vectors: DataFrame, most: int = 8) -> Whitening | None:
    """The mean and the ``most`` strongest principal components of all usable vectors.

    Repeated rows count each time.  Directions in which the vectors don't vary have no
    component, so there may be fewer, or none for a single vector; without usable vectors the
    result is None.  Of equal variances any directions may come out.  Every component points
    to where its largest entry is positive.
    """
    vectors = usable_vectors(vectors)
    whole = isinstance(vectors.schema["embedding"].dataType.elementType, T.IntegralType)
    kind = "long" if whole else "double"
    counted = lambda column: np.append(_matrix(column).sum(axis=0, dtype=np.int64 if whole else float), len(column))
    found = _summed(vectors, counted, kind)
    if found is None:
        return None
    sums, n = found[:-1], int(found[-1])

    d = len(sums)
    r = np.eye(d)
    for turn in range(PASSES):

        def gram(column: pa.Array, r: np.ndarray = r) -> np.ndarray:
            q = np.linalg.solve(r.T, _centred(column, n, sums).T)
            return q @ q.T

        product = _summed(vectors, gram, "double").reshape(d, d)
        if not product.any():
            return Whitening(n, sums, np.zeros((0, d)), np.zeros(0), 0.0)
        shift = 11 * (n * d + d * (d + 1)) * UNIT * np.linalg.norm(product, 2) if turn == 0 else 0.0
        r = _factor(product, shift) @ r

    _, deviations, directions = np.linalg.svd(r)
    kept = min(most, int((deviations > LEAST_PART * deviations[0]).sum()))
    directions = directions[:kept]
    signs = np.sign(directions[np.arange(kept), np.abs(directions).argmax(axis=1)])
    return Whitening(n, sums, directions * signs[:, None], deviations[:kept] ** 2 / n, float((deviations**2).sum() / n))


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """vec_id, embedding and ``whitened`` of every usable row: its parts along the components
    of ``fit``, which have mean 0, variance 1 and no correlation over the fitted rows.  Other
    columns are ignored; null and repeated ids stay as they are."""
    projection = (fit.components / np.sqrt(fit.variances)[:, None]).T
    n, sums = fit.n, fit.sums

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = _centred(batch.column("embedding"), n, sums) @ projection
                ends = np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1]
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(parts.ravel()))
                yield pa.record_batch([batch.column("vec_id"), batch.column("embedding"), column], names=["vec_id", "embedding", "whitened"])

    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "embedding")}
    rows = usable_vectors(vectors).select("vec_id", "embedding")
    return rows.mapInArrow(projected, f"vec_id {kinds['vec_id']}, embedding {kinds['embedding']}, whitened array<double>")


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, by its worst entry."""
    k = len(fit.variances)
    if not k:
        return 0.0
    projection = (fit.components / np.sqrt(fit.variances)[:, None]).T

    def gram(column: pa.Array) -> np.ndarray:
        parts = _centred(column, fit.n, fit.sums) @ projection
        return parts.T @ parts

    return float(np.abs(_summed(usable_vectors(vectors), gram, "double").reshape(k, k) / fit.n - np.eye(k)).max())
