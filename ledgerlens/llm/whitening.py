"""Whiten embeddings along their leading principal components.

The covariance of the vectors is never formed.  Each pass over the data
multiplies it with a narrow block of directions, summing (x - mean) times
((x - mean) . q) over all vectors, and a Chebyshev recurrence over such passes
damps the directions of the unwanted, smaller eigenvalues.  The block is then
made orthonormal (QR) and turned to the best approximations of eigenvectors in
its span (Rayleigh-Ritz), until their residuals certify them.  The driver holds
one block; vectors stay in the tasks that read them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import materialize
from ledgerlens.sources.tables import load_table

COMPONENTS = 32
#: Directions carried along beyond those asked for; they widen the gap to the unwanted ones.
GUARD = 16
#: Entries become floor(SCALE * entry) + SHIFT, so that all sums of them are exact.
SCALE, SHIFT = 64, 1_000_000
#: Passes that estimate the lower end of the spectrum, and the most passes of one Chebyshev filter.
PROBES, DEGREE = 6, 24
#: A filter ends before the largest eigenvalue grows by exp(RISE) over the damped ones, which rounding would then swallow.
RISE = 25
#: Residual of a certified eigenvector, relative to the largest eigenvalue.
TOLERANCE = 2e-14
#: Components with a smaller share of the largest eigenvalue have no spread to scale.
FLAT = 1e-12


@dataclass
class Whitening:
    """Integer sums per dimension over ``n`` vectors, unit eigenvectors as columns, and their eigenvalues."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    trace: float


def usable_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, vector) without null vectors and those with null or non-finite entries.

    Vectors of another length than the most frequent one (of equally frequent
    ones, the longest) cannot be compared with the rest and are left out too.
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.where(finite & (F.size(column) > 0)).select("vec_id", F.col(column).alias("vector"))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == (sizes["size"] if sizes else 0))


def _whole(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's vectors as rows of whole numbers."""
    flat = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(SCALE * flat).astype(np.int64).reshape(len(batch), -1) + SHIFT


def _summed(vectors: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray], width: int, kind: str = "double") -> np.ndarray:
    """Sum of ``of_batch`` (a matrix with ``width`` columns for each batch of whole-number vectors) over all vectors.

    Every task adds up its own batches and sends one matrix, row by row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = of_batch(_whole(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"row": pa.array(range(len(total)), pa.int32())} | {f"c{k}": pa.array(c) for k, c in enumerate(total.T)})

    cells = vectors.select("vector").mapInArrow(run, ", ".join(["row int", *(f"c{k} {kind}" for k in range(width))]))
    rows = cells.groupBy("row").agg(*(F.sum(f"c{k}") for k in range(width))).orderBy("row").collect()
    return np.array([r[1:] for r in rows])


def _ritz(block: np.ndarray, image: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eigenvalue estimates (falling), their vectors and the vectors' images, from an orthonormal block and its image."""
    values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
    return values[::-1], block @ turn[:, ::-1], image @ turn[:, ::-1]


def _lowest(times: Callable[[np.ndarray], np.ndarray], size: int, steps: int) -> float:
    """A lower bound of the smallest eigenvalue, from a short Lanczos run."""
    basis = [np.full((size, 1), size**-0.5)]
    diagonal, beside = [], []
    for _ in range(min(steps, size)):
        image = times(basis[-1])
        diagonal.append((basis[-1].T @ image).item())
        known = np.hstack(basis)
        image -= known @ (known.T @ image)
        image -= known @ (known.T @ image)
        beside.append(float(np.linalg.norm(image)))
        if beside[-1] <= TOLERANCE * abs(diagonal[0]):
            return 0.0  # the run is stuck in part of the space, so the rest of the spectrum is unknown
        basis.append(image / beside[-1])
    inner = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    return max(0.0, float(np.linalg.eigvalsh(inner)[0]) - beside[-1])


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], size: int, count: int, guard: int = GUARD) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues (falling) of a symmetric matrix without negative ones, and unit eigenvectors as columns.

    ``times`` multiplies the matrix with a block.  Where a filter gains little,
    because eigenvalues beside the block nearly equal wanted ones, the block
    grows; a block of full width is exact.
    """
    count, width = min(count, size), min(size, count + guard)
    random = np.random.default_rng(0)
    block = np.linalg.qr(random.standard_normal((size, width)))[0]
    values, block, image = _ritz(block, times(block))
    low, before = (_lowest(times, size, PROBES) if width < size else 0.0), np.inf
    passes = 0
    while True:
        left = np.linalg.norm(image - block * values, axis=0)[:count].max()
        if width == size or left <= TOLERANCE * values[0]:
            return values[:count], block[:, :count]
        if left > before / 2**passes:
            width = min(size, width + width // 2)
        before = left
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-3 * values[0])
        top, last = np.arccosh(np.maximum(1 + 1e-6, (values[[0, count - 1]] - middle) / half))
        needed = 1 + np.log(left / (TOLERANCE * values[0])) / last
        older, block = block, (image - middle * block) / half
        passes = int(np.clip(min(needed, RISE / top), 2, DEGREE))
        for _ in range(passes - 1):
            older, block = block, 2 / half * (times(block) - middle * block) - older
            scale = np.linalg.norm(block, axis=0)  # a column times a number is still filtered alike
            older, block = older / scale, block / scale
        wider = np.hstack([block, random.standard_normal((size, width - block.shape[1]))])
        block = np.linalg.qr(wider)[0]
        values, block, image = _ritz(block, times(block))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all (vec_id, vector) rows; None without any.  Directions without spread are left out."""
    first = vectors.select("vector").first()
    if first is None:
        return None
    size = len(first[0])
    totals = _summed(vectors, lambda x: np.vstack([x.sum(axis=0), np.full(size, len(x))]), size, "long")
    sums, n = totals[0].astype(np.int64), int(totals[1][0])

    def times(block: np.ndarray) -> np.ndarray:
        return _summed(vectors, lambda x: (c := (n * x - sums) / n).T @ (c @ block), block.shape[1]) / n

    trace = float(_summed(vectors, lambda x: (((n * x - sums) / n) ** 2).sum(keepdims=True), 1).item()) / n
    if not trace:
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    values, directions = leading_eigenvectors(times, size, components)
    spread = values > FLAT * values[0]
    return Whitening(n, sums, directions[:, spread], values[spread], trace)


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """One row per vector and component, numbered from 1.

    whitened is the centred vector along the component in units of its
    standard deviation, explained the component's share of all variance, and
    deviation the exact squared distance from the mean times n squared (null
    where that exceeds 64 bits).  identity_error, the same in all rows, is the
    largest entry by which the covariance of all whitened values differs from
    the identity.
    """
    n, sums, count = fit.n, fit.sums, len(fit.values)
    onto = fit.vectors / np.sqrt(fit.values)
    explained = fit.values / fit.trace if count else fit.values
    covariance = _summed(vectors, lambda x: (w := ((n * x - sums) / n) @ onto).T @ w, count) / n if count else np.zeros((0, 0))
    error = float(np.abs(covariance - np.eye(count)).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * _whole(batch) - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((apart**2).sum(axis=1), mask=~fits)
            rows = pa.array(np.repeat(np.arange(len(batch)), count))
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(rows),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                "n": pa.array(np.full(len(rows), n)),
                "deviation": deviation.take(rows),
                "whitened": pa.array((apart / n @ onto).ravel()),
                "explained": pa.array(np.tile(explained, len(batch))),
                "identity_error": pa.array(np.full(len(rows), error)),
            })

    vectors = vectors.withColumn("vec_id", F.col("vec_id").cast("long"))
    return vectors.mapInArrow(run, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Fit on all usable vectors and whiten them; see :func:`usable_vectors` and :func:`whiten`.

    Repeated rows count and are returned again, and a null vec_id is kept.
    Other columns are ignored.  An empty table, a single vector and vectors
    that are all equal give no rows, as nothing varies.
    """
    vectors = materialize(usable_vectors(embeddings), "vectors")
    fit = fit_whitening(vectors, components) or Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    return whiten(vectors, fit)


def whitened_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along their 32 leading components."""
    return whitened_embeddings(load_table(spark, root, "embeddings"))
