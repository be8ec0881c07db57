"""Whitening embeddings: projections on leading components, scaled to unit variance.

The components are the leading eigenvectors of the covariance, found by subspace
iteration with a Chebyshev filter. A small block of directions is multiplied by
the covariance in passes over all vectors, never forming the covariance itself.
Between passes the Chebyshev recurrence damps every direction whose variance lies
below that of the block and blows up the others. The block is then made
orthonormal, the covariance within it is solved exactly, and the components are
accepted once their residuals certify them.

Vectors become whole numbers first, so that the number of rows and the sums, and
with them each centred entry ``(n x - S) / n``, are exact before anything is
multiplied. Centred rows are stored once, packed in blocks, for all passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.session import cut_lineage

COMPONENTS = 8
#: Further directions in the block; they speed up the slowest component.
EXTRA_DIRECTIONS = 8
FILTER_DEGREE = 8
#: Largest residual of a component, as a share of the distance to the next variance.
TOLERANCE = 1e-11
MAX_ROUNDS = 200
SCALE, SHIFT = 1024, 100_000
_BLOCK_VALUES = 1_000_000
_SEED = 13


def whiten(vectors: DataFrame, components: int = COMPONENTS, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``vectors`` has vec_id and embedding; rows whose vector is null or empty, or
    holds null or non-finite entries, are left out. An entry c counts as
    ``floor(1024 c) + 100000``. ``whitened`` is the centred vector's projection
    on the component over the component's standard deviation, ``explained`` the
    component's share of all variance. ``n`` and ``deviation`` (squared distance
    to the mean, times n squared) are exact; a deviation beyond a long is null.
    ``identity_error`` tells how far the covariance of the result is from the
    identity.

    Directions without variance have no component, so fewer than ``components``
    may come back, and none for equal vectors or a single one. Vectors of
    different lengths raise a ValueError. Rows that repeat an id repeat.
    """
    whole = cut_lineage(vectors.select("vec_id", _whole_numbers(F.col("embedding")).alias("x"))
                        .where("x is not null"), "whole-vectors")
    n, sums = _count_and_sums(whole)
    blocks = cut_lineage(whole.select("x").mapInArrow(_centred_blocks(n, sums), "rows binary"), "centred-vectors")
    variances, directions, total = leading_components(blocks, len(sums), n, components, tolerance)
    scaled = directions / np.sqrt(variances)
    error = 0.0
    if len(variances):
        spread = _multiply(blocks, scaled, len(variances), _inner_products) / n
        error = float(np.abs(spread - np.eye(len(variances))).max())
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    return whole.mapInArrow(_project(n, sums, scaled, variances / (total or 1.0), error), schema)


def leading_components(blocks: DataFrame, size: int, n: int, wanted: int,
                       tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray, float]:
    """Variances (falling), unit directions as columns, and the total variance.

    ``blocks`` holds the centred rows. Stops once each direction's residual is
    at most ``tolerance`` of the gap to its nearest other variance, or no more
    than rounding errors where variances are tied. Raises a RuntimeError if that
    takes more than ``MAX_ROUNDS``.
    """
    nothing = np.zeros(0), np.zeros((size, 0)), 0.0
    if not n or not size:
        return nothing
    covariance = lambda block: _multiply(blocks, block, size, _covariance_products) / n
    total = float(_multiply(blocks, np.zeros((size, 0)), 1, _squares)[0, 0]) / n
    if total == 0:
        return nothing
    width = min(size, wanted + EXTRA_DIRECTIONS)
    block = np.linalg.qr(np.random.default_rng(_SEED).standard_normal((size, width)))[0]
    rounding = 64 * np.finfo(float).eps * total
    for _ in range(MAX_ROUNDS):
        image = covariance(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        kept = min(wanted, int((values > rounding).sum()))
        residuals = np.linalg.norm(image[:, :kept] - block[:, :kept] * values[:kept], axis=0)
        gaps = np.concatenate([[np.inf], -np.diff(values), [np.inf]])
        nearest = np.minimum(gaps[:-1], gaps[1:])[:kept]
        # A block that spans all dimensions holds the exact solution at once.
        if width == size or (residuals <= np.maximum(tolerance * nearest, rounding)).all():
            chosen = block[:, :kept]
            largest = np.abs(chosen).argmax(axis=0)
            return values[:kept], chosen * np.sign(chosen[largest, np.arange(kept)]), total
        block = np.linalg.qr(_filtered(covariance, block, image, values))[0]
    raise RuntimeError(f"no components within {tolerance} after {MAX_ROUNDS} rounds")


def _filtered(covariance, block: np.ndarray, image: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The Chebyshev polynomial of the covariance, small on [0, least variance of the block], times the block."""
    half = max(values[-1], np.finfo(float).eps * values[0]) / 2
    step = lambda now, its_image: its_image / half - now
    # Scaled by the growth at the largest variance, so that powers stay within range.
    growth = values[0] / half - 1
    before, now, scale = block, step(block, image) / growth, 1 / growth
    for _ in range(FILTER_DEGREE - 1):
        next_scale = 1 / (2 * growth - scale)
        before, now = now, 2 * next_scale * step(now, covariance(now)) - scale * next_scale * before
        scale = next_scale
    return now


def _whole_numbers(vector: Column) -> Column:
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT))


def _count_and_sums(whole: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sum of each dimension."""
    lengths = [r[0] for r in whole.select(F.size("x")).distinct().limit(2).collect()]
    if len(lengths) > 1:
        raise ValueError(f"vectors have different lengths, {lengths[0]} and {lengths[1]} among them")
    size = lengths[0] if lengths else 0
    sums = whole.agg(F.count(F.lit(1)), *[F.sum(F.get("x", F.lit(i))) for i in range(size)]).first()
    return sums[0], np.array(sums[1:], np.int64)


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), size)


def _centred(vectors: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * _matrix(vectors, len(sums)) - sums) / n


def _centred_blocks(n: int, sums: np.ndarray):
    rows = max(_BLOCK_VALUES // max(len(sums), 1), 1)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch) if len(sums) else 0, rows):
                packed = _centred(batch.column(0).slice(start, rows), n, sums).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], names=["rows"])
    return blocks


def _covariance_products(rows: np.ndarray, block: np.ndarray) -> np.ndarray:
    return rows.T @ (rows @ block)


def _inner_products(rows: np.ndarray, block: np.ndarray) -> np.ndarray:
    projected = rows @ block
    return projected.T @ projected


def _squares(rows: np.ndarray, block: np.ndarray) -> np.ndarray:
    return np.array([[np.vdot(rows, rows)]])


def _multiply(blocks: DataFrame, block: np.ndarray, height: int, product) -> np.ndarray:
    """Sum of ``product(rows, block)`` over all stored blocks of rows, in one pass.

    Each task returns one matrix, row by row. Spark adds them up, so that what
    reaches the driver has the size of a single one.
    """
    size = len(block)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for packed in batch.column(0):
                part = product(np.frombuffer(packed.as_buffer()).reshape(-1, size), block)
                total = part if total is None else total + part
        if total is not None:
            places = np.arange(total.size, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel())], names=["place", "value"])

    summed = blocks.mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = summed.toPandas().sort_values("place")
    return found["value"].to_numpy().reshape(height, -1)


def _project(n: int, sums: np.ndarray, scaled: np.ndarray, explained: np.ndarray, error: float):
    count = scaled.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not count or not len(batch):
                continue
            repeat = np.repeat(np.arange(len(batch)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(repeat)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                 pa.array(np.full(len(repeat), n)), _deviations(n * _matrix(batch.column(1), len(sums)) - sums).take(pa.array(repeat)),
                 pa.array((_centred(batch.column(1), n, sums) @ scaled).ravel()),
                 pa.array(np.tile(explained, len(batch))), pa.array(np.full(len(repeat), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return project


def _deviations(differences: np.ndarray) -> pa.Array:
    """Exact sums of squares; null where they exceed a long."""
    # Overflow wraps around, and only then is the sum far from the approximate one.
    exact = (differences * differences).sum(axis=1)
    near = (differences.astype(float) ** 2).sum(axis=1)
    return pa.array(exact, mask=np.abs(exact - near) > 1e-6 * near)
