"""Multinomial logistic regression in few passes over the rows, by Newton's method.

L-BFGS makes a pass for each of a hundred small steps.  A Newton step also uses the curvature, a matrix of some tens of rows that the same
pass can sum up, so that about ten passes over all rows reach the optimum.  The first reads and packs them, as reading costs far more than
the sums; the packed rows lie with the executors, on disk where memory is short, and each task returns one set of sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows handled at once, so that the working arrays stay in the processor's cache.
BLOCK = 2048
#: Stop after a step that promises less than this in mean loss; what is left after it is far smaller.
LEAST_GAIN = 1e-8
#: How far, in margin, a slot without rows stays below the commonest one.
ABSENT = 30.0


class Totals(NamedTuple):
    """What one pass tells of the rows to fit: the ``classes`` in order, their ``counts``, and each reading's ``mean`` and sample ``deviation``."""

    classes: np.ndarray
    counts: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray


def class_totals(rows: DataFrame, readings: Sequence[Column], label: str) -> Totals:
    """Distances from one row are summed, so that a constant reading has a deviation of exactly 0."""
    origin = np.array(rows.select(*[r.cast("double") for r in readings]).first(), float)
    apart = [r.cast("double") - F.lit(o) for r, o in zip(readings, origin.tolist())]
    found = rows.groupBy(label).agg(F.count(F.lit(1)), *[F.sum(a) for a in apart], *[F.sum(a * a) for a in apart]).orderBy(label).collect()
    counts = np.array([r[1] for r in found], float)
    n = counts.sum()
    first, second = np.array([r[2:] for r in found], float).sum(axis=0).reshape(2, -1)
    return Totals(np.array([r[0] for r in found]), counts, origin + first / n, np.sqrt(np.maximum(second - first ** 2 / n, 0.0) / max(n - 1, 1)))


def loss_sums(x: np.ndarray, slot: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Loss, gradient and curvature summed over rows, in one array; ``weights`` has a row per class, ``x`` a last column of ones."""
    k, p = weights.shape
    total, curvature = np.zeros(1 + k * p), np.zeros((k * p, k * p))
    for i in range(0, len(x), BLOCK):
        part, own = x[i:i + BLOCK], slot[i:i + BLOCK]
        every = np.arange(len(part))
        margin = part @ weights.T
        margin -= margin.max(axis=1, keepdims=True)
        chance = np.exp(margin)
        norm = chance.sum(axis=1, keepdims=True)
        total[0] += np.log(norm).sum() - margin[every, own].sum()
        chance /= norm
        # Single precision is enough for the curvature, which only shapes the step.
        short = part.astype(np.float32)
        spread = (chance.astype(np.float32)[:, :, None] * short[:, None, :]).reshape(len(part), k * p)
        curvature -= spread.T @ spread
        own_class = (spread.T @ short).reshape(k, p, p)
        for c in range(k):
            curvature[c * p:(c + 1) * p, c * p:(c + 1) * p] += own_class[c]
        chance[every, own] -= 1
        total[1:] += (chance.T @ part).ravel()
    return np.concatenate([total, curvature.ravel()])


def _packed(rows: DataFrame, classes: np.ndarray, centre: np.ndarray) -> RDD:
    """Blocks of rows as bytes: the readings' distances from ``centre``, of which seven digits are plenty, and positions in ``classes``."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1) - centre
                slot = np.searchsorted(classes, batch.column(1).to_numpy())
                block = x.astype(np.float32).tobytes(), slot.astype(np.int16).tobytes()
                yield pa.record_batch([pa.array([part], pa.binary()) for part in block], names=["x", "slot"])

    return rows.mapInArrow(pack, "x binary, slot binary").rdd.map(lambda r: (bytes(r[0]), bytes(r[1])))


def _summed(packed: RDD, weights: np.ndarray) -> np.ndarray:
    def sums(blocks: Iterable[tuple[bytes, bytes]]) -> Iterator[np.ndarray]:
        total = None
        for readings, slots in blocks:
            slot = np.frombuffer(slots, np.int16)
            x = np.frombuffer(readings, np.float32).reshape(len(slot), -1).astype(float)
            found = loss_sums(np.column_stack([x, np.ones(len(x))]), slot, weights)
            total = found if total is None else total + found
        if total is not None:
            yield total

    return packed.mapPartitions(sums).treeReduce(add)


def fit_softmax(rows: DataFrame, totals: Totals, penalty: float = 0.0, max_iter: int = 100,
                start: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and intercepts, a row per slot ``0..max(label)``, that fit ``rows(x array<double>, label)`` with these ``totals`` best.

    The mean cross-entropy plus ``penalty / 2`` times the sum of squared coefficients is least.  ``start`` has those of a similar fit,
    which saves passes.  A slot without rows follows the commonest one at a distance, so it is never predicted.
    """
    classes, counts, centre, _ = totals
    n, k, n_features = counts.sum(), len(counts), len(centre)
    p = n_features + 1
    weights = np.column_stack([np.zeros((k, n_features)), np.log(counts / n)])
    if start is not None and len(start[1]) > classes[-1]:
        known = np.column_stack([start[0][classes], start[1][classes] + start[0][classes] @ centre])
        known[:, -1] -= known[:, -1].max()
        near = known[:, -1] > weights[:, -1] - ABSENT / 2  # others had no rows in that fit
        weights[near] = known[near]
    penalised = penalty * np.tile(np.append(np.ones(n_features), 0.0), k)
    # Adding the same to all classes changes nothing; such moves are held at zero.
    same = np.kron(np.ones((k, k)), np.eye(p)) / k
    weights -= weights.mean(axis=0)
    best, step = np.inf, np.zeros((k, p))
    packed = _packed(rows, classes, centre).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(max_iter):
            sums = _summed(packed, weights) / n
            loss = sums[0] + (penalised * weights.ravel() ** 2).sum() / 2
            if not loss <= best + 1e-12:
                step = step / 2
                weights = weights - step
                continue
            best = loss
            gradient = sums[1:1 + k * p] + penalised * weights.ravel()
            curvature = sums[1 + k * p:].reshape(k * p, k * p) + np.diag(penalised)
            scale = 1 / np.sqrt(np.maximum(np.diag(curvature), 1e-300))
            scale[np.diag(curvature) <= 1e-15] = 0.0  # a constant feature
            shaped = curvature * scale[:, None] * scale + same
            step = -(scale * np.linalg.lstsq(shaped, scale * gradient, rcond=1e-9)[0]).reshape(k, p)
            step -= step.mean(axis=0)
            weights = weights + step
            if -(gradient @ step.ravel()) / 2 < LEAST_GAIN:
                break
    finally:
        packed.unpersist()
    common = weights[np.argmax(counts)] - np.append(np.zeros(n_features), ABSENT)
    full = np.tile(common, (int(classes[-1]) + 1, 1))
    full[classes] = weights
    full -= full.mean(axis=0)
    return full[:, :-1], full[:, -1] - full[:, :-1] @ centre
