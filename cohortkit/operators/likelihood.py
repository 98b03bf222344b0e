"""Maximum likelihood fits of models with a few parameters to any number of customers."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distance of the points from which slopes and curvatures are measured.
STEP = 1e-2
#: A fit ends when the next step promises less than this, as a mean over the customers.
GAIN = 1e-9
#: Logarithms of parameters stay within this range; beyond, models hardly change.
LIMIT = 18.0

#: Parts of Newton's step, and lengths of moves along each axis of the surface, of which the best is taken.
PARTS = np.array([2, 1, 0.5, 0.25, 0.1, 0.01])
STRIDES = (3, 1, -1, -3)

#: Log-likelihood of each row of a batch, given the logarithms of the parameters.
RowLikelihood = Callable[[np.ndarray, dict[str, np.ndarray]], np.ndarray]


def lgamma(values: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function; quick where values repeat."""
    distinct, at = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(x) for x in distinct.tolist()])[at]


def log_rising(base: float, by: np.ndarray) -> np.ndarray:
    """lgamma(base + by) - lgamma(base), exact for a large base too, where the two hardly differ."""
    if base < 1e4:
        return lgamma(base + by) - math.lgamma(base)
    total = base + by
    return (base - 0.5) * np.log1p(by / base) + by * np.log(total) - by + (1 / total - 1 / base) / 12


def mean_likelihoods(rows: DataFrame, model: RowLikelihood, points: np.ndarray) -> np.ndarray:
    """The mean log-likelihood of ``rows`` at each of the points; ``times`` tells how many customers a row stands for."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, times = np.zeros(len(points)), 0
        for batch in batches:
            columns = {name: batch.column(name).to_numpy() for name in batch.schema.names}
            times += int(columns["times"].sum())
            sums += [model(point, columns) @ columns["times"] for point in points]
        columns = [pa.array(np.arange(len(points))), pa.array(sums), pa.array(np.full(len(points), times))]
        yield pa.RecordBatch.from_arrays(columns, ["point", "total", "times"])

    found = rows.mapInArrow(add, "point long, total double, times long").groupBy("point")
    means = np.zeros(len(points))
    for row in found.agg((F.sum("total") / F.sum("times")).alias("mean")).collect():  # one row per point
        means[row.point] = row["mean"]
    return np.where(np.isfinite(means), means, -np.inf)


def maximize(evaluate: Callable[[np.ndarray], np.ndarray], starts: Sequence[Sequence[float]]) -> tuple[np.ndarray, float]:
    """The highest point that Newton steps reach from the best of the ``starts``, and its height.

    ``evaluate`` takes many points at once, so a step costs two passes over
    the data: one for slopes and curvatures, one to choose the step. Where
    customers hardly differ, the surface is a ridge that rises for ever; long
    moves along its axes follow it until nothing is gained any more.
    """
    starts = np.array(starts, float)
    heights = evaluate(starts)
    at, height = starts[np.argmax(heights)], float(heights.max())
    n = starts.shape[1]
    pairs = list(itertools.combinations(range(n), 2))
    sides = np.concatenate([np.eye(n), -np.eye(n), *([np.eye(n)[i] + np.eye(n)[j], -np.eye(n)[i] - np.eye(n)[j]] for i, j in pairs)])
    while True:
        around = evaluate(at + STEP * sides) - height
        up, down = around[:n], around[n : 2 * n]
        slope = (up - down) / (2 * STEP)
        curve = np.diag(up + down)
        for k, (i, j) in enumerate(pairs):
            both = around[2 * n + 2 * k] + around[2 * n + 2 * k + 1]
            curve[i, j] = curve[j, i] = (both - curve[i, i] - curve[j, j]) / 2
        # Where the surface bends upwards, Newton's step would lead down; its length is used the other way.
        bends, axes = np.linalg.eigh(curve / STEP**2)
        along = axes.T @ slope
        move = axes @ np.clip(along / np.maximum(np.abs(bends), 1e-7), -3, 3)
        trials = np.clip(at + np.concatenate([move * PARTS[:, None], *(stride * axes.T for stride in STRIDES)]), -LIMIT, LIMIT)
        heights = evaluate(trials)
        best = int(np.argmax(heights))
        gain = float(heights[best]) - height
        if gain > 0:
            at, height = trials[best], float(heights[best])
        if gain < GAIN:
            return at, height
