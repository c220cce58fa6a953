"""Leading eigenvectors of a large sparse symmetric matrix that stays in Spark.

The matrix is cut into squares and the vectors into the matching strips. A multiplication joins
squares with strips and adds up the products by strip; the driver sees only products of the block of
vectors with itself, whose size is the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeystats.sources import cut_lineage

#: Degree of the polynomial in one refinement of the axes, and the most refinements; 10 to 20 are usual.
FILTER_DEGREE, REFINEMENTS = 8, 1000
STRIP = 1024  # levels in a strip
STRIPS = "strip long, v binary"


Block = Any  # of vectors, as the space keeps them


class Local:
    """Blocks of vectors as arrays, for a matrix that one task can hold; ``times`` multiplies it by a block."""

    def __init__(self, times: Callable[[np.ndarray], np.ndarray], size: int, width: int):
        self.matrix, self.start = times, np.random.default_rng(17).standard_normal((size, width))

    def inner(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.T @ b

    def combine(self, *terms: tuple[np.ndarray, Any]) -> np.ndarray:
        return sum(a @ by if isinstance(by, np.ndarray) else a * by for a, by in terms)

    def times(self, a: np.ndarray, scale: float = 1.0, *terms: tuple[np.ndarray, Any]) -> np.ndarray:
        return sum((self.combine(t) for t in terms), self.matrix(a) * scale)

    def clean(self, a: np.ndarray) -> np.ndarray:
        return a


class Distributed:
    """Blocks of vectors as tables of strips.

    ``squares`` holds the matrix: the numbers of two strips, the ``size`` of the first and the arrays ``row``, ``col``
    and ``value`` of the entries that tie them. ``known`` is an eigenvector, in strips, that the search leaves out.
    """

    def __init__(self, squares: DataFrame, known: DataFrame, width: int):
        self.squares, self.known, self.width = squares, known, width
        self.start = self._each(known, lambda strip, v: np.random.default_rng([17, strip]).standard_normal((len(v), width)), 1)

    def _each(self, strips: DataFrame, change: Callable[[int, np.ndarray], np.ndarray], width: int) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                done = [change(strip, np.frombuffer(v).reshape(-1, width)).tobytes() for strip, v in zip(rows["strip"], rows["v"], strict=True)]
                yield pd.DataFrame({"strip": rows["strip"], "v": done})
        return strips.mapInPandas(run, STRIPS)

    def _total(self, *parts: DataFrame) -> DataFrame:
        """The sum of all strips with the same number."""
        def add(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"strip": rows["strip"][:1], "v": [sum(np.frombuffer(v) for v in rows["v"]).tobytes()]})

        return cut_lineage(reduce(DataFrame.unionAll, parts).groupBy("strip").applyInPandas(add, STRIPS))

    def inner(self, a: DataFrame, b: DataFrame) -> np.ndarray:
        width, other = self.width, self.width if b is not self.known else 1

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((width, other))
            for rows in batches:
                for x, y in zip(rows["v"], rows["w"], strict=True):
                    total += np.frombuffer(x).reshape(-1, width).T @ np.frombuffer(y).reshape(-1, other)
            yield pd.DataFrame({"v": [total.tobytes()]})

        sums = a.join(b.select("strip", F.col("v").alias("w")), "strip").mapInPandas(add, "v binary")
        return sum(np.frombuffer(r.v).reshape(width, other) for r in sums.toLocalIterator())

    def _scaled(self, *terms: tuple[DataFrame, Any]) -> list[DataFrame]:
        return [self._each(a, lambda _, x, by=by: x @ by if isinstance(by, np.ndarray) else x * by, self.width) for a, by in terms]

    def combine(self, *terms: tuple[DataFrame, Any]) -> DataFrame:
        return self._total(*self._scaled(*terms))

    def times(self, a: DataFrame, scale: float = 1.0, *terms: tuple[DataFrame, Any]) -> DataFrame:
        width = self.width

        def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                done = []
                for size, row, col, value, v in zip(*(rows[c] for c in ("size", "row", "col", "value", "v")), strict=True):
                    out, x, order = np.zeros((size, width)), np.frombuffer(v).reshape(-1, width), np.argsort(row, kind="stable")
                    places, starts = np.unique(row[order], return_index=True)
                    out[places] = np.add.reduceat(x[col[order]] * (scale * value[order])[:, None], starts)
                    done.append(out.tobytes())
                yield pd.DataFrame({"strip": rows["strip"], "v": done})

        joined = self.squares.join(a.select(F.col("strip").alias("other"), "v"), "other").select("strip", "size", "row", "col", "value", "v")
        return self._total(joined.mapInPandas(multiply, STRIPS), *self._scaled(*terms))

    def clean(self, a: DataFrame) -> DataFrame:
        along = self.inner(a, self.known)
        return self._total(a, self._each(self.known, lambda _, x: -x @ along.T, 1))


def _orthonormal(space: Local | Distributed, block: Block) -> Block:
    for _ in range(2):  # once leaves rounding errors where vectors were nearly parallel
        block = space.clean(block)
        gram = space.inner(block, block)
        length = np.sqrt(np.diag(gram))
        values, turn = np.linalg.eigh(gram / np.outer(length, length))
        block = space.combine((block, turn / length[:, None] / np.sqrt(np.maximum(values, 1e-15 * values[-1]))))
    return block


def leading_axes(space: Local | Distributed, k: int) -> tuple[np.ndarray, Block]:
    """The ``k`` largest eigenvalues, descending, and a block whose first ``k`` vectors are unit eigenvectors.

    The matrix is positive semi-definite. The block is wider than ``k``, so that equal eigenvalues are found
    together. It is turned towards the leading eigenvectors by Chebyshev polynomials of the matrix, which damp
    everything below the block's smallest eigenvalue.
    """
    block = _orthonormal(space, space.start)
    for _ in range(REFINEMENTS):
        product = space.times(block)
        values, turn = np.linalg.eigh(space.inner(block, product))
        values, turn = values[::-1], turn[:, ::-1]
        off = space.combine((product, turn), (block, -turn * values))
        if np.sqrt(np.diag(space.inner(off, off))[:k].max()) <= 1e-9:
            return np.clip(values[:k], 0.0, None), space.combine((block, turn))
        half = max(0.45 * values[-1], 1e-3 * values[0])
        before, block = space.combine((block, turn)), space.combine((product, turn / half), (block, -turn))
        for _ in range(FILTER_DEGREE - 1):
            before, block = block, space.times(block, 2.0 / half, (block, -2.0), (before, -1.0))
        block = _orthonormal(space, block)
    raise RuntimeError(f"the axes have not converged in {REFINEMENTS} refinements")
