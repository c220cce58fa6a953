"""Models whose covariates are all factors, fitted on one row per combination of levels.

Such a model depends on the data only through sums per combination (a cell). Each step of a fit
adds up the normal equations over the cells. A table of cells that is small is kept on the driver; a larger one
stays in Spark, and the driver sees only the equations, whose size is that of the model.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeystats.sources import cut_lineage

CELLS_IN_DRIVER = 100_000


class Cells:
    """One row per combination of levels, and the model's terms: the intercept and each level but a factor's baseline."""

    def __init__(self, table: DataFrame, baselines: Mapping[str, str]):
        few = table.limit(CELLS_IN_DRIVER + 1).toPandas()
        self.few = few if len(few) <= CELLS_IN_DRIVER else None
        self.table = table if self.few is not None else cut_lineage(table)
        self.factors = list(baselines)
        self.terms, self.rows_of, self.places = ["intercept"], [], []
        for factor, baseline in baselines.items():
            if self.few is not None:
                sizes = few.groupby(factor)["_n"].sum().to_dict()
            else:
                sizes = {r[0]: r[1] for r in self.table.groupBy(factor).agg(F.sum("_n")).toLocalIterator()}
            others = sorted(level for level in sizes if level != baseline)
            self.places.append({level: len(self.terms) + i for i, level in enumerate(others)})
            self.terms += [f"{factor}={level}" for level in others]
            self.rows_of += [int(sizes[level]) for level in others]

    def __getstate__(self) -> dict:
        """What tasks need: the terms, not the cells."""
        return {"terms": self.terms, "factors": self.factors, "places": self.places}

    def design(self, cells: pd.DataFrame, factors: list[str] | None = None) -> np.ndarray:
        """For each cell, the numbers of the terms that apply; the number after the last one stands for none."""
        columns = [np.zeros(len(cells), np.int64)]
        for factor, places in zip(self.factors, self.places, strict=True):
            if factors is None or factor in factors:
                columns.append(cells[factor].map(places).fillna(len(self.terms)).to_numpy(np.int64))
        return np.stack(columns, 1)

    def sums(self, work: Callable[[pd.DataFrame], list]) -> list:
        """The sums over all cells of what ``work`` returns for some of them."""
        if self.few is not None:
            return work(self.few)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = None
            for cells in batches:
                part = work(cells)
                total = part if total is None else [a + b for a, b in zip(total, part, strict=True)]
            if total is not None:
                yield pd.DataFrame({"sums": [pickle.dumps(total)]})

        total = None
        for row in self.table.mapInPandas(run, "sums binary").toLocalIterator():
            part = pickle.loads(row.sums)
            total = part if total is None else [a + b for a, b in zip(total, part, strict=True)]
        return total


def equations(design: np.ndarray, size: int, weight: np.ndarray, response: np.ndarray) -> list[np.ndarray]:
    """The weighted normal equations: X'WX and X'Wz."""
    left, right = np.zeros((size + 1, size + 1)), np.zeros(size + 1)
    for a in design.T:
        np.add.at(right, a, weight * response)
        for b in design.T:
            np.add.at(left, (a, b), weight)
    return [left[:size, :size], right[:size]]


def solve(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A solution of singular equations, a generalized inverse, and which terms have one value in all solutions.

    Terms cannot be told apart where columns of the design add up to others, as when two levels always occur together.
    """
    size = np.sqrt(np.diag(left))
    size[size == 0] = 1.0
    values, vectors = np.linalg.eigh(left / np.outer(size, size))
    free = values <= 1e-11 * max(values[-1], 1e-300)
    kept = vectors[:, ~free]
    inverse = (kept / values[~free]) @ kept.T / np.outer(size, size)
    return inverse @ right, inverse, (np.abs(vectors[:, free]) < 1e-6).all(axis=1)


def fitted(design: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The linear predictor of each cell."""
    return np.append(terms, 0.0)[design].sum(axis=1)
