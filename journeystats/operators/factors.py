"""Factor analysis: multiple correspondence analysis (MCA), standardization and PCA.

The rows never leave Spark. MCA reduces them to the Burt table of level-pair
co-occurrence counts (one aggregation; each distinct combination of levels is
expanded into its Q(Q+1)/2 pairs after a first partial count), and PCA to the
means and co-moments of the measures. The leading axes are found by multiplying
with the sparse counts, on the executors. Coordinates and scores are then column
expressions on the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeystats.operators.ordering import weighted_positions
from journeystats.operators.spectral import STRIP, STRIPS, Distributed, Local, leading_axes
from journeystats.sources import cut_lineage
from journeystats.sources.sinks import BROADCAST_BYTES

DENSE_LEVELS = 2000
PAIRS_IN_TASK = 2_000_000  # pairs of levels that one task may hold


@dataclass
class MCAModel:
    """A fitted MCA: every level with its mass and its entries of the unit eigenvectors, and the eigenvalues."""

    columns: list[str]
    levels: DataFrame  # variable int (place in columns), level string, mass double, vector array<double>
    eigenvalues: np.ndarray
    n_levels: int

    @property
    def total_inertia(self) -> float:
        return self.n_levels / len(self.columns) - 1.0

    def loadings(self) -> DataFrame:
        """Every level's ``variable``, ``level``, ``mass`` and ``load``: v_ja / sqrt(c_j) / Q on each axis a.

        A row's coordinate is the sum over its levels. Each axis's sign makes the entry of v with the
        largest magnitude positive; ties go to the first level by variable and value, null first.
        """
        entries = self.levels.select("variable", "level", F.posexplode("vector").alias("axis", "v"))
        first = F.struct(-F.round(F.abs("v"), 12), "variable", "level")
        found = entries.groupBy("axis").agg(F.min_by(F.signum("v"), first).alias("sign")).collect()
        signs = F.array(*[F.lit(float(r.sign) or 1.0) for r in sorted(found, key=lambda r: r.axis)]) if found else F.array().cast("array<double>")
        scale = F.sqrt("mass") * len(self.columns)
        return self.levels.select("variable", "level", "mass", F.zip_with("vector", signs, lambda v, sign: v * sign / scale).alias("load"))


def _pair_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows that have level ``a`` of variable ``vi`` and ``b`` of ``vj``, for vi <= vj; null is a level."""
    combos = df.groupBy(*[F.col(c).cast("string").alias(f"_v{i}") for i, c in enumerate(cols)]).agg(F.count(F.lit(1)).alias("_w"))
    pairs = F.array(*[
        F.struct(F.lit(i).alias("vi"), F.col(f"_v{i}").alias("a"), F.lit(j).alias("vj"), F.col(f"_v{j}").alias("b"))
        for i in range(len(cols)) for j in range(i, len(cols))
    ])
    return combos.select(F.explode(pairs).alias("_p"), "_w").groupBy("_p.vi", "_p.a", "_p.vj", "_p.b").agg(F.sum("_w").alias("w"))


LEVELS = "variable int, level string, mass double, vector array<double>"


def _axes_in_one_task(pairs: DataFrame, q: int, n_axes: int) -> tuple[DataFrame, np.ndarray]:
    """Levels with their vectors, and the eigenvalues, from a table of pairs that one task can hold."""
    def solve(t: pd.DataFrame) -> pd.DataFrame:
        first, second = (pd.MultiIndex.from_frame(t[list(side)].set_axis(["v", "l"], axis=1)) for side in (("vi", "a"), ("vj", "b")))
        levels = first.append(second).unique()
        row, column, w, j = levels.get_indexer(first), levels.get_indexer(second), t["w"].to_numpy(float), len(levels)
        own = row == column
        counts = np.bincount(row[own], w[own], j)
        n = counts.sum() / q
        c = counts / (n * q)
        # Each pair of different levels is listed once; the table is symmetric.
        row, column, w = (np.concatenate((x, y[~own])) for x, y in ((row, column), (column, row), (w, w)))
        scaled = w / (n * q * q) / np.sqrt(c[row] * c[column])
        # The levels with the most partners form a dense corner of fixed size; all other entries stay sparse.
        place = np.empty(j, np.int64)
        place[np.argsort(-np.bincount(row, minlength=j), kind="stable")] = np.arange(j)
        corner = np.argsort(place)[:DENSE_LEVELS]
        inner = (place[row] < DENSE_LEVELS) & (place[column] < DENSE_LEVELS)
        dense = np.zeros((len(corner), len(corner)))
        dense[place[row[inner]], place[column[inner]]] = scaled[inner]
        order = np.flatnonzero(~inner)[np.argsort(row[~inner], kind="stable")]
        column, scaled = column[order], scaled[order, None]
        rows, starts = np.unique(row[order], return_index=True)
        root = np.sqrt(c)

        def times(block: np.ndarray) -> np.ndarray:
            out = -np.outer(root, root @ block)
            out[corner] += dense @ block[corner]
            for at in range(0, block.shape[1] if len(rows) else 0, 16):  # a few columns at once, to save memory
                out[rows, at:at + 16] += np.add.reduceat(scaled * block[column, at:at + 16], starts)
            return out

        k = max(0, min(n_axes, j - q))
        values, vectors = leading_axes(Local(times, j, min(j, 3 * k)), k) if k else (np.zeros(0), np.zeros((j, 0)))
        found = pd.DataFrame({"variable": levels.get_level_values(0), "level": levels.get_level_values(1), "mass": c, "vector": list(vectors[:, :k])})
        found["level"] = found["level"].astype(object).where(found["level"].notna(), None)
        return pd.concat([found, pd.DataFrame({"variable": [-1], "level": [None], "mass": [0.0], "vector": [values]})])

    solved = cut_lineage(pairs.groupBy().applyInPandas(solve, LEVELS))
    values = solved.where("variable = -1").first()
    return solved.where("variable >= 0"), np.array(values.vector if values else [])


def _axes_in_spark(pairs: DataFrame, q: int, n_axes: int) -> tuple[DataFrame, np.ndarray]:
    """As :func:`_axes_in_one_task`, for any number of pairs: they and the vectors stay in Spark."""
    own = pairs.where(F.struct("vi", "a") == F.struct("vj", "b"))
    n = own.where("vi = 0").agg(F.sum("w")).first()[0]
    numbered = weighted_positions(own.select(F.col("vi").alias("variable"), F.col("a").alias("level"), F.lit(1).alias("one"), (F.col("w") / (n * q)).alias("mass")), ["variable", "level"], "one")
    levels = cut_lineage(numbered.select("variable", "level", "mass", F.floor(F.col("_start") / STRIP).alias("strip"), (F.col("_start") % STRIP).cast("int").alias("at")))
    j = levels.count()
    k = max(0, min(n_axes, j - q))

    def side(name: str) -> DataFrame:
        return levels.select(F.struct("variable", "level").alias(name), F.struct("strip", "at", "mass").alias(f"{name}_level"))

    tied = pairs.select(F.struct(F.col("vi").alias("variable"), F.col("a").alias("level")).alias("x"), F.struct(F.col("vj").alias("variable"), F.col("b").alias("level")).alias("y"), "w")
    tied = tied.join(side("x"), "x").join(side("y"), "y")
    ways = F.array(F.struct(F.col("x_level").alias("i"), F.col("y_level").alias("k")), F.struct(F.col("y_level").alias("i"), F.col("x_level").alias("k")))
    entries = tied.select("w", F.explode(F.when(F.col("x") == F.col("y"), F.slice(ways, 1, 1)).otherwise(ways)).alias("e")).select(
        F.col("e.i.strip").alias("strip"), F.col("e.k.strip").alias("other"), F.col("e.i.at").alias("row"), F.col("e.k.at").alias("col"),
        (F.col("w") / (n * q * q) / F.sqrt(F.col("e.i.mass") * F.col("e.k.mass"))).alias("value"),
    )
    squares = entries.groupBy("strip", "other").agg(F.collect_list(F.struct("row", "col", "value")).alias("e"))
    size = F.least(F.lit(STRIP), F.lit(j) - F.col("strip") * STRIP).cast("int")
    squares = cut_lineage(squares.select("strip", "other", size.alias("size"), "e.row", "e.col", "e.value"))

    def roots(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"strip": rows["strip"][:1], "v": [np.sqrt(rows.sort_values("at")["mass"].to_numpy()).tobytes()]})

    width = min(j - 1, 3 * k)
    known = cut_lineage(levels.groupBy("strip").applyInPandas(roots, STRIPS))  # all levels together always have eigenvalue 1
    values, vectors = leading_axes(Distributed(squares, known, width), k) if k else (np.zeros(0), known)
    width = width if k else 1

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for strip, v in zip(rows["strip"], rows["v"], strict=True):
                x = np.frombuffer(v).reshape(-1, width)[:, :k]
                yield pd.DataFrame({"strip": strip, "at": np.arange(len(x)), "vector": list(x)})

    entries = vectors.mapInPandas(split, "strip long, at int, vector array<double>")
    return cut_lineage(levels.join(entries, ["strip", "at"]).select("variable", "level", "mass", "vector")), values


def fit_mca(df: DataFrame, columns: Sequence[str], n_axes: int = 100, pairs_in_task: int = PAIRS_IN_TASK) -> MCAModel:
    """Fit MCA on categorical ``columns`` (null is a level of its own).

    With n rows, Q variables and J levels, Burt counts B and masses
    c_j = B_jj / (nQ), the axes are the eigenpairs of
    (B_jk / (nQ^2) - c_j c_k) / sqrt(c_j c_k); at most J - Q are non-zero.
    The first ``min(n_axes, J - Q)`` axes are kept.

    The counts never reach the driver. Up to ``pairs_in_task`` pairs of levels are solved by one task;
    more stay spread out, and each multiplication with them is a Spark job.
    """
    cols = list(columns)
    pairs = cut_lineage(_pair_counts(df, cols))
    solve = _axes_in_one_task if pairs.count() <= pairs_in_task else _axes_in_spark
    levels, values = solve(pairs, len(cols), n_axes)
    return MCAModel(cols, levels, values, levels.count())


def mca_eigen_table(model: MCAModel, spark) -> DataFrame:
    """Axis number, eigenvalue and share of total inertia."""
    total = model.total_inertia
    rows = [(a + 1, float(v), float(v / total) if total > 0 else None) for a, v in enumerate(model.eigenvalues)]
    return spark.createDataFrame(rows, "axis int, eigenvalue double, share double")


def mca_coordinates(df: DataFrame, model: MCAModel, out: str = "coords") -> DataFrame:
    """Append the row's coordinates on every fitted axis as an array column.

    The levels are joined variable by variable, null matching null; they are sent to every
    executor if they are small. A level unseen in the fit contributes 0.
    """
    k = len(model.eigenvalues)
    loads = cut_lineage(model.loadings())
    small = model.n_levels * k * 8 <= BROADCAST_BYTES
    coords = F.array_repeat(F.lit(0.0), k) if k else F.array().cast("array<double>")
    current = df
    for i, col in enumerate(model.columns):
        table = loads.where(F.col("variable") == i).select(F.col("level").alias(f"_lvl{i}"), F.col("load").alias(f"_load{i}"))
        current = current.join(F.broadcast(table) if small else table, F.col(col).cast("string").eqNullSafe(F.col(f"_lvl{i}")), "left")
        coords = F.when(F.col(f"_load{i}").isNull(), coords).otherwise(F.zip_with(coords, f"_load{i}", lambda x, y: x + y))
    return current.withColumn(out, coords).drop(*[f"_{name}{i}" for i in range(len(model.columns)) for name in ("lvl", "load")])


# ---------------------------------------------------------------- standardization and PCA


def standardize(df: DataFrame, columns: Sequence[str], outputs: Sequence[str]) -> DataFrame:
    """Append z = (x - mean) / population sd per column, over its non-null values.

    A constant column standardizes to 0; null stays null. The one-row moments
    are broadcast to the rows.
    """
    cols, outs = list(columns), list(outputs)
    # One row of model-sized moments, applied to the rows as literals.
    m = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(cols)],
               *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(cols)]).first()
    out = df
    for i, (c, o) in enumerate(zip(cols, outs)):
        x = F.col(c).cast("double")
        mean, sd = m[f"_m{i}"], m[f"_s{i}"]
        if mean is None:
            z = F.lit(None).cast("double")
        elif sd == 0:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(float(mean))) / F.lit(float(sd))
        out = out.withColumn(o, z)
    return out


@dataclass
class PCAModel:
    """Principal axes of standardized measures."""

    columns: list[str]
    means: np.ndarray
    sds: np.ndarray
    eigenvalues: np.ndarray
    vectors: np.ndarray  # p x p, unit columns


def fit_pca(df: DataFrame, columns: Sequence[str]) -> PCAModel:
    """PCA of the standardized ``columns`` over rows where all are present.

    One aggregation gives means and co-moments; the driver forms the correlation
    matrix (a constant column gets zero variance) and its eigenpairs, descending,
    each signed so its largest-magnitude entry is positive.
    """
    cols = list(columns)
    p = len(cols)
    complete = df.dropna(subset=cols).select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])
    r = complete.agg(F.count(F.lit(1)).alias("n"), *[F.avg(f"x{i}").alias(f"m{i}") for i in range(p)],
                     *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)]).first()
    if not r["n"]:
        return PCAModel(cols, np.zeros(p), np.zeros(p), np.zeros(p), np.eye(p))
    mean = np.array([r[f"m{i}"] for i in range(p)])
    cov = np.array([[r[f"c{min(i, j)}_{max(i, j)}"] for j in range(p)] for i in range(p)])
    sd = np.sqrt(np.diag(cov))
    scale = np.where(sd > 0, sd, 1.0)
    corr = cov / np.outer(scale, scale)
    np.fill_diagonal(corr, np.where(sd > 0, 1.0, 0.0))
    values, vectors = np.linalg.eigh(corr)
    order = np.argsort(-values, kind="stable")
    values, vectors = np.clip(values[order], 0.0, None), vectors[:, order]
    for a in range(p):
        mags = np.abs(vectors[:, a])
        top = np.flatnonzero(mags >= mags.max() - 1e-12)[0]
        if vectors[top, a] < 0:
            vectors[:, a] = -vectors[:, a]
    return PCAModel(cols, mean, sd, values, vectors)


def pca_scores(df: DataFrame, model: PCAModel, prefix: str = "score_") -> DataFrame:
    """Append the standardized row's projection on every principal axis (complete rows only)."""
    cols = model.columns
    complete = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    z = []
    for i, c in enumerate(cols):
        if model.sds[i] > 0:
            z.append((F.col(c).cast("double") - F.lit(float(model.means[i]))) / F.lit(float(model.sds[i])))
        else:
            z.append(F.lit(0.0))
    out = complete
    for a in range(len(cols)):
        score = sum((z[i] * F.lit(float(model.vectors[i, a])) for i in range(len(cols))), F.lit(0.0))
        out = out.withColumn(f"{prefix}{a + 1}", score)
    return out


def pca_eigen_table(model: PCAModel, spark) -> DataFrame:
    """Axis number, eigenvalue and percent of variance."""
    total = float(model.eigenvalues.sum())
    rows = [(a + 1, float(v), 100.0 * float(v) / total if total > 0 else None) for a, v in enumerate(model.eigenvalues)]
    return spark.createDataFrame(rows, "axis int, eigenvalue double, percent double")


