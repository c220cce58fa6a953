"""Association and significance tests, and the box-plot summary, as aggregations.

All tests reduce the rows to per-group or per-cell moments in one Spark
aggregation (partial aggregation runs before the shuffle, so a hot group costs
one row per task); statistics and tail probabilities are then column
arithmetic on that small result, so p-values are computed by the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeystats.functions.distributions import chi2_upper_tail, f_upper_tail, student_t_two_sided
from journeystats.operators.factor_cells import Cells, equations, fitted, solve
from journeystats.operators.ordering import weighted_positions
from journeystats.sources.sinks import BROADCAST_BYTES, cut_lineage, small_side, takes_at_most


def clean_measure(col: str) -> Column:
    """The column as double with NaN treated as missing."""
    c = F.col(col).cast("double")
    return F.when(~F.isnan(c), c)


# ---------------------------------------------------------------- contingency tables


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Long two-way counts ``(row, col, n)`` over the full grid of levels, 0 in empty cells.

    Rows with a null in either column are dropped. Everything after the first
    aggregation works on counts: each row level lists its own, and is spread over the column levels.
    """
    kept = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = kept.groupBy(F.col(row).alias("_row"), F.col(col).alias("_col")).agg(F.count(F.lit(1)).alias("n"))
    levels = counts.agg(F.array_sort(F.collect_set("_col"))).scalar()
    own = counts.groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct("_col", "n"))).alias("_own"))
    grid = own.select("_row", "_own", F.explode(levels).alias("_col"))
    n = F.coalesce(F.try_element_at("_own", F.col("_col")), F.lit(0)).cast("long")
    return grid.select(F.col("_row").alias(row), F.col("_col").alias(col), n.alias("n"))


def chi_square_test(cells: DataFrame, row: str, col: str, count: str = "n", alpha: float = 0.05) -> DataFrame:
    """Pearson's chi-square test of independence from a full-grid long count table.

    E = row total x column total / n over every cell, empty ones included;
    df = (r - 1)(c - 1); Yates' correction max(|O - E| - 0.5, 0) when df = 1;
    statistic 0 and p 1 when df = 0. One row: statistic, df, p_value, reject.
    """
    everything = Window.partitionBy(F.lit(0))
    o = F.col(count).cast("double")
    t = cells.select(
        row, col, o.alias("_o"),
        F.sum(o).over(Window.partitionBy(row)).alias("_r"),
        F.sum(o).over(Window.partitionBy(col)).alias("_c"),
        F.sum(o).over(everything).alias("_n"),
    )
    t = t.withColumn("_e", F.try_divide(F.col("_r") * F.col("_c"), F.col("_n")))
    summary = t.agg(
        F.count_distinct(row).alias("_nr"),
        F.count_distinct(col).alias("_nc"),
        F.sum(F.try_divide(F.pow(F.col("_o") - F.col("_e"), 2), F.col("_e"))).alias("_plain"),
        F.sum(F.try_divide(F.pow(F.greatest(F.abs(F.col("_o") - F.col("_e")) - 0.5, F.lit(0.0)), 2), F.col("_e"))).alias("_yates"),
    )
    df_ = ((F.col("_nr") - 1) * (F.col("_nc") - 1)).cast("long")
    stat = F.when(df_ <= 0, F.lit(0.0)).when(df_ == 1, F.col("_yates")).otherwise(F.col("_plain"))
    out = summary.select(F.coalesce(stat, F.lit(0.0)).alias("statistic"), F.greatest(df_, F.lit(0)).cast("long").alias("df"))
    out = out.withColumn("p_value", F.when(F.col("df") == 0, F.lit(1.0)).otherwise(chi2_upper_tail("statistic", "df")))
    return out.withColumn("reject", F.col("p_value") < F.lit(alpha))


# ---------------------------------------------------------------- correlation


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns, diagonal included: ``(x, y, n, r)``.

    Each pair uses the rows where both values are present (NaN counts as
    missing). r is null when either variable is constant over those rows or
    n < 2. One aggregation computes all co-moments.
    """
    cols = list(columns)
    clean = df.select(*[clean_measure(c).alias(c) for c in cols])
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            aggs += [
                F.regr_count(F.col(b), F.col(a)).alias(f"n_{i}_{j}"),
                F.regr_sxy(F.col(b), F.col(a)).alias(f"sxy_{i}_{j}"),
                F.regr_sxx(F.col(b), F.col(a)).alias(f"sxx_{i}_{j}"),
                F.regr_syy(F.col(b), F.col(a)).alias(f"syy_{i}_{j}"),
            ]
    moments = clean.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            n = F.coalesce(F.col(f"n_{lo}_{hi}"), F.lit(0)).cast("long")
            sxx, syy, sxy = F.col(f"sxx_{lo}_{hi}"), F.col(f"syy_{lo}_{hi}"), F.col(f"sxy_{lo}_{hi}")
            valid = (n >= 2) & (sxx > 0) & (syy > 0)
            r = F.lit(1.0) if i == j else F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy)))
            pairs.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), n.alias("n"), F.when(valid, r).alias("r")))
    return moments.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")


# ---------------------------------------------------------------- one factor


def group_moments(df: DataFrame, value: str, factor: str) -> DataFrame:
    """Per level of ``factor``: n, mean and the sum of squared deviations of ``value``.

    Rows with a null level or a null/NaN value are dropped.
    """
    v = clean_measure(value)
    kept = df.select(F.col(factor).alias("_g"), v.alias("_v")).where(F.col("_g").isNotNull() & F.col("_v").isNotNull())
    return kept.groupBy("_g").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("_v").alias("_m"),
        (F.var_pop("_v") * F.count(F.lit(1))).alias("_ss"),
    )


def anova_oneway(df: DataFrame, value: str, factor: str) -> DataFrame:
    """One-way analysis of variance of ``value`` by ``factor``.

    Two rows: source = factor (between-group sum of squares, k - 1 df, F and
    its upper-tail p) and source = Residual (within-group sum of squares, n - k df).
    """
    g = group_moments(df, value, factor)
    tot = Window.partitionBy(F.lit(0))
    g = g.select("*", F.sum("_n").over(tot).alias("_ntot"), F.count(F.lit(1)).over(tot).alias("_k"),
                 (F.sum(F.col("_n") * F.col("_m")).over(tot) / F.sum("_n").over(tot)).alias("_grand"))
    s = g.groupBy().agg(
        F.sum(F.col("_n") * F.pow(F.col("_m") - F.col("_grand"), 2)).alias("ssb"),
        F.sum("_ss").alias("ssw"),
        F.first("_ntot").alias("N"),
        F.first("_k").alias("k"),
    ).where(F.col("N").isNotNull())
    df_b = (F.col("k") - 1).cast("long")
    df_w = (F.col("N") - F.col("k")).cast("long")
    ms_b = F.try_divide(F.col("ssb"), df_b.cast("double"))
    ms_w = F.try_divide(F.col("ssw"), df_w.cast("double"))
    f = F.try_divide(ms_b, ms_w)
    rows = F.array(
        F.struct(F.lit(factor).alias("source"), F.col("ssb").alias("sum_sq"), df_b.alias("df"), ms_b.alias("mean_sq"),
                 f.alias("F"), f_upper_tail(f, df_b, df_w).alias("p_value")),
        F.struct(F.lit("Residual").alias("source"), F.col("ssw").alias("sum_sq"), df_w.alias("df"), ms_w.alias("mean_sq"),
                 F.lit(None).cast("double").alias("F"), F.lit(None).cast("double").alias("p_value")),
    )
    return s.select(F.explode(rows).alias("_r")).select("_r.*")


def ols_one_factor(df: DataFrame, value: str, factor: str) -> DataFrame:
    """Least squares of ``value`` on treatment dummies of ``factor``.

    The baseline is the smallest level by code point. Terms: intercept (the
    baseline mean) and one per other level (its mean minus the baseline's),
    with standard errors from s2 = residual sum of squares / (n - k), t and a
    two-sided Student p with n - k df.
    """
    g = group_moments(df, value, factor)
    tot = Window.partitionBy(F.lit(0))
    first = Window.partitionBy(F.lit(0)).orderBy("_g").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    g = g.select(
        "*",
        F.first("_g").over(first).alias("_base"),
        F.first("_m").over(first).alias("_m0"),
        F.first("_n").over(first).alias("_n0"),
        F.sum("_ss").over(tot).alias("_ssw"),
        (F.sum("_n").over(tot) - F.count(F.lit(1)).over(tot)).alias("_dfw"),
    )
    s2 = F.try_divide(F.col("_ssw"), F.col("_dfw").cast("double"))
    is_base = F.col("_g") == F.col("_base")
    estimate = F.when(is_base, F.col("_m0")).otherwise(F.col("_m") - F.col("_m0"))
    se = F.when(is_base, F.sqrt(s2 / F.col("_n0"))).otherwise(F.sqrt(s2 * (1.0 / F.col("_n") + 1.0 / F.col("_n0"))))
    t = F.try_divide(estimate, se)
    return g.select(
        F.when(is_base, F.lit("intercept")).otherwise(F.col("_g")).alias("term"),
        estimate.alias("estimate"),
        se.alias("std_error"),
        t.alias("t"),
        student_t_two_sided(t, F.col("_dfw")).alias("p_value"),
    )


# ---------------------------------------------------------------- several factors


def _measure_cells(df: DataFrame, value: str, baselines: Mapping[str, str]) -> tuple[Cells, float]:
    """Rows, mean and squared deviations per combination of levels, and the mean of all rows.

    Rows with a null level or a null/NaN value are dropped. Means are taken from the overall mean, so large values lose fewer digits.
    """
    kept = df.select(*baselines, clean_measure(value).alias("_v")).dropna()
    overall = kept.agg(F.avg("_v")).first()[0] or 0.0
    n = F.count(F.lit(1))
    table = kept.groupBy(*baselines).agg(n.alias("_n"), (F.avg("_v") - F.lit(overall)).alias("_m"), (F.var_pop("_v") * n).alias("_ss"))
    return Cells(table, baselines), overall


def _least_squares(cells: Cells, factors: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float, int]:
    """Terms, generalized inverse, which terms are known, residual sum of squares and number of independent terms."""
    size = len(cells.terms)
    left, right = cells.sums(lambda c: equations(cells.design(c, factors), size, c["_n"].to_numpy(float), c["_m"].to_numpy()))
    terms, inverse, known = solve(left, right)
    rss, = cells.sums(lambda c: [(c["_ss"] + c["_n"] * (c["_m"] - fitted(cells.design(c, factors), terms)) ** 2).sum()])
    return terms, inverse, known & (np.diag(left) > 0), float(rss), round(float(np.trace(inverse @ left)))


def anova_factors(df: DataFrame, value: str, factors: Sequence[str]) -> DataFrame:
    """Analysis of variance of ``value`` by several factors without interaction, each judged once the others are accounted for.

    A factor's sum of squares is what the residuals of the model without it lose when it is added, with as many df as it
    adds independent terms. Rows: ``source`` (each factor, then Residual), sum_sq, df, mean_sq, F and its upper-tail
    p_value; what is undefined is null. Without usable rows there are none.
    """
    cells, _ = _measure_cells(df, value, dict.fromkeys(factors))
    schema = "source string, sum_sq double, df bigint, resid_ss double, resid_df bigint"
    rows = cells.sums(lambda c: [c["_n"].sum()])
    if not rows or not rows[0]:
        base = df.sparkSession.createDataFrame([], schema)
    else:
        *_, rss, rank = _least_squares(cells, factors)
        found = []
        for factor in factors:
            *_, without, fewer = _least_squares(cells, [f for f in factors if f != factor])
            found.append((factor, max(0.0, without - rss) if rank > fewer else 0.0, rank - fewer, rss, int(rows[0]) - rank))
        base = df.sparkSession.createDataFrame([*found, ("Residual", rss, int(rows[0]) - rank, None, None)], schema)
    mean = F.try_divide("sum_sq", F.col("df").cast("double"))
    ratio = F.try_divide(mean, F.try_divide("resid_ss", F.col("resid_df").cast("double")))
    return base.select("source", "sum_sq", "df", mean.alias("mean_sq"), ratio.alias("F"), f_upper_tail(ratio, F.col("df"), F.col("resid_df")).alias("p_value"))


def ols_factors(df: DataFrame, value: str, baselines: Mapping[str, str]) -> DataFrame:
    """Least squares of ``value`` on treatment dummies of several factors, each against its baseline level.

    Rows: ``term`` (intercept, then FACTOR=LEVEL), estimate, std_error, t and a two-sided Student p. Terms that
    cannot be told apart, such as levels that always occur together, are null.
    """
    cells, overall = _measure_cells(df, value, baselines)
    schema = "term string, estimate double, std_error double, resid_df bigint"
    rows = cells.sums(lambda c: [c["_n"].sum()])
    found = []
    if rows and rows[0]:
        terms, inverse, known, rss, rank = _least_squares(cells, list(baselines))
        left = int(rows[0]) - rank
        terms[0] += overall
        found = [
            (term, float(terms[j]), float(np.sqrt(rss / left * inverse[j, j])) if left else None, left) if known[j] else (term, None, None, left)
            for j, term in enumerate(cells.terms)
        ]
    t = F.try_divide("estimate", "std_error")
    return df.sparkSession.createDataFrame(found, schema).select("term", "estimate", "std_error", t.alias("t"), student_t_two_sided(t, F.col("resid_df")).alias("p_value"))


# ---------------------------------------------------------------- box plot


def _ranked_values(df: DataFrame, value: str, by: str) -> DataFrame:
    """The distinct values ``_v`` of each group, how often each occurs (``_c``) and the first position it takes (``_start``).

    Values are counted before they are sorted, so one repeated in a third of the
    rows is one row, and the sort spreads a group over many tasks.
    """
    kept = df.select(F.col(by).alias(by), clean_measure(value).alias("_v")).where(F.col(by).isNotNull() & F.col("_v").isNotNull())
    return weighted_positions(kept.groupBy(by, "_v").agg(F.count(F.lit(1)).alias("_c")), [by, "_v"], "_c")


def exact_quantiles(df: DataFrame, value: str, by: str, probs: Sequence[float]) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per level of ``by``: ``(by, n, q0, q1, ...)``.

    The p-quantile of a group's sorted values x_0..x_(n-1) sits at position
    (n - 1)p. The distinct values are sorted globally and each gets the range of
    positions its copies occupy; the value whose range holds a position is the one looked for.
    """
    ranked = _ranked_values(df, value, by)
    return _quantiles(ranked, small_side(_group_ranges(ranked, by)), by, probs)


def _group_ranges(ranked: DataFrame, by: str) -> DataFrame:
    """Per group ``_g`` its number of values ``n`` and the first position it takes."""
    return ranked.groupBy(F.col(by).alias("_g")).agg(F.sum("_c").alias("n"), F.min("_start").alias("_first"))


def _quantiles(ranked: DataFrame, groups: DataFrame, by: str, probs: Sequence[float]) -> DataFrame:
    def value_at(position: Column) -> Column:
        place = F.col("_first") + position
        return F.max(F.when((place >= F.col("_start")) & (place < F.col("_start") + F.col("_c")), F.col("_v")))

    at = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    ends = [value_at(end(x).cast("long")).alias(f"{name}{i}") for i, x in enumerate(at) for name, end in (("_lo", F.floor), ("_hi", F.ceil))]
    found = ranked.join(groups, F.col(by) == F.col("_g")).groupBy(by, "n").agg(*ends)
    return found.select(by, "n", *(
        (F.col(f"_lo{i}") + (x - F.floor(x)) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}") for i, x in enumerate(at)))


def box_summary(df: DataFrame, value: str, by: str) -> DataFrame:
    """Box-plot data per level of ``by``: quartiles, whiskers and outliers.

    Quartiles are exact (:func:`exact_quantiles`). Whiskers are the furthest
    values within 1.5 IQR of the box; outliers are all values beyond them,
    ascending with repeats. Everything is found from the counted distinct values.
    """
    ranked = _ranked_values(df, value, by)
    groups = cut_lineage(_group_ranges(ranked, by))
    few = takes_at_most(groups, BROADCAST_BYTES)  # the quartiles and fences add a few numbers to each of these rows
    q = _quantiles(ranked, F.broadcast(groups) if few else groups, by, [0.25, 0.5, 0.75]).select(
        F.col(by).alias("_g"), "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("*", (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    # Values below the lower fence are exactly those below the lower whisker (the
    # smallest value inside it), and likewise above, so one pass finds both.
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    repeated = F.when(~inside, F.array_repeat("_v", F.col("_c").cast("int")))
    return ranked.join(F.broadcast(fences) if few else fences, F.col(by) == F.col("_g")).groupBy(by).agg(
        *(F.first(c).alias(c) for c in ("n", "q1", "median", "q3")),
        F.min(F.when(inside, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_high"),
        F.array_sort(F.flatten(F.collect_list(repeated))).alias("outliers"),
    )


def approx_quartiles(df: DataFrame, value: str, by: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per level of ``by`` from a mergeable quantile sketch.

    Each returned quartile is an actual value whose rank is within n/``accuracy``
    of the target; the sketch is combined map-side, so groups of any size cost
    a bounded amount of memory per task. ``n`` is exact.
    """
    v = clean_measure(value)
    kept = df.select(F.col(by).alias(by), v.alias("_v")).where(F.col(by).isNotNull() & F.col("_v").isNotNull())
    q = kept.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def chi_square_two_outcomes(cells: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Add chi_square, chi_df and chi_p to every row of a (level, count a, count b) table.

    The table is the full level-by-outcome grid (a and b are 0 where empty), so
    the test needs only window totals over its rows: no join, no grid.
    Yates' correction applies when df = 1; df = 0 gives statistic 0 and p 1.
    """
    everything = Window.partitionBy(F.lit(0))
    ca, cb = F.col(a).cast("double"), F.col(b).cast("double")
    m = ca + cb
    t = cells.select("*", m.alias("_m"), F.sum(ca).over(everything).alias("_A"), F.sum(cb).over(everything).alias("_B"),
                     F.sum(F.when(m > 0, 1).otherwise(0)).over(everything).alias("_k"))
    n = F.col("_A") + F.col("_B")
    ea, eb = F.col("_m") * F.col("_A") / n, F.col("_m") * F.col("_B") / n
    n_outcomes = (F.col("_A") > 0).cast("int") + (F.col("_B") > 0).cast("int")
    df_ = ((F.col("_k") - 1) * (n_outcomes - 1)).cast("long")

    def term(o: Column, e: Column, yates: bool) -> Column:
        diff = F.abs(o - e)
        if yates:
            diff = F.greatest(diff - 0.5, F.lit(0.0))
        return F.when(e > 0, diff * diff / e).otherwise(F.lit(0.0))

    kept = F.col("_m") > 0
    plain = F.sum(F.when(kept, term(ca, ea, False) + term(cb, eb, False)).otherwise(0.0)).over(everything)
    yates = F.sum(F.when(kept, term(ca, ea, True) + term(cb, eb, True)).otherwise(0.0)).over(everything)
    t = t.withColumn("chi_df", F.greatest(df_, F.lit(0)).cast("long"))
    t = t.withColumn("chi_square", F.when(F.col("chi_df") == 0, F.lit(0.0))
                     .when(F.col("chi_df") == 1, yates).otherwise(plain))
    t = t.withColumn("chi_p", F.when(F.col("chi_df") == 0, F.lit(1.0)).otherwise(chi2_upper_tail("chi_square", "chi_df")))
    return t.drop("_m", "_A", "_B", "_k")
