"""Quality rules for texts: fixed limits, then robust multivariate outliers per language and source.

Each document becomes a vector of transformed statistics. For every language and
source the minimum-covariance-determinant (MCD) estimate finds centre and scatter of
the half of the documents that lies closest together, so junk does not shift them.
Documents far from the centre by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import SPACES, WORDS, materialize, row_key

#: The vector: logarithms of the number of words, characters a word, signs a word and the share of different words.
#: Length comes first: a text is judged by the other three, given its length.
STATISTICS = ["length", "word_length", "signs", "variety"]
#: 99.99% quantile of the chi-square distribution with 3 degrees of freedom. Text statistics have longer tails than normal
#: data, and junk lies far beyond.
MAX_DISTANCE = 21.108
#: Makes the scatter of the closest half consistent for normal data in 4 dimensions.
HALF_FACTOR = 2.11
#: The estimate of a source counts as many documents of its language as this besides its own, that of a language as many of the corpus.
PRIOR_DOCUMENTS = 30
#: Keeps the scatter of equal vectors invertible.
LEAST_VARIANCE = 1e-8
#: The steps end when no group's log determinant falls by more than this.
STABLE = 0.01


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also if ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words in runs of three that occur at least twice in ``words`` (an array), the first occurrence included."""
    def runs(w):
        run = F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("run"), i.alias("at")),
        )
        return F.sort_array(run)

    def places(s):
        same = F.filter(s, lambda x, i: (x["run"] == F.get(s, i + 1)["run"]) | (x["run"] == F.get(s, i - 1)["run"]))
        return F.sort_array(F.transform(same, lambda x: x["at"]))

    def covered(p):
        fresh = F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
        return F.aggregate(fresh, F.lit(0).cast("long"), lambda total, x: total + x)

    return _bind(words, lambda w: _bind(runs(w), lambda s: _bind(places(s), covered)))


def text_statistics(docs: DataFrame, text_col: str = "text") -> dict[str, Column]:
    """Counts over the whole text: words, different words, characters in words, signs, symbols, repeated lines and words in repeated runs."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORDS))
    words = F.regexp_extract_all(text, F.lit(WORDS), F.lit(0))
    return {
        "counts": _bind(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.size(F.array_distinct(w)).alias("n_different"), repeated_words(w).alias("n_repeat_words"),
        )),
        "word_chars": F.length(F.regexp_replace(text, SPACES, "")).cast("long"),
        "n_signs": F.length(F.regexp_replace(text, r"[\p{L}\p{M}\x20\x09-\x0D]+", "")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def judge_quality(
    docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
) -> DataFrame:
    """Statistics and verdict for every row.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too few words, or too many of them in repeated
    runs), ``distance`` (squared Mahalanobis distance, null if base_failed), ``kept`` and
    ``row_key``. Null texts have no words; null languages and sources are groups of their own.
    Copies count once in the estimates, so that a text copied very often does not become the norm.
    """
    group = [F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))]
    counted = docs.select(
        F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("row_key"), F.lit("all").alias("corpus"), *group,
        *(c.alias(n) for n, c in text_statistics(docs, text_col).items()),
    ).select("*", "counts.*").drop("counts")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    n_words = F.greatest("n_words", F.lit(1))
    vector = (n_words, F.col("word_chars") / n_words, (F.col("n_signs") + 1) / n_words, F.col("n_different") / n_words)
    counted = counted.withColumn("base_failed", failed)
    counted = counted.withColumns({n: F.when(~F.col("base_failed"), F.log(c)) for n, c in zip(STATISTICS, vector, strict=True)})
    counted = materialize(counted, "text-statistics")

    levels = ["corpus", "lang", "source"]
    judged = materialize(counted.where(~F.col("base_failed")).select(*levels, *STATISTICS).distinct(), "statistic-vectors")
    estimate = _quartile_scatter(judged, levels[:1], STATISTICS)
    for depth in range(1, len(levels) + 1):
        estimate = robust_scatter(judged, levels[:depth], STATISTICS, estimate)
    # A mean over few words varies more: the distance of a text shorter than usual shrinks in proportion.
    _, *others = _standardized(STATISTICS)
    certainty = F.least(F.lit(1.0), F.exp(F.col("length") - F.col("centre")[0]))
    distance = F.when(~F.col("base_failed"), certainty * sum(y * y for y in others))
    return counted.join(estimate.select(*levels, "centre", "root"), levels, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        distance.alias("distance"), F.coalesce(distance <= MAX_DISTANCE, F.lit(False)).alias("kept"), "row_key",
    )


def _standardized(names: list[str]) -> list[Column]:
    """The columns ``names`` less ``centre``, made uncorrelated and of variance 1 by ``root``; each is taken given those before it."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col("centre")[i]
        for j, y in enumerate(solved):
            rest = rest - F.col("root")[i * (i + 1) // 2 + j] * y
        solved.append(rest / F.col("root")[i * (i + 1) // 2 + i])
    return solved


def _with_root(estimates: DataFrame, size: int) -> DataFrame:
    """Add ``root``, the lower triangle by rows of the Cholesky root of ``scatter``, and ``volume``, its log determinant."""
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    rooted = estimates
    for at, (i, j) in enumerate(pairs):  # each entry from the ones before it
        value = F.col("scatter")[at]
        for k in range(j):
            value = value - F.col(f"r{i}{k}") * F.col(f"r{j}{k}")
        rooted = rooted.withColumn(f"r{i}{j}", F.sqrt(F.greatest(value, F.lit(LEAST_VARIANCE))) if i == j else value / F.col(f"r{j}{j}"))
    volume = sum(2 * F.log(f"r{i}{i}") for i in range(size))
    return rooted.select(*estimates.columns, F.array(*(F.col(f"r{i}{j}") for i, j in pairs)).alias("root"), volume.alias("volume"))


def _quartile_scatter(rows: DataFrame, by: list[str], names: list[str]) -> DataFrame:
    """A first estimate of each group ``by``: medians, and spreads from the quartiles, without correlations."""
    quartiles = rows.groupBy(*by).agg(*(F.percentile_approx(n, [0.25, 0.5, 0.75]).alias(n) for n in names))
    spread = [(F.col(n)[2] - F.col(n)[0]) / 1.349 for n in names]  # a normal distribution's quartiles are 1.349 deviations apart
    scatter = [spread[i] * spread[i] if i == j else F.lit(0.0) for i in range(len(names)) for j in range(i + 1)]
    found = quartiles.select(*by, F.array(*(F.col(n)[1] for n in names)).alias("centre"), F.array(*scatter).alias("scatter"))
    return materialize(_with_root(found, len(names)), "quartiles")


def robust_scatter(rows: DataFrame, by: list[str], names: list[str], prior: DataFrame) -> DataFrame:
    """The regularised MCD estimate of each group ``by``: ``centre``, ``scatter`` and its ``root`` for the columns ``names``.

    ``prior`` is the estimate of the larger groups that these belong to. It gives the first
    half of every group, and it counts like ``PRIOR_DOCUMENTS`` further rows, so a small group
    follows it and a large one its own rows. Each concentration step estimates the scatter of
    the current half and takes the half that is closest by it, until no determinant falls.
    """
    on = [c for c in by if c in prior.columns]
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    target = prior.select(*on, F.col("centre").alias("prior_centre"), F.col("scatter").alias("prior_scatter"))
    own = F.col("n") / (F.col("n") + PRIOR_DOCUMENTS)

    def ranked(estimate: DataFrame, keys: list[str]) -> DataFrame:
        distance = sum(y * y for y in _standardized(names))
        return rows.join(estimate.select(*keys, "centre", "root"), keys).select(*by, *names, distance.alias("distance"))

    found, near = None, ranked(prior, on)
    target = target.withColumn("before", F.lit(float("inf")))
    while found is None or not found.where(F.col("volume") < F.col("before") - STABLE).isEmpty():
        half = materialize(near.groupBy(*by).agg(F.percentile_approx("distance", 0.5).alias("half"), F.count("*").alias("n")), "halves")
        moments = near.join(half, by).where("distance <= half").groupBy(*by, "n").agg(
            F.array(*(F.avg(n) for n in names)).alias("centre"), F.array(*(F.covar_pop(names[i], names[j]) for i, j in pairs)).alias("scatter"),
        )
        scatter = F.zip_with("scatter", "prior_scatter", lambda s, t: own * HALF_FACTOR * s + (1 - own) * t)
        found = materialize(_with_root(moments.join(target, on).withColumn("scatter", scatter), len(names)), "scatter")
        near, on = ranked(found, by), by
        target = found.select(*by, "prior_centre", "prior_scatter", F.col("volume").alias("before"))
    centre = F.zip_with("centre", "prior_centre", lambda c, t: own * c + (1 - own) * t)
    return found.select(*by, centre.alias("centre"), "scatter", "root")
