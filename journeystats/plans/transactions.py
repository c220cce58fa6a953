"""Jobs over the back-office transaction export: loading, group comparisons and the revenue model.

The export can repeat a record; every job counts each ``ID_Transaction``
once. Levels are exact text, so ``Desktop`` and ``desktop`` stay apart, and a
NaN revenue is treated as missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from journeystats.functions.recode import relabel_levels
from journeystats.operators import inference as inf
from journeystats.operators import regression as rg
from journeystats.sources import overwrite_table, read_transactions, source_key, table_path, work_dir

MEASURES = ["Products", "CA"]  # items in the order, order revenue
FACTORS = ["deviceCategory", "continent"]
BASELINES = {"deviceCategory": "desktop", "continent": "Americas"}
# Order prefixes that make Americas sort first among the continents.
CONTINENT_LABELS = {
    "Americas": "1.Americas",
    "Asia": "2.Asia",
    "Europe": "3.Europe",
    "Oceania": "4.Oceania",
    "Africa": "5.Africa",
    "(not set)": "6.(not set)",
}


def transactions(spark: SparkSession, base: str) -> DataFrame:
    """The transaction export with each repeated record counted once."""
    return read_transactions(spark, table_path(base, "shop_transactions")).dropDuplicates(["ID_Transaction"])


def _usable() -> F.Column:
    ca = F.col("CA")
    return F.col("deviceCategory").isNotNull() & F.col("Products").isNotNull() & ca.isNotNull() & ~F.isnan(ca)


def transactions_load(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Distinct transactions usable by the models; the others go to a quarantine table."""
    rows = transactions(spark, base)
    path = quarantine or work_dir(spark, "quarantine", "shop_transactions", source_key(base))
    overwrite_table(rows.where(~F.coalesce(_usable(), F.lit(False))), path)
    return rows.where(_usable())


def _factor_levels(rows: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in FACTORS])
    return rows.select(F.explode(pairs).alias("_p")).select("_p.*").where(F.col("level").isNotNull())


def transaction_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct transactions per device category and per continent, in one aggregation."""
    return _factor_levels(transactions(spark, base)).groupBy("factor", "level").agg(F.count(F.lit(1)).alias("n"))


def baseline_levels(spark: SparkSession, base: str) -> DataFrame:
    """The most frequent level of each factor (ties to the smallest level), a data-driven baseline."""
    counts = transaction_counts(spark, base)
    w = Window.partitionBy("factor").orderBy(F.col("n").desc(), F.col("level").asc())
    return counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("factor", "level", "n")


def continent_relabel(spark: SparkSession, base: str) -> DataFrame:
    """Continents renamed with an order prefix so that Americas sorts first."""
    rows = transactions(spark, base)
    return rows.select("ID_Transaction", "continent", relabel_levels("continent", CONTINENT_LABELS).alias("continent_label"))


def treatment_dummies(spark: SparkSession, base: str) -> DataFrame:
    """Indicator values per transaction and term against baselines desktop and Americas."""
    return rg.treatment_dummies(transactions(spark, base), "ID_Transaction", BASELINES)


def device_means(spark: SparkSession, base: str) -> DataFrame:
    """Transactions, mean items and mean revenue per device category."""
    rows = transactions(spark, base).where(F.col("deviceCategory").isNotNull())
    return rows.groupBy("deviceCategory").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("Products").cast("double")).alias("mean_products"),
        F.avg(inf.clean_measure("CA")).alias("mean_ca"),
    )


def _per_measure(spark: SparkSession, base: str, op) -> DataFrame:
    rows = transactions(spark, base)
    out = None
    for m in MEASURES:
        part = op(rows, m, "deviceCategory").select(F.lit(m).alias("measure"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def device_anova(spark: SparkSession, base: str) -> DataFrame:
    """One-way analysis of variance of items and of revenue by device category."""
    return _per_measure(spark, base, inf.anova_oneway)


def device_continent_anova(spark: SparkSession, base: str) -> DataFrame:
    """Two-factor analysis of variance of items and of revenue: device given continent, and continent given device."""
    rows = transactions(spark, base)
    return reduce(DataFrame.unionAll, [inf.anova_factors(rows, m, FACTORS).select(F.lit(m).alias("measure"), "*") for m in MEASURES])


def device_ols_fit(spark: SparkSession, base: str) -> DataFrame:
    """Least squares of items and of revenue on device category."""
    return _per_measure(spark, base, inf.ols_one_factor)


def _long_measures(spark: SparkSession, base: str) -> DataFrame:
    rows = transactions(spark, base)
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES])
    kept = rows.where(F.col("deviceCategory").isNotNull())
    return kept.select("deviceCategory", F.explode(pairs).alias("_m")).select("_m.measure", "deviceCategory", "_m.value")


def box_summary(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles, whiskers and outliers of items and of revenue per device category."""
    long = _long_measures(spark, base).withColumn("_key", F.struct("measure", "deviceCategory"))
    out = inf.box_summary(long, "value", "_key")
    return out.select("_key.measure", "_key.deviceCategory", *[c for c in out.columns if c != "_key"])


def box_summary_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles of items and of revenue per device category, from a quantile sketch."""
    long = _long_measures(spark, base).withColumn("_key", F.struct("measure", "deviceCategory"))
    out = inf.approx_quartiles(long, "value", "_key")
    return out.select("_key.measure", "_key.deviceCategory", "n", "q1", "median", "q3")


def _poisson(spark: SparkSession, base: str) -> dict:
    rows = transactions(spark, base)
    ca = F.col("CA")
    kept = rows.where(F.col("deviceCategory").isNotNull() & F.col("continent").isNotNull() & ca.isNotNull() & ~F.isnan(ca))
    return rg.poisson_fit(kept, "CA", BASELINES)


def revenue_poisson_report(spark: SparkSession, base: str) -> DataFrame:
    """Poisson model of revenue on device and continent with rate ratios and 95% intervals."""
    return rg.coefficient_table(spark, _poisson(spark, base), ratio="rate_ratio").drop("n")


def revenue_rate_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Each device's and continent's revenue relative to desktop in the Americas."""
    return revenue_poisson_report(spark, base).select("term", "rate_ratio", "ci_lower", "ci_upper")


def revenue_poisson_fit(spark: SparkSession, base: str) -> DataFrame:
    """Fit statistics of the revenue Poisson model."""
    return rg.poisson_fit_statistics(spark, _poisson(spark, base))
