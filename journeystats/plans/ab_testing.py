"""The landing-page experiment: exposure loading, contingency test and logit model.

The exposure log can re-deliver a record, repeating its ``exposure_id``; every
job counts an exposure once. The model rows are those whose variant is exactly
one of the experiment's labels and whose conversion label is exactly ``oui`` or
``non``; text is never trimmed or case-folded, so ``Page_A`` or ``OUI`` are
set aside rather than guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeystats.functions.recode import binary_recode, category_codes
from journeystats.operators import inference as inf
from journeystats.operators import regression as rg
from journeystats.sources import overwrite_table, read_exposures, source_key, table_path, work_dir

VARIANTS = ["original", "page_a", "page_b"]  # experiment labels; original is the control page
CONTROL = "original"
YES, NO = "oui", "non"  # conversion labels in the log
ALPHA = 0.05


def exposures(spark: SparkSession, base: str) -> DataFrame:
    """The exposure log with each re-delivered record counted once."""
    return read_exposures(spark, table_path(base, "ab_exposures")).dropDuplicates(["exposure_id"])


def utc_day(instant: str) -> F.Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def _usable() -> F.Column:
    return F.col("Views").isin(VARIANTS) & F.col("Conversions").isin(YES, NO)


def ab_exposure_load(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Distinct exposures with a known variant and label, ``converted`` recoded to 1/0.

    Exposures with an unknown variant or label are written to a quarantine
    table, one row per exposure id.
    """
    rows = exposures(spark, base)
    path = quarantine or work_dir(spark, "quarantine", "ab_exposures", source_key(base))
    overwrite_table(rows.where(~F.coalesce(_usable(), F.lit(False))), path)
    return rows.where(_usable()).select(
        "exposure_id", "fullvisitorid", "exposed_at", "Views", binary_recode("Conversions", YES, NO).alias("converted")
    )


def model_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct exposures usable by the model, with the 0/1 outcome ``y``."""
    return exposures(spark, base).where(_usable()).select("Views", binary_recode("Conversions", YES, NO).alias("y"))


def variant_cells(spark: SparkSession, base: str) -> DataFrame:
    """Converted (a) and not converted (b) exposures per variant."""
    return rg.logit_cells(model_rows(spark, base), "Views", "y")


def variant_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Variant by conversion label counts over every observed level, 0 in empty cells."""
    return inf.crosstab(exposures(spark, base), "Views", "Conversions")


def variant_chi_square(spark: SparkSession, base: str) -> DataFrame:
    """Chi-square test of independence of variant and conversion label."""
    return inf.chi_square_test(variant_crosstab(spark, base), "Views", "Conversions", alpha=ALPHA)


def conversion_recode(spark: SparkSession, base: str) -> DataFrame:
    """Each exposure's conversion label as 1 (oui), 0 (non) or null (anything else)."""
    return exposures(spark, base).select("exposure_id", "Views", binary_recode("Conversions", YES, NO).alias("converted"))


def conversion_codes(spark: SparkSession, base: str) -> DataFrame:
    """Each exposure's conversion label numbered from 0 in code-point order, null as -1."""
    rows = exposures(spark, base).select("exposure_id", "Conversions")
    return category_codes(rows, "Conversions", "code")


def variant_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Logit of conversion on variant, original page as baseline: estimate, error, z, p."""
    fit = rg.logit_one_factor(variant_cells(spark, base), "Views", CONTROL)
    return fit.select("term", "estimate", "std_error", "z", "p_value")


def variant_odds_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Each variant's odds of conversion relative to the original page, with 95% Wald bounds."""
    fit = rg.logit_one_factor(variant_cells(spark, base), "Views", CONTROL)
    return fit.select("term", "odds_ratio", "ci_lower", "ci_upper")


def variant_logistic_fit(spark: SparkSession, base: str) -> DataFrame:
    """Observations, df, log-likelihood, deviance, null deviance and Pearson chi-square of the logit."""
    return rg.logit_fit_statistics(variant_cells(spark, base))


def ab_test_report(spark: SparkSession, base: str) -> DataFrame:
    """Logit terms with odds ratios, each row carrying the overall chi-square test."""
    cells = inf.chi_square_two_outcomes(variant_cells(spark, base))
    fit = rg.logit_one_factor(cells, "Views", CONTROL)
    chi = cells.select(F.when(F.col("Views") == CONTROL, F.lit("intercept")).otherwise(F.col("Views")).alias("term"),
                       "chi_square", "chi_df", "chi_p")
    return fit.join(chi, "term").select(
        "term", "estimate", "std_error", "z", "p_value", "odds_ratio", "ci_lower", "ci_upper",
        "chi_square", "chi_df", "chi_p",
    )


def ab_significance(spark: SparkSession, base: str) -> DataFrame:
    """The overall chi-square test and each variant's z test, as p-values with a 5% reject flag."""
    report = ab_test_report(spark, base)
    overall = report.where(F.col("term") == "intercept").select(
        F.lit("chi_square").alias("test"), F.col("chi_square").alias("statistic"), F.col("chi_df").alias("df"),
        F.col("chi_p").alias("p_value"))
    terms = report.where(F.col("term") != "intercept").select(
        F.col("term").alias("test"), F.col("z").alias("statistic"), F.lit(None).cast("long").alias("df"), "p_value")
    both = overall.unionByName(terms)
    return both.withColumn("reject", F.col("p_value") < F.lit(ALPHA))


def variant_daily_conversions(spark: SparkSession, base: str) -> DataFrame:
    """Exposures, conversions and conversion rate per UTC day of exposure and variant.

    The daily series shows whether a variant's effect is stable over the test
    or driven by a few days. Rows as in the model: distinct exposures with a
    known variant and label.
    """
    rows = exposures(spark, base).where(_usable())
    counts = rows.groupBy(utc_day("exposed_at").alias("day"), "Views").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.sum(binary_recode("Conversions", YES, NO)).cast("long").alias("conversions"),
    )
    return counts.withColumn("rate", F.col("conversions") / F.col("exposures"))
