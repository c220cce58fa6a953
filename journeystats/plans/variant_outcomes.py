"""What the landing-page versions of the experiment change: time to purchase and amount of an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from journeystats.functions.dates import parse_yyyymmdd
from journeystats.functions.distributions import normal_two_sided
from journeystats.operators import clickstream as cs
from journeystats.operators import survival as sv
from journeystats.operators.regression import Z95
from journeystats.plans.ab_testing import CONTROL, VARIANTS, utc_day
from journeystats.plans.sessions import sessions
from journeystats.plans.transactions import transactions
from journeystats.sources import cut_lineage, read_exposures, table_path


def exposed_subjects(exposures: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per exposed visitor: ``variant`` first seen, ``time`` in days from then on, and ``transaction``.

    With a purchase on the day of the first exposure or later, ``transaction`` is 1 and
    the time ends at the first such day; else it is 0 and the time ends at the last visit.
    """
    seen = exposures.where(F.col("Views").isin(VARIANTS) & F.col("exposed_at").isNotNull() & F.col(cs.VISITOR).isNotNull())
    first = seen.groupBy(cs.VISITOR).agg(F.min(F.struct("exposed_at", "Views")).alias("first")).select(
        cs.VISITOR, F.col("first.Views").alias("variant"), utc_day("first.exposed_at").alias("start"))
    days = cs.session_days(visits).select(cs.VISITOR, "day", "bought")
    ends = first.join(days, cs.VISITOR, "left").groupBy(cs.VISITOR, "variant", "start").agg(
        F.min(F.when(F.col("bought") & (F.col("day") >= F.col("start")), F.col("day"))).alias("purchase"), F.max("day").alias("last"))
    end = F.coalesce("purchase", F.greatest("start", "last"))
    return ends.select(
        cs.VISITOR, "variant", F.datediff(end, "start").cast("long").alias("time"), F.col("purchase").isNotNull().cast("int").alias("transaction"))


def variant_conversion_speed(spark: SparkSession, base: str) -> DataFrame:
    """A curve of time from first exposure to purchase for each version, and the log-rank test of their difference."""
    subjects = cut_lineage(exposed_subjects(read_exposures(spark, table_path(base, "ab_exposures")), sessions(spark, base)))
    test = sv.logrank_test(subjects, group="variant").first()
    curve = sv.kaplan_meier(subjects, by=["variant"])
    return curve.select(
        "variant", F.col("time").cast("long").alias("time"), "at_risk", "observed", "censored", "survival",
        *(F.lit(test[c] if test else None).cast(kind).alias(c) for c, kind in (("statistic", "double"), ("df", "long"), ("p_value", "double"))),
    )


def revenue_by_variant(orders: DataFrame, exposures: DataFrame) -> DataFrame:
    """Orders ``n`` and their revenue ``total`` by the version that the buyer saw last, up to the day of the order.

    Both tables are first reduced to one row per visitor and day, so looking back costs no
    task more than a visitor's days.
    """
    bought = orders.select(cs.VISITOR, parse_yyyymmdd("date").alias("day"), "CA").where(
        F.col("day").isNotNull() & F.col("CA").isNotNull() & ~F.isnan("CA"))
    bought = bought.groupBy(cs.VISITOR, "day").agg(F.count("*").alias("n"), F.sum("CA").alias("total"))
    seen = exposures.where(F.col("Views").isin(VARIANTS)).groupBy(cs.VISITOR, utc_day("exposed_at").alias("day")).agg(
        F.max(F.struct("exposed_at", "exposure_id", "Views"))["Views"].alias("seen"))
    days = bought.unionByName(seen, allowMissingColumns=True).where(F.col(cs.VISITOR).isNotNull() & F.col("day").isNotNull())
    days = days.groupBy(cs.VISITOR, "day").agg(F.max("n").alias("n"), F.max("total").alias("total"), F.max("seen").alias("seen"))
    so_far = Window.partitionBy(cs.VISITOR).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    last = days.withColumn("variant", F.last("seen", ignorenulls=True).over(so_far))
    return last.where("n is not null and variant is not null").groupBy("variant").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def variant_revenue_report(spark: SparkSession, base: str) -> DataFrame:
    """Log-link Poisson model of an order's revenue on the version last seen, against the original page.

    With one factor the fit has a closed form in the counts and sums of the versions.
    """
    cells = revenue_by_variant(transactions(spark, base), read_exposures(spark, table_path(base, "ab_exposures")))
    control = F.col("variant") == CONTROL

    def of_control(value: Column) -> Column:
        return F.max(F.when(control, value)).over(Window.partitionBy(F.lit(0)))  # over one row per version

    mean = F.col("total") / F.col("n")
    rows = cells.select("*", mean.alias("mean_ca"), of_control(F.col("total")).alias("total_0"), of_control(mean).alias("mean_0"))
    fitted = (F.col("total") > 0) & (F.col("total_0") > 0)
    ratio = F.when(control, F.col("mean_ca")).otherwise(F.col("mean_ca") / F.col("mean_0"))
    error = F.sqrt(1.0 / F.col("total") + F.when(control, 0.0).otherwise(1.0 / F.col("total_0")))
    rows = rows.select(
        F.when(control, "intercept").otherwise(F.col("variant")).alias("term"), "n", "mean_ca",
        F.when(fitted, F.log(ratio)).alias("estimate"), F.when(fitted, error).alias("std_error"))
    z = F.col("estimate") / F.col("std_error")
    return rows.select(
        "*", z.alias("z"), normal_two_sided(z).alias("p_value"), F.exp("estimate").alias("rate_ratio"),
        F.exp(F.col("estimate") - Z95 * F.col("std_error")).alias("ci_lower"),
        F.exp(F.col("estimate") + Z95 * F.col("std_error")).alias("ci_upper"))
