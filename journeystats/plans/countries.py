"""Traffic by country: the per-country summary and the correlation of its measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeystats.operators import clickstream as cs
from journeystats.operators import inference as inf
from journeystats.plans.sessions import sessions
from journeystats.sources import read_country_stats, table_path

MEASURES = ["visitors", "products_baught", "CA"]


def country_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlations of visitors, products bought and revenue across the country table."""
    return inf.correlation_matrix(read_country_stats(spark, table_path(base, "country_stats")), MEASURES)


def summarize_countries(rows: DataFrame) -> DataFrame:
    """Per country: distinct visitors, and products and revenue of the transactions first seen there.

    A transaction (distinct non-null id) belongs to the smallest country among
    the rows carrying it; its revenue is the largest hit revenue (0 if none) and
    its items the largest per-hit sum of product quantities. Repeated and
    restated rows therefore change nothing.
    """
    visitors = rows.groupBy(F.col("geoNetwork.country").alias("country")).agg(
        F.count_distinct(cs.VISITOR).alias("visitors"))
    hits = cs.hit_leaves(tid="hits.transaction.transactionId", rev="hits.transaction.transactionRevenue",
                          products="hits.product")
    purchases = rows.select(F.col("geoNetwork.country").alias("country"), F.explode(hits).alias("h")).where(
        F.col("h.tid").isNotNull())
    quantities = F.filter(F.col("h.products")["productQuantity"], lambda q: q.isNotNull())
    hit_items = F.when(F.size(quantities) > 0, F.aggregate(quantities, F.lit(0).cast("long"), lambda acc, q: acc + q))
    per_tx = purchases.select(
        "country",
        F.col("h.tid").alias("tid"),
        (F.col("h.rev") / cs.MILLION).alias("revenue"),
        hit_items.alias("items"),
    ).groupBy("tid").agg(
        F.min("country").alias("country"),
        F.coalesce(F.max("revenue"), F.lit(0.0)).alias("revenue"),
        F.max("items").alias("items"),
    )
    per_country = per_tx.groupBy("country").agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))
    same = visitors["country"].eqNullSafe(per_country["country"])  # sales without a country belong to the null one
    return visitors.join(per_country, same, "left").select(
        visitors["country"],
        "visitors",
        F.coalesce(F.col("items"), F.lit(0)).cast("long").alias("products_baught"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("CA"),
    )


def country_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-country distinct visitors, products bought and revenue, built from sessions."""
    return summarize_countries(sessions(spark, base))


def country_summary_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlations across the session-built country summary."""
    return inf.correlation_matrix(country_summary(spark, base), MEASURES)


def country_visitors_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors per country from a HyperLogLog++ sketch (relative error ``rsd``)."""
    rows = sessions(spark, base)
    return rows.groupBy(F.col("geoNetwork.country").alias("country")).agg(
        F.approx_count_distinct(cs.VISITOR, rsd).alias("visitors"))
