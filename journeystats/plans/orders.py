"""Models of the orders found in the sessions: what they bring, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeystats.functions.dates import parse_yyyymmdd
from journeystats.operators import regression as rg
from journeystats.operators.clickstream import VISITOR
from journeystats.operators.continuous_hazards import cox_fit_rows
from journeystats.operators.survival import cox_summary, fine_kaplan_meier
from journeystats.plans.sessions import sessions
from journeystats.sources import cut_lineage

ORDER_FACTORS = ["deviceCategory", "medium", "country"]


def order_attributes(rows: DataFrame) -> DataFrame:
    """One row per transaction: its largest revenue in currency units, and its smallest device, medium and country."""
    hits = rows.select(
        F.col("device.deviceCategory").alias("deviceCategory"), F.col("trafficSource.medium").alias("medium"), F.col("geoNetwork.country").alias("country"),
        F.explode(F.arrays_zip(F.col("hits.transaction.transactionId").alias("id"), F.col("hits.transaction.transactionRevenue").alias("revenue"))).alias("hit"),
    ).where("hit.id is not null")
    return hits.groupBy(F.col("hit.id").alias("ID_Transaction")).agg((F.max("hit.revenue") / 1e6).alias("revenue"), *[F.min(c).alias(c) for c in ORDER_FACTORS])


def order_value_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Log-link Poisson model of an order's revenue on device, medium and country, each against its most frequent level."""
    orders = cut_lineage(order_attributes(sessions(spark, base)).dropna().drop("ID_Transaction"))
    levels = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in ORDER_FACTORS])).alias("l")
    counts = orders.select(levels).groupBy("l.factor", "l.level").agg(F.count("*").alias("n"))
    most = {r.factor: r.level for r in counts.groupBy("factor").agg(F.min_by("level", F.struct(-F.col("n"), "level")).alias("level")).collect()}
    fit = rg.glm_fit(orders, "revenue", {f: most.get(f) for f in ORDER_FACTORS})
    return rg.coefficient_table(spark, fit)


def first_orders(rows: DataFrame) -> DataFrame:
    """One row per buyer: ``time`` in days from the first order to the next, or to the last visit without one.

    ``transaction`` is 1 with a next order. ``amount`` is the revenue of all orders of the first day, and ``device`` the
    smallest among that day's purchasing sessions. Orders that appear again later are not new ones.
    """
    day = parse_yyyymmdd("date")
    visits = rows.select(VISITOR, day.alias("day"), F.col("device.deviceCategory").alias("device"), F.col("hits.transaction").alias("orders")).where("day is not null")
    lines = visits.select(VISITOR, "day", "device", F.explode(F.arrays_zip(F.col("orders.transactionId").alias("id"), F.col("orders.transactionRevenue").alias("revenue"))).alias("o"))
    orders = cut_lineage(lines.where("o.id is not null").groupBy(VISITOR, F.col("o.id").alias("id"), "day").agg(F.max("o.revenue").alias("revenue"), F.min("device").alias("device")))
    # The days on which an order is first seen are no more than those of the calendar.
    new_days = orders.groupBy(VISITOR, "id").agg(F.min("day").alias("day")).groupBy(VISITOR).agg(F.array_sort(F.collect_set("day")).alias("days"))
    day_sums = orders.groupBy(VISITOR, "day").agg((F.coalesce(F.sum("revenue"), F.lit(0)) / 1e6).alias("amount"), F.min("device").alias("device"))
    first = day_sums.groupBy(VISITOR).agg(F.min_by(F.struct("amount", "device"), "day").alias("first"))
    last = visits.groupBy(VISITOR).agg(F.max("day").alias("last"))
    start, following = F.get("days", F.lit(0)), F.get("days", F.lit(1))
    return new_days.join(first, VISITOR).join(last, VISITOR).select(
        VISITOR, F.datediff(F.coalesce(following, "last"), start).cast("long").alias("time"), following.isNotNull().cast("int").alias("transaction"), "first.amount", "first.device",
    )


def repeat_order_model(spark: SparkSession, base: str) -> DataFrame:
    """Proportional-hazards model of the time from first to next order on the first order's amount and device, against desktop."""
    subjects = cut_lineage(first_orders(sessions(spark, base)).where("device is not null"))
    devices = sorted(r.device for r in subjects.select("device").distinct().collect() if r.device != "desktop")
    rows = subjects.withColumns({f"device={d}": (F.col("device") == d).cast("double") for d in devices})
    fit = cox_fit_rows(rows.drop("device"), ["amount", *[f"`device={d}`" for d in devices]])
    return cox_summary(spark, ["amount", *devices], fit["coef"], fit["se"])


def visit_purchase_timing(spark: SparkSession, base: str) -> DataFrame:
    """How far into a visit people buy, in milliseconds: one survival curve with its 95% band for each device."""
    times, orders = F.col("hits.time"), F.col("hits.transaction.transactionId")
    bought = F.array_min(F.zip_with(times, orders, lambda t, order: F.when(order.isNotNull(), t)))
    visits = sessions(spark, base).select(VISITOR, "visitId", F.col("device.deviceCategory").alias("device"), F.array_max(times).alias("end"), bought.alias("bought"))
    subjects = visits.groupBy(VISITOR, "visitId").agg(F.min("device").alias("device"), F.max("end").alias("end"), F.min("bought").alias("bought"))
    subjects = subjects.where("end is not null and device is not null").select("device", F.coalesce("bought", "end").alias("time"), F.col("bought").isNotNull().cast("int").alias("event"))
    return fine_kaplan_meier(subjects, "time", "event", ["device"]).withColumnRenamed("time", "time_ms")
