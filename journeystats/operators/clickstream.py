"""Clickstream preparation: nested sessions to hit, purchase and time-to-event tables.

Sessions hold hits, and hits hold products. A *purchase* is a hit whose
``transaction.transactionId`` is not null. Every operator here takes the
session DataFrame (see ``journeystats.sources.read_sessions``) and returns a
DataFrame; nothing is collected.

The duration tables all start from one reduction, :func:`session_days`, to a
row per (visitor, date, device) with a purchase flag. Repeated and restated
session rows collapse there, and a visitor with millions of sessions (a shared
kiosk) becomes at most one row per day and device, so the per-visitor windows
and aggregates that follow never hold a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeystats.functions.dates import parse_yyyymmdd
from journeystats.operators.ordering import weighted_positions
from journeystats.sources.sinks import BROADCAST_BYTES, cut_lineage, takes_at_most

VISITOR = "fullvisitorid"
MILLION = 1_000_000.0


# ---------------------------------------------------------------- flattening


def hit_leaves(**leaves: str) -> Column:
    """The hit array reduced to the named leaf fields, zipped back into one struct per hit.

    Each leaf is a path through the array (``hits.transaction.transactionId``),
    so Parquet reads only those fields and not the whole hit.
    """
    return F.arrays_zip(*[F.col(path).alias(name) for name, path in leaves.items()])


def session_hits(sessions: DataFrame) -> DataFrame:
    """One row per hit; sessions with null or empty ``hits`` give no rows."""
    hits = hit_leaves(hitNumber="hits.hitNumber", type="hits.type", pagePath="hits.page.pagePath",
                       transactionId="hits.transaction.transactionId",
                       transactionRevenue="hits.transaction.transactionRevenue")
    return sessions.select(VISITOR, "visitId", "date", "table_suffix", F.explode(hits).alias("h")).select(
        VISITOR, "visitId", "date", "table_suffix", "h.hitNumber", "h.type", "h.pagePath", "h.transactionId",
        "h.transactionRevenue",
    )


def hit_products(sessions: DataFrame) -> DataFrame:
    """One row per product entry of every hit; hits with no product give no rows."""
    hits = hit_leaves(hitNumber="hits.hitNumber", transactionId="hits.transaction.transactionId", product="hits.product")
    return sessions.select(VISITOR, "visitId", F.explode(hits).alias("h")).select(
        VISITOR, "visitId", "h.hitNumber", "h.transactionId", F.explode("h.product").alias("p"),
    ).select(
        VISITOR,
        "visitId",
        "hitNumber",
        "transactionId",
        F.col("p.productSKU").alias("productSKU"),
        F.col("p.v2ProductName").alias("v2ProductName"),
        F.col("p.v2ProductCategory").alias("v2ProductCategory"),
        F.col("p.productPrice").alias("productPrice"),
        F.col("p.productQuantity").alias("productQuantity"),
    )


def purchase_hits(sessions: DataFrame) -> DataFrame:
    """One row per purchase hit, revenue converted from millionths to currency units."""
    hits = hit_leaves(hitNumber="hits.hitNumber", transactionId="hits.transaction.transactionId",
                       revenue="hits.transaction.transactionRevenue")
    return (
        sessions.select(VISITOR, "visitId", "date", F.explode(hits).alias("h"))
        .where(F.col("h.transactionId").isNotNull())
        .select(VISITOR, "visitId", "date", "h.hitNumber", "h.transactionId",
                (F.col("h.revenue") / MILLION).alias("revenue"))
    )


# ---------------------------------------------------------------- date checks


def malformed_dates(sessions: DataFrame) -> DataFrame:
    """The session rows whose ``date`` is not a real ``yyyyMMdd`` date (repeats kept)."""
    return sessions.where(parse_yyyymmdd("date").isNull()).select(VISITOR, "visitId", "date", "table_suffix")


def session_quality(sessions: DataFrame) -> DataFrame:
    """One-row validation report on a session export.

    Counts rows, distinct rows, malformed dates, rows exported in a shard later
    than their date, restated sessions (one visitor and visit id in more than
    one shard), null and empty hit arrays and null visit totals.

    Distinct rows are found without shuffling the rows themselves: each row is
    reduced to its visitor, visit id and a SHA-256 of all its columns as JSON, which
    tells null and empty arrays apart.
    Every other count is a function of the row, so one partial aggregation per
    (visit, row identity) and one per visit give all the numbers.
    """
    day = parse_yyyymmdd("date")
    every = F.to_json(F.struct(*sessions.columns), {"ignoreNullFields": "false"})
    rows = sessions.select(
        VISITOR,
        "visitId",
        "table_suffix",
        F.unhex(F.sha2(every, 256)).alias("_h"),
        day.isNull().cast("long").alias("_malformed"),
        (day.isNotNull() & (F.col("table_suffix") > F.col("date"))).cast("long").alias("_late"),
        F.col("hits").isNull().cast("long").alias("_null_hits"),
        F.coalesce(F.size("hits") == 0, F.lit(False)).cast("long").alias("_empty_hits"),
        F.col("totals.visits").isNull().cast("long").alias("_null_visits"),
    )
    flags = ["_malformed", "_late", "_null_hits", "_empty_hits", "_null_visits"]
    distinct_rows = rows.groupBy(VISITOR, "visitId", "_h").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("table_suffix").alias("table_suffix"),
        *[F.first(f).alias(f) for f in flags])
    per_visit = distinct_rows.groupBy(VISITOR, "visitId").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.min("table_suffix") < F.max("table_suffix")).cast("long").alias("restated"),
        *[F.sum(F.col(f) * F.col("_copies")).alias(f) for f in flags],
    )

    def total(name: str, out: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(out)

    return per_visit.agg(
        total("rows", "n_rows"),
        total("distinct_rows", "n_distinct"),
        total("_malformed", "n_malformed_dates"),
        total("_late", "n_late"),
        total("restated", "n_restated"),
        total("_null_hits", "n_null_hits"),
        total("_empty_hits", "n_empty_hits"),
        total("_null_visits", "n_null_visits"),
    )


# ---------------------------------------------------------------- visitor spans


def visit_span(sessions: DataFrame) -> DataFrame:
    """First and last valid session date and the valid-dated row count of every visitor."""
    day = parse_yyyymmdd("date")
    return (
        sessions.select(VISITOR, day.alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy(VISITOR)
        .agg(
            F.min("day").alias("first_visit"),
            F.max("day").alias("last_visit"),
            F.count(F.lit(1)).alias("sessions"),
        )
    )


def purchase_span(sessions: DataFrame) -> DataFrame:
    """First and last purchase date and the distinct transaction count of every buyer."""
    day = parse_yyyymmdd("date")
    return (
        sessions.select(VISITOR, day.alias("day"), F.explode("hits.transaction.transactionId").alias("tid"))
        .where(F.col("day").isNotNull() & F.col("tid").isNotNull())
        .groupBy(VISITOR)
        .agg(
            F.min("day").alias("first_purchase"),
            F.max("day").alias("last_purchase"),
            F.count_distinct("tid").alias("transactions"),
        )
    )


def _transaction_ids() -> Column:
    # A leaf path through the hit array: Parquet then reads only the transaction
    # ids of the hits, not the pages and products around them.
    return F.col("hits.transaction.transactionId")


def session_days(sessions: DataFrame) -> DataFrame:
    """One row per (visitor, valid date, device): whether any session bought, and the
    smallest and largest transaction id seen, which tell repeat buyers apart without a
    distinct count. Rows with a malformed date are dropped; repeats collapse."""
    day = parse_yyyymmdd("date")
    tids = _transaction_ids()
    return (
        sessions.select(
            VISITOR,
            day.alias("day"),
            F.col("device.deviceCategory").alias("device"),
            F.coalesce(F.exists(tids, lambda t: t.isNotNull()), F.lit(False)).alias("bought"),
            F.array_min(tids).alias("min_tid"),
            F.array_max(tids).alias("max_tid"),
        )
        .where(F.col("day").isNotNull())
        .groupBy(VISITOR, "day", "device")
        .agg(F.max("bought").alias("bought"), F.min("min_tid").alias("min_tid"), F.max("max_tid").alias("max_tid"))
    )


def last_visit_devices(sessions: DataFrame) -> DataFrame:
    """The device categories each visitor used on their last valid session date."""
    days = session_days(sessions)
    last = F.max("day").over(Window.partitionBy(VISITOR))
    return (
        days.select(VISITOR, "day", "device", last.alias("last_visit"))
        .where(F.col("day") == F.col("last_visit"))
        .select(VISITOR, "last_visit", "device")
    )


def purchase_date_devices(sessions: DataFrame) -> DataFrame:
    """The device categories of each buyer's purchasing sessions on the first purchase date."""
    days = session_days(sessions).where("bought")
    first = F.min("day").over(Window.partitionBy(VISITOR))
    return (
        days.select(VISITOR, "day", "device", first.alias("first_purchase"))
        .where(F.col("day") == F.col("first_purchase"))
        .select(VISITOR, "first_purchase", "device")
    )


# ---------------------------------------------------------------- duration tables


def duration_table(
    sessions: DataFrame,
    end: str = "first",
    min_transactions: int = 1,
    ties: str = "all",
    id_prefix: str | None = None,
) -> DataFrame:
    """Right-censored durations from the session table; see :func:`durations_from_days`."""
    return durations_from_days(session_days(sessions), end, min_transactions, ties, id_prefix)


def durations_from_days(
    days: DataFrame,
    end: str = "first",
    min_transactions: int = 1,
    ties: str = "all",
    id_prefix: str | None = None,
) -> DataFrame:
    """Right-censored durations in whole days, one subject per visitor and device.

    ``days`` is the output of :func:`session_days` (or any table of the same
    shape, such as the incrementally maintained one of the streaming job).

    * ``end="first"``: time from the first session to the first purchase (conversion).
    * ``end="last"``: time from the first session to the last purchase (retention).
    * ``min_transactions=2``: only visitors with two or more distinct transactions
      count as events; everyone else, one-time buyers included, is censored at
      the last session.

    Non-events are censored at their last valid session date with
    ``transaction = 0``. The device is that of a purchasing session on the end
    date, or of the last visit when there is none (or it is null).

    ``ties="all"`` pairs every device used on the last session date with every
    device of the purchasing sessions on the end date, so a visitor who switched
    devices that day yields several rows, identical ones included. ``ties="one"``
    keeps one row per visitor with the smallest candidate device.

    ``id_prefix`` is prepended to the visitor id when given.

    Output: ``fullvisitorid string, time bigint, transaction int, device string``.
    """
    if end not in ("first", "last"):
        raise ValueError("end must be 'first' or 'last'")
    if ties not in ("all", "one"):
        raise ValueError("ties must be 'all' or 'one'")
    if min_transactions not in (1, 2):
        raise ValueError("min_transactions must be 1 or 2")

    w = Window.partitionBy(VISITOR)
    purchase_day = F.when(F.col("bought"), F.col("day"))
    pick = F.min if end == "first" else F.max
    event_day = pick(purchase_day).over(w)
    if min_transactions == 2:
        event_day = F.when(F.min("min_tid").over(w) < F.max("max_tid").over(w), event_day)
    x = days.select(
        VISITOR,
        "day",
        "device",
        "bought",
        F.min("day").over(w).alias("first_visit"),
        F.max("day").over(w).alias("last_visit"),
        event_day.alias("event_day"),
    )
    end_day = F.coalesce(F.col("event_day"), F.col("last_visit"))
    on_last = F.col("day") == F.col("last_visit")
    on_event = F.col("bought") & (F.col("day") == F.col("event_day"))

    # x is partitioned by visitor after the window, so the per-visitor aggregate
    # below needs no further shuffle. Each visitor's candidate devices are the
    # distinct devices of one day, a handful of values.
    candidates = x.where(on_last | on_event)
    if ties == "one":
        subjects = candidates.groupBy(VISITOR).agg(
            F.first("first_visit").alias("first_visit"),
            F.first("last_visit").alias("last_visit"),
            F.first("event_day").alias("event_day"),
            F.min(F.when(on_last, F.col("device"))).alias("last_device"),
            F.min(F.when(on_event, F.col("device"))).alias("event_device"),
        )
        device = F.when(F.col("event_day").isNotNull(), F.col("event_device")).otherwise(F.col("last_device"))
    else:
        # Devices are wrapped in a struct so that a null device is kept as a value.
        grouped = candidates.groupBy(VISITOR).agg(
            F.first("first_visit").alias("first_visit"),
            F.first("last_visit").alias("last_visit"),
            F.first("event_day").alias("event_day"),
            F.collect_list(F.when(on_last, F.struct(F.col("device").alias("d")))).alias("_last"),
            F.collect_list(F.when(on_event, F.struct(F.col("device").alias("d")))).alias("_event"),
        )
        subjects = (
            grouped.withColumn("_l", F.explode("_last"))
            .withColumn("_e", F.explode_outer("_event"))
            .select(VISITOR, "first_visit", "last_visit", "event_day",
                    F.col("_l.d").alias("last_device"), F.col("_e.d").alias("event_device"))
        )
        device = F.coalesce(F.col("event_device"), F.col("last_device"))

    visitor = F.col(VISITOR) if id_prefix is None else F.concat(F.lit(id_prefix), F.col(VISITOR))
    return subjects.select(
        visitor.alias(VISITOR),
        F.datediff(end_day, F.col("first_visit")).cast("long").alias("time"),
        F.col("event_day").isNotNull().cast("int").alias("transaction"),
        device.alias("device"),
    )


# ---------------------------------------------------------------- purchase features


def product_appearances(sessions: DataFrame) -> DataFrame:
    """One row per (session row, hit, product entry), with the session's visit total.

    The products are reached through the leaf path ``hits.product``, so the
    scan reads no page or transaction fields.
    """
    per_hit = sessions.select(VISITOR, F.col("totals.visits").alias("visits"), F.explode("hits.product").alias("ps"))
    return per_hit.select(VISITOR, "visits", F.explode("ps").alias("p")).select(
        VISITOR,
        "visits",
        F.col("p.v2ProductName").alias("Product"),
        F.col("p.v2ProductCategory").alias("Product_Category"),
    )


def visit_totals(sessions: DataFrame, by: str = "Product") -> DataFrame:
    """Per visitor and product name (``by="Product"``) or category (``by="Product_Category"``),
    the sum of session visits over every product appearance. A null name is its own group."""
    if by not in ("Product", "Product_Category"):
        raise ValueError("by must be 'Product' or 'Product_Category'")
    return product_appearances(sessions).groupBy(VISITOR, by).agg(F.sum("visits").alias("visits"))


def bought_totals(history: DataFrame) -> DataFrame:
    """The visit totals of product and category for every (visitor, product, category) the visitor has bought.

    The appearances are counted once by visitor, product and category, and both
    totals are sums over these counts, so no task holds more of a visitor than
    the products they have seen. A null name has no total. Visitors who never bought are left out before
    anything is shuffled, unless even the buyers are too many to be sent to every executor.
    """
    bought = F.exists("hits.transaction.transactionId", lambda t: t.isNotNull())
    buyers = cut_lineage(history.where(bought).select(VISITOR).distinct())
    if takes_at_most(buyers, BROADCAST_BYTES):
        history = history.join(F.broadcast(buyers), VISITOR, "left_semi")
    parts = F.arrays_zip(F.col("hits.transaction.transactionId"), F.col("hits.product"))
    hits = history.select(VISITOR, F.col("totals.visits").alias("visits"), F.explode(parts).alias("h"))
    seen = hits.select(VISITOR, "visits", F.col("h.transactionId").isNotNull().alias("bought"), F.explode("h.product").alias("p"))
    counts = seen.groupBy(
        VISITOR, F.col("p.v2ProductName").alias("name"), F.col("p.v2ProductCategory").alias("category")
    ).agg(F.sum("visits").alias("visits"), F.max("bought").alias("bought"))

    def total(by: str) -> Column:
        return F.when(F.col(by).isNotNull(), F.sum("visits").over(Window.partitionBy(VISITOR, by)))

    # Dealt by visitor once, both windows find their rows in place.
    return counts.repartition(VISITOR).select(
        F.col(VISITOR).alias("buyer"), "name", "category", "bought",
        total("name").alias("Totals_Product_Visits"), total("category").alias("Totals_Product_Category_Visits"),
    ).where("bought").drop("bought")


FEATURE_COLUMNS = [
    "ID_Transaction",
    "deviceCategory",
    "operatingSystem",
    "campaign",
    "medium",
    "country",
    "Product",
    "Product_Category",
    "Totals_Product_Visits",
    "Totals_Product_Category_Visits",
    "CA",
]


def purchase_features(sessions: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Purchase lines for segmentation.

    Each product of each purchase hit gives a line with the transaction id,
    seven categorical attributes and the hit's transaction revenue (0.0 when
    missing); the lines are made distinct together with the visitor id. The
    visitor's visit totals for the line's product and category, counted over
    every product appearance in all hits, are attached by one left join, where a
    null product name or category matches nothing. The visitor id is dropped
    afterwards and the rows are not de-duplicated again, so lines can repeat.

    ``history`` (default: ``sessions``) is the session table the visit totals
    are counted over, so that lines of newly arrived sessions can be given
    totals over the visitor's whole history. It includes ``sessions``.
    """
    # Only the leaves a line needs are zipped, so the scan skips pages and other hit fields.
    hit_parts = F.arrays_zip(
        F.col("hits.transaction.transactionId"), F.col("hits.transaction.transactionRevenue"), F.col("hits.product"))
    purchases = sessions.select(
        VISITOR,
        F.col("device.deviceCategory").alias("deviceCategory"),
        F.col("device.operatingSystem").alias("operatingSystem"),
        F.col("trafficSource.campaign").alias("campaign"),
        F.col("trafficSource.medium").alias("medium"),
        F.col("geoNetwork.country").alias("country"),
        F.explode(hit_parts).alias("h"),
    ).where(F.col("h.transactionId").isNotNull())
    lines = (
        purchases.select(
            F.col("h.transactionId").alias("ID_Transaction"),
            "deviceCategory",
            "operatingSystem",
            "campaign",
            "medium",
            "country",
            VISITOR,
            F.coalesce(F.col("h.transactionRevenue") / MILLION, F.lit(0.0)).alias("CA"),
            F.explode("h.product").alias("p"),
        )
        .select(
            "ID_Transaction",
            "deviceCategory",
            "operatingSystem",
            "campaign",
            "medium",
            "country",
            VISITOR,
            F.col("p.v2ProductName").alias("Product"),
            F.col("p.v2ProductCategory").alias("Product_Category"),
            "CA",
        )
        .distinct()
    )
    history = sessions if history is None else history
    same = (
        (F.col(VISITOR) == F.col("buyer"))
        & F.col("Product").eqNullSafe(F.col("name"))
        & F.col("Product_Category").eqNullSafe(F.col("category"))
    )
    joined = lines.join(bought_totals(history), same, "left")
    return joined.select(*FEATURE_COLUMNS)


def rank_by_revenue(features: DataFrame, seed: int = 17) -> DataFrame:
    """The feature lines with ``position``: their 1-based place by revenue descending, then id.

    Rows equal in revenue and id take their places in random order; the random
    tie-breaker also lets Spark's range partitioning split a heavily repeated
    line over several tasks. Positions come from :func:`weighted_positions`.
    """
    rows = features.withColumn("_tie", F.rand(seed)).withColumn("_one", F.lit(1))
    order = [F.col("CA").desc_nulls_last(), F.col("ID_Transaction").asc_nulls_last(), F.col("_tie")]
    ranked = weighted_positions(rows, order, "_one")
    return ranked.select((F.col("_start") + 1).cast("long").alias("position"), *FEATURE_COLUMNS)
