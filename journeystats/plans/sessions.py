"""Jobs over the web-session export: flattening, validation, visitor spans and duration tables.

Each job takes the Spark session and the folder holding the exported tables
and returns a DataFrame. Sessions are read from every ``ga_sessions`` shard in
that folder as one table with a fixed nested schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeystats.operators import clickstream as cs
from journeystats.sources import overwrite_table, read_sessions, source_key, sql_table, table_path, work_dir


def sessions(spark: SparkSession, base: str) -> DataFrame:
    """All session shards under ``base``."""
    return read_sessions(spark, table_path(base, "ga_sessions"))


# ---------------------------------------------------------------- flattening and checks


def session_hits(spark: SparkSession, base: str) -> DataFrame:
    """One row per hit; sessions with no hits vanish."""
    return cs.session_hits(sessions(spark, base))


def hit_products(spark: SparkSession, base: str) -> DataFrame:
    """One row per product per hit; hits with no product vanish."""
    return cs.hit_products(sessions(spark, base))


def purchase_hits(spark: SparkSession, base: str) -> DataFrame:
    """The purchase hits, with revenue in currency units."""
    return cs.purchase_hits(sessions(spark, base))


def malformed_session_dates(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Write the session rows with an invalid ``yyyyMMdd`` date to a quarantine table and return it."""
    path = quarantine or work_dir(spark, "quarantine", "malformed_session_dates", source_key(base))
    return spark.read.parquet(overwrite_table(cs.malformed_dates(sessions(spark, base)), path))


def session_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """One-row validation report: repeats, restatements, late shards, bad dates, missing parts."""
    return cs.session_quality(sessions(spark, base))


# ---------------------------------------------------------------- visitor spans


def visit_span(spark: SparkSession, base: str) -> DataFrame:
    """First and last session date and session count of every visitor."""
    return cs.visit_span(sessions(spark, base))


def purchase_span(spark: SparkSession, base: str) -> DataFrame:
    """First and last purchase date and distinct transactions of every buyer."""
    return cs.purchase_span(sessions(spark, base))


def last_visit_devices(spark: SparkSession, base: str) -> DataFrame:
    """Devices each visitor used on their last session date."""
    return cs.last_visit_devices(sessions(spark, base))


def purchase_date_devices(spark: SparkSession, base: str) -> DataFrame:
    """Devices of each buyer's purchasing sessions on the first purchase date."""
    return cs.purchase_date_devices(sessions(spark, base))


# ---------------------------------------------------------------- duration tables


def conversion_durations(spark: SparkSession, base: str) -> DataFrame:
    """Days from first visit to first purchase, censored at the last visit for non-buyers."""
    return cs.duration_table(sessions(spark, base), end="first")


def conversion_durations_one_device(spark: SparkSession, base: str) -> DataFrame:
    """The conversion table with one row per visitor and the smallest candidate device."""
    return cs.duration_table(sessions(spark, base), end="first", ties="one")


def conversion_durations_prefixed(spark: SparkSession, base: str) -> DataFrame:
    """The conversion table with visitor ids prefixed by ``ID``."""
    return cs.duration_table(sessions(spark, base), end="first", id_prefix="ID")


def desktop_durations(spark: SparkSession, base: str) -> DataFrame:
    """The conversion-table rows of the desktop segment."""
    return conversion_durations(spark, base).where(F.col("device") == F.lit("desktop"))


def retention_durations(spark: SparkSession, base: str) -> DataFrame:
    """Days from first visit to last purchase, censored at the last visit for non-buyers."""
    return cs.duration_table(sessions(spark, base), end="last")


def repeat_retention_durations(spark: SparkSession, base: str) -> DataFrame:
    """Retention where only buyers with two or more distinct transactions are events."""
    return cs.duration_table(sessions(spark, base), end="last", min_transactions=2)


# The conversion table as one SQL statement over the session view. Sessions are read once and reduced to a row for each
# visitor, day and device; a buyer has a subject for each pair of devices of the last visit and of the purchase.
CONVERSION_DURATIONS_SPARK_SQL = """
WITH days AS (
  SELECT fullvisitorid, CASE WHEN date RLIKE '^[0-9]{8}$' THEN try_to_date(date, 'yyyyMMdd') END AS day, device.deviceCategory AS device,
         bool_or(coalesce(exists(hits.transaction.transactionId, t -> t IS NOT NULL), false)) AS bought
  FROM sessions
  GROUP BY ALL
),
marked AS (
  SELECT *, min(day) OVER visitor AS first_visit, max(day) OVER visitor AS last_visit, min(if(bought, day, NULL)) OVER visitor AS event_day
  FROM days
  WHERE day IS NOT NULL
  WINDOW visitor AS (PARTITION BY fullvisitorid)
),
subjects AS (
  SELECT fullvisitorid, first_visit, last_visit, event_day,
         collect_list(struct(device)) FILTER (WHERE day = last_visit) AS last_devices,
         collect_list(struct(device)) FILTER (WHERE day = event_day AND bought) AS event_devices
  FROM marked
  GROUP BY fullvisitorid, first_visit, last_visit, event_day
)
SELECT fullvisitorid,
       CAST(datediff(coalesce(event_day, last_visit), first_visit) AS BIGINT) AS time,
       CAST(event_day IS NOT NULL AS INT) AS transaction,
       explode(if(event_day IS NULL, last_devices.device,
                  flatten(transform(last_devices, l -> transform(event_devices, e -> coalesce(e.device, l.device)))))) AS device
FROM subjects
"""


def conversion_durations_sql(spark: SparkSession, base: str) -> DataFrame:
    """The conversion table from a Spark SQL statement, for teams that maintain the query as SQL.

    It returns the same rows as :func:`conversion_durations`.
    """
    return sql_table(spark, CONVERSION_DURATIONS_SPARK_SQL, {"sessions": sessions(spark, base)})
