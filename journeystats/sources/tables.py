"""Fixed-schema readers.

Every reader declares its schema instead of inferring it, so that all daily
shards of a table are read as one table with one nested layout, and so that
Parquet column pruning and filter pushdown see plain, typed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from journeystats.sources.sinks import CSV_NULL

# One row per exported web session; hits and products nest two levels deep.
SESSIONS_SCHEMA = (
    "fullvisitorid STRING, visitId BIGINT, visitNumber BIGINT, visitStartTime BIGINT, "
    "date STRING, table_suffix STRING, "
    "totals STRUCT<visits: BIGINT, hits: BIGINT, pageviews: BIGINT, transactions: BIGINT, "
    "transactionRevenue: BIGINT>, "
    "trafficSource STRUCT<source: STRING, medium: STRING, campaign: STRING>, "
    "device STRUCT<deviceCategory: STRING, operatingSystem: STRING, browser: STRING, isMobile: BOOLEAN>, "
    "geoNetwork STRUCT<continent: STRING, subContinent: STRING, country: STRING>, "
    "hits ARRAY<STRUCT<hitNumber: BIGINT, time: BIGINT, type: STRING, "
    "page: STRUCT<pagePath: STRING, pageTitle: STRING>, "
    "transaction: STRUCT<transactionId: STRING, transactionRevenue: BIGINT, currencyCode: STRING>, "
    "product: ARRAY<STRUCT<productSKU: STRING, v2ProductName: STRING, v2ProductCategory: STRING, "
    "productPrice: BIGINT, productQuantity: BIGINT>>>>"
)

# Landing-page experiment log, one row per logged exposure.
EXPOSURES_SCHEMA = (
    "exposure_id BIGINT, fullvisitorid STRING, exposed_at TIMESTAMP, logged_at TIMESTAMP, "
    "Views STRING, Conversions STRING"
)

# Flat back-office export, one row per purchase.
TRANSACTIONS_SCHEMA = (
    "ID_Transaction STRING, fullvisitorid STRING, date STRING, deviceCategory STRING, "
    "continent STRING, Products BIGINT, CA DOUBLE"
)

# Traffic summary by country.
COUNTRY_STATS_SCHEMA = "country STRING, visitors BIGINT, products_baught BIGINT, CA DOUBLE"


def table_path(base: str, name: str) -> str:
    """Path glob for table ``name`` under folder ``base``.

    The glob matches a single ``name.parquet`` file, a ``name.parquet/`` folder
    of part files, or daily shards such as ``name_20230301.parquet``: all are
    read as one table.
    """
    return f"{base.rstrip('/')}/{name}*"


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """All session shards under ``path`` (a file, folder or glob) as one table."""
    return spark.read.schema(SESSIONS_SCHEMA).parquet(path)


def read_exposures(spark: SparkSession, path: str) -> DataFrame:
    """The experiment exposure log."""
    return spark.read.schema(EXPOSURES_SCHEMA).parquet(path)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The back-office transaction export."""
    return spark.read.schema(TRANSACTIONS_SCHEMA).parquet(path)


def read_country_stats(spark: SparkSession, path: str) -> DataFrame:
    """The per-country traffic summary."""
    return spark.read.schema(COUNTRY_STATS_SCHEMA).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",") -> DataFrame:
    """A headed CSV file or folder, as written by :func:`journeystats.sources.write_csv_folder`.

    With ``schema`` the declared types are used (the production path); without
    it the types are inferred from the data, as an analyst's notebook would.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("nullValue", CSV_NULL)
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def sql_table(spark: SparkSession, query: str, views: dict[str, DataFrame]) -> DataFrame:
    """Run a Spark SQL statement over DataFrames registered as temporary views.

    This is how a multi-CTE SQL query becomes a table in the library: the
    views are session-scoped names, and Catalyst plans the statement like any
    DataFrame (pushdown and pruning included).
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
