"""Readers and writers for the shop's exports."""

from journeystats.sources.tables import (
    COUNTRY_STATS_SCHEMA,
    EXPOSURES_SCHEMA,
    SESSIONS_SCHEMA,
    TRANSACTIONS_SCHEMA,
    read_country_stats,
    read_csv,
    read_exposures,
    read_sessions,
    read_transactions,
    sql_table,
    table_path,
)
from journeystats.sources.sinks import current_version, cut_lineage, overwrite_table, publish_table, source_key, work_dir, write_csv_folder

__all__ = [
    "COUNTRY_STATS_SCHEMA",
    "EXPOSURES_SCHEMA",
    "SESSIONS_SCHEMA",
    "TRANSACTIONS_SCHEMA",
    "current_version",
    "cut_lineage",
    "overwrite_table",
    "publish_table",
    "read_country_stats",
    "read_csv",
    "read_exposures",
    "read_sessions",
    "read_transactions",
    "source_key",
    "sql_table",
    "table_path",
    "work_dir",
    "write_csv_folder",
]
