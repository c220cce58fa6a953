"""DuckDB SQL stating the expected rows of the jobs whose result SQL can state exactly.

Each ``NAME.sql`` file computes what the job ``NAME`` returns, over views named
after the tables (``ga_sessions``, ``ab_exposures``, ``shop_transactions``,
``country_stats``). The test suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text, for every bundled file."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
